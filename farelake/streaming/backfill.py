"""Backfill a live table from stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import files
from farelake.schemas import Entity
from farelake.session import map_concurrently
from farelake.sources import RawTables
from farelake.streaming.live import LiveTable


def backfill(
    live_table: LiveTable, tables: RawTables, inbox: str, num_deliveries: int = 3
) -> None:
    """Replay the raw history into `inbox` in load order, letting the stream catch up after each delivery.

    Each delivery is processed by a separate query that resumes from the previous checkpoint, as will
    any later run on the same inbox.
    """
    spark = live_table.spark
    staging = files.StagingFolder(spark, inbox, "backfill-")

    def stage_history(entity: Entity) -> None:
        numbered_df = _with_delivery_number(tables.history(entity), num_deliveries)
        numbered_df.write.partitionBy("delivery").parquet(
            f"{staging.path}/{entity.raw_name}"
        )
        files.make_folder(spark, f"{inbox}/{entity.raw_name}")

    map_concurrently(spark, stage_history, live_table.inputs)
    for delivery_number in range(num_deliveries):
        for entity in live_table.inputs:
            delivery_path = (
                f"{staging.path}/{entity.raw_name}/delivery={delivery_number}"
            )
            if files.exists(spark, delivery_path):
                files.move(
                    spark,
                    delivery_path,
                    f"{inbox}/{entity.raw_name}/{staging.name}-{delivery_number}",
                )
        live_table.follow(inbox)
    staging.discard()


def _with_delivery_number(history: DataFrame, num_deliveries: int) -> DataFrame:
    """Add a zero-based `delivery` column that buckets consecutive loads into roughly equal row counts."""
    bounds = history.approxQuantile(
        "load_seq", [(i + 1) / num_deliveries for i in range(num_deliveries)], 0.01
    )
    above_bound_flags = [
        (F.col("load_seq") > bound).cast("int") for bound in bounds[:-1]
    ]
    return history.withColumn("delivery", sum(above_bound_flags, F.lit(0)))
