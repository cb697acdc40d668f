"""Streaming replicas: an append-only log of boardings and the latest version of each trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import anti_join
from farelake.operators.versions import latest_version, recency
from farelake.plans.dimensions import current_trips_table
from farelake.schemas import BOARDINGS, TRIPS
from farelake.scratch import materialize
from farelake.sources import StoredTable
from farelake.sources.upsert import upsert
from farelake.streaming.live import LiveTable, collect_partition_values


class BoardingLog(LiveTable):
    """Appends boardings to the warehouse's raw table, deduplicated on (`id`, `load_seq`).

    Each batch is anti-joined against the table, which avoids unbounded streaming state. Only stored
    rows in the batch's `load_seq` range are compared; Parquet statistics skip the others.
    """

    name = "boarding_log"
    inputs = (BOARDINGS,)
    schema = BOARDINGS.raw_schema
    output_mode = "append"
    # Number of appended batches that triggers compaction into larger files.
    batches_per_merge = 100

    def table(self) -> StoredTable:
        return self.warehouse.table(BOARDINGS.raw_name)

    def apply_batch(self, batch_df: DataFrame) -> None:
        load_seq_range = batch_df.agg(F.min("load_seq"), F.max("load_seq")).first()
        existing_df = (
            self.warehouse.raw(BOARDINGS)
            .read()
            .filter(F.col("load_seq").between(*load_seq_range))
        )
        deduplicated_df = latest_version(batch_df, BOARDINGS, per=["load_seq"])
        self.warehouse.append_raw(
            BOARDINGS, anti_join(deduplicated_df, existing_df, "id", "load_seq")
        )
        self.warehouse.merge_raw_appends(BOARDINGS, self.batches_per_merge)


class CurrentTrips(LiveTable):
    """Maintains one row per trip. An incoming row replaces the stored one only if it is a later version.

    A trip's state holds its latest row and the partition values of all its versions.
    """

    name = "current_trips"
    inputs = (TRIPS,)
    schema = TRIPS.raw_schema

    def table(self) -> StoredTable:
        return current_trips_table(self.home)

    def transform(self, trips: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*trips.columns), recency(TRIPS))
        return trips.groupBy("id").agg(
            latest.alias("latest"), F.collect_set(self.table().part).alias("parts")
        )

    def apply_batch(self, batch_df: DataFrame) -> None:
        state_df = materialize(batch_df)
        upsert(
            self.table(),
            state_df.select("latest.*"),
            ["id"],
            earlier_parts=collect_partition_values(state_df),
        )
