"""Shared live table logic: reading an inbox, checkpointing, and writing micro-batches to storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake import files
from farelake.schemas import Entity
from farelake.scratch import scratch_scope
from farelake.session import apply_default_settings, single_machine_settings
from farelake.sources import StoredTable, Warehouse
from farelake.sources.table import empty_dataframe

# Late rows are always accepted, so state never expires. RocksDB keeps it on disk, off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession, inbox: str, entity: Entity, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream raw rows from Parquet files that arrive anywhere under `<inbox>/<raw table>`."""
    folder = f"{inbox}/{entity.raw_name}"
    files.make_folder(spark, folder)
    reader = spark.readStream.schema(entity.raw_schema)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    ).parquet(folder)


def collect_partition_values(state_df: DataFrame) -> set[str]:
    """Collect the distinct values of `parts`, which lists the partitions that may contain each key's row."""
    return {
        partition
        for (partition,) in state_df.selectExpr("explode(parts)").distinct().collect()
    }


class LiveTable(ABC):
    """A stored table maintained from streams of raw rows.

    Spark replays the last micro-batch after a crash, so `apply_batch` must be idempotent. Results must
    not depend on row order or batch boundaries.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[Entity, ...]]
    schema: ClassVar[StructType | str]
    output_mode: ClassVar[str] = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        # Holds the checkpoint and the tables that only this stream writes.
        self.home = Warehouse(self.spark, f"{warehouse.location}/live/{self.name}")

    @abstractmethod
    def table(self) -> StoredTable:
        """Return the output table."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch of `transform`'s output to storage."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation from one stream per input entity."""
        (stream,) = streams
        return stream

    def present(self, table: StoredTable) -> DataFrame:
        """Return the stored rows in the form exposed to readers."""
        return table.read()

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch, or an empty DataFrame before the first."""
        table = self.table()
        return (
            self.present(table)
            if table.exists
            else empty_dataframe(self.spark, self.schema)
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Without a trigger interval `every`, such as "1 minute", stop once caught up."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply_batch(batch_df)

        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home.location}/progress")
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # The query copies the session config on start, so the caller's config can be restored right away.
        applied_settings = apply_default_settings(
            self.spark,
            {**ROCKSDB_STATE_SETTINGS, **single_machine_settings(self.spark)},
        )
        try:
            return writer.start()
        finally:
            for setting in applied_settings:
                self.spark.conf.unset(setting)

    def follow(self, inbox: str, every: str | None = None) -> None:
        """Process the files in `inbox`, blocking until caught up or, if `every` is set, until stopped."""
        streams = [read_inbox(self.spark, inbox, entity) for entity in self.inputs]
        self.start(*streams, every=every).awaitTermination()
