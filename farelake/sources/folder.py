"""A read-only folder of Parquet datasets named after their tables, such as `trips.parquet` and `raw_trips.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import Entity
from farelake.sources.base import RawTables, Source, changed_since, reading
from farelake.sources.conforming import conform
from farelake.sources.nested_text import with_json_text


@dataclass(frozen=True)
class TableFolder(Source, RawTables):
    """Parquet snapshots of the source tables, the raw tables, or both.

    With `exact_types`, columns must match their declared types even when a lossless cast is possible.
    """

    spark: SparkSession
    location: str
    exact_types: bool = False

    def read(self, entity: Entity, cutoff: datetime | None = None) -> DataFrame:
        source_df = with_json_text(self._scan(entity.name), entity)
        conformed_df = conform(
            source_df, entity.name, entity.schema, entity.flattened, self.exact_types
        )
        return conformed_df.filter(changed_since(entity, cutoff))

    def history(self, entity: Entity) -> DataFrame:
        return conform(
            self._scan(entity.raw_name),
            entity.raw_name,
            entity.raw_schema,
            exact_types=self.exact_types,
        )

    def _scan(self, table: str) -> DataFrame:
        with reading(table):
            return self.spark.read.parquet(f"{self.location}/{table}.parquet")
