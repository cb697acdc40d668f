"""Data sources and storage: databases, exports, Parquet folders and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import Entity
from farelake.session import map_concurrently
from farelake.sources.base import RawFrames, RawTables, Source
from farelake.sources.csv_export import CsvExport
from farelake.sources.folder import TableFolder
from farelake.sources.table import StoredTable
from farelake.sources.warehouse import Warehouse

__all__ = [
    "CsvExport",
    "RawFrames",
    "RawTables",
    "Source",
    "StoredTable",
    "TableFolder",
    "Warehouse",
    "current_tables",
    "raw_tables",
]


def raw_tables(spark: SparkSession, location: str) -> RawTables:
    """Open the raw tables at `location`, which is either a warehouse or a plain folder of Parquet tables."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.exists() else TableFolder(spark, location)


def current_tables(
    spark: SparkSession, location: str, *entities: Entity
) -> list[DataFrame]:
    """Return the latest records at `location`, as one DataFrame per entity."""
    return map_concurrently(spark, raw_tables(spark, location).current, entities)
