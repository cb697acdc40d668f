"""Factories and helpers for building test records."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.errors import SourceError
from farelake.schemas import Entity
from farelake.sources import RawTables, Source
from farelake.sources.base import changed_since


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp in April 2026."""
    return datetime(2026, 4, day, hour, minute)


def _record(**fields) -> dict:
    row = {"created_at": at(1), "updated_at": None, "load_seq": 1, **fields}
    return {"version_ts": row["updated_at"] or row["created_at"], **row}


def boarding(
    key: str, trip_id: str | None, payment_txn_id: str | None = None, **fields
) -> dict:
    return _record(
        **{"status": "alighted", **fields},
        id=key,
        trip_id=trip_id,
        payment_txn_id=payment_txn_id,
    )


def payment(key: str, amount: int | str | None = 100, **fields) -> dict:
    return _record(
        **{"status": "SUCCESSFUL", **fields},
        id=key,
        amount=None if amount is None else Decimal(amount),
    )


def trip(key: str, **fields) -> dict:
    return _record(**{"status": "completed", **fields}, id=key)


def route(key: str, **fields) -> dict:
    return _record(**fields, route_id=key)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with `schema`, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


class InMemoryTables(Source, RawTables):
    """In-memory source or raw history built from rows keyed by table name. Unspecified tables are empty."""

    def __init__(
        self, spark: SparkSession, missing: Entity | None = None, **rows: list[dict]
    ) -> None:
        self.spark = spark
        self.missing = missing
        self.rows = rows

    def read(self, entity: Entity, cutoff: datetime | None = None) -> DataFrame:
        if entity is self.missing:
            raise SourceError(f"table {entity.name} cannot be read")
        df = make_df(self.spark, entity.schema, self.rows.get(entity.name, []))
        return df.where(changed_since(entity, cutoff))

    def history(self, entity: Entity) -> DataFrame:
        return make_df(self.spark, entity.raw_schema, self.rows.get(entity.name, []))
