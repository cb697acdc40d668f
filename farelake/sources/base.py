"""Interfaces, cutoff filters and error handling shared by all sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import SourceError
from farelake.functions import time_literal
from farelake.operators.versions import latest_version
from farelake.schemas import Entity, Extraction


class Source(ABC):
    """Interface for extracting from the current state of the operational tables."""

    spark: SparkSession

    @abstractmethod
    def read(self, entity: Entity, cutoff: datetime | None = None) -> DataFrame:
        """Read the declared columns of rows changed since `cutoff`, or of all rows if it is None.

        Raises `SourceError` eagerly, before any row is read, if the table or a column is missing.
        """


class RawTables(ABC):
    """The append-only history of the operational tables."""

    @abstractmethod
    def history(self, entity: Entity) -> DataFrame:
        """Return all stored versions of each record."""

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest version of each record."""
        return latest_version(self.history(entity), entity)

    def keys(self, entity: Entity) -> DataFrame:
        """Return the distinct primary keys. Cheaper than `current`, since no versions are compared."""
        return self.history(entity).select(entity.key).distinct()


@dataclass(frozen=True)
class RawFrames(RawTables):
    """Raw tables backed by existing DataFrames."""

    frames: Mapping[Entity, DataFrame]

    def history(self, entity: Entity) -> DataFrame:
        return self.frames[entity]


def passes_cutoff(timestamp: Column, entity: Entity, cutoff: datetime | None) -> Column:
    """Build the incremental extraction predicate on `timestamp`. Always true for snapshots or without a cutoff."""
    if cutoff is None or entity.extraction is Extraction.SNAPSHOT:
        return F.lit(True)
    return meets_cutoff_bound(timestamp, entity, time_literal(cutoff))


def meets_cutoff_bound(timestamp: Column, entity: Entity, cutoff: Column) -> Column:
    """Compare `timestamp` to the cutoff, which is inclusive for `FROM_CUTOFF` entities and exclusive otherwise."""
    return (
        timestamp >= cutoff
        if entity.extraction is Extraction.FROM_CUTOFF
        else timestamp > cutoff
    )


def changed_since(entity: Entity, cutoff: datetime | None) -> Column:
    """Build a filter for rows created or updated since the cutoff, in a form that supports predicate pushdown."""
    created_at = F.col("created_at")
    updated_at = F.col("updated_at")
    return passes_cutoff(created_at, entity, cutoff) | passes_cutoff(
        updated_at, entity, cutoff
    )


@contextmanager
def reading(table: str) -> Iterator[None]:
    """Wrap Spark read failures in a `SourceError` that includes the table name."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        first_line = cause.strip().partition("\n")[0]
        raise SourceError(f"table {table} cannot be read: {first_line}") from error
