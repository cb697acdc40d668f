"""Temporary warehouses for running jobs that write data without modifying the original tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from farelake.plans.extract import import_history
from farelake.plans.publish import Namespaces
from farelake.schemas import Entity
from farelake.scratch import scratch_path
from farelake.sources import TableFolder, Warehouse, catalog

_default_namespaces_lock = Lock()


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def copy_warehouse(folder: TableFolder, *entities: Entity) -> Warehouse:
    """Copy the raw tables for `entities` from `folder` into a new warehouse."""
    warehouse = create_empty_warehouse(folder.spark)
    import_history(folder, warehouse, entities)
    return warehouse


def allocate_namespaces() -> Namespaces:
    suffix = uuid4().hex
    return Namespaces(f"raw_{suffix}", f"marts_{suffix}")


@contextmanager
def trial_namespaces(spark: SparkSession) -> Iterator[Namespaces]:
    """Yield `raw` and `marts` under a lock, or unique names in a shared metastore, where those hold real data."""
    with _default_namespaces_lock:
        yield allocate_namespaces() if catalog.is_shared(spark) else Namespaces()
