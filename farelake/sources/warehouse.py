"""The warehouse: a directory of stored tables, including one raw table per entity."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import files
from farelake.errors import CommitError, SourceError
from farelake.functions import epoch_micros
from farelake.functions.times import EPOCH
from farelake.operators.versions import merge_latest_versions
from farelake.records import last_change
from farelake.schemas import ENTITIES, Entity
from farelake.sources import catalog
from farelake.sources.base import RawTables
from farelake.sources.conforming import conform
from farelake.sources.table import StoredTable, empty_dataframe

LAST_LOAD_KEY = "last_load_seq"
LATEST_CHANGE_KEY = "newest_change_micros"


class Warehouse(RawTables):
    """The tables at one location. All state is persisted, so a new process can resume where another stopped."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, str(location))

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse or raise, so that a mistyped location is not treated as an empty one."""
        warehouse = cls(spark, location)
        if not warehouse.exists():
            raise SourceError(f"there is no warehouse at {warehouse.location}")
        return warehouse

    def exists(self) -> bool:
        return any(
            files.exists(self.spark, f"{self.location}/{entity.raw_name}/commits")
            for entity in ENTITIES
        )

    def table(self, name: str, split_by: Column | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}", split_by)

    def table_names(self, prefix: str = "") -> list[str]:
        """All stored tables, such as `raw_trips` and `exports/daily_revenue`."""
        subfolders = files.list_subfolders(self.spark, f"{self.location}/{prefix}")
        if "commits" in subfolders:
            return [prefix.rstrip("/")] if self.table(prefix).exists else []
        return [
            name
            for folder in subfolders
            for name in self.table_names(f"{prefix}{folder}/")
        ]

    def raw(self, entity: Entity) -> StoredTable:
        """Return the entity's raw table, creating it with its declared schema on first use."""
        table = self.table(entity.raw_name)
        table.create(entity.raw_schema)
        return table

    def history(self, entity: Entity) -> DataFrame:
        """Read the entity's raw table, or return an empty DataFrame if nothing has been loaded."""
        table = self.table(entity.raw_name)
        return (
            table.read()
            if table.exists
            else empty_dataframe(self.spark, entity.raw_schema)
        )

    def current(self, entity: Entity) -> DataFrame:
        current_df = self._current_from_snapshot(entity)
        return super().current(entity) if current_df is None else current_df

    def keys(self, entity: Entity) -> DataFrame:
        current_df = self._current_from_snapshot(entity)
        return (
            super().keys(entity)
            if current_df is None
            else current_df.select(entity.key)
        )

    def snapshot_table(self, entity: Entity) -> StoredTable:
        return self.table(f"snapshots/{entity.name}")

    def take_snapshot(self, entity: Entity) -> int:
        """Write a snapshot of the current rows, so that reports avoid shuffling the full history.

        Returns the row count. Results never depend on a snapshot's age; after a purge it is ignored.
        """
        pinned = self.pinned([entity])
        metadata = {entity.raw_name: pinned.raw(entity).commit.number}
        return self.snapshot_table(entity).overwrite(pinned.current(entity), metadata)

    def pinned(self, entities: Sequence[Entity]) -> Warehouse:
        """Return a view with these entities' raw tables pinned to their current commits, for consistent reads."""
        return _PinnedWarehouse(
            self, {entity.raw_name: self.raw(entity) for entity in entities}
        )

    def create_database(self, database: str) -> None:
        catalog.create_database(
            self.spark, database, f"{self.location}/catalog/{database}"
        )

    def link(self, entity: Entity) -> str:
        """Register a raw table in the catalog and return its SQL name. Later loads keep the entry in sync."""
        self.create_database(self._database)
        catalog.link(self.raw(entity), self._catalog_name(entity))
        return self._catalog_name(entity)

    def next_load_seq(self) -> int:
        """Return a load sequence number greater than any ever written to a raw table."""
        return 1 + max(
            self.table(entity.raw_name).commit.notes.get(LAST_LOAD_KEY, 0)
            for entity in ENTITIES
        )

    def newest_change(self, entity: Entity) -> datetime | None:
        """Return the latest creation or update time appended, ignoring any that were future-dated at load time."""
        micros = self.table(entity.raw_name).commit.notes.get(LATEST_CHANGE_KEY)
        return None if micros is None else EPOCH + timedelta(microseconds=micros)

    def append_raw(
        self,
        entity: Entity,
        df: DataFrame,
        load_seq: int | None = None,
        run_time: datetime | None = None,
    ) -> int:
        """Append `df` as the new load `load_seq`, or with its existing `load_seq` values if none is given.

        Returns the number of rows appended. Nothing is committed for an empty input.
        """
        table = self.raw(entity)
        last_load_seq = table.commit.notes.get(LAST_LOAD_KEY, 0)
        if load_seq is not None:
            if load_seq <= last_load_seq:
                raise CommitError(
                    f"another job has loaded {entity.raw_name} meanwhile; run this one again"
                )
            df = df.withColumn("load_seq", F.lit(load_seq).cast("bigint"))
        latest_change = epoch_micros(F.max(last_change(run_time or datetime.now(UTC))))
        folders, metrics = table.stage(
            conform(df, entity.raw_name, entity.raw_schema),
            F.max("load_seq").alias(LAST_LOAD_KEY),
            F.greatest(
                latest_change, F.lit(table.commit.notes.get(LATEST_CHANGE_KEY))
            ).alias(LATEST_CHANGE_KEY),
            F.count_if(F.col(entity.key).isNull() | F.col("load_seq").isNull()).alias(
                "unidentified"
            ),
        )
        if metrics["unidentified"]:
            raise SourceError(
                f"table {entity.name}: {metrics['unidentified']} rows lack their key or load number"
            )
        if folders:
            metadata = {
                LAST_LOAD_KEY: max(metrics[LAST_LOAD_KEY], last_load_seq),
                LATEST_CHANGE_KEY: metrics[LATEST_CHANGE_KEY],
            }
            table.publish(table.commit.folders + folders, entity.raw_schema, metadata)
        # Sync even without new rows: the previous run may have failed between its commit and the catalog sync.
        self._sync_catalog(entity, table)
        return metrics["rows"]

    def rewrite_raw(
        self,
        entity: Entity,
        rewrite: Callable[[DataFrame], DataFrame],
        audit: Callable[[DataFrame, DataFrame], None],
        *,
        affected_keys: DataFrame | None = None,
        only_tidies: bool = False,
    ) -> int:
        """Replace a raw table's rows with `rewrite(old_df)` and return the number of rows written.

        With `affected_keys`, only folders containing those keys are rewritten. `audit(old_df, new_df)`
        validates the staged rows and can raise to abort the commit. Set `only_tidies` for a rewrite that
        leaves every current row unchanged, such as compaction.
        """
        table = self.raw(entity)
        replaced_folders = set(table.commit.folders)
        if affected_keys is not None and len(replaced_folders) > 1:
            replaced_folders = table.folders_holding(affected_keys)
        old_df = table.read(replaced_folders)
        staged_folders, metrics = table.stage(
            conform(rewrite(old_df), entity.raw_name, entity.raw_schema)
        )
        audit(old_df, table.read(staged_folders))
        retained_folders = [
            folder for folder in table.commit.folders if folder not in replaced_folders
        ]
        table.publish(
            retained_folders + staged_folders,
            entity.raw_schema,
            only_tidies=only_tidies,
        )
        self._sync_catalog(entity, table)
        return metrics["rows"]

    def merge_raw_appends(self, entity: Entity, at_least: int) -> None:
        """Compact small appends to limit the number of files that readers have to list."""
        table = self.raw(entity)
        table.merge_appends(at_least)
        self._sync_catalog(entity, table)

    @property
    def _database(self) -> str:
        """The database name, derived from the location so that warehouses sharing a catalog do not collide."""
        return f"farelake_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"

    def _current_from_snapshot(self, entity: Entity) -> DataFrame | None:
        """Merge the snapshot with later loads. Return None if it is missing or the history was rewritten."""
        # Open the snapshot first, so that it cannot be newer than the raw table commit being read.
        snapshot = self.snapshot_table(entity)
        raw = self.table(entity.raw_name)
        new_folders = (
            raw.appended_since(snapshot.commit.notes[entity.raw_name])
            if snapshot.exists
            else None
        )
        if new_folders is None:
            return None
        return (
            merge_latest_versions(snapshot.read(), raw.read(new_folders), entity)
            if new_folders
            else snapshot.read()
        )

    def _catalog_name(self, entity: Entity) -> str:
        return catalog.quoted(self._database, entity.raw_name)

    def _sync_catalog(self, entity: Entity, table: StoredTable) -> None:
        if self.spark.catalog.tableExists(self._catalog_name(entity)):
            catalog.sync(table, self._catalog_name(entity))


class _PinnedWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, tables: Mapping[str, StoredTable]) -> None:
        super().__init__(warehouse.spark, warehouse.location)
        self._tables = tables

    def table(self, name: str, split_by: Column | None = None) -> StoredTable:
        return self._tables.get(name) or super().table(name, split_by)
