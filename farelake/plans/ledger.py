"""Current-state tables and changelogs that feed the incremental marts.

Records are deduplicated here once per load, against a narrow table with one row per key. Materialized marts consume
the resulting changelog, so none of them rescans the raw history. The current-state table is partitioned by creation
week: changes cluster in recent weeks, and other partitions are not rewritten. It also stores a `fingerprint` of the
full row, which extracts use for change detection.

Reloading an unchanged row produces no change, and the row keeps the `load_seq` under which it became current.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import week_start
from farelake.operators.joins import anti_join
from farelake.operators.sieve import bloom_rejected_rows, bloom_prefilter
from farelake.operators.versions import (
    compute_changelog,
    fingerprint,
    latest_version,
    drop_unchanged_records,
)
from farelake.schemas import BOARDINGS, PAYMENTS, Entity
from farelake.sources import StoredTable, Warehouse
from farelake.sources.warehouse import LAST_LOAD_KEY

# Columns that the marts read from the two large tables, in addition to the key and version columns.
MART_INPUT_COLUMNS = {
    BOARDINGS: ("status", "trip_id", "payment_txn_id", "onboarded_at"),
    PAYMENTS: (
        "status",
        "amount",
        "currency",
        "payment_method",
        "pass_id",
        "ticket_id",
        "franchise_id",
    ),
}
VERSION_COLUMNS = ("created_at", "updated_at", "version_ts", "load_seq")

# Changelog retention, in ledger advances. A mart that lags further behind is rebuilt from the current rows.
KEPT_ADVANCES = 200


class Ledger:
    """An entity's current-state table (`current`) and changelog (`changes`).

    Each commit of `current` records the raw commit it reflects and the changelog folder that produced it.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        self._warehouse, self._entity = warehouse, entity
        self.current = warehouse.table(
            f"current/{entity.name}", week_start(F.coalesce("created_at", "updated_at"))
        )
        self.changes = warehouse.table(f"changes/{entity.name}")

    def advance(self) -> Ledger:
        """Apply all unprocessed loads. Rebuild in full after a purge or a compaction of unprocessed loads."""
        raw = self._warehouse.raw(self._entity)
        new_folders = (
            raw.appended_since(self.current.commit.notes["raw_commit"])
            if self.current.exists
            else None
        )
        notes = {
            "raw_commit": raw.commit.number,
            LAST_LOAD_KEY: raw.commit.notes.get(LAST_LOAD_KEY, 0),
            "changes": None,
        }
        if new_folders is None:
            # Clear the changelog: marts cannot update incrementally across a rebuild, and it refers to removed rows.
            if self.changes.commit.folders:
                self.changes.publish([], self.changes.read([]).schema)
            self.current.overwrite(
                latest_version(self._narrow(raw.read()), self._entity), notes
            )
        elif new_folders:
            current = self.current.read()
            incoming = self._narrow(self._arrivals(raw, new_folders))
            changes = compute_changelog(
                current,
                drop_unchanged_records(incoming, current, self._entity),
                self._entity,
            )
            notes["changes"], metrics = self.changes.stage(
                changes, F.collect_set(self.current.part).alias("parts")
            )
            self.changes.publish(
                (self.changes.commit.folders + notes["changes"])[-KEPT_ADVANCES:],
                changes.schema,
            )
            updates = (
                self.changes.read(notes["changes"])
                .filter(F.col("sign") > 0)
                .drop("sign")
            )
            self._store(updates, metrics["parts"], notes)
        return self

    def changes_since(self, number: int) -> DataFrame | None:
        """Return the rows added (`sign` 1) or retracted (-1) after commit `number`, or None if unavailable."""
        folders = []
        for commit_number in range(self.current.commit.number, number, -1):
            change_folders = self.current.commit_at(commit_number).notes["changes"]
            if change_folders is None or not set(change_folders) <= set(
                self.changes.commit.folders
            ):
                return None
            folders += change_folders
        return (
            self.changes.read(folders)
            if folders
            else self.current.read([]).withColumn("sign", F.lit(1))
        )

    def _arrivals(self, raw: StoredTable, folders: Collection[str]) -> DataFrame:
        """Read the new raw `folders`, plus the full history of any records that arrived out of load order.

        An out-of-order row may be superseded by a reloaded duplicate whose `load_seq` exists only in the history.
        """
        rows = raw.read(folders)
        late_rows = rows.filter(
            F.col("load_seq") < self.current.commit.notes.get(LAST_LOAD_KEY, 0)
        )
        if late_rows.isEmpty():
            return rows
        history = raw.read(set(raw.commit.folders).difference(folders))
        return rows.unionByName(bloom_prefilter(history, late_rows, self._entity.key))

    def _store(
        self, updates: DataFrame, partitions: Collection[str], notes: Mapping[str, Any]
    ) -> None:
        """Upsert `updates` into `partitions`. A Bloom filter lets nearly all other rows be copied without a shuffle."""
        existing = self.current.read_parts(partitions)
        key = self._entity.key
        false_positives = anti_join(
            bloom_prefilter(existing, updates, key), updates, key
        )
        unchanged = bloom_rejected_rows(existing, updates, key)
        self.current.replace_parts(
            partitions,
            false_positives.unionByName(updates),
            notes,
            carried_over=unchanged,
        )

    def _narrow(self, rows: DataFrame) -> DataFrame:
        required_cols = {
            self._entity.key,
            *VERSION_COLUMNS,
            *MART_INPUT_COLUMNS.get(self._entity, rows.columns),
        }
        selected_cols = [name for name in rows.columns if name in required_cols]
        return rows.select(
            *selected_cols, fingerprint(self._entity).alias("fingerprint")
        )
