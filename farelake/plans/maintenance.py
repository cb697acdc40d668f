"""Maintenance for the append-only raw tables: compact superseded versions and purge hard-deleted records."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import CommitError
from farelake.functions import count_total
from farelake.operators.joins import salted_join
from farelake.operators.sieve import bloom_rejected_rows, bloom_prefilter
from farelake.operators.versions import latest_version, recency
from farelake.schemas import BOARDINGS, Entity
from farelake.scratch import materialize_with_metric
from farelake.sources import Source, Warehouse
from farelake.sources.upsert import upsert

log = logging.getLogger(__name__)

PURGE_LOG_TABLE = "purged_boarding_records"


@dataclass(frozen=True)
class Compaction:
    rows_before: int
    rows_after: int


def compact(warehouse: Warehouse, entity: Entity) -> Compaction:
    """Deduplicate a raw table to the latest version of each key.

    Retained rows keep their version and `load_seq`, so marts and later loads are unaffected.
    Reports on historical versions, such as restatements and past tariffs, lose their input.
    """

    def validate_keys_preserved(old: DataFrame, new: DataFrame) -> None:
        missing_key_count = (
            old.select(entity.key).distinct().join(new, entity.key, "left_anti").count()
        )
        if missing_key_count:
            raise CommitError(
                f"compacting {entity.raw_name} would lose {missing_key_count} keys"
            )

    rows_before = warehouse.history(entity).count()
    rows_after = warehouse.rewrite_raw(
        entity,
        lambda df: latest_version(df, entity),
        validate_keys_preserved,
        only_tidies=True,
    )
    log.info(
        "compacted %s from %d to %d rows", entity.raw_name, rows_before, rows_after
    )
    return Compaction(rows_before, rows_after)


def find_deleted_boardings(history: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each boarding missing from the source, with its last known state and stored row count."""
    return (
        history.groupBy("id")
        .agg(
            F.max_by(F.struct("trip_id", "status"), recency(BOARDINGS)).alias("last"),
            F.count("*").alias("rows_removed"),
            F.max("load_seq").alias("last_load_seq"),
        )
        .join(source_df, "id", "left_anti")
        .select("id", "last.*", "rows_removed", "last_load_seq")
    )


def _exclude_ids(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `history` against `ids`, shuffling only the rows that pass the Bloom filter.

    The join is salted based on row counts: duplicate rows compress so well that Spark would not detect the skew.
    """
    false_positives = salted_join(
        bloom_prefilter(history, ids, "id"), ids, ["id"], "left_anti"
    )
    return bloom_rejected_rows(history, ids, "id").unionByName(false_positives)


def purge_hard_deletes(
    source: Source, warehouse: Warehouse, max_share: float = 1.0
) -> DataFrame:
    """Remove all versions of the boardings deleted at the source, and return one row per purged boarding.

    The purge log is written first, so an interrupted run never leaves a deletion unrecorded.
    If more than `max_share` of the rows would be removed, the source is assumed incomplete and the purge fails.
    Loads that contain no deleted boardings are not rewritten.
    """
    # Pin the table version so that a concurrent load fails the purge instead of bypassing its checks.
    warehouse = warehouse.pinned([BOARDINGS])
    history = warehouse.history(BOARDINGS)
    purged, rows_removed = materialize_with_metric(
        find_deleted_boardings(history, source.read(BOARDINGS)),
        count_total("rows_removed"),
    )
    if rows_removed > max_share * history.count():
        raise CommitError(
            f"{rows_removed} rows, over {max_share:.0%} of all, would be purged; is the source whole?"
        )

    def validate_row_counts(old: DataFrame, new: DataFrame) -> None:
        if new.count() + rows_removed != old.count():
            raise CommitError(
                f"the rows kept and removed do not add up to those of {BOARDINGS.raw_name}"
            )

    if rows_removed:
        ids = purged.select("id")
        upsert(warehouse.table(PURGE_LOG_TABLE), purged, ["id"])
        warehouse.rewrite_raw(
            BOARDINGS,
            lambda df: _exclude_ids(df, ids),
            validate_row_counts,
            affected_keys=ids,
        )
    log.info("purged %d rows from %s", rows_removed, BOARDINGS.raw_name)
    return purged
