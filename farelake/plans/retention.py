"""Redact rider and payer PII from records past the retention period. No mart reads these columns."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import CommitError
from farelake.functions import count_total, time_literal
from farelake.operators.joins import lookup_join
from farelake.operators.sieve import bloom_rejected_rows, bloom_prefilter
from farelake.plans.ledger import Ledger
from farelake.schemas import BOARDINGS, PAYMENTS, Entity
from farelake.scratch import materialize_with_metric
from farelake.session import map_concurrently
from farelake.sources import Warehouse

log = logging.getLogger(__name__)

RIDER_DETAILS = {BOARDINGS: ("user_id", "passenger_name"), PAYMENTS: ("user_id",)}


@dataclass(frozen=True)
class ExpiryResult:
    """Expiry result for one table. `superseded_folders` are no longer referenced but still contain old rows."""

    table_name: str
    expired_ids: int
    changed_rows: int
    superseded_folders: list[str]


def expire_rider_details(
    warehouse: Warehouse, retention: timedelta, run_time: datetime
) -> list[ExpiryResult]:
    """Null out `RIDER_DETAILS` in all versions of records that have no version within `retention`.

    Records without timestamps also expire. No rows are deleted, and only loads containing expired PII are rewritten.
    Rewrites are atomic per table, so an interrupted run loses no data and the next run completes the work. A changed
    table's snapshot is rebuilt, as is its ledger, whose fingerprints could be used to confirm a guessed name.
    The PII is permanently erased only once the superseded folders are removed from storage.
    """
    return map_concurrently(
        warehouse.spark,
        lambda entity: _expire(warehouse, entity, run_time - retention),
        RIDER_DETAILS,
    )


def _expire(warehouse: Warehouse, entity: Entity, cutoff: datetime) -> ExpiryResult:
    # Pin the table version so that a concurrent load, which could extend a record's retention, fails the rewrite.
    warehouse = warehouse.pinned([entity])
    has_pii = F.coalesce(*RIDER_DETAILS[entity]).isNotNull()
    history_by_id = warehouse.history(entity).groupBy("id")
    expired = history_by_id.agg(
        F.count_if(
            F.greatest("created_at", "updated_at") >= time_literal(cutoff)
        ).alias("recent_rows"),
        F.count_if(has_pii).alias("revealing_rows"),
    ).filter(F.col("recent_rows") == 0)
    expired, (expired_count, changed_count) = materialize_with_metric(
        expired, F.array(F.count("*"), count_total("revealing_rows"))
    )
    ids_to_redact = expired.filter(F.col("revealing_rows") > 0).select("id")

    def redact_pii(df: DataFrame) -> DataFrame:
        flagged = lookup_join(
            bloom_prefilter(df, ids_to_redact, "id"),
            ids_to_redact.withColumn("is_due", F.lit(True)),
            "id",
        )
        redacted_columns = {
            name: F.when(F.col("is_due").isNull(), F.col(name))
            for name in RIDER_DETAILS[entity]
        }
        return bloom_rejected_rows(df, ids_to_redact, "id").unionByName(
            flagged.withColumns(redacted_columns).drop("is_due")
        )

    def validate_redaction(old_df: DataFrame, new_df: DataFrame) -> None:
        if _count_expired_rows(new_df, has_pii, changed_count) != _count_expired_rows(
            old_df, has_pii, 0
        ):
            raise CommitError(
                f"expiring details would change other rows of {entity.raw_name} than the {changed_count} due"
            )

    if changed_count:
        warehouse.rewrite_raw(
            entity, redact_pii, validate_redaction, affected_keys=ids_to_redact
        )
    snapshot = warehouse.snapshot_table(entity)
    if (
        snapshot.exists
        and warehouse.raw(entity).appended_since(snapshot.commit.notes[entity.raw_name])
        is None
    ):
        warehouse.take_snapshot(entity)
    ledger = Ledger(warehouse, entity)
    if ledger.current.exists:
        ledger.advance()
    tables = [
        warehouse.raw(entity),
        warehouse.snapshot_table(entity),
        ledger.current,
        ledger.changes,
    ]
    superseded = [folder for table in tables for folder in table.unused_folders()]
    log.info(
        "%s: %d ids have expired, and %d rows were changed",
        entity.raw_name,
        expired_count,
        changed_count,
    )
    return ExpiryResult(entity.raw_name, expired_count, changed_count, superseded)


def _count_expired_rows(
    df: DataFrame, has_pii: Column, redacted_count: int
) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if(has_pii) + redacted_count).first())
