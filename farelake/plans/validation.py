"""Validate payments on load and quarantine invalid rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.plans.extract import append_load
from farelake.schemas import PAYMENTS
from farelake.scratch import materialize_with_metric
from farelake.sources import Source, Warehouse
from farelake.sources.base import changed_since

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_payments"
OUTCOMES = ("loaded", "quarantined", "skipped")


@dataclass(frozen=True)
class ValidatedLoad:
    """The `id`, `outcome` and `reason` of every source payment, and the row count per outcome."""

    verdicts: DataFrame
    counts: dict[str, int]


def with_validation_outcome(payments: DataFrame, cutoff: datetime) -> DataFrame:
    """Add an `outcome` column and, for quarantined rows, a `reason` naming the first failed rule.

    Rows before the cutoff are skipped without validation. Rows with no timestamp are quarantined because
    they cannot be compared with the cutoff, so a regular extract would never pick them up.
    """
    created = F.col("created_at")
    updated = F.col("updated_at")
    amount = F.col("amount")
    meets_cutoff = F.coalesce(changed_since(PAYMENTS, cutoff), F.lit(False))
    failed_rule = (
        F.when(amount.isNull(), "no_amount")
        .when(amount < 0, "negative_amount")
        .when(~F.col("currency").rlike(r"\A[A-Z]{3}\z"), "bad_currency")
        .when(updated < created, "updated_before_created")
    )
    reason = F.when(created.isNull() & updated.isNull(), "no_timestamp").when(
        meets_cutoff, failed_rule
    )
    outcome = (
        F.when(reason.isNotNull(), "quarantined")
        .when(meets_cutoff, "loaded")
        .otherwise("skipped")
    )
    return payments.withColumns({"outcome": outcome, "reason": reason})


def validated_payment_load(
    source: Source, warehouse: Warehouse, cutoff: datetime, run_time: datetime
) -> ValidatedLoad:
    """Append valid payments to the raw table and write invalid ones, unchanged, to the quarantine table.

    The source is read once, so a concurrent update cannot leave a row in both tables or in neither.
    Each run re-evaluates all payments and overwrites the quarantine table, which clears corrected rows from it.
    """
    outcome = F.col("outcome")
    validated, counts = materialize_with_metric(
        with_validation_outcome(source.read(PAYMENTS), cutoff),
        F.struct(*(F.count_if(outcome == name).alias(name) for name in OUTCOMES)),
    )
    append_load(warehouse, {PAYMENTS: validated.filter(outcome == "loaded")}, run_time)
    warehouse.table(QUARANTINE_TABLE).overwrite(
        validated.filter(outcome == "quarantined").drop("outcome")
    )
    log.info("payments per outcome: %s", counts.asDict())
    return ValidatedLoad(validated.select("id", "outcome", "reason"), counts.asDict())
