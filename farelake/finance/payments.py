"""Payment reports: duplicate charges, retry recovery, status transitions and amount quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import (
    cleaned,
    currency,
    epoch_micros,
    from_cents,
    is_real,
    money_total,
    payment_method,
    revenue_type,
    seconds_between,
    to_cents,
)
from farelake.operators.ordered import previous, with_running_aggregates
from farelake.records import collected, has_status

# Maximum gaps for a repeat charge to count as a duplicate, and for a failed payment to count as recovered.
DUPLICATE_SECONDS = 5 * 60
RECOVERY_SECONDS = 30 * 60

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def duplicate_charges(
    payments: DataFrame, within_seconds: float = DUPLICATE_SECONDS
) -> DataFrame:
    """Find collected payments made at most `within_seconds` after one with the same rider, order number and amount."""
    charge_keys = ["user_id", "reference_id", "amount"]
    candidates = (
        collected(payments)
        .filter(is_real("user_id"))
        .select(*charge_keys, "created_at", "id")
        .dropna()
    )
    with_previous_charge = with_running_aggregates(
        candidates,
        charge_keys,
        ["created_at", "id"],
        before=previous(F.struct("id", "created_at")),
    )
    return with_previous_charge.select(
        F.col("id").alias("payment_id"),
        F.col("before.id").alias("previous_payment_id"),
        "user_id",
        "amount",
        seconds_between("before.created_at", "created_at").alias("gap_seconds"),
    ).filter(F.col("gap_seconds") <= within_seconds)


def payment_retry_recovery(
    payments: DataFrame, within_seconds: float = RECOVERY_SECONDS
) -> DataFrame:
    """Summarize failed and recovered payments per day and payment method.

    A failure is recovered if the rider's next successful payment is at most `within_seconds` later.
    """
    attempts = payments.filter(
        has_status("failed", "successful")
        & is_real("user_id")
        & F.col("created_at").isNotNull()
    ).select(
        "user_id",
        (-epoch_micros("created_at")).alias("age"),
        has_status("successful").alias("succeeded"),
        "id",
        "created_at",
        "amount",
        payment_method().alias("payment_method"),
    )
    # Rows are sorted newest first, so the preceding success is the next one in time. Failures sort first on ties.
    next_success_at = previous(F.when(F.col("succeeded"), F.col("created_at")))
    with_next_success = with_running_aggregates(
        attempts, ["user_id"], ["age", "succeeded", "id"], succeeded_at=next_success_at
    )
    failures = with_next_success.filter(~F.col("succeeded"))
    delay_seconds = seconds_between("created_at", "succeeded_at")
    recovery_seconds = F.when(delay_seconds <= within_seconds, delay_seconds)
    return failures.groupBy(
        F.col("created_at").cast("date").alias("payment_date"), "payment_method"
    ).agg(
        F.count("*").alias("failed_payments"),
        F.count(recovery_seconds).alias("recovered_payments"),
        F.avg(recovery_seconds).alias("mean_recovery_seconds"),
        money_total(F.when(recovery_seconds.isNull(), F.col("amount"))).alias(
            "lost_amount"
        ),
    )


def payment_status_transitions(payment_history: DataFrame) -> DataFrame:
    """Count transitions between payment statuses and measure the time spent in the previous status.

    Each payment's window partition has at most one row per load.
    """
    versions = payment_history.select(
        "id", "version_ts", "load_seq", cleaned("status").alias("to_status")
    ).distinct()
    is_status_change = ~F.col("from_status").eqNullSafe(F.col("to_status"))
    payment_window = Window.partitionBy("id").orderBy("version_ts", "load_seq")
    status_started_at = F.last(
        F.when(is_status_change, F.col("version_ts")), ignorenulls=True
    )
    status_history = versions.withColumn(
        "from_status", F.lag("to_status").over(payment_window)
    ).withColumn(
        "run_started_at",
        status_started_at.over(
            payment_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    seconds_in_status = seconds_between("run_started_at", "version_ts")
    return (
        status_history.filter(F.col("from_status") != F.col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(seconds_in_status).alias("mean_seconds"),
            F.max(seconds_in_status).alias("max_seconds"),
        )
    )


def approx_fare_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of collected amounts per currency and revenue type.

    The sketch stores integer cents, so each estimate is an actual paid amount with no precision loss on large values.
    """
    quantiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    sketches = (
        collected(payments)
        .filter(F.col("amount").isNotNull())
        .groupBy(currency().alias("currency"), revenue_type().alias("revenue_type"))
        .agg(
            F.count("*").alias("payments"),
            F.kll_sketch_agg_bigint(to_cents("amount"), QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    estimates = {
        name: from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)))
        for name, quantile in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
