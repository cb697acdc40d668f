"""Entry points that run the finance reports on the raw tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.defaults import BOOKS_CLOSED_AT, LOCAL_ZONE
from farelake.finance import allocation, assurance, passes, payments, statements
from farelake.marts import Marts, revenue
from farelake.schemas import BOARDINGS, PAYMENTS, ROUTES, TRIPS
from farelake.sources import current_tables, raw_tables


def daily_revenue_local_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute daily revenue with day boundaries at local midnight."""
    return revenue.daily_revenue(*current_tables(spark, data_dir, PAYMENTS), zone)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue statement with subtotals."""
    return statements.revenue_rollup(*current_tables(spark, data_dir, PAYMENTS))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day, same-day-last-week and month-to-date revenue per franchise."""
    return statements.revenue_trend(*current_tables(spark, data_dir, PAYMENTS))


def revenue_restatements(
    spark: SparkSession, data_dir: str, closed_at: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Find closed days whose revenue changed after the accounting close."""
    return statements.revenue_restatements(
        raw_tables(spark, data_dir).history(PAYMENTS), closed_at
    )


def top_routes_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes by revenue per franchise and week."""
    marts = Marts(raw_tables(spark, data_dir))
    return statements.top_routes_by_franchise(
        marts.trip_operations_summary, marts.route_context
    )


def revenue_link_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile collected revenue with trip-linked revenue."""
    return assurance.revenue_link_reconciliation(
        *current_tables(spark, data_dir, BOARDINGS, PAYMENTS, TRIPS)
    )


def allocated_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per trip, counting each payment exactly once."""
    return allocation.allocated_trip_revenue(
        *current_tables(spark, data_dir, BOARDINGS, PAYMENTS)
    )


def franchise_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts owed between franchises for carrying each other's customers."""
    return allocation.franchise_settlement(
        *current_tables(spark, data_dir, BOARDINGS, PAYMENTS, TRIPS)
    )


def shared_pass_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passes used for overlapping rides."""
    return passes.shared_pass_alerts(
        *current_tables(spark, data_dir, BOARDINGS, PAYMENTS)
    )


def pass_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pass usage to inform pricing."""
    return passes.pass_usage(*current_tables(spark, data_dir, BOARDINGS, PAYMENTS))


def unpaid_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides without a collected payment, per verifying conductor."""
    return assurance.unpaid_boardings(
        *current_tables(spark, data_dir, BOARDINGS, PAYMENTS)
    )


def fare_compliance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single fares below, within and above the tariff in effect at boarding time, per route."""
    tables = raw_tables(spark, data_dir)
    current_dfs = map(tables.current, (BOARDINGS, PAYMENTS, TRIPS))
    return assurance.fare_compliance_as_of(*current_dfs, tables.history(ROUTES))


def duplicate_charges(
    spark: SparkSession,
    data_dir: str,
    within_seconds: float = payments.DUPLICATE_SECONDS,
) -> DataFrame:
    """Find duplicate charges for the same order, by default within five minutes."""
    return payments.duplicate_charges(
        *current_tables(spark, data_dir, PAYMENTS), within_seconds
    )


def payment_retry_recovery(
    spark: SparkSession,
    data_dir: str,
    within_seconds: float = payments.RECOVERY_SECONDS,
) -> DataFrame:
    """Report failed payments recovered by a retry (by default within 30 minutes) and the unrecovered amount."""
    return payments.payment_retry_recovery(
        *current_tables(spark, data_dir, PAYMENTS), within_seconds
    )


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of payment status transitions."""
    return payments.payment_status_transitions(
        raw_tables(spark, data_dir).history(PAYMENTS)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per currency and revenue type."""
    return payments.approx_fare_quantiles(*current_tables(spark, data_dir, PAYMENTS))
