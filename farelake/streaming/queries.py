"""Queries that backfill a live table from raw tables into a temporary warehouse and return the result."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.sandbox import create_empty_warehouse
from farelake.scratch import scratch_path
from farelake.sources import raw_tables
from farelake.streaming import marts, mirrors, monitors
from farelake.streaming.backfill import backfill
from farelake.streaming.live import LiveTable


def _backfill_and_read(
    spark: SparkSession, data_dir: str, table_cls: type[LiveTable]
) -> DataFrame:
    live_table = table_cls(create_empty_warehouse(spark))
    backfill(live_table, raw_tables(spark, data_dir), scratch_path(spark, "inbox"))
    return live_table.read()


def stream_append_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream boardings into a raw table, deduplicating on (`id`, `load_seq`)."""
    return _backfill_and_read(spark, data_dir, mirrors.BoardingLog)


def stream_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each trip, upserted from a stream of its versions."""
    return _backfill_and_read(spark, data_dir, mirrors.CurrentTrips)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue incrementally from a stream of payments, refunds and corrections."""
    return _backfill_and_read(spark, data_dir, marts.LiveDailyRevenue)


def stream_trip_passenger_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's passenger count and linked revenue from streams of boardings and payments."""
    return _backfill_and_read(spark, data_dir, marts.LiveTripPassengerRevenue)


def stream_stage_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed tap-ons per stage in 15-minute tumbling windows."""
    return _backfill_and_read(spark, data_dir, monitors.StageDemand)


def stream_payment_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's failure rate in one-hour windows that slide every 15 minutes."""
    return _backfill_and_read(spark, data_dir, monitors.PaymentFailureRate)


def stream_stuck_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed payments that were, or still are, pending for more than 30 minutes."""
    return _backfill_and_read(spark, data_dir, monitors.StuckPayments)
