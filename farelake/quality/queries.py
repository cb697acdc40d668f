"""Entry points for running data quality checks and audits on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.defaults import SNAPSHOT_TIME
from farelake.marts import Marts
from farelake.marts import queries as marts
from farelake.quality import audits, checks, volumes
from farelake.sources import RawTables, TableFolder, raw_tables


def _resolve_audit_inputs(
    spark: SparkSession, data_dir: str, run_time: datetime | None
) -> tuple[RawTables, datetime]:
    """Return the raw tables and the run time, which defaults to now, or `SNAPSHOT_TIME` for a snapshot folder."""
    tables = raw_tables(spark, data_dir)
    return tables, run_time or (
        SNAPSHOT_TIME if isinstance(tables, TableFolder) else datetime.now(UTC)
    )


def check_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm that every source table can be read, and count its rows."""
    return checks.check_source_counts(TableFolder(spark, data_dir))


def check_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current records in each raw table used by the marts."""
    return checks.check_raw_counts(raw_tables(spark, data_dir))


def check_trip_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, passengers and linked revenue."""
    return checks.check_trip_operations(marts.trip_operations_summary(spark, data_dir))


def check_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total collected revenue."""
    return checks.check_daily_revenue(marts.daily_revenue(spark, data_dir))


def check_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals per status, ordered by descending transaction count."""
    return checks.check_payment_status(marts.payment_status_summary(spark, data_dir))


def mart_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the totals of shared measures match across marts."""
    return checks.mart_consistency_checks(Marts(raw_tables(spark, data_dir)))


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boardings, payments and trips that differ between the source and the raw tables."""
    folder = TableFolder(spark, data_dir)
    return audits.source_warehouse_reconciliation(folder, folder)


def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, updated, re-ingested, stale and duplicate rows per load."""
    return audits.raw_load_audit(raw_tables(spark, data_dir))


def extract_overlap_audit(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report how much overlap an incremental extract needs to capture late-arriving rows."""
    return audits.extract_overlap_audit(
        *_resolve_audit_inputs(spark, data_dir, run_time)
    )


def daily_volume_audit(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Flag days with no records or with unusually low or high record counts."""
    return volumes.daily_volume_audit(*_resolve_audit_inputs(spark, data_dir, run_time))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness for current boardings, payments and trips."""
    return audits.raw_column_profile(raw_tables(spark, data_dir))


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the foreign keys from boardings to trips and payments, and from trips to routes and buses."""
    return audits.reference_integrity_audit(raw_tables(spark, data_dir))
