"""Entry points that build the marts and their current-state tables from the raw tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from farelake.marts import Marts
from farelake.schemas import BOARDINGS
from farelake.sources import raw_tables


def _build_marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts(raw_tables(spark, data_dir))


def current_boarding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each boarding."""
    return raw_tables(spark, data_dir).current(BOARDINGS)


def trip_passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count and first and last boarding times for each trip."""
    return _build_marts(spark, data_dir).trip_passenger_summary


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount per status."""
    return _build_marts(spark, data_dir).payment_status_summary


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected revenue per franchise, UTC day, currency, payment method and revenue type."""
    return _build_marts(spark, data_dir).daily_revenue


def revenue_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected revenue per type: pass, ticket or wallet."""
    return _build_marts(spark, data_dir).revenue_by_type


def revenue_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time collected revenue per franchise."""
    return _build_marts(spark, data_dir).revenue_by_franchise


def route_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route dimension: non-deleted routes with normalized labels."""
    return _build_marts(spark, data_dir).route_context


def trip_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip dimension: every trip with its business date and normalized labels."""
    return _build_marts(spark, data_dir).trip_context


def trip_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total of collected payments linked to each trip's rides."""
    return _build_marts(spark, data_dir).trip_revenue_summary


def trip_passenger_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count and linked revenue for each trip with at least one ride."""
    return _build_marts(spark, data_dir).trip_passenger_revenue_summary


def trip_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its crew, passenger count and linked revenue."""
    return _build_marts(spark, data_dir).trip_operations_summary


def daily_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, passenger, payment and linked revenue totals per day and franchise."""
    return _build_marts(spark, data_dir).daily_operations_summary


def trip_operations_route_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip operations summary enriched with route labels."""
    return _build_marts(spark, data_dir).trip_operations_route_enriched


def route_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, passenger and linked revenue totals per day, franchise and route."""
    return _build_marts(spark, data_dir).route_performance_summary
