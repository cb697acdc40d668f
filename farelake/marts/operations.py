"""Trip and route marts. All trips are included, even empty or cancelled ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    business_date,
    cleaned,
    money_or_zero,
    money_total,
    rounded_ratio,
)
from farelake.marts import columns
from farelake.operators.joins import lookup_join


def _with_clean_labels(df: DataFrame, *label_columns: str) -> DataFrame:
    return df.withColumns({name: cleaned(name, "unknown") for name in label_columns})


def route_context(routes: DataFrame) -> DataFrame:
    """Return routes with normalized labels, excluding soft-deleted routes."""
    return (
        _with_clean_labels(
            routes.filter(F.col("deleted_at").isNull()), "status", "deployment_type"
        )
        .withColumnsRenamed({"name": "route_name", "status": "route_status"})
        .withColumn("route_join_id", F.col("route_id"))
        .select(columns.ROUTE_CONTEXT_COLUMNS)
    )


def trip_context(trips: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return all trips with normalized labels and a business date, which does not depend on departure time."""
    renames = {
        "id": "trip_id",
        "status": "trip_status",
        "passenger_count": "recorded_passenger_count",
    }
    return (
        _with_clean_labels(trips, "status", "direction", "billing_method")
        .withColumnsRenamed(renames)
        .withColumn("trip_date", business_date(zone))
        .select(columns.TRIP_CONTEXT_COLUMNS)
    )


def trip_operations_summary(
    trips: DataFrame, passenger_revenue: DataFrame
) -> DataFrame:
    """Join passenger counts and linked revenue to `trip_context`, dropping rides with no matching trip.

    Both sides have one row per trip and are already partitioned by the join key, so the join adds no shuffle.
    """
    return (
        trips.join(passenger_revenue, "trip_id", "left")
        .withColumnRenamed("passenger_count", "calculated_passenger_count")
        .fillna(0, ["calculated_passenger_count", "successful_payment_transactions"])
        .withColumn("linked_trip_revenue", money_or_zero("linked_trip_revenue"))
        .select(columns.TRIP_OPERATIONS_COLUMNS)
    )


def aggregate_operations_by(operations: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `trip_operations_summary` rows by `keys`."""
    status_counts = [
        F.count_if(F.col("trip_status") == status).alias(f"{status}_trips")
        for status in ("completed", "in_progress")
    ]
    totals = operations.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        *status_counts,
        F.sum("calculated_passenger_count").alias("total_passengers"),
        F.sum("successful_payment_transactions").alias(
            "successful_payment_transactions"
        ),
        money_total("linked_trip_revenue").alias("linked_trip_revenue"),
    )
    return totals.withColumn(
        "avg_passengers_per_trip", rounded_ratio("total_passengers", "total_trips")
    )


def with_route_labels(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add route labels from `route_context`. Labels are null for unknown or deleted routes."""
    labels = routes.select(
        "route_id", "route_code", "route_name", "start_stage_name", "end_stage_name"
    )
    return lookup_join(df, labels, "route_id")


def daily_operations_summary(operations: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, payments and linked revenue by day and franchise."""
    return aggregate_operations_by(operations, "trip_date", "franchise_id")


def trip_operations_route_enriched(
    operations: DataFrame, routes: DataFrame
) -> DataFrame:
    """Enrich `trip_operations_summary` with route labels."""
    return with_route_labels(operations, routes).select(columns.ROUTE_ENRICHED_COLUMNS)


def route_performance_summary(operations: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and linked revenue by day, franchise and route, then join route labels."""
    totals = aggregate_operations_by(
        operations, "trip_date", "franchise_id", "route_id"
    )
    return with_route_labels(totals, routes).select(columns.ROUTE_PERFORMANCE_COLUMNS)
