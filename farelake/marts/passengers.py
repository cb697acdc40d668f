"""Boarding marts: passenger counts and linked revenue per trip.

Linked revenue is not allocated across trips. A payment is counted once, in full, on every trip it
paid for. Payments with no matching ride are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import money_total
from farelake.operators.joins import lookup_join
from farelake.records import select_by_txn_id, collected, rides


def _aggregate_passengers_by(rides_df: DataFrame, *keys: str) -> DataFrame:
    return rides_df.groupBy(*keys).agg(
        F.count("*").alias("passenger_count"),
        F.min("onboarded_at").alias("first_boarding_time"),
        F.max("onboarded_at").alias("last_boarding_time"),
    )


def _select_collected_fares(payments: DataFrame) -> DataFrame:
    """Return collected payments keyed by `payment_txn_id` for joining to boardings. `fare` is never null."""
    return select_by_txn_id(
        collected(payments), F.coalesce("amount", F.lit(0)).alias("fare")
    )


def _fare_aggregates() -> list[Column]:
    return [
        F.count("fare").alias("successful_payment_transactions"),
        money_total("fare").alias("linked_trip_revenue"),
    ]


def trip_passenger_summary(boardings: DataFrame) -> DataFrame:
    """Return the passenger count and first and last boarding times for each trip."""
    return _aggregate_passengers_by(rides(boardings), "trip_id")


def trip_revenue_summary(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate the distinct collected payments linked to each trip's rides, omitting trips with none."""
    trip_payments = (
        rides(boardings).select("trip_id", "payment_txn_id").dropna().distinct()
    )
    trip_fares = lookup_join(
        trip_payments, _select_collected_fares(payments), "payment_txn_id", how="inner"
    )
    return trip_fares.groupBy("trip_id").agg(*_fare_aggregates())


def trip_passenger_revenue_summary(
    boardings: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate passengers and linked revenue for each trip with rides, in a single pass over boardings.

    Pre-aggregating by trip and payment deduplicates payments within each trip and reduces the row
    count before the join to payments.
    """
    groups = _aggregate_passengers_by(rides(boardings), "trip_id", "payment_txn_id")
    return _aggregate_payment_groups(
        lookup_join(groups, _select_collected_fares(payments), "payment_txn_id")
    )


def aggregate_rides_with_fares(rides_df: DataFrame, *trip_columns: str) -> DataFrame:
    """Build `trip_passenger_revenue_summary` from rides that already have a `fare` (null unless collected)."""
    groups = _aggregate_passengers_by(
        rides_df, "trip_id", "payment_txn_id", "fare", *trip_columns
    )
    return _aggregate_payment_groups(groups, *trip_columns)


def _aggregate_payment_groups(groups: DataFrame, *trip_columns: str) -> DataFrame:
    return groups.groupBy("trip_id", *trip_columns).agg(
        F.sum("passenger_count").alias("passenger_count"),
        F.min("first_boarding_time").alias("first_boarding_time"),
        F.max("last_boarding_time").alias("last_boarding_time"),
        *_fare_aggregates(),
    )
