"""Revenue allocation: split each payment across the rides it paid for, exact to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    business_date,
    currency,
    from_cents,
    is_real,
    money_total,
    month_start,
    real_or_null,
    to_cents,
    whole_quotient,
)
from farelake.operators.joins import lookup_join
from farelake.records import select_by_txn_id, collected, rides, with_trip


def allocate_equal_shares(ride_count: Column, min_ride_id: Column) -> Column:
    """Return the amount allocated to `ride_count` rides when `cents` is split evenly across `all_rides`.

    The remainder goes to the group whose `min_ride_id` equals the payment's `first_id`.
    """
    remainder = F.when(
        min_ride_id == F.col("first_id"), F.col("cents") % F.col("all_rides")
    ).otherwise(0)
    return from_cents(whole_quotient("cents", "all_rides") * ride_count + remainder)


def allocate_payments_to_trips(
    boardings: DataFrame, payments: DataFrame, *payment_columns: Column
) -> DataFrame:
    """Return the `rides` count, `allocated` amount and `payment_columns` for each collected payment and trip.

    Each ride gets an equal share, and remaining cents go to the ride with the smallest id. Totals are aggregated
    per payment and joined back, so a pass with millions of rides never lands in a single partition.
    """
    trip_usage = (
        rides(boardings)
        .filter(F.col("payment_txn_id").isNotNull())
        .groupBy("payment_txn_id", "trip_id")
        .agg(F.count("*").alias("rides"), F.min("id").alias("party_first_id"))
    )
    payment_usage = trip_usage.groupBy("payment_txn_id").agg(
        F.sum("rides").alias("all_rides"), F.min("party_first_id").alias("first_id")
    )
    amounts = select_by_txn_id(
        collected(payments),
        F.coalesce(to_cents("amount"), F.lit(0)).alias("cents"),
        *payment_columns
    )
    return (
        lookup_join(
            trip_usage,
            payment_usage.join(amounts, "payment_txn_id"),
            "payment_txn_id",
            how="inner",
        )
        .withColumn(
            "allocated", allocate_equal_shares(F.col("rides"), F.col("party_first_id"))
        )
        .drop("party_first_id", "first_id", "all_rides", "cents")
    )


def allocated_trip_revenue(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum the output of `allocate_payments_to_trips` per trip, so revenue is never double-counted across trips."""
    return (
        allocate_payments_to_trips(
            boardings, payments, is_real("pass_id").alias("is_pass")
        )
        .groupBy("trip_id")
        .agg(
            F.sum("rides").alias("paid_boardings"),
            money_total(F.when(F.col("is_pass"), F.col("allocated"))).alias(
                "pass_revenue"
            ),
            money_total("allocated").alias("allocated_revenue"),
        )
    )


def franchise_settlement(
    boardings: DataFrame, payments: DataFrame, trips: DataFrame
) -> DataFrame:
    """Aggregate allocated revenue by payment month, currency, collecting franchise and operating franchise.

    `is_owed` flags rows where both franchises are known and differ, meaning the collector owes the
    operator `allocated_revenue`. A pass's allocation changes with each new ride, so settle a month only
    after its passes have expired.
    """
    group_keys = {
        "revenue_month": month_start(business_date()),
        "currency": currency(),
        "collecting_franchise_id": real_or_null("franchise_id"),
    }
    allocations = allocate_payments_to_trips(
        boardings, payments, *(expr.alias(name) for name, expr in group_keys.items())
    )
    is_cross_franchise = F.col("collecting_franchise_id") != F.col(
        "operating_franchise_id"
    )
    return (
        with_trip(
            allocations,
            trips,
            real_or_null("franchise_id").alias("operating_franchise_id"),
        )
        .groupBy(*group_keys, "operating_franchise_id")
        .agg(
            F.sum("rides").alias("rides"),
            money_total("allocated").alias("allocated_revenue"),
        )
        .withColumn("is_owed", F.coalesce(is_cross_franchise, F.lit(False)))
    )
