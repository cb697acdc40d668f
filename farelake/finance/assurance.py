"""Revenue assurance: unpaid rides, fare compliance and reconciliation of revenue to trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.defaults import HOME_CURRENCY
from farelake.functions import (
    business_date,
    count_total,
    currency,
    is_real,
    money_total,
    real_or_null,
)
from farelake.operators.joins import lookup_join
from farelake.records import select_by_txn_id, collected, is_collected, rides, with_trip


def _count_rides_by_first_match(
    cases: Mapping[str, Column], default: str
) -> list[Column]:
    """Build aggregates that sum `rides` per case. Each row counts toward its first matching case, or `default`."""
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in cases.items()), F.lit(default)
    )
    return [
        count_total(F.when(outcome == name, F.col("rides"))).alias(name)
        for name in [*cases, default]
    ]


def unpaid_boardings(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Count paid and unpaid rides per verifying conductor, with unpaid rides broken down by reason."""
    ride_counts = (
        rides(boardings)
        .groupBy("payment_txn_id", "verified_by_id")
        .agg(F.count("*").alias("rides"))
    )
    payment_outcomes = select_by_txn_id(payments, is_collected().alias("succeeded"))
    cases = {
        "paid": F.col("succeeded"),
        "not_successful": ~F.col("succeeded"),
        "no_reference": ~is_real("payment_txn_id"),
    }
    return (
        lookup_join(ride_counts, payment_outcomes, "payment_txn_id")
        .groupBy("verified_by_id")
        .agg(
            F.sum("rides").alias("boardings"),
            *_count_rides_by_first_match(cases, "unknown_payment")
        )
        .withColumn(
            "unpaid_share", (F.col("boardings") - F.col("paid")) / F.col("boardings")
        )
    )


def revenue_link_reconciliation(
    boardings: DataFrame, payments: DataFrame, trips: DataFrame
) -> DataFrame:
    """Reconcile collected revenue with trip-linked revenue per day and franchise.

    Linked revenue equals collected revenue, minus payments with no ride, plus payments counted again on
    additional trips, minus revenue on unknown trips.
    """
    links = rides(boardings).select("trip_id", "payment_txn_id").dropna().distinct()
    trips_per_payment = (
        with_trip(links, trips, F.lit(True).alias("known"))
        .groupBy("payment_txn_id")
        .agg(F.count("*").alias("trips"), F.count("known").alias("known_trips"))
    )
    revenue = select_by_txn_id(
        collected(payments),
        business_date().alias("revenue_date"),
        real_or_null("franchise_id").alias("franchise_id"),
        "amount",
    )
    amount = F.col("amount")
    trip_count = F.col("trips")
    known_trip_count = F.col("known_trips")
    return (
        revenue.join(trips_per_payment, "payment_txn_id", "left")
        .groupBy("revenue_date", "franchise_id")
        .agg(
            money_total(amount).alias("collected_revenue"),
            money_total(F.when(trip_count.isNull(), amount)).alias("unlinked_revenue"),
            money_total(amount * (trip_count - 1)).alias("repeated_revenue"),
            money_total(amount * (trip_count - known_trip_count)).alias(
                "unknown_trip_revenue"
            ),
            money_total(amount * known_trip_count).alias("linked_revenue"),
        )
    )


def _build_tariff_periods(route_history: DataFrame) -> DataFrame:
    """Build the validity periods of each route's fares. Null bounds are open-ended; the first period has null fares.

    Versions with unchanged fares do not start a new period, so the period count grows only with price changes.
    """
    route_window = Window.partitionBy("route_id").orderBy("valid_from")
    tariff_changes = (
        route_history.groupBy("route_id", F.col("version_ts").alias("valid_from"))
        .agg(F.max_by(F.struct("fare_amount", "max_fare"), "load_seq").alias("tariff"))
        .withColumn("earlier", F.lag("tariff").over(route_window))
        .filter(~F.col("tariff").eqNullSafe(F.col("earlier")))
    )
    return (
        tariff_changes.withColumn(
            "valid_from", F.explode(F.array("valid_from", F.lit(None)))
        )
        .filter(F.col("valid_from").isNotNull() | F.col("earlier").isNull())
        .withColumn("tariff", F.when(F.col("valid_from").isNotNull(), F.col("tariff")))
        .select(
            "route_id",
            "valid_from",
            F.lead("valid_from").over(route_window).alias("valid_to"),
            "tariff.*",
        )
    )


def fare_compliance_as_of(
    boardings: DataFrame,
    payments: DataFrame,
    trips: DataFrame,
    route_history: DataFrame,
) -> DataFrame:
    """Compare single fares with the tariff in effect at boarding time, and count the outcomes per route.

    A single fare is a collected, non-pass payment in the home currency that is linked to exactly one ride.
    """
    single_rides = (
        rides(boardings)
        .groupBy("payment_txn_id")
        .agg(
            F.count("*").alias("rides"),
            F.max("trip_id").alias("trip_id"),
            F.max("onboarded_at").alias("onboarded_at"),
        )
        .filter((F.col("rides") == 1) & F.col("onboarded_at").isNotNull())
    )
    eligible_payments = collected(payments).filter(
        F.col("amount").isNotNull()
        & ~is_real("pass_id")
        & (currency() == HOME_CURRENCY)
    )
    paid_rides = single_rides.join(
        select_by_txn_id(eligible_payments, "amount"), "payment_txn_id"
    )
    fares = with_trip(paid_rides, trips, "route_id", how="inner").drop("trip_id")
    is_outside_period = (F.col("onboarded_at") < F.col("valid_from")) | (
        F.col("onboarded_at") >= F.col("valid_to")
    )
    cases = {
        "no_tariff": F.col("fare_amount").isNull(),
        "below_fare": F.col("amount") < F.col("fare_amount"),
        "above_max": F.col("amount") > F.col("max_fare"),
    }
    return (
        lookup_join(fares, _build_tariff_periods(route_history), "route_id")
        .filter(~is_outside_period.eqNullSafe(True))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("fares"),
            *_count_rides_by_first_match(cases, "within_tariff")
        )
    )
