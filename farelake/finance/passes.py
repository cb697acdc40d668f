"""Pass reports: revenue per ride and pass-sharing detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    business_date,
    count_total,
    currency,
    is_real,
    money_total,
    month_start,
    positive_or_null,
    real_or_null,
)
from farelake.operators.joins import lookup_join
from farelake.operators.ordered import max_before, with_running_aggregates
from farelake.records import select_by_txn_id, collected, rides


def _filter_pass_sales(payments: DataFrame) -> DataFrame:
    return collected(payments).filter(is_real("pass_id"))


def pass_usage(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute pass sales, ride counts and revenue per ride by sale month, franchise and currency."""
    ride_counts = (
        rides(boardings).groupBy("payment_txn_id").agg(F.count("*").alias("rides"))
    )
    sales = select_by_txn_id(
        _filter_pass_sales(payments),
        month_start(business_date()).alias("sale_month"),
        real_or_null("franchise_id").alias("franchise_id"),
        currency().alias("currency"),
        "amount",
    )
    return (
        sales.join(ride_counts, "payment_txn_id", "left")
        .groupBy("sale_month", "franchise_id", "currency")
        .agg(
            F.count("*").alias("passes_sold"),
            F.count_if(F.col("rides").isNull()).alias("unused_passes"),
            count_total("rides").alias("rides"),
            money_total("amount").alias("pass_revenue"),
        )
        .withColumn(
            "revenue_per_ride",
            F.col("pass_revenue").cast("double") / positive_or_null("rides"),
        )
    )


def shared_pass_alerts(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Find passes with overlapping rides, which indicates use by more than one person.

    A ride only counts as in progress if it has a recorded tap-off. Ties on boarding time are broken
    by ascending id.
    """
    eligible_rides = rides(boardings).filter(
        F.col("onboarded_at").isNotNull() & F.col("payment_txn_id").isNotNull()
    )
    pass_rides = lookup_join(
        eligible_rides,
        select_by_txn_id(_filter_pass_sales(payments), "pass_id"),
        "payment_txn_id",
        how="inner",
    ).select(
        "pass_id",
        "onboarded_at",
        "id",
        "alighted_at",
        real_or_null("user_id").alias("user_id"),
    )
    is_overlapping = F.col("onboarded_at") < F.col("in_use_until")
    return (
        with_running_aggregates(
            pass_rides,
            ["pass_id"],
            ["onboarded_at", "id"],
            in_use_until=max_before("alighted_at"),
        )
        .groupBy("pass_id")
        .agg(
            F.count("*").alias("rides"),
            F.count_distinct("user_id").alias("accounts"),
            F.count_if(is_overlapping).alias("overlapping_rides"),
            F.max(F.when(is_overlapping, F.col("onboarded_at"))).alias(
                "last_overlap_at"
            ),
        )
        .filter(F.col("overlapping_rides") > 0)
    )
