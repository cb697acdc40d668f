"""Approximate ridership metrics using fixed-size, mergeable sketches instead of exact distinct counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import business_date, count_total, is_real, month_start
from farelake.records import account_rides, rides, stage_to_stage_rides, with_trip
from farelake.scratch import materialize_with_metric

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# Frequent-items sketches are large, so the merge is distributed across this many tasks.
SKETCH_MERGERS = 128

ACTIVITY_PERIODS = (1, 7, 28)


def _rider_sketch() -> Column:
    # Hash the ID first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)


def approx_route_riders(boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Count rides and estimate distinct riders per route and month, excluding unknown riders and trips."""
    month = month_start(business_date()).alias("trip_month")
    return (
        with_trip(
            rides(boardings).filter(is_real("user_id")),
            trips,
            "route_id",
            month,
            how="inner",
        )
        .groupBy("route_id", "trip_month")
        .agg(
            F.count("*").alias("boardings"),
            F.hll_sketch_estimate(_rider_sketch()).alias("approx_riders"),
        )
    )


def daily_rider_sketches(boardings: DataFrame) -> DataFrame:
    """Return the ride count and a mergeable HyperLogLog sketch of riders for each day."""
    return (
        account_rides(boardings)
        .groupBy(F.col("onboarded_at").cast("date").alias("ride_date"))
        .agg(F.count("*").alias("boardings"), _rider_sketch().alias("riders"))
    )


def active_riders(
    sketches: DataFrame, periods: tuple[int, ...] = ACTIVITY_PERIODS
) -> DataFrame:
    """Estimate active riders per date over each trailing period (in days), using only `daily_rider_sketches`."""
    day_offset = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("riders")))
        ).alias(f"riders_{days}d")
        for days in periods
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
        )
        .groupBy(F.date_add("ride_date", day_offset).alias("ride_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("boardings"))).alias("boardings"),
            *estimates,
        )
        .filter(F.col("boardings").isNotNull())
    )


def approx_busiest_stage_pairs(
    boardings: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all stage pairs with at least `min_share` of the rides, and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of its ride count, and the same
    bound holds for a sum of sketches. The sketches are sized to keep the error within 25% of `min_share`,
    and pairs are reported when their estimated share reaches 75% of `min_share`.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    pairs = stage_to_stage_rides(boardings).select(
        F.to_json(F.array("onboard_stage_id", "alight_stage_id")).alias("pair")
    )
    sketches, total_rides = materialize_with_metric(
        pairs.groupBy((F.spark_partition_id() % SKETCH_MERGERS).alias("merger")).agg(
            F.expr(f"approx_top_k(pair, {num_counters}, {num_counters})").alias(
                "tracked"
            ),
            F.count("*").alias("rides"),
        ),
        count_total("rides"),
    )
    pair = F.from_json("item", "array<string>")
    return (
        sketches.select(F.inline("tracked"))
        .groupBy(pair[0].alias("onboard_stage_id"), pair[1].alias("alight_stage_id"))
        .agg(
            F.sum("count").alias("approx_rides"),
            F.lit(total_rides).cast("bigint").alias("total_rides"),
        )
        .filter(F.col("approx_rides") >= total_rides * min_share * 0.75)
    )
