"""Demand by hour, origin-destination pair and route segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.defaults import LOCAL_ZONE
from farelake.functions import (
    day_of_week,
    finite_or_null,
    local_time,
    positive_or_null,
    real_or_null,
    seconds_between,
)
from farelake.operators.joins import lookup_join
from farelake.records import rides, stage_to_stage_rides, with_trip


def hourly_ridership(
    boardings: DataFrame, trips: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count rides and distinct riders per route, local weekday and hour, with each hour's share of the route total."""
    local_ts = local_time("onboarded_at", zone)
    hourly_counts = (
        with_trip(
            rides(boardings).filter(F.col("onboarded_at").isNotNull()),
            trips,
            "route_id",
        )
        .groupBy(
            "route_id",
            day_of_week(local_ts).alias("local_weekday"),
            F.hour(local_ts).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("boardings"),
            F.count_distinct(real_or_null("user_id")).alias("riders"),
        )
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    route_total = F.sum("boardings").over(Window.partitionBy("route_id"))
    return hourly_counts.withColumn("route_share", F.col("boardings") / route_total)


def origin_destination_matrix(boardings: DataFrame) -> DataFrame:
    """Aggregate rides per stage pair. Invalid durations and distances are excluded only from their own metric."""
    duration_seconds = positive_or_null(seconds_between("onboarded_at", "alighted_at"))
    distance_km = positive_or_null(
        finite_or_null("alighting_distance") - finite_or_null("boarding_distance")
    )
    return (
        stage_to_stage_rides(boardings)
        .groupBy("onboard_stage_id", "alight_stage_id")
        .agg(
            F.count("*").alias("rides"),
            F.avg(duration_seconds).alias("mean_ride_seconds"),
            F.coalesce(F.sum(distance_km), F.lit(0.0)).alias("passenger_km"),
        )
    )


def route_stage_lists(routes: DataFrame) -> DataFrame:
    """Parse the `stages` of each non-deleted route, dropping null entries. Malformed JSON yields null."""
    # The parser ignores trailing content after a complete value; an outer array forces it to keep parsing.
    wrapped = F.concat(F.lit("["), "stage_ids", F.lit(",[]]"))
    parsed = F.from_json(
        wrapped, "array<array<string>>", {"allowSingleQuotes": "false"}
    )
    stages = F.array_compact(F.when(F.size(parsed) == 2, F.get(parsed, 0)))
    return routes.filter(F.col("deleted_at").isNull()).select(
        "route_id", stages.alias("stages")
    )


def route_stages(routes: DataFrame) -> DataFrame:
    """Explode `route_stage_lists` into one row per entry, with a 1-based `position`."""
    exploded = route_stage_lists(routes).select(
        "route_id", F.posexplode("stages").alias("position", "stage_id")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def route_segment_load(
    routes: DataFrame, trips: DataFrame, boardings: DataFrame
) -> DataFrame:
    """Compute the passenger load between consecutive stages of each route, in both directions.

    To avoid exploding rides into one row per segment, each ride contributes +1 at its lower stage position
    and -1 at its higher one, and a running sum over the positions gives the load. A stage that appears
    twice on a route is counted at its first position.
    """
    stages = route_stages(routes)
    positions = stages.groupBy("route_id", "stage_id").agg(F.min("position"))
    flows = (
        with_trip(
            rides(boardings).dropna(subset=["onboard_stage_id", "alight_stage_id"]),
            trips,
            "route_id",
        )
        .groupBy("route_id", "onboard_stage_id", "alight_stage_id")
        .count()
    )
    for stage_col, position_col in [
        ("onboard_stage_id", "on"),
        ("alight_stage_id", "off"),
    ]:
        flows = lookup_join(
            flows,
            positions.toDF("route_id", stage_col, position_col),
            "route_id",
            stage_col,
            how="inner",
        )

    board_pos = F.col("on")
    alight_pos = F.col("off")
    ride_count = F.col("count")
    endpoint_deltas = F.array(
        F.struct(
            F.least(board_pos, alight_pos).alias("position"), ride_count.alias("step")
        ),
        F.struct(
            F.greatest(board_pos, alight_pos).alias("position"),
            (-ride_count).alias("step"),
        ),
    )
    load_deltas = (
        flows.select("route_id", board_pos, alight_pos, F.inline(endpoint_deltas))
        .groupBy("route_id", "position")
        .agg(
            F.sum(F.when(board_pos < alight_pos, F.col("step"))).alias("forward"),
            F.sum(F.when(alight_pos < board_pos, F.col("step"))).alias("backward"),
        )
    )
    route_window = Window.partitionBy("route_id").orderBy("position")
    return (
        stages.join(load_deltas, ["route_id", "position"], "left")
        .fillna(0, ["forward", "backward"])
        .select(
            "route_id",
            F.col("position").alias("segment_no"),
            F.col("stage_id").alias("from_stage_id"),
            F.lead("stage_id").over(route_window).alias("to_stage_id"),
            F.sum("forward").over(route_window).alias("forward_passengers"),
            F.sum("backward").over(route_window).alias("backward_passengers"),
        )
        .filter(F.col("to_stage_id").isNotNull())
    )
