"""Trip arrival times at each route stage, for building stage-level timetables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import cleaned, seconds_between
from farelake.operators.joins import lookup_join
from farelake.records import rides, timed_runs
from farelake.ridership.demand import route_stage_lists


def trip_stage_times(
    routes: DataFrame, trips: DataFrame, boardings: DataFrame
) -> DataFrame:
    """Compute the seconds since departure at each stop of every completed outbound or inbound trip.

    `basis` records the source of each time. The first and last stops use the `trip` times. Intermediate stops use
    their earliest `tap` during the trip; if the route visits a stage twice, its taps are assigned to the first visit.
    The remaining stops are linearly `interpolated` by stop number. Non-monotonic times are not corrected.

    Taps are pre-aggregated per stage, so each window partition contains only the stops of one route.
    """
    runs = (
        timed_runs(trips)
        .withColumns({"trip_id": F.col("id"), "direction": cleaned("direction")})
        .filter(F.col("direction").isin("outbound", "inbound"))
        .withColumn("duration", seconds_between("departure_time", "arrival_time"))
    )
    tap_cols = [
        ("onboard_stage_id", "onboarded_at"),
        ("alight_stage_id", "alighted_at"),
    ]
    taps = F.array(
        *(
            F.struct(F.col(stage).alias("stage_id"), F.col(time).alias("time"))
            for stage, time in tap_cols
        )
    )
    first_taps = (
        lookup_join(
            rides(boardings),
            runs.select("trip_id", "departure_time", "arrival_time"),
            "trip_id",
            how="inner",
        )
        .select("trip_id", "departure_time", "arrival_time", F.inline(taps))
        .filter(F.col("time").between(F.col("departure_time"), F.col("arrival_time")))
        .groupBy("trip_id", "stage_id")
        .agg(F.min(seconds_between("departure_time", "time")).alias("tapped"))
    )

    stop_no = F.col("stop_no")
    stages = F.col("stages")
    is_terminus = (stop_no == 1) | (stop_no == F.size(stages))
    stops = (
        lookup_join(
            runs,
            route_stage_lists(routes).filter(F.size(stages) > 1),
            "route_id",
            how="inner",
        )
        .withColumn(
            "stages",
            F.when(F.col("direction") == "inbound", F.reverse(stages)).otherwise(
                stages
            ),
        )
        .select(
            "trip_id",
            "duration",
            stages,
            F.posexplode(stages).alias("stop_no", "stage_id"),
        )
        .withColumn("stop_no", stop_no + 1)
        .withColumn(
            "first_pass", F.array_position(stages, F.col("stage_id")) == stop_no
        )
        .withColumn(
            "by_trip",
            F.when(is_terminus, F.when(stop_no == 1, 0.0).otherwise(F.col("duration"))),
        )
    )

    known = F.col("known")
    before = F.col("before")
    after = F.col("after")
    last_known_stop = F.last(
        F.when(known.isNotNull(), F.struct(stop_no, known)), ignorenulls=True
    )
    fraction = (stop_no - before["stop_no"]) / (after["stop_no"] - before["stop_no"])
    basis = (
        F.when(F.col("by_trip").isNotNull(), "trip")
        .when(known.isNotNull(), "tap")
        .otherwise("interpolated")
    )
    return (
        stops.join(first_taps, ["trip_id", "stage_id"], "left")
        .withColumn(
            "known", F.coalesce("by_trip", F.when(F.col("first_pass"), F.col("tapped")))
        )
        .withColumn(
            "before",
            last_known_stop.over(Window.partitionBy("trip_id").orderBy(stop_no)),
        )
        .withColumn(
            "after",
            last_known_stop.over(Window.partitionBy("trip_id").orderBy(stop_no.desc())),
        )
        .select(
            "trip_id",
            "stop_no",
            "stage_id",
            F.coalesce(
                known, before["known"] + fraction * (after["known"] - before["known"])
            ).alias("elapsed_seconds"),
            basis.alias("basis"),
        )
    )
