"""Rider analytics: journeys, route transfers and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import count_total, is_real, seconds_between, week_start
from farelake.operators.joins import lookup_join
from farelake.operators.ordered import OrderedGroups, previous, with_running_aggregates
from farelake.records import account_rides, with_trip
from farelake.scratch import materialize_with_metric

# Maximum gap between consecutive rides in the same journey.
TRANSFER_SECONDS = 45 * 60

# An account is considered shared if it exceeds the daily trip limit, or both the ride share and ride count thresholds.
MAX_DAILY_TRIPS = 20
MAX_RIDE_SHARE, TELLING_RIDES = 0.05, 50


def rider_journeys(
    boardings: DataFrame, transfer_seconds: float = TRANSFER_SECONDS
) -> DataFrame:
    """Sessionize each rider's rides into journeys. A ride without a valid tap-off ends at its boarding time."""
    legs = account_rides(boardings).select(
        "user_id",
        "onboarded_at",
        "id",
        F.greatest("onboarded_at", "alighted_at").alias("ended_at"),
        "onboard_stage_id",
        "alight_stage_id",
    )
    sessionized_legs = OrderedGroups.of(
        legs, ["user_id"], ["onboarded_at", "id"]
    ).number_runs(
        "journey_no",
        "ended_at",
        lambda prev_end: seconds_between(prev_end, "onboarded_at") <= transfer_seconds,
    )
    return (
        sessionized_legs.groupBy("user_id", "journey_no")
        .agg(
            F.count("*").alias("legs"),
            F.min(F.struct("onboarded_at", "id", "onboard_stage_id")).alias("first"),
            F.max(F.struct("onboarded_at", "id", "ended_at", "alight_stage_id")).alias(
                "last"
            ),
        )
        .select(
            "user_id",
            "journey_no",
            "legs",
            F.col("first.onboarded_at").alias("started_at"),
            "last.ended_at",
            F.col("first.onboard_stage_id").alias("origin_stage_id"),
            F.col("last.alight_stage_id").alias("destination_stage_id"),
        )
    )


def shared_accounts(boardings: DataFrame) -> DataFrame:
    """Return the `user_id` of accounts with too many rides for one person, such as the walk-in passenger account."""
    by_user_day = account_rides(boardings).groupBy(
        "user_id", F.col("onboarded_at").cast("date")
    )
    accounts = (
        by_user_day.agg(
            F.count("*").alias("rides"), F.count_distinct("trip_id").alias("trips")
        )
        .groupBy("user_id")
        .agg(F.sum("rides").alias("rides"), F.max("trips").alias("busiest_day"))
    )
    accounts, total_rides = materialize_with_metric(accounts, count_total("rides"))
    exceeds_ride_limit = F.col("rides") > max(
        MAX_RIDE_SHARE * total_rides, TELLING_RIDES
    )
    return accounts.filter(
        exceeds_ride_limit | (F.col("busiest_day") > MAX_DAILY_TRIPS)
    ).select("user_id")


def route_transfer_flows(
    boardings: DataFrame, trips: DataFrame, transfer_seconds: float = TRANSFER_SECONDS
) -> DataFrame:
    """Aggregate the transfer count, distinct riders and mean wait time for each pair of routes.

    A transfer is a rider's next ride, on a different route, starting within `transfer_seconds` of tap-off. Consecutive
    rides on `shared_accounts` may belong to different people, so they count only as `shared_account_transfers`.
    """
    legs = with_trip(account_rides(boardings), trips, "route_id").select(
        "user_id", "onboarded_at", "id", "route_id", "alighted_at"
    )
    lagged = with_running_aggregates(
        legs,
        ["user_id"],
        ["onboarded_at", "id"],
        before=previous(F.struct("route_id", "alighted_at")),
    )
    from_id = F.col("before.route_id")
    to_id = F.col("route_id")
    wait = seconds_between("before.alighted_at", "onboarded_at")
    transfers = lagged.filter(
        is_real(from_id)
        & is_real(to_id)
        & (from_id != to_id)
        & wait.between(0, transfer_seconds)
    )
    is_personal = F.col("shared").isNull()
    return (
        lookup_join(
            transfers,
            shared_accounts(boardings).withColumn("shared", F.lit(True)),
            "user_id",
        )
        .groupBy(from_id.alias("from_route_id"), to_id.alias("to_route_id"))
        .agg(
            F.count_if(is_personal).alias("transfers"),
            F.count_distinct(F.when(is_personal, F.col("user_id"))).alias("riders"),
            F.avg(F.when(is_personal, wait)).alias("mean_wait_seconds"),
            F.count("shared").alias("shared_account_transfers"),
        )
    )


def rider_retention(boardings: DataFrame) -> DataFrame:
    """Compute weekly retention, with riders grouped into cohorts by the week of their first ride.

    Both windows operate on weekly rows, so their size does not grow with the number of rides.
    """
    rider_weeks = (
        account_rides(boardings)
        .select("user_id", week_start("onboarded_at").alias("week"))
        .distinct()
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return (
        rider_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_riders"))
        .withColumn("cohort_size", F.first("active_riders").over(cohort_window))
        .withColumn("retention", F.col("active_riders") / F.col("cohort_size"))
    )
