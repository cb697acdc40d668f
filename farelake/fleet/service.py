"""Route service metrics: headways, trip durations and peak vehicle requirements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.defaults import LOCAL_ZONE
from farelake.functions import cleaned, is_real, local_time, seconds_between
from farelake.operators.ordered import previous, with_running_aggregates
from farelake.operators.percentiles import exact_percentiles
from farelake.operators.temporal import concurrency_levels, find_peaks
from farelake.records import has_status, running_minutes, timed_runs


def route_headways(
    trips: DataFrame, bunching_threshold_seconds: float = 120
) -> DataFrame:
    """Compute headways between consecutive departures and count bunched departures per route, direction and day."""
    group_cols = ["route_id", "direction", "service_date"]
    departures = trips.filter(
        has_status("completed", "in_progress")
        & is_real("route_id")
        & F.col("departure_time").isNotNull()
    ).select(
        "route_id",
        cleaned("direction", "unknown").alias("direction"),
        F.col("departure_time").cast("date").alias("service_date"),
        "departure_time",
        "id",
    )
    headway = seconds_between("departure_before", "departure_time")
    return (
        with_running_aggregates(
            departures,
            group_cols,
            ["departure_time", "id"],
            departure_before=previous("departure_time"),
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("departures"),
            F.avg(headway).alias("mean_headway_seconds"),
            F.max(headway).alias("max_headway_seconds"),
            F.count_if(headway <= bunching_threshold_seconds).alias(
                "bunched_departures"
            ),
        )
    )


def trip_duration_percentiles(trips: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration per route, direction and local hour."""
    runs = (
        timed_runs(trips)
        .filter(is_real("route_id"))
        .select(
            "route_id",
            cleaned("direction", "unknown").alias("direction"),
            F.hour(local_time("departure_time", zone)).alias("local_hour"),
            running_minutes().alias("minutes"),
        )
    )
    return exact_percentiles(
        runs,
        ["route_id", "direction", "local_hour"],
        "minutes",
        {"p50_minutes": 0.5, "p90_minutes": 0.9},
    ).withColumnRenamed("value_count", "trip_count")


def peak_vehicle_requirement(trips: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the peak number of concurrent completed trips, and when it occurs, per route and local day.

    Only days with a departure or arrival are reported. Trips still running from earlier days are included.
    The peak is a lower bound on the number of buses needed to run that day's service.
    """

    def to_local_date(time_col: str) -> Column:
        return local_time(time_col, zone).cast("date")

    def make_interval(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    time_cols = ("departure_time", "arrival_time")
    midnights = [
        F.convert_timezone(
            F.lit(zone), F.lit("UTC"), to_local_date(c).cast("timestamp_ntz")
        )
        for c in time_cols
    ]
    # A zero-length interval at midnight makes the sweep line emit the concurrency level at the start of that day.
    interval_array = F.array(
        make_interval(*map(F.col, time_cols)),
        *(make_interval(ts, ts) for ts in midnights)
    )
    intervals = (
        timed_runs(trips)
        .filter(is_real("route_id"))
        .select("route_id", F.inline(interval_array))
    )
    concurrency = concurrency_levels(intervals, ["route_id"], "start", "end").filter(
        F.col("level") > 0
    )
    daily_peaks = find_peaks(
        concurrency, ["route_id", to_local_date("time").alias("service_date")]
    )
    return daily_peaks.withColumnRenamed("peak", "peak_vehicles")
