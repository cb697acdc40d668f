"""Per-bus reports over time-ordered trips: odometer continuity, overlapping trips and utilisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    MICROS_PER_HOUR,
    finite_or_null,
    is_finite,
    is_real,
    positive_or_null,
    real_or_null,
    seconds_between,
)
from farelake.operators.ordered import OrderedGroups, previous, with_running_aggregates
from farelake.operators.temporal import find_overlapping_pairs, with_coverage
from farelake.records import timed_runs


def odometer_continuity(trips: DataFrame) -> DataFrame:
    """Compute each trip's odometer distance and the unlogged kilometres since the bus's previous trip."""
    readings = trips.filter(
        is_real("bus_id")
        & F.col("departure_time").isNotNull()
        & is_finite("start_mileage")
        & is_finite("end_mileage")
    ).select("bus_id", "departure_time", "id", "start_mileage", "end_mileage")
    readings_with_previous = with_running_aggregates(
        readings,
        ["bus_id"],
        ["departure_time", "id"],
        before=previous(F.struct("id", "end_mileage")),
    )
    gap_km = F.col("start_mileage") - F.col("before.end_mileage")
    odometer_km = F.col("end_mileage") - F.col("start_mileage")
    return readings_with_previous.select(
        F.col("id").alias("trip_id"),
        "bus_id",
        F.col("before.id").alias("previous_trip_id"),
        gap_km.alias("gap_km"),
        odometer_km.alias("odometer_km"),
        (F.least(gap_km, odometer_km) < 0).alias("runs_backwards"),
    )


def overlapping_bus_trips(trips: DataFrame) -> DataFrame:
    """Find all pairs of completed trips on the same bus that overlap in time."""
    runs = (
        timed_runs(trips)
        .filter(is_real("bus_id"))
        .select("bus_id", "id", "departure_time", "arrival_time")
    )
    overlap_end = F.least("first.arrival_time", "second.arrival_time")
    return find_overlapping_pairs(
        runs, ["bus_id"], "departure_time", "arrival_time", "id"
    ).select(
        F.col("first.id").alias("first_trip_id"),
        F.col("second.id").alias("second_trip_id"),
        "bus_id",
        seconds_between("second.departure_time", overlap_end).alias("overlap_seconds"),
    )


def bus_daily_utilisation(trips: DataFrame) -> DataFrame:
    """Compute utilisation per bus and departure date. Overlapping trip time is counted once."""
    group_cols = ["bus_id", "service_date"]
    runs = (
        timed_runs(trips)
        .filter(is_real("bus_id"))
        .select(
            "bus_id",
            F.col("departure_time").cast("date").alias("service_date"),
            "id",
            "departure_time",
            "arrival_time",
            positive_or_null(finite_or_null("distance_covered")).alias("distance"),
            real_or_null("driver_id").alias("driver_id"),
        )
    )
    coverage = with_coverage(
        OrderedGroups.of(runs, group_cols, ["departure_time", "id"]), "arrival_time"
    )
    return coverage.rows.groupBy(*group_cols).agg(
        F.count("*").alias("completed_trips"),
        (F.sum("covered_micros") / MICROS_PER_HOUR).alias("service_hours"),
        (F.sum("gap_micros") / MICROS_PER_HOUR).alias("idle_hours"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_km"),
        F.count_distinct("driver_id").alias("drivers"),
    )
