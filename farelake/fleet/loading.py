"""Bus occupancy metrics and reconciliation of crew-reported passenger counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import positive_or_null
from farelake.marts.passengers import trip_passenger_summary
from farelake.operators.joins import lookup_join
from farelake.operators.temporal import peak_concurrency
from farelake.records import has_status, rides, with_trip


def _join_buses(df: DataFrame, buses: DataFrame, *columns: str) -> DataFrame:
    return lookup_join(
        df, buses.select(F.col("id").alias("bus_id"), *columns), "bus_id"
    )


def trip_operations_bus_enriched(
    trip_operations: DataFrame, buses: DataFrame
) -> DataFrame:
    """Enrich `trip_operations_summary` with bus attributes and `load_factor` (passengers divided by capacity).

    Passengers board and alight along the route, so the load factor can exceed 1.
    """
    bus_columns = ["plate_number", "fleet_number", "capacity"]
    return _join_buses(trip_operations, buses, *bus_columns).select(
        "trip_id",
        "trip_date",
        "franchise_id",
        "route_id",
        "bus_id",
        *bus_columns,
        "calculated_passenger_count",
        "linked_trip_revenue",
        (F.col("calculated_passenger_count") / positive_or_null("capacity")).alias(
            "load_factor"
        ),
    )


def trip_peak_occupancy(
    boardings: DataFrame, trips: DataFrame, buses: DataFrame
) -> DataFrame:
    """Compute peak occupancy per trip. Passengers who never tap off are assumed to remain on board."""
    onboarded_at = F.col("onboarded_at")
    alighted_at = F.col("alighted_at")
    intervals = rides(boardings).filter(
        onboarded_at.isNotNull() & (alighted_at.isNull() | (alighted_at > onboarded_at))
    )
    peaks = peak_concurrency(intervals, ["trip_id"], "onboarded_at", "alighted_at")
    return _join_buses(with_trip(peaks, trips, "bus_id"), buses, "capacity").select(
        "trip_id",
        F.col("peak").alias("peak_passengers"),
        "peak_time",
        "capacity",
        (F.col("peak") > positive_or_null("capacity")).alias("over_capacity"),
    )


def passenger_count_variance(trips: DataFrame, boardings: DataFrame) -> DataFrame:
    """Compare reported passenger totals with recorded rides on completed trips, per franchise and conductor."""
    reported_counts = trips.filter(
        has_status("completed") & F.col("total_passengers_carried").isNotNull()
    ).select(
        F.col("id").alias("trip_id"),
        "franchise_id",
        "conductor_id",
        "total_passengers_carried",
    )
    calculated_count = F.coalesce("passenger_count", F.lit(0))
    count_diff = F.col("total_passengers_carried") - calculated_count
    return (
        reported_counts.join(trip_passenger_summary(boardings), "trip_id", "left")
        .groupBy("franchise_id", "conductor_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_passengers_carried").alias("reported_passengers"),
            F.sum(calculated_count).alias("calculated_passengers"),
            F.count_if(count_diff > 0).alias("trips_over"),
            F.count_if(count_diff < 0).alias("trips_under"),
            F.avg(F.abs(count_diff)).alias("mean_abs_gap"),
        )
    )
