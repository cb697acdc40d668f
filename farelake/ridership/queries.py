"""Entry points for running ridership reports on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.defaults import LOCAL_ZONE
from farelake.ridership import demand, estimates, riders
from farelake.schemas import BOARDINGS, ROUTES, TRIPS
from farelake.scratch import scratch_path
from farelake.sources import StoredTable, current_tables


def hourly_ridership(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return ridership per route, weekday and hour in local time."""
    return demand.hourly_ridership(
        *current_tables(spark, data_dir, BOARDINGS, TRIPS), zone
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count, mean duration and passenger kilometres per origin-destination pair."""
    return demand.origin_destination_matrix(*current_tables(spark, data_dir, BOARDINGS))


def route_segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger load profile of each route in both directions."""
    return demand.route_segment_load(
        *current_tables(spark, data_dir, ROUTES, TRIPS, BOARDINGS)
    )


def rider_journeys(
    spark: SparkSession,
    data_dir: str,
    transfer_seconds: float = riders.TRANSFER_SECONDS,
) -> DataFrame:
    """Sessionize rides into journeys, with a maximum gap of `transfer_seconds` (45 minutes by default)."""
    return riders.rider_journeys(
        *current_tables(spark, data_dir, BOARDINGS), transfer_seconds
    )


def route_transfer_flows(
    spark: SparkSession,
    data_dir: str,
    transfer_seconds: float = riders.TRANSFER_SECONDS,
) -> DataFrame:
    """Return transfer flows and wait times between routes."""
    return riders.route_transfer_flows(
        *current_tables(spark, data_dir, BOARDINGS, TRIPS), transfer_seconds
    )


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates for each weekly cohort of new riders."""
    return riders.rider_retention(*current_tables(spark, data_dir, BOARDINGS))


def approx_route_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per route and month."""
    return estimates.approx_route_riders(
        *current_tables(spark, data_dir, BOARDINGS, TRIPS)
    )


def approx_active_riders(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Write one sketch per day and use the sketches to estimate 1-, 7- and 28-day active riders."""
    sketches = StoredTable(
        spark, save_to or scratch_path(spark, "daily-rider-sketches")
    )
    sketches.overwrite(
        estimates.daily_rider_sketches(*current_tables(spark, data_dir, BOARDINGS))
    )
    return estimates.active_riders(sketches.read())


def approx_busiest_stage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated ride counts for stage pairs with at least 0.2% of all rides."""
    return estimates.approx_busiest_stage_pairs(
        *current_tables(spark, data_dir, BOARDINGS)
    )
