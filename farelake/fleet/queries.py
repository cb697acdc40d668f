"""Entry points that run the fleet operations reports on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.defaults import LOCAL_ZONE
from farelake.fleet import crews, loading, service, timetables, vehicles
from farelake.marts import Marts
from farelake.schemas import BOARDINGS, BUSES, ROUTES, TRIPS
from farelake.sources import current_tables, raw_tables


def odometer_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlogged kilometres and decreasing odometer readings between each bus's trips."""
    return vehicles.odometer_continuity(*current_tables(spark, data_dir, TRIPS))


def overlapping_bus_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of trips on the same bus that overlap in time."""
    return vehicles.overlapping_bus_trips(*current_tables(spark, data_dir, TRIPS))


def bus_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, service hours, idle hours and distance per bus and day."""
    return vehicles.bus_daily_utilisation(*current_tables(spark, data_dir, TRIPS))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headway (time between departures) statistics for each route."""
    return service.route_headways(*current_tables(spark, data_dir, TRIPS))


def trip_duration_percentiles(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return median and 90th percentile trip durations by hour, for timetable planning."""
    return service.trip_duration_percentiles(
        *current_tables(spark, data_dir, TRIPS), zone
    )


def peak_vehicle_requirement(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the peak number of buses required per route and day."""
    return service.peak_vehicle_requirement(
        *current_tables(spark, data_dir, TRIPS), zone
    )


def driver_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus driver's duties with their driving time and longest break."""
    return crews.driver_duties(*current_tables(spark, data_dir, TRIPS))


def trip_operations_bus_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips enriched with bus attributes and load factor."""
    tables = raw_tables(spark, data_dir)
    trip_operations = Marts(tables).trip_operations_summary
    return loading.trip_operations_bus_enriched(trip_operations, tables.current(BUSES))


def trip_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's peak occupancy and whether it exceeded the bus's capacity."""
    return loading.trip_peak_occupancy(
        *current_tables(spark, data_dir, BOARDINGS, TRIPS, BUSES)
    )


def passenger_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each conductor's reported passenger totals with the recorded rides."""
    return loading.passenger_count_variance(
        *current_tables(spark, data_dir, TRIPS, BOARDINGS)
    )


def trip_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trip's arrival time at every route stage from passenger taps."""
    return timetables.trip_stage_times(
        *current_tables(spark, data_dir, ROUTES, TRIPS, BOARDINGS)
    )
