"""Dimension tables: trips overwritten in place (SCD Type 1) and routes with full history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import business_date, week_start
from farelake.operators.versions import latest_version
from farelake.schemas import ROUTES, TRIPS
from farelake.scratch import materialize
from farelake.sources import RawTables, StoredTable, Warehouse
from farelake.sources.upsert import upsert

ROUTE_HISTORY_TABLE = "route_version_history"


def current_trips_table(warehouse: Warehouse) -> StoredTable:
    """Return the current trips table, with one row per trip.

    It is partitioned by week because changes cluster in recent weeks, so other partitions are not rewritten.
    """
    return warehouse.table("current_trips", split_by=week_start(business_date()))


def upsert_current_trips(
    raw: RawTables, warehouse: Warehouse, batch: DataFrame
) -> DataFrame:
    """Upsert versioned trips, one row per id, into the current trips table, initializing it from `raw` if missing.

    Returns the updated table with each trip's merge outcome in `action`: `inserted`, `replaced`,
    `stale` (the batch's version was older than the stored one) or `untouched`.
    """
    table = current_trips_table(warehouse)
    if not table.exists:
        table.overwrite(raw.current(TRIPS).drop("load_seq"))
    stored = table.read().select("id", F.col("version_ts").alias("stored_version"))
    action = (
        F.when(F.col("stored_version").isNull(), "inserted")
        .when(F.col("version_ts") >= F.col("stored_version"), "replaced")
        .otherwise("stale")
    )
    classified = materialize(
        batch.join(stored, "id", "left").select(*batch.columns, action.alias("action"))
    )
    upsert(table, classified.filter(F.col("action") != "stale").drop("action"), ["id"])
    return (
        table.read()
        .join(classified.select("id", "action"), "id", "left")
        .fillna({"action": "untouched"})
    )


def route_versions(route_history: DataFrame) -> DataFrame:
    """Build one row per route version, valid from its `version_ts` until the next version's (exclusive).

    A load contains one version of a route, so a route's window partition has at most one row per load.
    """
    version_window = Window.partitionBy("route_id").orderBy("version_ts")
    valid_to = F.lead("version_ts").over(version_window)
    return latest_version(route_history, ROUTES, per=["version_ts"]).select(
        "route_id",
        F.col("version_ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.row_number().over(version_window).alias("version_no"),
        valid_to.isNull().alias("is_current"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        "route_code",
        "name",
        "status",
        "fare_amount",
        "max_fare",
        "price_km",
    )


def store_route_versions(route_history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the route history table and return its contents."""
    table = warehouse.table(ROUTE_HISTORY_TABLE)
    table.overwrite(route_versions(route_history))
    return table.read()
