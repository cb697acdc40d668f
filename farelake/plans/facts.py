"""A ride-level fact table for dashboards that drill down below the per-trip marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.finance.allocation import allocate_equal_shares
from farelake.functions import (
    currency,
    money_or_zero,
    payment_method,
    revenue_type,
    to_cents,
    week_start,
)
from farelake.marts import operations, revenue
from farelake.operators.joins import lookup_join
from farelake.records import select_by_txn_id, is_collected, rides
from farelake.schemas import BOARDINGS, BUSES, PAYMENTS, ROUTES, TRIPS
from farelake.scratch import materialize
from farelake.sources import RawTables, Warehouse, catalog

TABLE = "boarding_facts"
RIDE_COLUMNS = (
    "trip_id",
    "payment_txn_id",
    "onboarded_at",
    "onboard_stage_id",
    "alight_stage_id",
)
TRIP_COLUMNS = ("trip_date", "franchise_id", "route_id", "bus_id", "direction")
PAYMENT_COLUMNS = ("payment_status", "currency", "payment_method", "revenue_type")


def boarding_facts(tables: RawTables) -> DataFrame:
    """Enrich each ride with its trip, route, bus and payment, and allocate its share of the payment if collected.

    Unmatched rides are kept with null attributes. Routes and buses are joined to trips first, and ride counts
    to payments, so the rides themselves go through only two joins.
    """
    trips = operations.trip_context(tables.current(TRIPS)).select(
        "trip_id", *TRIP_COLUMNS
    )
    trips = operations.with_route_labels(
        trips, operations.route_context(tables.current(ROUTES))
    )
    trips = lookup_join(
        trips,
        tables.current(BUSES).select(F.col("id").alias("bus_id"), "plate_number"),
        "bus_id",
    )

    rides_df = materialize(rides(tables.current(BOARDINGS)).select("id", *RIDE_COLUMNS))
    usage = rides_df.groupBy("payment_txn_id").agg(
        F.count("*").alias("all_rides"), F.min("id").alias("first_id")
    )
    labels = zip(
        (revenue.status_label(), currency(), payment_method(), revenue_type()),
        PAYMENT_COLUMNS,
        strict=True,
    )
    cents = F.when(is_collected(), to_cents("amount")).alias("cents")
    payments = select_by_txn_id(
        tables.current(PAYMENTS), cents, *(label.alias(name) for label, name in labels)
    )

    rides_with_payments = lookup_join(
        rides_df, payments.join(usage, "payment_txn_id"), "payment_txn_id"
    )
    return lookup_join(rides_with_payments, trips, "trip_id").select(
        F.col("id").alias("boarding_id"),
        *RIDE_COLUMNS,
        *TRIP_COLUMNS,
        "route_code",
        "route_name",
        "plate_number",
        *PAYMENT_COLUMNS,
        money_or_zero(allocate_equal_shares(F.lit(1), F.col("id"))).alias(
            "allocated_revenue"
        ),
    )


def store_boarding_facts(
    tables: RawTables, warehouse: Warehouse, database: str = "marts"
) -> DataFrame:
    """Overwrite the `boarding_facts` table, partitioned by week, and read it back through its permanent view."""
    table = warehouse.table(TABLE, split_by=week_start("trip_date"))
    view_name = catalog.quoted(database, TABLE)
    table.overwrite(boarding_facts(tables))
    warehouse.create_database(database)
    catalog.create_view(warehouse.spark, view_name, catalog.scan_statement(table))
    return warehouse.spark.table(view_name)
