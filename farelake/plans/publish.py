"""Publish the marts as SQL views, either live over the raw tables or backed by materialized tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import money_total
from farelake.functions.numbers import MONEY_TOTAL
from farelake.marts import MART_NAMES, Marts, views
from farelake.operators.joins import union_by_name
from farelake.plans.incremental import update_all
from farelake.plans.ledger import Ledger
from farelake.quality.checks import validation_report
from farelake.schemas import BOARDINGS, MART_ENTITIES, PAYMENTS, Entity
from farelake.session import map_concurrently
from farelake.sources import RawFrames, RawTables, Warehouse, catalog

log = logging.getLogger(__name__)

REPORT_TABLE = "validation_report"
AMOUNT_COLUMNS = ("total_amount", "total_revenue", "linked_trip_revenue")

# An export writes these groups in order, followed by the remaining marts. Only the first group reads raw tables.
EXPORT_ORDER = (
    (
        "trip_passenger_revenue_summary",
        "daily_revenue",
        "payment_status_summary",
        "trip_context",
        "route_context",
    ),
    ("trip_operations_summary",),
)


@dataclass(frozen=True)
class Namespaces:
    """Catalog database names for the raw tables and the marts."""

    raw: str = "raw"
    marts: str = "marts"


def publish_raw(
    warehouse: Warehouse,
    database: str = "raw",
    entities: Sequence[Entity] = MART_ENTITIES,
) -> None:
    """Create the permanent views `<database>.<table>` (all versions) and `current_<table>` (latest per key).

    The views reflect later loads by any application that shares the metastore.
    """

    def publish(entity: Entity) -> None:
        columns = ", ".join(map(catalog.quoted, entity.raw_schema.names))
        history = warehouse.link(entity)
        window_spec = f"PARTITION BY {entity.key} ORDER BY {entity.version_sql} DESC NULLS LAST, load_seq DESC"
        current = f"(SELECT *, row_number() OVER ({window_spec}) AS _recency FROM {history}) WHERE _recency = 1"
        for name, relation in {
            entity.name: history,
            f"current_{entity.name}": current,
        }.items():
            catalog.create_view(
                warehouse.spark,
                catalog.quoted(database, name),
                f"SELECT {columns} FROM {relation}",
            )

    warehouse.create_database(database)
    map_concurrently(warehouse.spark, publish, entities)


def publish_catalog(
    warehouse: Warehouse, namespaces: Namespaces = Namespaces()
) -> None:
    """Create or replace the raw views and, on top of them, a permanent view for each mart.

    The views are not materialized, so later loads appear immediately. Readers need only SQL and the same metastore.
    """
    publish_raw(warehouse, namespaces.raw)
    _create_mart_views(warehouse, namespaces.marts, _live_sources(namespaces))
    log.info("published %d marts over %s", len(MART_NAMES), warehouse.location)


def publish_marts(
    warehouse: Warehouse, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Run `publish_catalog` and return the report from `validate_live_marts`."""
    publish_catalog(warehouse, namespaces)
    return validate_live_marts(warehouse, namespaces)


def validate_live_marts(
    warehouse: Warehouse, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Run the validation checks against the live views, then store and return the report.

    Several checks read the same few columns of the current boardings and payments. These are cached during
    validation, and Spark reuses the cache in the views' query plans, so each table is deduplicated only once.
    """
    shared_views = {BOARDINGS: "boarding_lines", PAYMENTS: "payment_lines"}
    records = {
        entity: warehouse.spark.sql(
            views.statement(
                shared_views.get(entity, entity.name), _live_sources(namespaces)
            )
        )
        for entity in MART_ENTITIES
    }
    cached = [
        records[entity].persist(StorageLevel.DISK_ONLY) for entity in shared_views
    ]
    try:
        return _store_validation_report(warehouse, namespaces.marts, records)
    finally:
        for df in cached:
            df.unpersist()


def create_session_views(tables: RawTables, entities: Sequence[Entity]) -> None:
    """Register the marts, `raw_<table>` and `current_<table>` as temporary views over the current snapshot."""
    marts = Marts(tables)
    temp_views = {
        **{entity.raw_name: tables.history(entity) for entity in entities},
        **{f"current_{entity.name}": tables.current(entity) for entity in entities},
        **{name: marts.named(name) for name in MART_NAMES},
    }
    for name, df in temp_views.items():
        df.createOrReplaceTempView(name)


def export_marts(raw: RawTables, warehouse: Warehouse, database: str = "marts") -> None:
    """Fully materialize each mart from `raw`, and point the permanent view `<database>.<mart>` at it.

    This serves readers who have no access to the raw tables. All marts are written before any view is replaced.
    """
    tables = {name: warehouse.table(f"exports/{name}") for name in MART_NAMES}
    # Open all raw tables once, up front, so that every mart reads the same snapshot despite concurrent loads.
    marts = Marts(RawFrames({entity: raw.history(entity) for entity in MART_ENTITIES}))

    def write_mart(name: str) -> None:
        row_count = tables[name].overwrite(marts.named(name))
        log.info("exported %d rows of %s", row_count, name)

    for group in EXPORT_ORDER:
        map_concurrently(warehouse.spark, write_mart, group)
        for name in group:
            marts.substitute(name, tables[name].read())
    map_concurrently(
        warehouse.spark, write_mart, set(MART_NAMES).difference(*EXPORT_ORDER)
    )
    _create_mart_views(
        warehouse,
        database,
        {name: catalog.scan_statement(table) for name, table in tables.items()},
    )


def export_updated_marts(warehouse: Warehouse, database: str = "marts") -> None:
    """Incrementally update the materialized marts from the latest loads, and point the permanent views at them.

    No data is copied. Every other mart is a projection, small aggregation or route lookup over a materialized one.
    """
    sources = {
        name: catalog.scan_statement(table)
        for name, table in update_all(warehouse).items()
    }
    _create_mart_views(warehouse, database, sources | views.STORED_MART_PROJECTIONS)


def validate_exported_marts(warehouse: Warehouse, database: str = "marts") -> DataFrame:
    """Run the validation checks against the views from `export_updated_marts`, then store and return the report."""
    return _store_validation_report(
        warehouse,
        database,
        {e: Ledger(warehouse, e).current.read() for e in MART_ENTITIES},
    )


def view_totals(spark: SparkSession, views_by_label: Mapping[str, str]) -> DataFrame:
    """Return each view's `label`, `row_count` and total `amount` (null if it has no amount column)."""

    def aggregate_view(label: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {views_by_label[label]}")
        amount = next(
            (money_total(name) for name in AMOUNT_COLUMNS if name in df.columns),
            F.lit(None),
        )
        return df.agg(F.lit(label), F.count("*"), amount.cast(MONEY_TOTAL)).toDF(
            "label", "row_count", "amount"
        )

    return union_by_name(map_concurrently(spark, aggregate_view, views_by_label))


def _live_sources(namespaces: Namespaces) -> dict[str, str]:
    return {
        e.name: f"SELECT * FROM {catalog.quoted(namespaces.raw, f'current_{e.name}')}"
        for e in MART_ENTITIES
    }


def _create_mart_views(
    warehouse: Warehouse, database: str, sources: Mapping[str, str]
) -> None:
    def create_view(name: str) -> None:
        catalog.create_view(
            warehouse.spark,
            catalog.quoted(database, name),
            views.statement(name, sources),
        )

    warehouse.create_database(database)
    map_concurrently(warehouse.spark, create_view, MART_NAMES)


def _store_validation_report(
    warehouse: Warehouse, database: str, records: Mapping[Entity, DataFrame]
) -> DataFrame:
    mart_names = ["trip_operations_summary", "daily_revenue", "payment_status_summary"]
    marts = [
        warehouse.spark.table(catalog.quoted(database, name)) for name in mart_names
    ]
    report = warehouse.table(REPORT_TABLE)
    report.overwrite(validation_report(records, *marts))
    log.info("stored the validation report at %s", report.location)
    return report.read().orderBy("check_name", F.desc("records"), "payment_status")
