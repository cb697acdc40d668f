"""Dry runs of the write jobs against a directory of source and raw tables.

Each job runs on its own copy of the raw tables with the default cutoff, and returns its output.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.defaults import CUTOFF, SNAPSHOT_TIME
from farelake.marts import MART_NAMES
from farelake.operators.joins import union_by_name
from farelake.plans import (
    dimensions,
    extract,
    facts,
    incremental,
    maintenance,
    publish,
    retention,
    validation,
)
from farelake.plans.drill import run_restart_drill
from farelake.plans.refresh import refresh
from farelake.plans.sandbox import (
    create_empty_warehouse,
    trial_namespaces,
    allocate_namespaces,
    copy_warehouse,
)
from farelake.schemas import (
    BOARDINGS,
    BUSES,
    ENTITIES,
    MART_ENTITIES,
    PAYMENTS,
    ROUTES,
    TRAFFIC_ENTITIES,
    TRIPS,
    Entity,
)
from farelake.scratch import scratch_folder
from farelake.session import apply_default_settings, single_machine_settings
from farelake.sources import TableFolder, Warehouse

# A cutoff after the snapshot time, at which only full-load tables return rows.
LATER_CUTOFF = datetime(2026, 6, 1)


def _extract_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    source = TableFolder(spark, data_dir)
    warehouse = copy_warehouse(source, entity)
    return extract.extract(source, warehouse, [entity], CUTOFF, SNAPSHOT_TIME).rows(
        warehouse, entity
    )


def _count_mart_rows(spark: SparkSession, database: str) -> DataFrame:
    totals = publish.view_totals(
        spark, {name: f"{database}.{name}" for name in MART_NAMES}
    )
    return totals.select(F.col("label").alias("mart_name"), "row_count")


def _fresh_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    apply_default_settings(session, single_machine_settings(session))
    return session


def extract_boarding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the boardings that changed after the cutoff."""
    return _extract_entity(spark, data_dir, BOARDINGS)


def extract_payment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments that changed after the cutoff, with their version timestamps."""
    return _extract_entity(spark, data_dir, PAYMENTS)


def extract_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips that changed at or after the cutoff, with their version timestamps."""
    return _extract_entity(spark, data_dir, TRIPS)


def extract_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all routes, with their stage lists and endpoints as JSON strings."""
    return _extract_entity(spark, data_dir, ROUTES)


def extract_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all buses. A refresh skips this table because no mart reads it."""
    return _extract_entity(spark, data_dir, BUSES)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, publish and validate, then return the validation report."""
    source = TableFolder(spark, data_dir)
    with trial_namespaces(spark) as namespaces:
        return refresh(
            source,
            copy_warehouse(source, *MART_ENTITIES),
            CUTOFF,
            SNAPSHOT_TIME,
            names=namespaces,
        ).report


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure after two appends, rerun the refresh, and return the published daily operations."""
    source = TableFolder(spark, data_dir)
    with trial_namespaces(spark) as namespaces:
        run_restart_drill(
            source,
            copy_warehouse(source, *MART_ENTITIES),
            CUTOFF,
            SNAPSHOT_TIME,
            namespaces,
        )
        return spark.sql(f"SELECT * FROM {namespaces.marts}.daily_operations_summary")


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the permanent mart views without loading, and return the row count of each view."""
    with trial_namespaces(spark) as namespaces:
        publish.publish_marts(
            copy_warehouse(TableFolder(spark, data_dir), *MART_ENTITIES), namespaces
        )
        return _count_mart_rows(spark, namespaces.marts)


def live_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `raw` and `marts` once, and return each view's totals as seen by new sessions before and after a load."""
    source = TableFolder(spark, data_dir)
    warehouse = copy_warehouse(source, *MART_ENTITIES)
    with trial_namespaces(spark) as namespaces:
        views = {
            f"raw.{entity.name}": f"{namespaces.raw}.{entity.name}"
            for entity in MART_ENTITIES
        }
        views |= {f"marts.{name}": f"{namespaces.marts}.{name}" for name in MART_NAMES}
        publish.publish_catalog(warehouse, namespaces)
        before = {
            label: count
            for label, count, _ in publish.view_totals(
                _fresh_session(spark), views
            ).collect()
        }
        extract.extract(source, warehouse, MART_ENTITIES, CUTOFF, SNAPSHOT_TIME)
        reader_session = _fresh_session(spark)
        after = publish.view_totals(reader_session, views).collect()
        publish.validate_live_marts(
            Warehouse(reader_session, warehouse.location), namespaces
        )
    return spark.createDataFrame(
        [(label, before[label], count, amount) for label, count, amount in after],
        "object_name string, rows_before bigint, rows_after bigint, amount_after decimal(28,2)",
    )


def boarding_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ride with its trip, route, bus and allocated revenue, and read the fact table through its view."""
    with trial_namespaces(spark) as namespaces:
        return facts.store_boarding_facts(
            TableFolder(spark, data_dir),
            create_empty_warehouse(spark),
            namespaces.marts,
        )


def expire_rider_details(
    spark: SparkSession, data_dir: str, retention_days: float = 30.0
) -> DataFrame:
    """Redact passenger names and user IDs past the retention period, and return those fields per stored version."""
    scratch_dir = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, scratch_dir.path)
    extract.import_history(
        TableFolder(spark, data_dir), warehouse, list(retention.RIDER_DETAILS)
    )
    for expiry in retention.expire_rider_details(
        warehouse, timedelta(days=retention_days), SNAPSHOT_TIME
    ):
        # This run created the entire warehouse copy, so it can safely delete the superseded files.
        for path in expiry.superseded_folders:
            scratch_dir.discard(path.removeprefix(f"{warehouse.location}/"))
    history = union_by_name(
        warehouse.history(entity).select(
            F.lit(entity.raw_name).alias("table_name"), "id", "load_seq", *pii_cols
        )
        for entity, pii_cols in retention.RIDER_DETAILS.items()
    )
    counts = history.groupBy(*history.columns).agg(F.count("*").alias("copies"))
    return counts.select(
        "table_name", "id", "load_seq", "copies", "user_id", "passenger_name"
    )


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts behind permanent views in a new database, and return the row count of each view."""
    database = allocate_namespaces().marts
    publish.export_marts(
        TableFolder(spark, data_dir), create_empty_warehouse(spark), database
    )
    return _count_mart_rows(spark, database)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all marts, refresh them incrementally, and return the validation report."""
    source = TableFolder(spark, data_dir)
    database = allocate_namespaces().marts
    warehouse = copy_warehouse(source, *MART_ENTITIES)
    publish.export_updated_marts(warehouse, database)
    return refresh(
        source, warehouse, CUTOFF, SNAPSHOT_TIME, only_changes=True, export_to=database
    ).report


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full source, with no cutoff, to backfill rows that earlier loads missed, and return those rows."""
    source = TableFolder(spark, data_dir)
    warehouse = copy_warehouse(source, *TRAFFIC_ENTITIES)
    load = extract.extract(
        source, warehouse, TRAFFIC_ENTITIES, None, SNAPSHOT_TIME, only_changes=True
    )
    return union_by_name(
        load.rows(warehouse, entity).select(
            F.lit(entity.name).alias("table_name"),
            F.col("id").alias("record_id"),
            entity.version.alias("version"),
        )
        for entity in TRAFFIC_ENTITIES
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into an empty warehouse, load again at a later cutoff, and report the row counts of each load."""
    source = TableFolder(spark, data_dir)
    cutoffs = [CUTOFF, LATER_CUTOFF]
    return extract.load_report(
        source, create_empty_warehouse(spark), ENTITIES, cutoffs, SNAPSHOT_TIME
    )


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each raw table from its high watermark minus the lookback window."""
    source = TableFolder(spark, data_dir)
    return extract.incremental_extract(
        source, copy_warehouse(source, *TRAFFIC_ENTITIES), SNAPSHOT_TIME
    )


def validated_payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payments, quarantine the rest, and return the validation result for each."""
    source = TableFolder(spark, data_dir, exact_types=True)
    return validation.validated_payment_load(
        source, create_empty_warehouse(spark), CUTOFF, SNAPSHOT_TIME
    ).verdicts


def snapshot_current_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the boardings, run another load, and return the current boardings as reports would read them."""
    source = TableFolder(spark, data_dir)
    warehouse = copy_warehouse(source, BOARDINGS)
    warehouse.take_snapshot(BOARDINGS)
    extract.extract(source, warehouse, [BOARDINGS], CUTOFF, SNAPSHOT_TIME)
    return warehouse.current(BOARDINGS).drop("load_seq")


def compact_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop superseded and duplicate payment rows, and return the compacted table."""
    warehouse = copy_warehouse(TableFolder(spark, data_dir), PAYMENTS)
    maintenance.compact(warehouse, PAYMENTS)
    return warehouse.history(PAYMENTS)


def purge_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the boardings deleted at the source, and return one row per purged boarding."""
    source = TableFolder(spark, data_dir)
    return maintenance.purge_hard_deletes(source, copy_warehouse(source, BOARDINGS))


def upsert_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current trips, upsert the next extract, and return each trip with its merge outcome."""
    source = TableFolder(spark, data_dir)
    batch = extract.with_version_ts(source.read(TRIPS, CUTOFF), TRIPS, SNAPSHOT_TIME)
    return dimensions.upsert_current_trips(source, create_empty_warehouse(spark), batch)


def route_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each route version with its validity period (SCD Type 2)."""
    history = TableFolder(spark, data_dir).history(ROUTES)
    return dimensions.store_route_versions(history, create_empty_warehouse(spark))


def incremental_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily revenue, load payments, and update only the affected date partitions."""
    source = TableFolder(spark, data_dir)
    warehouse = copy_warehouse(source, PAYMENTS)
    incremental.update_daily_revenue(warehouse)
    extract.extract(source, warehouse, [PAYMENTS], CUTOFF, SNAPSHOT_TIME)
    incremental.update_daily_revenue(warehouse)
    return incremental.daily_revenue_table(warehouse).read()


def incremental_trip_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the per-trip mart, load its three input tables, and recompute only the affected trips."""
    source = TableFolder(spark, data_dir)
    warehouse = copy_warehouse(source, *TRAFFIC_ENTITIES)
    incremental.update_trip_operations(warehouse)
    extract.extract(source, warehouse, TRAFFIC_ENTITIES, CUTOFF, SNAPSHOT_TIME)
    incremental.update_trip_operations(warehouse)
    return incremental.trip_operations_table(warehouse).read()
