"""Test extraction, publishing, and recovery from failed runs."""

from datetime import datetime, timedelta

import pytest

from farelake.defaults import CUTOFF, SNAPSHOT_TIME
from farelake.errors import CommitError, SourceError
from farelake.marts import MART_NAMES, Marts
from farelake.plans import maintenance, publish, validation
from farelake.plans.extract import (
    extract,
    import_history,
    incremental_extract,
    next_cutoff,
    next_cutoffs,
)
from farelake.plans.refresh import refresh
from farelake.schemas import (
    BOARDINGS,
    BUSES,
    ENTITIES,
    MART_ENTITIES,
    PAYMENTS,
    ROUTES,
    TRIPS,
)
from farelake.sources import TableFolder, Warehouse, catalog
from tests.compare import assert_same_rows, corrupt_input_files
from tests.rows import InMemoryTables, at, boarding, payment, route, trip, values

ONE_PAID_RIDE = {
    "boarding_records": [boarding("b", "t", "p")],
    "payment_transactions": [payment("p")],
    "trips": [trip("t", route_id="r")],
    "routes": [route("r")],
}
EXPECTED_REPORT_ROWS = [
    ("daily_revenue", None, None, None, 100),
    ("payment_status_summary", "successful", 1, None, 100),
    ("raw_boarding_records", None, 1, None, None),
    ("raw_payment_transactions", None, 1, None, None),
    ("raw_routes", None, 1, None, None),
    ("raw_trips", None, 1, None, None),
    ("trip_operations_summary", None, 1, 1, 100),
]


class FailingTripsSource(InMemoryTables):
    def read(self, entity, cutoff=None):
        df = super().read(entity, cutoff).repartition(2)
        return (
            df.filter("assert_true(rand() < 0, 'connection lost') IS NULL")
            if entity is TRIPS
            else df
        )


@pytest.mark.parametrize(
    ("created_at", "loaded"),
    [
        (CUTOFF + timedelta(microseconds=1), ENTITIES),
        (CUTOFF, (TRIPS, ROUTES, BUSES)),
        (None, (ROUTES, BUSES)),
    ],
)
def test_extract_applies_per_table_cutoff_rules(spark, warehouse, created_at, loaded):
    source = InMemoryTables(
        spark, **{e.name: [{e.key: "k", "created_at": created_at}] for e in ENTITIES}
    )

    load = extract(source, warehouse, ENTITIES, CUTOFF, SNAPSHOT_TIME)

    assert load.rows_loaded == {entity: int(entity in loaded) for entity in ENTITIES}
    assert values(warehouse.history(BUSES), "version_ts") == [
        (created_at or SNAPSHOT_TIME,)
    ]


def test_extract_appends_with_next_global_load_seq(spark, warehouse):
    source = InMemoryTables(
        spark, routes=[route("r", load_seq=40)], trips=[trip("t", load_seq=3)]
    )
    import_history(source, warehouse, MART_ENTITIES)

    extract(source, warehouse, [TRIPS], CUTOFF, SNAPSHOT_TIME)

    assert values(warehouse.history(TRIPS), "load_seq") == [(3,), (41,)]


def test_missing_source_table_fails_refresh_before_any_write(spark, warehouse):
    with pytest.raises(SourceError, match="routes"):
        refresh(
            InMemoryTables(spark, missing=ROUTES, **ONE_PAID_RIDE),
            warehouse,
            CUTOFF,
            SNAPSHOT_TIME,
        )
    assert not warehouse.exists()


def test_failed_refresh_publishes_nothing_and_reruns_are_idempotent(spark, tmp_path):
    def run_refresh(source_cls):
        session = spark.newSession()
        namespaces = publish.Namespaces("restarted_raw", "restarted")
        source = source_cls(session, **ONE_PAID_RIDE)
        return refresh(
            source,
            Warehouse(session, str(tmp_path)),
            CUTOFF,
            SNAPSHOT_TIME,
            names=namespaces,
        )

    with pytest.raises(Exception, match="connection lost"):
        run_refresh(FailingTripsSource)

    warehouse = Warehouse(spark, str(tmp_path))
    assert [warehouse.history(entity).count() for entity in MART_ENTITIES] == [
        1,
        1,
        0,
        0,
    ]
    assert not spark.catalog.databaseExists("restarted")
    assert values(run_refresh(InMemoryTables).report) == EXPECTED_REPORT_ROWS
    assert values(run_refresh(InMemoryTables).report) == EXPECTED_REPORT_ROWS


def test_published_views_reflect_later_loads_and_compaction(spark, warehouse):
    def load_payments(*payments):
        # Use a new session and Warehouse instance to simulate a separate load job.
        session = spark.newSession()
        source = InMemoryTables(session, payment_transactions=list(payments))
        extract(
            source,
            Warehouse(session, warehouse.location),
            [PAYMENTS],
            CUTOFF,
            SNAPSHOT_TIME,
        )

    def query_revenue(session=spark):
        return values(
            session.sql("SELECT total_revenue FROM following.revenue_by_type")
        )

    namespaces = publish.Namespaces("following_raw", "following")
    publish.publish_marts(warehouse, namespaces)
    assert query_revenue() == []
    load_payments(payment("a"))
    assert query_revenue() == [(100,)]
    load_payments(payment("a", 70), payment("b", 5))
    assert query_revenue() == query_revenue(spark.newSession()) == [(75,)]
    publish.publish_catalog(warehouse, namespaces)
    assert spark.table("following_raw.payment_transactions").count() == 3
    maintenance.compact(warehouse, PAYMENTS)
    assert query_revenue() == [(75,)]
    assert spark.table("following_raw.payment_transactions").count() == 2


def test_live_views_are_permanent_and_match_marts_after_later_load(
    spark, warehouse, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    publish.publish_catalog(warehouse, publish.Namespaces("live_raw", "live"))
    import_history(source, warehouse, MART_ENTITIES)

    reader_session = spark.newSession()
    marts = Marts(source)
    for name in MART_NAMES:
        view = reader_session.catalog.getTable(f"live.{name}")
        assert view.tableType == "VIEW" and not view.isTemporary
        assert_same_rows(
            reader_session.sql(f"SELECT * FROM live.{name}"), marts.named(name)
        )


def test_exported_views_are_permanent_and_match_marts(spark, warehouse, awkward_dir):
    source = TableFolder(spark, awkward_dir)
    publish.export_marts(source, warehouse, "exported")

    reader_session = spark.newSession()
    marts = Marts(source)
    for name in MART_NAMES:
        assert not reader_session.catalog.getTable(f"exported.{name}").isTemporary
        assert_same_rows(reader_session.table(f"exported.{name}"), marts.named(name))


def test_permanent_raw_views_show_current_rows_and_reflect_later_loads(
    spark, warehouse, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    reader_session = spark.newSession()
    publish.publish_raw(warehouse, "raw_views", ENTITIES)
    assert reader_session.table("raw_views.trips").isEmpty()

    import_history(source, warehouse, ENTITIES)

    assert_same_rows(reader_session.table("raw_views.trips"), source.history(TRIPS))
    for entity in ENTITIES:
        assert_same_rows(
            reader_session.table(f"raw_views.current_{entity.name}"),
            source.current(entity),
        )


def test_rerun_recovers_from_missed_catalog_sync(spark, warehouse, monkeypatch):
    def load_trips():
        extract(
            InMemoryTables(spark, trips=[trip("t")]),
            warehouse,
            [TRIPS],
            CUTOFF,
            SNAPSHOT_TIME,
            only_changes=True,
        )

    table_name = warehouse.link(TRIPS)
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "sync", lambda table, name: None)
        load_trips()
    assert spark.table(table_name).count() == 0

    load_trips()
    assert spark.table(table_name).count() == 1


def test_changes_only_load_matches_full_load_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    full, changes_only = (
        Warehouse(spark, str(tmp_path / name)) for name in ("full", "lean")
    )
    for warehouse in (full, changes_only):
        import_history(source, warehouse, ENTITIES)
        extract(
            source,
            warehouse,
            ENTITIES,
            None,
            SNAPSHOT_TIME,
            only_changes=warehouse is changes_only,
        )

    for e in ENTITIES:
        assert_same_rows(
            changes_only.current(e).select(e.columns), full.current(e).select(e.columns)
        )
    rerun = extract(
        source, changes_only, ENTITIES, None, SNAPSHOT_TIME, only_changes=True
    )
    assert set(rerun.rows_loaded.values()) == {0}


def test_weekly_full_extracts_keep_revenue_date_of_undated_payment_until_it_changes(
    spark, warehouse
):
    def run_full_extract(day, amount):
        source = InMemoryTables(
            spark, payment_transactions=[payment("p", amount, created_at=None)]
        )
        load = extract(source, warehouse, [PAYMENTS], None, at(day), only_changes=True)
        return load.rows_loaded[PAYMENTS], values(
            Marts(warehouse).daily_revenue, "revenue_date", "total_revenue"
        )

    assert run_full_extract(1, 100) == (1, [(at(1).date(), 100)])
    assert run_full_extract(8, 100) == (0, [(at(1).date(), 100)])
    assert run_full_extract(15, 90) == (1, [(at(15).date(), 90)])


def test_hourly_refresh_detects_changes_in_any_column_without_reading_earlier_raw_files(
    spark, warehouse
):
    def run_refresh(**overrides):
        source = InMemoryTables(spark, **ONE_PAID_RIDE | overrides)
        return refresh(
            source,
            warehouse,
            CUTOFF,
            SNAPSHOT_TIME,
            only_changes=True,
            export_to="sealed_history",
        )

    run_refresh()
    for entity in MART_ENTITIES:
        corrupt_input_files(warehouse.history(entity))

    updated_boarding = boarding("b", "t", "p", seat_number="7")
    second_run = run_refresh(
        boarding_records=[updated_boarding], payment_transactions=[payment("p", 80)]
    )

    assert second_run.load.rows_loaded == {
        BOARDINGS: 1,
        PAYMENTS: 1,
        TRIPS: 0,
        ROUTES: 0,
    }
    assert values(
        spark.table("sealed_history.route_performance_summary"), "linked_trip_revenue"
    ) == [(80,)]


def test_next_cutoffs_use_load_metadata(spark, warehouse, monkeypatch):
    for rows in (
        [trip("a", updated_at=at(9))],
        [trip("b", updated_at=datetime(2999, 1, 1))],
    ):
        extract(InMemoryTables(spark, trips=rows), warehouse, [TRIPS], CUTOFF, at(10))
    assert next_cutoffs(warehouse, [TRIPS], at(5), timedelta(0)) == {TRIPS: at(1)}

    monkeypatch.setattr(warehouse, "history", pytest.fail)
    assert next_cutoffs(warehouse, [TRIPS], SNAPSHOT_TIME) == {TRIPS: at(7)}


def test_next_cutoff_ignores_future_timestamps(spark):
    rows = [
        trip("a", updated_at=at(9)),
        trip("b", created_at=at(10), updated_at=datetime(2999, 1, 1)),
    ]
    assert next_cutoff(
        InMemoryTables(spark, trips=rows).history(TRIPS), SNAPSHOT_TIME
    ) == at(8)
    assert next_cutoff(InMemoryTables(spark).history(TRIPS), SNAPSHOT_TIME) == CUTOFF


def test_failed_incremental_extract_does_not_advance_cutoff(spark, warehouse):
    import_history(
        InMemoryTables(spark, trips=[trip("old", created_at=at(5))]), warehouse, [TRIPS]
    )
    trips = [
        trip("old", created_at=at(5)),
        trip("late", created_at=at(4)),
        trip("new", created_at=at(20)),
    ]
    with pytest.raises(Exception, match="connection lost"):
        incremental_extract(
            FailingTripsSource(spark, trips=trips),
            warehouse,
            SNAPSHOT_TIME,
            entities=[TRIPS],
        )

    report_df = incremental_extract(
        InMemoryTables(spark, trips=trips), warehouse, SNAPSHOT_TIME, entities=[TRIPS]
    )

    assert values(report_df) == [("trips", at(3), 3, 2, 3)]


def test_validated_payments_are_routed_to_exactly_one_destination(
    spark, warehouse, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    load = validation.validated_payment_load(source, warehouse, CUTOFF, SNAPSHOT_TIME)
    validated_df = source.read(PAYMENTS).join(load.verdicts, "id")

    assert load.counts == dict(values(validated_df.groupBy("outcome").count()))
    loaded_df = validated_df.filter("outcome = 'loaded'").select(PAYMENTS.columns)
    assert_same_rows(warehouse.history(PAYMENTS).select(PAYMENTS.columns), loaded_df)

    validation.validated_payment_load(source, warehouse, CUTOFF, SNAPSHOT_TIME)
    quarantined_df = validated_df.filter("outcome = 'quarantined'").drop("outcome")
    assert_same_rows(
        warehouse.table(validation.QUARANTINE_TABLE).read(), quarantined_df
    )


def test_corrected_payment_is_removed_from_quarantine(spark, warehouse):
    def load_and_get_rejects(*payments):
        source = InMemoryTables(spark, payment_transactions=list(payments))
        validation.validated_payment_load(source, warehouse, CUTOFF, SNAPSHOT_TIME)
        return values(
            warehouse.table(validation.QUARANTINE_TABLE).read(), "id", "reason"
        )

    assert load_and_get_rejects(payment("a", -5), payment("b", None)) == [
        ("a", "negative_amount"),
        ("b", "no_amount"),
    ]
    assert load_and_get_rejects(payment("a", 5), payment("b", None)) == [
        ("b", "no_amount")
    ]
    assert values(warehouse.history(PAYMENTS), "id", "amount") == [("a", 5)]


def test_append_rejects_rows_with_missing_columns(spark, warehouse):
    with pytest.raises(SourceError, match="load_seq is missing"):
        warehouse.append_raw(BOARDINGS, InMemoryTables(spark).read(BOARDINGS))


def test_extract_rejects_entire_batch_with_null_key(spark, warehouse):
    with pytest.raises(SourceError, match="lack their key"):
        extract(
            InMemoryTables(spark, trips=[trip("t"), trip(None)]),
            warehouse,
            [TRIPS],
            CUTOFF,
            SNAPSHOT_TIME,
        )
    assert warehouse.history(TRIPS).isEmpty()


def test_append_rejects_duplicate_load_seq(spark, warehouse):
    df = InMemoryTables(spark, trips=[trip("t")]).history(TRIPS)
    load_seq = warehouse.next_load_seq()
    warehouse.append_raw(TRIPS, df, load_seq)
    with pytest.raises(CommitError, match="another job"):
        warehouse.append_raw(TRIPS, df, load_seq)
