"""Tests for compaction, purges, upserts and incremental updates of materialized marts."""

from datetime import timedelta
from pathlib import Path

import pytest

from farelake.errors import CommitError
from farelake.marts import MART_NAMES, Marts
from farelake.plans import (
    dimensions,
    incremental,
    ledger,
    maintenance,
    publish,
    queries,
    retention,
)
from farelake.plans.extract import import_history
from farelake.schemas import BOARDINGS, MART_ENTITIES, PAYMENTS, TRAFFIC_ENTITIES, TRIPS
from farelake.sources import RawFrames, StoredTable, TableFolder
from tests.awkward import write_tables
from tests.compare import assert_same_rows, corrupt_input_files, physical_plan
from tests.rows import InMemoryTables, at, boarding, make_df, payment, trip, values


@pytest.fixture
def load(spark, warehouse):
    """Return a function that appends test rows to the warehouse as its next load."""

    def append_load(**rows_by_table):
        load_seq = warehouse.next_load_seq()
        batches = {
            name: [{**row, "load_seq": load_seq} for row in rows]
            for name, rows in rows_by_table.items()
        }
        entities = [
            entity for entity in TRAFFIC_ENTITIES if entity.name in rows_by_table
        ]
        import_history(InMemoryTables(spark, **batches), warehouse, entities)

    return append_load


def test_compaction_preserves_mart_results_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    import_history(source, warehouse, [PAYMENTS])
    next_load_seq = warehouse.next_load_seq()
    key_count = source.current(PAYMENTS).count()

    first_run = maintenance.compact(warehouse, PAYMENTS)
    second_run = maintenance.compact(warehouse, PAYMENTS)

    assert first_run == maintenance.Compaction(
        source.history(PAYMENTS).count(), key_count
    )
    assert second_run == maintenance.Compaction(key_count, key_count)
    assert warehouse.next_load_seq() == next_load_seq
    assert_same_rows(Marts(warehouse).daily_revenue, Marts(source).daily_revenue)


def test_compaction_aborts_if_a_key_would_be_lost(warehouse, load, monkeypatch):
    load(payment_transactions=[payment("a"), payment("b")])
    monkeypatch.setattr(
        maintenance, "latest_version", lambda df, entity: df.filter("id = 'a'")
    )

    with pytest.raises(CommitError, match="would lose"):
        maintenance.compact(warehouse, PAYMENTS)

    assert values(warehouse.history(PAYMENTS), "id") == [("a",), ("b",)]


def test_purge_preserves_unrelated_duplicates_and_logs_deleted_boardings(
    spark, warehouse, load
):
    load(
        boarding_records=[
            boarding("kept", "A"),
            boarding("kept", "A"),
            boarding("gone", "A"),
        ]
    )
    load(boarding_records=[boarding("gone", "B")])
    source = InMemoryTables(
        spark, boarding_records=[boarding("kept", "A", created_at=None)]
    )

    first_purge_df, second_purge_df = (
        maintenance.purge_hard_deletes(source, warehouse) for _ in range(2)
    )

    purge_log_df = warehouse.table(maintenance.PURGE_LOG_TABLE).read()
    assert (
        values(first_purge_df)
        == values(purge_log_df)
        == [("gone", "B", "alighted", 2, 2)]
    )
    assert values(second_purge_df) == []
    assert values(warehouse.history(BOARDINGS), "id") == [("kept",), ("kept",)]


def test_purge_rewrites_only_loads_containing_deleted_boardings(spark, warehouse, load):
    load(boarding_records=[boarding("a", "t")])
    load(boarding_records=[boarding("b", "t"), boarding("gone", "t")])
    unaffected_folder, affected_folder = warehouse.raw(BOARDINGS).commit.folders
    source = InMemoryTables(
        spark, boarding_records=[boarding("a", "t"), boarding("b", "t")]
    )

    maintenance.purge_hard_deletes(source, warehouse)

    table = warehouse.raw(BOARDINGS)
    assert unaffected_folder in table.commit.folders and table.unused_folders() == [
        table.folder_path(affected_folder)
    ]
    assert values(table.read(), "id") == [("a",), ("b",)]


def test_purge_aborts_on_incomplete_source(spark, warehouse, load):
    load(boarding_records=[boarding("a", "t"), boarding("b", "t")])
    with pytest.raises(CommitError, match="is the source whole"):
        maintenance.purge_hard_deletes(InMemoryTables(spark), warehouse, max_share=0.5)
    assert warehouse.history(BOARDINGS).count() == 2


def test_trip_upsert_replaces_entire_rows_and_is_idempotent(spark, warehouse):
    def upsert(*trips):
        batch_df = make_df(spark, TRIPS.raw_schema, list(trips)).drop("load_seq")
        return dimensions.upsert_current_trips(warehouse, warehouse, batch_df)

    upsert(*(trip(key, bus_id="old", updated_at=at(5)) for key in "abc"))
    batch = [
        trip("a", created_at=at(20), updated_at=at(5)),
        trip("b", updated_at=at(4)),
        trip("d"),
    ]
    merged_df = upsert(*batch)

    assert values(merged_df, "id", "bus_id", "action") == [
        ("a", None, "replaced"),
        ("b", "old", "stale"),
        ("c", "old", "untouched"),
        ("d", None, "inserted"),
    ]
    assert_same_rows(upsert(*batch).drop("action"), merged_df.drop("action"))


def test_daily_revenue_rewrites_only_changed_date_partitions(warehouse, load):
    initial_rows = [payment(str(day), created_at=at(day)) for day in (1, 2, 3)]
    updates = [
        initial_rows[0],
        {**initial_rows[1], "status": "REFUNDED"},
        payment("3", created_at=at(4)),
    ]
    load(payment_transactions=initial_rows)
    incremental.update_daily_revenue(warehouse)
    unchanged_folder = incremental.daily_revenue_table(warehouse).commit.folders[0]

    load(payment_transactions=updates)
    assert incremental.update_daily_revenue(warehouse) == 3
    assert incremental.update_daily_revenue(warehouse) == 0
    load(payment_transactions=updates)
    assert incremental.update_daily_revenue(warehouse) == 0

    mart = incremental.daily_revenue_table(warehouse)
    assert [folder[-10:] for folder in mart.commit.folders] == [
        "2026-04-01",
        "2026-04-04",
    ]
    assert unchanged_folder in mart.commit.folders
    assert_same_rows(mart.read(), Marts(warehouse).daily_revenue)


def test_trip_operations_recomputes_only_affected_trips_across_multiple_loads(
    warehouse, load
):
    load(
        trips=[
            trip(key)
            for key in ("left", "joined", "refund-1", "refund-2", "edited", "quiet")
        ],
        payment_transactions=[payment("pass"), payment("fare")],
        boarding_records=[
            boarding("moves", "left"),
            boarding("1", "refund-1", "pass"),
            boarding("2", "refund-2", "pass"),
            boarding("early", "new", "fare"),
            boarding("3", "quiet", "fare"),
        ],
    )
    assert incremental.update_trip_operations(warehouse) == 6

    load(
        boarding_records=[
            boarding("moves", "joined"),
            boarding("3", "quiet", "fare", seat_number="4"),
        ]
    )
    load(payment_transactions=[payment("pass", status="REFUNDED"), payment("fare")])
    load(trips=[trip("new"), trip("edited", status="cancelled"), trip("quiet")])

    assert incremental.update_trip_operations(warehouse) == 6
    assert incremental.update_trip_operations(warehouse) == 0
    mart_df = incremental.trip_operations_table(warehouse).read()
    assert mart_df.count() == 7
    assert_same_rows(mart_df, Marts(warehouse).trip_operations_summary)


def test_incremental_load_skips_processed_raw_rows_and_preserves_other_partitions(
    spark, warehouse, load
):
    def load_paid_trip(day, amount):
        key = f"day {day}"
        fields = {"created_at": at(day)}
        ride = boarding(key, key, key, onboarded_at=at(day), **fields)
        load(
            trips=[trip(key, **fields)],
            boarding_records=[ride],
            payment_transactions=[payment(key, amount, **fields)],
        )

    def get_first_trip_partitions():
        folders = (
            folder
            for name in warehouse.table_names()
            for folder in warehouse.table(name).commit.folders
        )
        return {
            folder
            for folder in folders
            if folder.endswith(("2026-03-30", "2026-04-01"))
        }

    for day, amount in [(1, 5), (1, 10), (20, 20)]:
        load_paid_trip(day, amount)
    publish.export_updated_marts(warehouse, "hourly")
    initial_partitions = get_first_trip_partitions()
    for entity in TRAFFIC_ENTITIES:
        corrupt_input_files(warehouse.history(entity))

    load_paid_trip(20, 300)
    publish.export_updated_marts(warehouse, "hourly")

    assert (
        len(initial_partitions) == 7
        and get_first_trip_partitions() == initial_partitions
    )
    assert values(
        spark.table("hourly.route_performance_summary"), "linked_trip_revenue"
    ) == [(10,), (300,)]
    assert ("raw_trips", 2) in values(
        publish.validate_exported_marts(warehouse, "hourly"), "check_name", "records"
    )


def test_reloaded_duplicates_emit_no_changes_and_are_not_rewritten(warehouse, load):
    duplicates = [payment("early"), payment("neighbour", created_at=at(20))]
    load(payment_transactions=[*duplicates, payment("corrected", created_at=at(20))])
    first_commit = ledger.Ledger(warehouse, PAYMENTS).advance().current.commit

    load(payment_transactions=[*duplicates, payment("corrected", 5, created_at=at(20))])
    payment_ledger = ledger.Ledger(warehouse, PAYMENTS).advance()

    assert values(payment_ledger.changes_since(first_commit.number), "id", "sign") == [
        ("corrected", -1),
        ("corrected", 1),
    ]
    assert [
        folder[-10:]
        for folder in first_commit.folders
        if folder in payment_ledger.current.commit.folders
    ] == ["2026-03-30"]
    assert values(payment_ledger.current.read(), "id", "amount") == [
        ("corrected", 5),
        ("early", 100),
        ("neighbour", 100),
    ]


@pytest.mark.parametrize("arrivals", [[[1], [3], [2]], [[1], [2, 3]]])
def test_duplicate_with_higher_load_seq_wins_version_tie_regardless_of_arrival_order(
    warehouse, table, arrivals
):
    loads = {
        1: [payment("a")],
        2: [payment("a", 5), payment("b", 7)],
        3: [payment("a")],
    }
    for load_seqs in arrivals:
        rows = [
            {**row, "load_seq": load_seq}
            for load_seq in load_seqs
            for row in loads[load_seq]
        ]
        warehouse.append_raw(PAYMENTS, table(PAYMENTS, *rows))
        payment_ledger = ledger.Ledger(warehouse, PAYMENTS).advance()

    assert values(payment_ledger.current.read(), "id", "amount") == [
        ("a", 100),
        ("b", 7),
    ]


def test_expiry_removes_fingerprints_of_redacted_names_from_ledger(warehouse, load):
    def get_ledger_folders():
        boarding_ledger = ledger.Ledger(warehouse, BOARDINGS)
        return {
            table.folder_path(folder)
            for table in (boarding_ledger.current, boarding_ledger.changes)
            for folder in table.commit.folders
        }

    for key in "ab":
        load(boarding_records=[boarding(key, "t", "p", passenger_name=f"rider {key}")])
        pii_fingerprints = set(
            values(
                ledger.Ledger(warehouse, BOARDINGS).advance().current.read(),
                "fingerprint",
            )
        )
    pii_folders = get_ledger_folders()

    boarding_expiry, _ = retention.expire_rider_details(
        warehouse, timedelta(days=1), at(20)
    )

    assert pii_folders <= set(
        boarding_expiry.superseded_folders
    ) and pii_folders.isdisjoint(get_ledger_folders())
    redacted_fingerprints = values(
        ledger.Ledger(warehouse, BOARDINGS).current.read(), "fingerprint"
    )
    assert len(redacted_fingerprints) == 2 and pii_fingerprints.isdisjoint(
        redacted_fingerprints
    )


def test_mart_lagging_beyond_change_retention_is_rebuilt(warehouse, load, monkeypatch):
    monkeypatch.setattr(ledger, "KEPT_ADVANCES", 1)
    load(payment_transactions=[payment("a")])
    incremental.update_payment_status(warehouse)
    for key in "bc":
        load(payment_transactions=[payment(key)])
        ledger.Ledger(warehouse, PAYMENTS).advance()

    incremental.update_payment_status(warehouse)

    assert values(incremental.payment_status_table(warehouse).read()) == [
        ("successful", 3, 300)
    ]


def test_changes_written_before_crash_are_applied_exactly_once(
    warehouse, load, monkeypatch
):
    load(payment_transactions=[payment("a")])
    incremental.update_payment_status(warehouse)
    load(payment_transactions=[payment("b")])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(StoredTable, "replace_parts", None)
        incremental.update_payment_status(warehouse)

    incremental.update_payment_status(warehouse)

    assert values(incremental.payment_status_table(warehouse).read()) == [
        ("successful", 2, 200)
    ]


def test_expiry_redacts_pii_in_all_versions_unless_one_is_recent(warehouse, load):
    # Synthetic rider data, not a real person.
    pii_fields = {"user_id": "u", "passenger_name": "Amara"}
    old_rows = [boarding(key, "t", **pii_fields) for key in ("old", "old", "revived")]
    load(
        boarding_records=[
            *old_rows,
            boarding("undated", "t", created_at=None, **pii_fields),
        ]
    )
    load(
        boarding_records=[
            boarding(
                "revived", "t", created_at=at(10), updated_at=at(1, 0), **pii_fields
            )
        ]
    )
    warehouse.take_snapshot(BOARDINGS)
    _, recent_folder = warehouse.raw(BOARDINGS).commit.folders

    (first_run, _), (second_run, _) = (
        retention.expire_rider_details(warehouse, timedelta(days=5), at(15))
        for _ in range(2)
    )

    assert [(run.expired_ids, run.changed_rows) for run in (first_run, second_run)] == [
        (2, 3),
        (2, 0),
    ]
    expected = [("old", None, None), ("revived", "u", "Amara"), ("undated", None, None)]
    assert values(warehouse.history(BOARDINGS), "id", *pii_fields) == [
        expected[index] for index in (0, 0, 1, 1, 2)
    ]
    assert (
        values(warehouse.snapshot_table(BOARDINGS).read(), "id", *pii_fields)
        == expected
    )
    assert (
        recent_folder in warehouse.raw(BOARDINGS).commit.folders
        and len(second_run.superseded_folders) == 2
    )


def test_expiry_dry_run_leaves_no_pii_in_output_files(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, raw_boarding_records=[boarding("old", "t", user_id="u")]
    )

    output_file = queries.expire_rider_details(spark, tables_dir).inputFiles()[0]

    all_files_df = spark.read.parquet(
        str(Path(output_file.removeprefix("file:")).parents[1]),
        recursiveFileLookup=True,
    )
    assert values(all_files_df, "id", "user_id") == [("old", None)]


def test_history_compaction_does_not_force_mart_rebuild(warehouse, load):
    load(trips=[trip("a")])
    load(trips=[trip("a"), trip("b")])
    incremental.update_trip_operations(warehouse)

    warehouse.merge_raw_appends(TRIPS, at_least=2)
    maintenance.compact(warehouse, TRIPS)
    load(trips=[trip("b"), trip("c")])

    assert incremental.update_trip_operations(warehouse) == 1
    assert values(incremental.trip_operations_table(warehouse).read(), "trip_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_purge_propagates_to_materialized_mart(spark, warehouse, load):
    load(
        trips=[trip("t")],
        boarding_records=[boarding("kept", "t"), boarding("gone", "t")],
    )
    incremental.update_trip_operations(warehouse)

    maintenance.purge_hard_deletes(
        InMemoryTables(spark, boarding_records=[boarding("kept", "t")]), warehouse
    )
    incremental.update_trip_operations(warehouse)

    assert values(
        incremental.trip_operations_table(warehouse).read(),
        "calculated_passenger_count",
    ) == [(1,)]


def test_exported_marts_match_full_rebuild_after_out_of_order_loads(
    spark, warehouse, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    for predicate in ("hash(load_seq) >= 0", "hash(load_seq) < 0"):
        batch = RawFrames(
            {
                entity: source.history(entity).filter(predicate)
                for entity in MART_ENTITIES
            }
        )
        import_history(batch, warehouse, MART_ENTITIES)
        publish.export_updated_marts(warehouse, "updated")

    expected_marts = Marts(source)
    for name in MART_NAMES:
        assert_same_rows(spark.table(f"updated.{name}"), expected_marts.named(name))


def test_pinned_warehouse_excludes_later_loads(warehouse, load):
    load(payment_transactions=[payment("a")])
    pinned_warehouse = warehouse.pinned([PAYMENTS])
    load(payment_transactions=[payment("b")])

    def update_and_read_mart(source_warehouse):
        incremental.update_payment_status(source_warehouse)
        return values(incremental.payment_status_table(warehouse).read())

    assert update_and_read_mart(pinned_warehouse) == [("successful", 1, 100)]
    assert update_and_read_mart(warehouse) == [("successful", 2, 200)]


def test_snapshot_avoids_shuffle_without_changing_current_rows(spark, warehouse, load):
    def get_current_rows():
        return values(warehouse.current(BOARDINGS), "id", "trip_id")

    load(
        boarding_records=[
            boarding(key, "A", updated_at=at(5))
            for key in ("idle", "moved", "stale", "stale")
        ]
    )
    assert warehouse.take_snapshot(BOARDINGS) == 3
    assert "Exchange" not in physical_plan(warehouse.current(BOARDINGS))

    load(
        boarding_records=[
            boarding("moved", "B", updated_at=at(5)),
            boarding("stale", "B"),
            boarding("new", "B"),
        ]
    )
    assert get_current_rows() == [
        ("idle", "A"),
        ("moved", "B"),
        ("new", "B"),
        ("stale", "A"),
    ]
    assert warehouse.keys(BOARDINGS).count() == warehouse.take_snapshot(BOARDINGS) == 4

    maintenance.purge_hard_deletes(
        InMemoryTables(spark, boarding_records=[boarding("moved", "B")]), warehouse
    )
    assert get_current_rows() == [("moved", "B")]
