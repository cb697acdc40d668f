"""Tests for live tables with out-of-order events, failures and late-arriving data."""

from pathlib import Path

import pytest
from farelake.schemas import BOARDINGS, PAYMENTS, TRIPS
from farelake.streaming import LIVE_TABLES
from farelake.streaming.live import ROCKSDB_STATE_SETTINGS, read_inbox
from farelake.streaming.marts import LiveDailyRevenue, LiveTripPassengerRevenue
from farelake.streaming.monitors import StageDemand, StuckPayments
from farelake.streaming.repeats import deduplicate_arrow_batches
from tests.awkward import write_tables
from tests.compare import assert_same_rows, corrupt_input_files
from tests.rows import at, boarding, make_df, payment, trip, values


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    """Provide a function that appends rows to the inbox, updates a live table and returns its contents."""

    def ingest(live_table, entity, *rows):
        make_df(spark, entity.raw_schema, list(rows)).write.mode("append").parquet(
            f"{inbox}/{entity.raw_name}"
        )
        live_table.follow(inbox)
        return live_table.read()

    return ingest


@pytest.mark.parametrize(
    "name",
    ["current_trips", "daily_revenue", "trip_passenger_revenue", "stuck_payments"],
)
def test_micro_batch_prunes_partitions_from_other_weeks(spark, warehouse, inbox, name):
    live_table = LIVE_TABLES[name](warehouse)

    def ingest_day(day):
        key = f"day {day}"
        timestamps = {"created_at": at(day)}
        rows = {
            TRIPS: [trip(key, **timestamps)],
            BOARDINGS: [
                boarding(key, key, "day 1", onboarded_at=at(day), **timestamps)
            ],
            PAYMENTS: [
                payment(key, **timestamps),
                payment(f"waits on {key}", status="PENDING", **timestamps),
            ],
        }
        for entity in live_table.inputs:
            make_df(spark, entity.raw_schema, rows[entity]).write.mode(
                "append"
            ).parquet(f"{inbox}/{entity.raw_name}")
        live_table.follow(inbox)

    ingest_day(1)
    old_dirs = set(live_table.table().commit.folders)
    for table in {"rides", Path(live_table.table().location).name}:
        if live_table.home.table(table).exists:
            corrupt_input_files(live_table.home.table(table).read())

    ingest_day(20)

    table = live_table.table()
    assert (
        old_dirs < set(table.commit.folders)
        and len(table.read(set(table.commit.folders) - old_dirs).collect()) == 1
    )


def test_refund_updates_trip_with_boardings_on_multiple_days(warehouse, deliver):
    live_table = LiveTripPassengerRevenue(warehouse)
    rides = [
        boarding(str(day), "A", txn_id, onboarded_at=at(day))
        for day, txn_id in [(1, "p"), (9, "p"), (20, "q")]
    ]
    deliver(live_table, BOARDINGS, *rides)
    deliver(live_table, PAYMENTS, payment("p"), payment("q", 7))

    result_df = deliver(
        live_table, PAYMENTS, payment("q", status="REFUNDED", load_seq=2)
    )

    assert values(result_df) == [("A", 3, at(1), at(20), 1, 100)]


def test_running_stream_writes_counts_after_each_micro_batch(
    spark, warehouse, inbox, tmp_path
):
    live_table, counts = StageDemand(warehouse), []
    query = live_table.start(
        read_inbox(spark, inbox, BOARDINGS), every="100 milliseconds"
    )
    try:
        for i, boarding_id in enumerate(["a", "a", "b"]):
            row = boarding(
                boarding_id,
                "t",
                onboard_stage_id="hub",
                onboarded_at=at(1, 8, i),
                load_seq=i,
            )
            staging_dir = write_tables(tmp_path / str(i), raw_boarding_records=[row])
            Path(staging_dir, "raw_boarding_records.parquet").rename(
                f"{inbox}/raw_boarding_records/{i}.parquet"
            )
            while sum(progress.numInputRows for progress in query.recentProgress) <= i:
                query.processAllAvailable()
            counts += values(live_table.read(), "window_start", "tap_ons")
    finally:
        query.stop()

    assert counts == [(at(1, 8), 1), (at(1, 8), 1), (at(1, 8), 2)]
    assert all(
        spark.conf.get(setting, None) is None for setting in ROCKSDB_STATE_SETTINGS
    )


def test_refund_retracts_revenue_and_stale_version_is_ignored(warehouse, deliver):
    live_table = LiveDailyRevenue(warehouse)
    assert values(deliver(live_table, PAYMENTS, payment("p")), "total_revenue") == [
        (100,)
    ]
    assert (
        values(
            deliver(
                live_table,
                PAYMENTS,
                payment("p", status="REFUNDED", updated_at=at(3), load_seq=2),
            )
        )
        == []
    )
    assert (
        values(
            deliver(live_table, PAYMENTS, payment("p", updated_at=at(2), load_seq=3))
        )
        == []
    )


def test_trip_includes_late_payment_and_is_deleted_when_last_boarding_is_reassigned(
    warehouse, deliver
):
    live_table = LiveTripPassengerRevenue(warehouse)
    columns = ("trip_id", "passenger_count", "linked_trip_revenue")
    assert values(
        deliver(live_table, BOARDINGS, boarding("b", "A", "p")), *columns
    ) == [("A", 1, 0)]
    assert values(deliver(live_table, PAYMENTS, payment("p")), *columns) == [
        ("A", 1, 100)
    ]
    assert values(
        deliver(live_table, BOARDINGS, boarding("b", "B", "p", load_seq=2)), *columns
    ) == [("B", 1, 100)]


def test_stuck_payment_is_flagged_as_event_time_advances_and_updated_or_retracted_by_late_data(
    warehouse, deliver
):
    live_table = StuckPayments(warehouse)

    def ingest_payment(payment_id, status, minute):
        row = payment(
            payment_id, status=status, updated_at=at(1, 12, minute), load_seq=minute
        )
        return values(
            deliver(live_table, PAYMENTS, row),
            "payment_id",
            "resolved_at",
            "wait_seconds",
        )

    assert ingest_payment("slow", "PENDING", 0) == []
    assert ingest_payment("other", "FAILED", 30) == []
    assert ingest_payment("other", "FAILED", 50) == [("slow", None, 3000.0)]
    assert ingest_payment("slow", "SUCCESSFUL", 40) == [("slow", at(1, 12, 40), 2400.0)]
    assert ingest_payment("slow", None, 10) == []


def test_deduplicates_before_shuffle_without_losing_distinct_rows(spark):
    df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS id", "true AS flag"
    )

    deduplicated_df = deduplicate_arrow_batches(df)

    assert deduplicated_df.filter("id IS NULL").count() == 3
    assert_same_rows(deduplicated_df.distinct(), df.distinct())
