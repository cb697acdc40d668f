"""Test the query plan properties that determine performance on large tables."""

import re

import pytest

from farelake.defaults import CUTOFF
from farelake.finance import queries as finance
from farelake.marts import queries as marts
from farelake.plans import publish
from farelake.plans.extract import import_history
from farelake.quality import queries as quality
from farelake.schemas import BOARDINGS, MART_ENTITIES
from farelake.sources import StoredTable, TableFolder, Warehouse
from tests.compare import physical_plan


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_cutoff_filter_is_pushed_down_to_scan(cluster, sample_dir):
    plan = physical_plan(TableFolder(cluster, sample_dir).read(BOARDINGS, CUTOFF))
    assert "PushedFilters: [Or(GreaterThan(created_at" in plan
    assert "Exchange" not in plan


def test_superseded_versions_are_dropped_before_shuffle(cluster, sample_dir):
    plan = physical_plan(marts.current_boarding_records(cluster, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_marts_prune_unused_columns(cluster, sample_dir):
    plan = physical_plan(marts.payment_status_summary(cluster, sample_dir))
    assert scanned_columns(plan) == [
        {"id", "version_ts", "load_seq", "status", "amount"}
    ]


def test_counting_current_records_reads_only_keys(cluster, sample_dir):
    plan = physical_plan(quality.check_raw_counts(cluster, sample_dir))
    assert scanned_columns(plan) == [{"id"}, {"id"}, {"id"}, {"route_id"}]


def test_route_performance_scans_each_table_once_without_forced_broadcast(
    cluster, sample_dir
):
    plan = physical_plan(marts.route_performance_summary(cluster, sample_dir))
    assert len(scanned_columns(plan)) == 4
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_trip_passenger_join_adds_no_shuffle(cluster, sample_dir):
    def count_shuffles(query):
        return physical_plan(query(cluster, sample_dir)).count("Exchange")

    input_shuffles = count_shuffles(marts.trip_context) + count_shuffles(
        marts.trip_passenger_revenue_summary
    )
    assert count_shuffles(marts.trip_operations_summary) == input_shuffles


def test_fare_tariff_join_uses_single_plan_with_one_scan_per_table(cluster, sample_dir):
    plan = physical_plan(finance.fare_compliance_as_of(cluster, sample_dir))
    assert len(scanned_columns(plan)) == plan.count(f"{sample_dir}/raw_") == 4
    assert plan.count("Exchange") <= 11 and "rangepartitioning" not in plan


def test_refresh_report_reuses_cached_boardings_and_payments(
    cluster, awkward_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(cluster, str(tmp_path))
    original_overwrite = StoredTable.overwrite
    leaves = []
    import_history(TableFolder(cluster, awkward_dir), warehouse, MART_ENTITIES)

    def overwrite_spy(table, df):
        leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves.extend(
            leaf_nodes.apply(i).simpleString(1) for i in range(leaf_nodes.size())
        )
        return original_overwrite(table, df)

    monkeypatch.setattr(StoredTable, "overwrite", overwrite_spy)
    publish.publish_marts(warehouse, publish.Namespaces("planned_raw", "planned"))

    assert sum("InMemoryRelation" in leaf for leaf in leaves) == 6
    assert not any(
        "raw_boarding_records" in leaf or "raw_payment_transactions" in leaf
        for leaf in leaves
    )
