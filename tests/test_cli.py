"""Tests for the CLI commands, in the order an operator would run them."""

import shutil
from datetime import datetime, timedelta

import pytest

from farelake.cli import main
from tests.awkward import write_tables
from tests.rows import at, boarding, payment, route, trip, values


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        raw_boarding_records=[boarding("deleted", "t")],
        raw_payment_transactions=[payment("p", 40)],
        boarding_records=[boarding("b", "t", "p")],
        payment_transactions=[payment("p", 70, updated_at=at(2))],
        trips=[trip("t", route_id="r")],
        routes=[route("r", name="Ring")],
        buses=[{"id": "bus"}],
    )


def test_end_to_end_workflow_from_import_to_reports(spark, tables, tmp_path, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "output"
    warehouse_args = ["--warehouse", warehouse_dir]
    source_args = ["--parquet-source", tables]

    assert "source_buses" in run_cli("check-source", *source_args)
    run_cli("import-history", tables, *warehouse_args)
    assert "70.00" in run_cli(
        "refresh",
        *source_args,
        *warehouse_args,
        "--overlap-hours",
        48,
        "--export-to",
        "for_dashboards",
    )
    assert values(spark.table("for_dashboards.revenue_by_type")) == [("wallet", 1, 70)]
    run_cli("extract", *source_args, *warehouse_args, "--tables", "buses")
    assert "loaded" in run_cli("load-payments", *source_args, *warehouse_args)
    assert "replaced" in run_cli("merge-trips", *source_args, *warehouse_args)
    assert "missing_in_source" in run_cli("reconcile", *source_args, *warehouse_args)
    assert "deleted" in run_cli(
        "purge", *source_args, *warehouse_args, "--max-share", 0.5
    )
    run_cli("compact", *warehouse_args, "--tables", "payment_transactions")
    assert (
        len(run_cli("unused", "raw_payment_transactions", *warehouse_args).splitlines())
        == 3
    )
    run_cli("export", *warehouse_args, "--database", "for_dashboards")
    assert values(spark.table("raw.current_payment_transactions"), "amount") == [(70,)]
    for _ in range(2):
        run_cli("export", *warehouse_args, "--database", "for_partners", "--whole-copy")
    run_cli("snapshot", *warehouse_args)
    run_cli("update", *warehouse_args)
    table_names = set(run_cli("tables", *warehouse_args).split())
    assert {
        "raw_trips",
        "snapshots/trips",
        "current/trips",
        "exports/daily_revenue",
    } < table_names
    assert "exports/daily_revenue" in run_cli("unused", *warehouse_args)
    assert "70.00" in run_cli(
        "publish", *warehouse_args, "--database", "live_for_dashboards"
    )
    for _ in range(2):
        run_cli("facts", *warehouse_args, "--database", "for_dashboards")
        assert values(
            spark.table("for_dashboards.boarding_facts"),
            "route_name",
            "allocated_revenue",
        ) == [("Ring", 70)]
    assert "raw_payment_transactions/data" in run_cli(
        "expire", *warehouse_args, "--retention-days", 30
    )
    assert "70.00" in run_cli("show", "daily_revenue", *warehouse_args)
    assert "Ring" in run_cli(
        "sql", "SELECT route_name FROM route_performance_summary", *warehouse_args
    )
    run_cli("run", "revenue_by_type", warehouse_dir, "--output", output_dir)
    assert values(spark.read.parquet(str(output_dir))) == [("wallet", 1, 70)]


def test_query_parameters_are_exposed_as_cli_options(spark, tables, capsys):
    assert (
        main(
            ["run", "daily_revenue_local_time", tables, "--zone", "Pacific/Kiritimati"]
        )
        == 0
    )
    assert "2026-04-02" in capsys.readouterr().out


def test_audits_default_to_current_time(spark, tmp_path):
    created_at = datetime.now() - timedelta(days=3)
    tables_dir = write_tables(
        tmp_path / "tables", raw_trips=[trip("t", created_at=created_at)]
    )

    assert (
        main(
            [
                "run",
                "daily_volume_audit",
                tables_dir,
                "--output",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )

    verdicts = values(
        spark.read.parquet(str(tmp_path / "audit")), "created_on", "verdict"
    )
    assert verdicts[:2] == [
        (created_at.date(), "new"),
        (created_at.date() + timedelta(days=1), "missing"),
    ]


def test_stream_processes_available_inbox_files(spark, tables, tmp_path, capsys):
    landing_dir = tmp_path / "inbox" / "raw_payment_transactions"
    landing_dir.mkdir(parents=True)
    shutil.copy(f"{tables}/raw_payment_transactions.parquet", landing_dir)

    exit_code = main(
        [
            "stream",
            "daily_revenue",
            "--inbox",
            str(landing_dir.parent),
            "--warehouse",
            str(tmp_path / "w"),
        ]
    )

    assert exit_code == 0 and "40.00" in capsys.readouterr().out


def test_failed_refresh_logs_cause_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        main(
            [
                "refresh",
                "--parquet-source",
                str(tmp_path),
                "--warehouse",
                str(tmp_path / "w"),
            ]
        )
        == 1
    )
    assert "table boarding_records cannot be read" in caplog.text


def test_export_of_missing_warehouse_fails_without_creating_database(
    spark, tmp_path, caplog
):
    assert (
        main(
            [
                "export",
                "--warehouse",
                str(tmp_path / "mistyped"),
                "--database",
                "unwanted",
            ]
        )
        == 1
    )
    assert "no warehouse" in caplog.text and not spark.catalog.databaseExists(
        "unwanted"
    )
