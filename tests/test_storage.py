"""Tests that table writes are atomic and scratch files stay in the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farelake.errors import CommitError, ConfigurationError, SourceError
from farelake.scratch import materialize, scratch_scope, shared_folder
from farelake.sources import StoredTable
from farelake.sources.upsert import upsert
from tests.rows import values

MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)
FRIDAY = date(2026, 4, 10)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda partition_by=None: StoredTable(
        spark, str(tmp_path / "table"), partition_by
    )


def test_reopened_table_loads_latest_commit(spark, reopen):
    schema = spark.range(0).schema
    for version in range(1, 20):
        reopen().publish([], schema, {"number": version})
        assert reopen().commit.notes == {"number": version}


def test_reading_nonexistent_table_raises(reopen):
    with pytest.raises(SourceError, match="no table"):
        reopen().read()


def test_empty_append_is_noop(spark, reopen, tmp_path):
    reopen().append(spark.range(3))
    paths_before = sorted(tmp_path.rglob("*"))

    assert reopen().append(spark.range(0)) == 0
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.overwrite])
def test_failed_write_leaves_table_unchanged(spark, reopen, write):
    reopen().append(spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        "assert_true(id < 90, 'lost the source') IS NULL"
    )

    with pytest.raises(Exception, match="lost the source"):
        write(reopen(), failing_df)

    assert values(reopen().read()) == [(0,), (1,), (2,)]


def test_overwrite_conflicts_with_concurrent_append(spark, reopen):
    reopen().append(spark.range(1))
    stale_table = reopen()
    reopen().append(spark.range(1, 2))

    with pytest.raises(CommitError):
        stale_table.overwrite(stale_table.read())

    assert values(reopen().read()) == [(0,), (1,)]


def test_overwrite_preserves_reader_snapshot_and_lists_old_folder_as_unused(
    spark, reopen
):
    table = reopen()
    table.append(spark.range(2))
    snapshot_df, (old_folder,) = table.read(), table.commit.folders

    table.overwrite(spark.range(5, 6))

    assert values(snapshot_df) == [(0,), (1,)]
    assert table.unused_folders() == [table.folder_path(old_folder)]


def test_merge_appends_compacts_in_batches_and_skips_compacted_folders(spark, reopen):
    folder_history = []
    for i in range(7):
        table = reopen()
        table.append(spark.range(i, i + 1))
        table.merge_appends(at_least=3)
        folder_history.append(table.commit.folders)

    assert [len(folders) for folders in folder_history] == [1, 2, 1, 2, 3, 2, 3]
    assert folder_history[2][0] == folder_history[-1][0]
    assert values(reopen().read()) == [(i,) for i in range(7)]


def test_upsert_inserts_updates_and_deletes_without_rewriting_other_partitions(
    spark, reopen
):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id string, day date")

    table = reopen(F.col("day"))
    table.overwrite(
        create_df(
            ("moves", MONDAY), ("goes", TUESDAY), ("stays", TUESDAY), ("idle", FRIDAY)
        )
    )
    (friday_folder,) = (
        folder for folder in table.commit.folders if str(FRIDAY) in folder
    )

    changes_df = create_df(("moves", TUESDAY), ("new", None))
    upsert(
        table,
        changes_df,
        ["id"],
        outdated=changes_df.unionByName(create_df(("goes", None))),
    )

    assert values(reopen().read()) == [
        ("idle", FRIDAY),
        ("moves", TUESDAY),
        ("new", None),
        ("stays", TUESDAY),
    ]
    assert friday_folder in table.commit.folders
    assert not any(str(MONDAY) in folder for folder in table.commit.folders)
    assert [path[-10:] for path in reopen().unused_folders()] == [
        str(MONDAY),
        str(TUESDAY),
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(2)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(shared_dir)

    assert not scoped_file.exists()
    assert unscoped_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
