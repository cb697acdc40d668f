"""Test the operators against reference implementations, and under skew where one key holds a third of the rows."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelake.operators.joins import lookup_join
from farelake.operators.ordered import (
    SLICE,
    OrderedGroups,
    max_before,
    previous,
    sum_before,
)
from farelake.operators.percentiles import exact_percentiles
from farelake.operators.sieve import bloom_rejected_rows, bloom_prefilter
from farelake.operators.temporal import find_overlapping_pairs, peak_concurrency
from farelake.operators.versions import (
    compute_changelog,
    filter_changed_rows,
    fingerprint,
    latest_version,
)
from farelake.schemas import PAYMENTS
from farelake.scratch import materialize
from tests.compare import assert_same_rows, physical_plan
from tests.rows import at, make_df, payment, values

GROUPS = ["hot"] * 6 + ["a", "b", "z", None]


@pytest.fixture
def sliced_finely(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def random_intervals(count: int) -> list[tuple]:
    rng = random.Random(7)
    starts = [rng.randrange(60) for _ in range(count)]
    lengths = [1, 2, 5, 10**9]
    return [
        (rng.choice(GROUPS), key, start, start + rng.choice(lengths))
        for key, start in enumerate(starts)
    ]


@pytest.mark.parametrize("count", [0, 1, 20, 600])
def test_sliced_scans_match_single_window(sliced_finely, count):
    rng = random.Random(count)
    # Non-null values are sparse, so some must be carried forward across all-null slices.
    data = [
        (
            rng.choice(GROUPS),
            rng.randrange(5),
            key,
            rng.randrange(-9, 9) if rng.random() < 0.03 else None,
        )
        for key in range(count)
    ]
    df = sliced_finely.createDataFrame(
        data, "group string, time int, id int, value bigint"
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "total": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            "top": F.max("value").over(preceding_window),
            "last_value": F.last("value", ignorenulls=True).over(preceding_window),
            "last_id": F.last("id").over(preceding_window),
        }
    )

    scanned = OrderedGroups.of(df, ["group"], ["time", "id"]).scan(
        total=sum_before("value"),
        top=max_before("value"),
        last_value=previous("value"),
        last_id=previous("id"),
    )

    assert_same_rows(scanned.rows, expected_df)


@pytest.mark.parametrize("longest_gap", [0, 1, 10**9])
def test_run_numbering_across_slices_matches_window_functions(
    sliced_finely, longest_gap
):
    df = sliced_finely.createDataFrame(
        random_intervals(300), "group string, id int, start int, end int"
    )
    window = Window.partitionBy("group").orderBy("start", "id")

    def is_same_run(previous_start):
        return F.col("start") - previous_start <= longest_gap

    flagged_df = df.withColumn(
        "run", F.when(is_same_run(F.lag("start").over(window)), 0).otherwise(1)
    )
    numbered_df = OrderedGroups.of(df, ["group"], ["start", "id"]).number_runs(
        "run", "start", is_same_run
    )

    assert_same_rows(
        numbered_df, flagged_df.withColumn("run", F.sum("run").over(window))
    )


def test_skewed_group_is_split_even_with_identical_timestamps(sliced_finely):
    df = sliced_finely.range(48_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS group", "0 AS time"
    )
    scanned = OrderedGroups.of(df, ["group"], ["time", "id"]).scan(
        number=sum_before(F.lit(1))
    )

    assert (
        scanned.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0]
        < 48_000 / 8
    )
    assert scanned.rows.filter("group = -1 AND number != id / 3").isEmpty()


@pytest.mark.parametrize("partitions", [16, 2001])
def test_lookup_join_allows_aqe_skew_join(sliced_finely, partitions):
    """Skew must still be detected above 2,000 partitions, where Spark only approximates shuffle block sizes."""
    for setting, value in {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": partitions > 2000,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        sliced_finely.conf.set(setting, value)
    ids_df = sliced_finely.range(0, 30_000, numPartitions=8)
    fact_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "sha2(string(id), 512) AS payload"
    )
    dim_df = latest_version(
        ids_df.selectExpr("id", "id AS version_ts", "id AS load_seq"), PAYMENTS
    )
    totals_df = (
        lookup_join(fact_df, dim_df, "id")
        .groupBy("id")
        .agg(F.max("payload"), F.count("load_seq"))
    )

    assert sum(row[2] for row in totals_df.collect()) == 30_000
    assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "1", "NULL"])
def test_lookup_join_salts_hot_key_when_aqe_is_disabled(sliced_finely, hot_key, how):
    sliced_finely.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sliced_finely.conf.set("spark.sql.adaptive.enabled", False)
    fact_df = sliced_finely.range(0, 6000, numPartitions=12).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    dim_df = sliced_finely.range(0, 6000, 2).selectExpr(
        "int(nullif(id, 2)) AS key", "-id AS label"
    )

    joined_df = lookup_join(fact_df, dim_df, "key", how=how)

    assert_same_rows(
        joined_df,
        fact_df.join(dim_df, fact_df.key.eqNullSafe(dim_df.key), how).drop(dim_df.key),
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6000 / 4
    )


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1, 49_500), (100, 1_000), (100_000, 0)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strays):
    df = spark.range(100_000).selectExpr("nullif(string(id DIV 2), '0') AS key")
    keys_df = spark.range(0, 50_000, 100).selectExpr("nullif(string(id), '0') AS key")

    passed_counts = dict(
        bloom_prefilter(df, keys_df, "key", words=words)
        .groupBy("key")
        .count()
        .collect()
    )

    assert passed_counts.keys() >= {row.key for row in keys_df.collect()}
    assert set(passed_counts.values()) == {2}
    assert len(passed_counts) - 500 <= most_strays  # Upper bound on false positives.
    assert bloom_rejected_rows(
        df, keys_df, "key", words=words
    ).count() == 100_000 - sum(passed_counts.values())


def test_bloom_filter_false_positive_rate_stays_low_at_twenty_million_keys(spark):
    keys_df = spark.range(20_000_000)
    unmatched_df = spark.range(-200_000, 0)

    assert bloom_prefilter(unmatched_df, keys_df, "id").count() < 0.015 * 200_000


def test_finds_all_overlapping_pairs_and_excludes_adjacent_intervals(sliced_finely):
    intervals = random_intervals(250)
    df = sliced_finely.createDataFrame(
        intervals, "group string, id int, start bigint, end bigint"
    )
    sorted_intervals = sorted(
        intervals, key=lambda interval: (interval[2], interval[1])
    )
    expected = [
        (a[1], b[1])
        for a, b in itertools.combinations(sorted_intervals, 2)
        if a[0] == b[0] and b[2] < a[3]
    ]

    pairs_df = find_overlapping_pairs(df, ["group"], "start", "end", "id")

    assert values(pairs_df, "first.id", "second.id") == sorted(expected)


def test_peak_concurrency_treats_interval_end_as_exclusive(sliced_finely):
    intervals = [("a", 0, 5), ("a", 5, 9), ("a", 7, None), ("a", 9, 12), ("b", 3, None)]
    df = sliced_finely.createDataFrame(intervals, "group string, start int, end int")
    assert values(peak_concurrency(df, ["group"], "start", "end")) == [
        ("a", 2, 7),
        ("b", 1, 3),
    ]


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_percentiles_match_numpy(sliced_finely, method):
    rng = random.Random(3)
    data = [
        (rng.choice(GROUPS), float(rng.randrange(200) ** 2)) for _ in range(500)
    ] + [("single", 4.0)]
    df = sliced_finely.createDataFrame(
        [*data, ("hot", None)], "group string, value double"
    )
    fractions = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}

    result = exact_percentiles(
        df, ["group"], "value", fractions, interpolate=method == "linear"
    ).collect()

    assert len(result) == len({group for group, _ in data})
    for group, count, *percentiles in result:
        sample = [value for name, value in data if name == group]
        assert count == len(sample)
        assert percentiles == pytest.approx(
            np.quantile(sample, list(fractions.values()), method=method)
        )


def test_changelog_ignores_incoming_rows_that_do_not_become_current(spark):
    current = [
        payment(key, updated_at=at(5))
        for key in ("repeated", "stale", "corrected", "idle")
    ]
    added = [
        payment("repeated", updated_at=at(5)),
        payment("stale", 1, updated_at=at(4), load_seq=2),
        payment("corrected", 2, updated_at=at(5), load_seq=2),
        payment("new", 9, load_seq=2),
        payment("new", 3, load_seq=3),
    ]

    changes_df = compute_changelog(
        *(make_df(spark, PAYMENTS.raw_schema, rows) for rows in (current, added)),
        PAYMENTS,
    )

    assert values(changes_df, "id", "sign", "amount") == [
        ("corrected", -1, 100),
        ("corrected", 1, 2),
        ("new", 1, 3),
    ]


def test_filter_changed_rows_keeps_only_inserts_and_updates(spark):
    keys = ("reread", "stale", "corrected", "shifted", "touched")
    existing = [payment(key, ticket_id="x", updated_at=at(5)) for key in keys]
    incoming = [
        payment("reread", ticket_id="x", updated_at=at(5)),
        payment("stale", 1, updated_at=at(4)),
        payment("corrected", 2, ticket_id="x", updated_at=at(5)),
        payment("shifted", pass_id="x", updated_at=at(5)),
        payment("touched", ticket_id="x", updated_at=at(6)),
        payment("new"),
    ]
    current_df = make_df(spark, PAYMENTS.raw_schema, existing).withColumn(
        "fingerprint", fingerprint(PAYMENTS)
    )

    changed_df = filter_changed_rows(
        make_df(spark, PAYMENTS.raw_schema, incoming), current_df, PAYMENTS
    )

    assert values(changed_df, "id") == [
        ("corrected",),
        ("new",),
        ("shifted",),
        ("touched",),
    ]


def test_filter_changed_rows_does_not_shuffle_unchanged_rows(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # The synthetic reference_id pads the 2,000 full rows to 8 MB in total.
    template_df = make_df(
        session, PAYMENTS.raw_schema, [payment("model", reference_id="x" * 4000)]
    ).drop("id")
    incoming_df = materialize(
        session.range(2000).selectExpr("string(id) AS id").crossJoin(template_df)
    )
    current_df = incoming_df.filter("id != '7'").withColumn(
        "fingerprint", fingerprint(PAYMENTS)
    )

    changed_df = filter_changed_rows(incoming_df, current_df, PAYMENTS)

    assert [row.id for row in changed_df.collect()] == ["7"]
    changed_df.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


def test_scan_is_retryable_after_executor_loss(sliced_finely):
    """Spark aborts a job rather than partially retry a stage whose output it considers indeterminate."""
    groups = OrderedGroups.of(
        sliced_finely.range(100).selectExpr("id", "id % 3 AS group"), ["group"], ["id"]
    )
    repartitioned_df = groups.sliced.repartitionById(16, SLICE)
    assert (
        repartitioned_df._jdf.queryExecution()
        .toRdd()
        .outputDeterministicLevel()
        .toString()
        != "INDETERMINATE"
    )
