"""Compare sketch estimates with exact results on tables large enough to force approximation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake import cross_checks
from farelake.functions import ZERO_UUID
from farelake.ridership import estimates
from tests.compare import run_sql

MISSING_IDS = (None, ZERO_UUID)


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def reference_rows(statement_name: str, data_dir: str) -> list[dict]:
    return run_sql(
        cross_checks.build_statements()[statement_name], data_dir
    ).to_pylist()


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def assert_busiest_pairs(result_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    rows_by_pair = {row[:2]: row for row in result_df.collect()}
    assert rows_by_pair.keys() >= {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    }
    for pair, row in rows_by_pair.items():
        assert row.total_rides == total
        assert exact_counts[pair] >= 0.001 * total
        assert row.approx_rides == pytest.approx(exact_counts[pair], abs=0.001 * total)


def test_finds_busiest_stage_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    stage_expr = "CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 1100 = 1 THEN 'too few' ELSE string(id) END"
    boardings_df = spark.range(0, 300_000, numPartitions=6).select(
        F.lit("alighted").alias("status"),
        F.lit("trip").alias("trip_id"),
        F.expr(stage_expr).alias("onboard_stage_id"),
        F.lit('odd "name", too').alias("alight_stage_id"),
    )
    pair_counts = (
        boardings_df.groupBy("onboard_stage_id", "alight_stage_id").count().collect()
    )

    result_df = estimates.approx_busiest_stage_pairs(boardings_df)

    assert_busiest_pairs(result_df, Counter({row[:2]: row[2] for row in pair_counts}))
