"""Test cleanup of the operators' intermediate results."""

from farelake.llm.documents import worked_out
from farelake.scratch import materialize
from tests.rows import values


def test_keeps_only_final_result_and_preserves_spark_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("farelake.scratch.shared_folder", lambda session: str(tmp_path))
    original_conf = spark.conf.getAll

    def count_by_group(df, num_groups):
        return (
            materialize(df.selectExpr(f"id % {num_groups} AS group"))
            .groupBy("group")
            .count()
        )

    assert values(worked_out(count_by_group, spark.range(5), 2)) == [(0, 3), (1, 2)]
    assert len(list(tmp_path.iterdir())) == 1 and spark.conf.getAll == original_conf
