"""Test end to end that the packed sequences reflect every pipeline stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    ODD_ROWS,
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.llm.test_packing import PIECE_COLUMNS, reference_pieces
from tests.rows import values

# Fake credential, used only for testing.
TOKEN = "5d02f7a9c4e81b36a0d9e7c2f4b1a8e3d6c05b97"
TEST_QUESTION = prose(99, 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        with_clashing_columns(documents(spark, rows)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        documents(spark, [(1, TEST_QUESTION)]).toDF("item_id", "text").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return values(corpus_pipeline.run(spark, str(tmp_path)), *PIECE_COLUMNS)

    return run_pipeline


def test_removes_low_quality_text_duplicates_contamination_and_secrets(run):
    text_with_secret = f'{prose(23)} token = "{TOKEN}"'
    injected_rows = [
        # The uppercase copy is filtered out before deduplication, so it cannot displace the valid document.
        (19, prose(20, 900).upper().replace("É", "é").replace("Ü", "ü")),
        (20, prose(20, 900)),
        (21, prose(20, 900) + " more"),
        (22, f"{prose(22)} {TEST_QUESTION}"),
        (23, text_with_secret),
    ]
    valid_rows = {row for row in ODD_ROWS if len((row[1] or "").split()) >= 50}

    expected = [
        *valid_rows,
        injected_rows[1],
        (23, text_with_secret.replace(TOKEN, "[secret]")),
    ]
    assert run([*ODD_ROWS, *injected_rows]) == sort_rows(
        reference_pieces(expected, 1024)
    )


def test_handles_empty_input(run):
    assert run([]) == []
