"""Test text metrics, individual quality rules and rule evaluation order."""

import pytest

from farelake.llm import queries, statements
from farelake.llm.quality_rules import (
    PROSE_RULES,
    TextMetrics,
    drop_low_quality,
    evaluate_quality,
    order_rules_by_cost,
)
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, prose, run_statement
from tests.rows import values

# Synthetic low-quality texts. Each one violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join(prose(1, 30).split() * 2),
    "repeated_lines": "\n".join(f"menu{n % 11}\nlink{n % 13}" for n in range(40)),
    "symbols": prose(1).replace(" ", "$$$ "),
    "capitals": prose(1).upper(),
    "digits": " ".join(map(str, range(100, 200))),
    "word_length": " ".join(word * 9 for word in prose(1).split()),
}


def test_sample_metrics_match_sql_without_shuffle(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts_df, run_statement(statements.QUALITY_VERDICTS, sample_dir, "documents")
    )
    assert "Exchange" not in physical_plan(verdicts_df)


def test_verdicts_match_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    joined_df = (
        queries.quality_verdicts(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert joined_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_text_metrics_match_known_values():
    metrics = TextMetrics("é b c #\n \n \né b c #\nÉ b\u00a0c\r\né b c #\r".encode())
    assert (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    ) == (14, 16, 3, 1, 12)


@pytest.mark.parametrize("name", PROSE_RULES)
def test_each_rule_rejects_only_its_low_quality_example(name):
    assert [
        rule
        for rule, rejects in PROSE_RULES.items()
        if rejects(TextMetrics(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]
    assert not PROSE_RULES[name](TextMetrics(prose(1, 50).encode()))


def test_orders_rules_by_marginal_rejections_per_unit_cost(spark):
    def make_rule(cost, predicate):
        return lambda metrics: sum(range(cost)) >= 0 and predicate(int(metrics.data))

    rules = {
        "costly": make_rule(600_000, lambda number: number < 19),
        "redundant": make_rule(30_000, lambda number: number < 8),
        "narrow": make_rule(30_000, lambda number: number in (15, 16)),
        "broad": make_rule(10_000, lambda number: number < 12),
    }
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(20)])

    assert list(order_rules_by_cost(docs_df, rules)) == [
        "broad",
        "narrow",
        "costly",
        "redundant",
    ]
    rejections = dict(
        values(evaluate_quality(docs_df, rules).groupBy("rejected_by").count())
    )
    assert rejections == {"broad": 12, "narrow": 2, "costly": 5, None: 1}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    valid_rows = [row for row in ODD_ROWS if len((row[1] or "").split()) >= 50]

    verdicts_df = evaluate_quality(odd_docs, measures=["n_words"])
    valid_df = drop_low_quality(odd_docs)

    assert values(verdicts_df, "doc_id", "n_words", "kept") == sort_rows(
        (doc_id, len((text or "").encode().split()), (doc_id, text) in valid_rows)
        for doc_id, text in ODD_ROWS
    )
    assert valid_df.columns == odd_docs.columns and values(
        valid_df, "doc_id", "text"
    ) == sort_rows(valid_rows)
    assert evaluate_quality(no_docs).isEmpty() and drop_low_quality(no_docs).isEmpty()
