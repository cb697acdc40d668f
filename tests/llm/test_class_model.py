"""Test word clustering and class model scores against reference counts and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import queries
from farelake.llm.class_model import score_documents, compute_transition_scores
from farelake.llm.word_classes import (
    END,
    REFINEMENT_PASSES,
    cluster_words,
    run_exchange_clustering,
)
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, prose
from tests.rows import values

WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(size)]
    for prefix, size in [("the", 3), ("noun", 40), ("verb", 25)]
]
HOLDOUT_FILTER = "doc_id % 5 = 0"


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def generate_sentences(count):
    """Generate (doc_id, text) rows that follow a repeating article, noun, verb pattern."""
    rng = random.Random(3)
    return [
        (i, " ".join(rng.choice(words) for words in WORD_CLASSES * rng.randint(1, 6)))
        for i in range(count)
    ]


def test_exchange_clustering_converges_to_local_optimum():
    token_ids = np.random.default_rng(0).integers(0, 14, 900) ** 2 // 14
    bigrams = np.bincount(
        np.roll(token_ids, 1) * 13 + token_ids, minlength=169
    ).reshape(13, 13)

    def log_likelihood(assignments):
        membership = np.eye(5)[assignments]
        counts = membership.T @ bigrams @ membership
        return sum(n * math.log(n) for n in counts.flat if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(0) if n
        )

    assignments, _ = run_exchange_clustering(bigrams, 5)
    moves = (
        np.where(np.arange(13) == symbol, target, assignments)
        for symbol in range(2, 13)
        for target in range(2, 5)
    )
    assert max(map(log_likelihood, moves)) == pytest.approx(
        log_likelihood(assignments), rel=1e-12
    )


def test_non_core_words_cluster_by_part_of_speech(spark):
    session = spark.newSession()
    rows = generate_sentences(300)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    lexicon = cluster_words(documents(session, rows), classes=5, core_words=45)

    assert dict(values(lexicon.words, "word", "count")) == Counter(
        word for _, text in rows for word in tokens(text)
    )
    class_by_word = dict(values(lexicon.words, "word", "word_class"))
    classes_by_pos = [{class_by_word[word] for word in words} for words in WORD_CLASSES]
    assert sum(map(len, classes_by_pos)) == len(set.union(*classes_by_pos))


def test_refinement_reassigns_all_words_using_latest_neighbour_classes(spark):
    rows = [
        (doc_id, f"{text} {prose(doc_id, 12)}")
        for doc_id, text in generate_sentences(100)
    ]
    docs_df = documents(spark, rows)
    words, token_ids = np.unique(
        [word for _, text in rows for word in tokens(text)], return_inverse=True
    )
    initial = dict(
        values(
            cluster_words(docs_df, 6, core_words=12, further_passes=0).words,
            "word",
            "word_class",
        )
    )
    assignments = np.array([initial[word] for word in words])
    for _ in range(REFINEMENT_PASSES):
        prev_class = np.roll(assignments[token_ids], 1)
        next_class = np.roll(assignments[token_ids], -1)
        counts = np.zeros((6, 6))
        gains = np.zeros((len(words), 6))
        np.add.at(counts, (prev_class, assignments[token_ids]), 1)
        sizes = counts.sum(axis=0) + 1
        prior = sizes[:, None] / sizes.sum()
        np.add.at(
            gains,
            token_ids,
            np.log(
                (counts + prior)[prev_class] * (counts.T + prior)[next_class] / sizes**2
            ),
        )
        assignments = np.where(
            words == "", END, 1 + gains[:, 1:].round(6).argmax(axis=1)
        )

    lexicon = cluster_words(docs_df, 6, core_words=12, broadcast_words=30)

    assert (
        dict(values(lexicon.words, "word", "word_class"))
        == dict(zip(words, assignments, strict=True))
        != initial
    )


def test_scores_match_reference_with_small_broadcast_limit(spark):
    rows = [
        *generate_sentences(120),
        (1000, "the0 unheard words noun1"),
        (1001, "once the1"),
    ]
    docs_df = documents(spark, rows)
    train_tokens = [tokens(text) for doc_id, text in rows if doc_id % 5]
    lexicon = cluster_words(
        docs_df.filter(f"NOT {HOLDOUT_FILTER}"), classes=6, core_words=30
    )
    vocab = {
        word: (count, word_class) for word, count, word_class in values(lexicon.words)
    }
    transitions = np.zeros((6, 6))
    for words in train_tokens:
        np.add.at(
            transitions,
            ([vocab[w][1] for w in ["", *words[:-1]]], [vocab[w][1] for w in words]),
            1,
        )
    transition_scores = compute_transition_scores(transitions, lexicon)

    def log_probability(previous, word):
        count, word_class = vocab.get(word, (1, 6))
        return transition_scores[
            vocab.get(previous, (1, 6))[1], word_class
        ] + math.log10(count)

    for previous in ("", "the0", "unheard"):
        oov_mass = (lexicon.types + 1) * 10 ** log_probability(previous, "unheard")
        assert sum(
            10 ** log_probability(previous, word) for word in vocab
        ) + oov_mass == pytest.approx(1)
    scored_df = score_documents(
        docs_df, F.expr(HOLDOUT_FILTER), classes=6, core_words=30, broadcast_words=10
    )
    expected = [
        (doc_id, sum(map(log_probability, ["", *tokens(text)], tokens(text))))
        for doc_id, text in rows
    ]
    assert np.allclose(values(scored_df, "doc_id", "score"), expected)


def test_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    held_out_df = queries.class_model_scores(spark, sample_dir).filter("held_out")
    model_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert 0 > model_score > unigram_score


def test_edge_case_rows_match_reference_counts(odd_docs):
    counts = Counter(
        word for doc_id, text in ODD_ROWS if doc_id != 5 for word in tokens(text)
    )

    def build_expected_row(doc_id, text):
        base = sum(
            math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
            for word in tokens(text)
        )
        return (
            doc_id,
            doc_id == 5,
            len(tokens(text)),
            sum(word in counts for word in tokens(text)),
            counts.total(),
            base,
        )

    scored = values(
        score_documents(odd_docs, F.expr(HOLDOUT_FILTER), classes=8, core_words=20)
    )

    for row, expected in zip(
        scored, sort_rows(build_expected_row(*row) for row in ODD_ROWS), strict=True
    ):
        assert row[:5] == expected[:5] and row[5] == pytest.approx(expected[5])
        assert -math.inf < row[6] < 0


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    assert values(score_documents(documents(spark, [(1, "a b")]), F.lit(True))) == [
        (1, True, 3, 0, 0, 0, 0, 1)
    ]
    assert score_documents(no_docs, F.lit(False)).isEmpty()
