"""Scoring documents with a Brown class bigram model: P(word | previous) = P(class | previous class) P(word | class)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    split_text_batches,
)
from farelake.llm.documents import select_texts, worked_out
from farelake.llm.word_classes import (
    BROADCAST_WORDS,
    CORE_WORDS,
    Lexicon,
    cluster_words,
    get_most_frequent_words,
    count_bigrams,
    tokenize,
)
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize

PENDING = 255


def score_documents(
    docs: DataFrame,
    held_out: Column,
    classes: int = 64,
    core_words: int = CORE_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score all rows.

    The result has `doc_id`, `held_out`, `n_tokens` (words plus one end token), `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability under an add-one smoothed unigram model), `score` (log10
    probability under the class model) and the class model's per-token `perplexity`.

    A null or blank text has only the end token. Each input row produces one output row. Duplicates and rows with a
    null `doc_id` are scored and used for training like any other. With no training rows, every token is out of
    vocabulary and both scores are 0.
    """
    texts = select_texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return worked_out(_compute_scores, texts, classes, core_words, broadcast_words)


def _compute_scores(
    texts: DataFrame, classes: int, core_words: int, broadcast_words: int
) -> DataFrame:
    lexicon = cluster_words(
        texts.filter(~F.col("held_out")), classes, core_words, broadcast_words
    )
    classified = materialize(_classify_tokens(texts, lexicon, broadcast_words))
    training = classified.filter(~F.col("held_out")).select("classes", "late_classes")
    transitions = count_bigrams(
        training,
        lambda batches: (_build_class_sequences(batch)[0] for batch in batches),
        classes,
    )
    add_transition_scores = partial(
        _add_transition_scores, steps=compute_transition_scores(transitions, lexicon)
    )
    schema = "doc_id long, held_out boolean, n_known long, log_counts double, log_add_one double"
    scored = classified.mapInArrow(
        add_transition_scores, f"{schema}, n_tokens long, log_steps double"
    )
    score = F.col("log_steps") + F.col("log_counts")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_add_one")
            - F.col("n_tokens") * math.log10(lexicon.tokens + lexicon.types + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def compute_transition_scores(transitions: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Return log10(P(class | previous class) / class size). Adding a word's log10 count gives its log10 probability.

    Transitions are smoothed towards the class frequencies (Witten-Bell). Out-of-vocabulary words form an extra class
    whose probability mass is estimated from singletons (Good-Turing) and divided by the vocabulary size plus one.
    """
    class_sizes = transitions.sum(axis=0)
    frequencies = class_sizes / max(class_sizes.sum(), 1)
    counts = np.vstack([transitions, np.zeros(len(class_sizes))])
    n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    smoothed = (counts + n_successors * frequencies) / (
        counts.sum(axis=1, keepdims=True) + n_successors
    )
    oov_prob = (lexicon.singletons + 1) / (lexicon.tokens + lexicon.singletons + 1)
    known_scores = np.divide(
        (1 - oov_prob) * smoothed,
        class_sizes,
        out=np.ones_like(smoothed),
        where=class_sizes > 0,
    )
    return np.log10(
        np.column_stack(
            [known_scores, np.full(len(known_scores), oov_prob / (lexicon.types + 1))]
        )
    )


def _classify_tokens(
    texts: DataFrame, lexicon: Lexicon, broadcast_words: int
) -> DataFrame:
    """Encode each text as one class byte per token and sum the log counts of its words.

    The most frequent words are resolved from a broadcast table. The rest are marked PENDING and joined to the full
    lexicon to get their `late_classes`. This keeps hot keys out of the join and avoids shuffling the texts.
    """
    top_words = texts.sparkSession.sparkContext.broadcast(
        get_most_frequent_words(lexicon.words, broadcast_words).combine_chunks()
    )

    def look_up_top_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.append(top_words.value["count"].to_numpy(), 0)
        class_ids = np.append(top_words.value["word_class"].to_numpy(), PENDING).astype(
            np.uint8
        )
        for batch in split_text_batches(batches):
            tokens = tokenize(batch["text"])
            offsets = tokens.offsets.to_numpy()
            word_indices = (
                pc.index_in(tokens.values, top_words.value["word"])
                .fill_null(len(counts) - 1)
                .to_numpy()
            )
            pending = np.flatnonzero(word_indices == len(counts) - 1)
            pending_offsets = np.searchsorted(pending, offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_known": np.diff(offsets - pending_offsets),
                "log_counts": np.add.reduceat(
                    np.log10(np.maximum(counts, 1))[word_indices], offsets[:-1]
                ),
                "log_add_one": np.add.reduceat(
                    np.log10(counts + 1)[word_indices], offsets[:-1]
                ),
                "classes": from_byte_buffer(
                    class_ids[word_indices], offsets, pa.binary()
                ),
                "pending": pa.ListArray.from_arrays(
                    pending_offsets.astype(np.int32), tokens.values.take(pending)
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, held_out boolean, n_known long, log_counts double, log_add_one double, classes binary"
    partly_classified = texts.mapInArrow(
        look_up_top_words, f"{schema}, pending array<string>"
    )
    rows = materialize(
        partly_classified.withColumn("row", F.monotonically_increasing_id())
    )
    pending_words = rows.select("row", F.posexplode("pending").alias("place", "word"))
    indexed_class = F.struct(
        "place",
        F.coalesce("word_class", F.lit(lexicon.classes)).cast("short").alias("number"),
    )
    aggregations = {
        "n_known": F.count("count"),
        "log_counts": F.sum(F.log10("count")),
        "log_add_one": F.sum(F.log10(F.col("count") + 1)),
    }
    resolved = (
        lookup_join(pending_words, lexicon.words, "word")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(indexed_class))["number"].alias("late_classes"),
            *(expr.alias(f"late_{name}") for name, expr in aggregations.items()),
        )
    )
    totals = [
        (F.col(name) + F.coalesce(f"late_{name}", F.lit(0))).alias(name)
        for name in aggregations
    ]
    return rows.join(resolved, "row", "left").select(
        "doc_id", "held_out", *totals, "classes", "late_classes"
    )


def _build_class_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sequence, offsets = to_byte_buffer(batch["classes"])
    sequence = sequence.copy()
    sequence[sequence == PENDING] = batch["late_classes"].flatten().to_numpy()
    return sequence, offsets


def _add_transition_scores(
    batches: Batches, steps: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sequence, offsets = _build_class_sequences(batch)
        scores = np.add.reduceat(steps[np.roll(sequence, 1), sequence], offsets[:-1])
        output = batch.drop_columns(["classes", "late_classes"])
        yield output.append_column(
            "n_tokens", pa.array(np.diff(offsets))
        ).append_column("log_steps", pa.array(scores))
