"""Quality filtering by a short-circuit cascade of rules, ordered by rejections per unit of cost."""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches
from farelake.llm.documents import text_or_empty, select_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 1000
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Lazily computed, cached metrics for a UTF-8 text."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    def occurrences(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """Words split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.occurrences(
            string.whitespace.encode() + CONTINUATION_BYTES
        )

    @cached_property
    def n_symbols(self) -> int:
        return self.occurrences(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated trigram."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return len({start + offset for start in starts for offset in range(3)})


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each rule returns True if the text should be rejected.
PROSE_RULES: Rules = {
    "too_short": lambda text: text.n_words < MIN_WORDS,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words
    > MAX_REPEAT_PERCENT * text.n_words,
    "repeated_lines": lambda text: text.n_dup_lines > 0.5 * len(text.lines),
    "symbols": lambda text: text.n_symbols > 0.03 * text.word_chars,
    "capitals": lambda text: text.occurrences(string.ascii_uppercase.encode())
    > 0.4 * text.word_chars,
    "digits": lambda text: text.occurrences(string.digits.encode())
    > 0.4 * text.word_chars,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 15 * text.n_words,
}


def order_rules_by_cost(
    docs: DataFrame, rules: Rules = PROSE_RULES, sample_rows: int = SAMPLE_ROWS
) -> Rules:
    """Reorder `rules` so that documents are rejected early and cheaply.

    Each rule is profiled independently on about `sample_rows` random documents. Rules are then chosen greedily by
    how many of the remaining documents they reject per second, with ties going to the cheaper rule. Sampling only
    affects the order, never whether a document passes. If `docs` is empty, the original order is preserved.
    """

    def profile_rules(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            timings = []
            for data in batch["text"].cast(pa.large_binary()).to_pylist():
                seconds, rejects = {}, []
                for name, rule in rules.items():
                    start_time = time.thread_time()
                    rejects.append(bool(rule(TextMetrics(data))))
                    seconds[name] = time.thread_time() - start_time
                timings += [
                    {"rejects": rejects, "rule": name, "seconds": elapsed}
                    for name, elapsed in seconds.items()
                ]
            if timings:
                yield pa.RecordBatch.from_pylist(timings)

    sample = select_texts(docs).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    timings = sample.mapInArrow(
        profile_rules, "rejects array<boolean>, rule string, seconds double"
    )
    cost, remaining_counts = dict.fromkeys(rules, 1e-9), {}
    for rejects, name, seconds, count in (
        timings.groupBy("rejects", "rule").agg(F.sum("seconds"), F.count("*")).collect()
    ):
        cost[name] += seconds
        remaining_counts[
            frozenset(
                rule for rule, rejected in zip(rules, rejects, strict=True) if rejected
            )
        ] = count

    def score_rule(name: str) -> tuple[float, float]:
        return (
            sum(
                count
                for failed_rules, count in remaining_counts.items()
                if name in failed_rules
            )
            / cost[name],
            -cost[name],
        )

    ordered_rules = {}
    while len(ordered_rules) < len(rules):
        best = max(
            (name for name in rules if name not in ordered_rules), key=score_rule
        )
        ordered_rules[best] = rules[best]
        remaining_counts = {
            failed_rules: count
            for failed_rules, count in remaining_counts.items()
            if best not in failed_rules
        }
    return ordered_rules


def evaluate_quality(
    docs: DataFrame, rules: Rules = PROSE_RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `TextMetrics` named in `measures`, `rejected_by` and `kept`, without shuffling `docs`.

    Evaluation stops at the first failing rule. Rule order never affects `kept`, but determines `rejected_by` when
    several rules would fail. A null text is treated as empty: its metrics are 0 and it is rejected as too short.
    Each input row produces one output row, including duplicates and rows with a null `doc_id`.
    """
    evaluated = docs.select(
        "doc_id",
        _build_verdict_column(order_rules_by_cost(docs, rules), measures).alias(
            "judgement"
        ),
    )
    return evaluated.select("doc_id", "judgement.*").withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def drop_low_quality(docs: DataFrame, rules: Rules = PROSE_RULES) -> DataFrame:
    """Drop the rows that `evaluate_quality` would reject, preserving all columns."""
    return docs.filter(
        _build_verdict_column(order_rules_by_cost(docs, rules), ())[
            "rejected_by"
        ].isNull()
    )


def _build_verdict_column(ordered_rules: Rules, measures: Sequence[str]) -> Column:
    result_type = pa.struct(
        [*((name, pa.int64()) for name in measures), ("rejected_by", pa.string())]
    )

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next(
            (name for name, rule in ordered_rules.items() if rule(text)), None
        )
        return (*(getattr(text, name) for name in measures), rejected_by)

    @F.arrow_udf(
        ", ".join([*(f"{name} long" for name in measures), "rejected_by string"])
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                evaluate_text(TextMetrics(text.as_py()))
                for text in texts.cast(pa.large_binary())
            ],
            result_type,
        )

    return evaluate_batch(text_or_empty())
