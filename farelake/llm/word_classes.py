"""Assigning every word of a corpus to a class by exchange clustering.

The aim is the likelihood of a class bigram model. The commonest words are exchanged between classes one at a
time, on their exact bigram counts, which are a matrix of fixed size. All other words wait in one class meanwhile.
Each of them is too rare to shift a class, so they are then exchanged all at once, across the cluster. Further
passes exchange every word in that way, on neighbours and transitions recounted from the latest classes of all words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    find_run_bounds,
    split_text_batches,
)
from farelake.llm.documents import select_texts, worked_out
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize, materialize_with_metric

# The end of a text is the empty word, alone in class END.
END, RARE = 0, 1
CORE_WORDS = 1024
MAX_SWEEPS = 12
REFINEMENT_PASSES = 2
# With their counts and classes, this many short words take 34 MB at most.
BROADCAST_WORDS = 500_000
# No longer word is ever collected or broadcast, which bounds a list of words in bytes.
SHORT_WORD_BYTES = 48
# How often a word had one neighbour: a class before it, or, numbered after all those, a class behind it.
# The count is big-endian, so that SQL can write it too.
NEIGHBOUR_COUNT_DTYPE = np.dtype([("neighbour", np.uint8), ("count", ">i8")])
WORDS_SCHEMA = "word string, count long, word_class long"
NEIGHBOUR_COUNTS_SCHEMA = "word string, neighbours binary"


@dataclass(frozen=True)
class Lexicon:
    """`words` has each `word` with its `count` and `word_class`; the numbers are totals over it."""

    words: DataFrame
    classes: int
    tokens: int
    types: int
    singletons: int


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Each text's words, split at ASCII white space with A-Z lower-cased, and then the empty word."""
    closed = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))


def cluster_words(
    docs: DataFrame,
    classes: int = 64,
    core_words: int = CORE_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
    further_passes: int = REFINEMENT_PASSES,
) -> Lexicon:
    """Count and classify all words of `docs`. A null text is empty, and a repeated row counts each time.

    Ties go to the word that sorts first and to the lowest class. No documents give an empty lexicon.
    """
    if not RARE + 1 < classes <= 128:
        raise ValueError("classes must lie between 3 and 128")
    texts = select_texts(docs).select("text")
    counted = texts.mapInArrow(_count_words, "word string, count long").groupBy("word")
    totals = F.array(
        F.coalesce(F.sum("count"), F.lit(0)),
        F.count("*"),
        F.count_if(F.col("count") == 1),
    )
    counts, totals = materialize_with_metric(
        counted.agg(F.sum("count").alias("count")), totals
    )

    # A token's symbol is its place in this list; RARE holds something that is no word.
    core = pa.array(
        [
            "",
            " ",
            *get_most_frequent_words(counts.filter(F.col("word") != ""), core_words)[
                "word"
            ].to_pylist(),
        ]
    )
    bigrams = count_bigrams(texts, partial(_encode_batches, core=core), len(core))
    class_of, transitions = run_exchange_clustering(bigrams, classes)

    list_neighbours = partial(
        _count_neighbours, core=core, class_of=class_of, classes=classes
    )
    others = (
        texts.mapInArrow(list_neighbours, NEIGHBOUR_COUNTS_SCHEMA)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    others = others.mapInArrow(
        partial(_choose_classes, gains=_gains_per_neighbour(transitions)), WORDS_SCHEMA
    )
    settled = pa.table(
        {"word": core, "count": bigrams.sum(axis=0), "word_class": class_of}
    )
    settled = docs.sparkSession.createDataFrame(settled).filter(
        (F.col("word_class") != RARE) & (F.col("count") > 0)
    )
    words = materialize(others.union(settled))
    uncommon = None

    for _ in range(further_passes):
        common = docs.sparkSession.sparkContext.broadcast(
            get_most_frequent_words(words, broadcast_words).combine_chunks()
        )
        if uncommon is None:
            schema = "word string, previous string, next string"
            uncommon = materialize(
                texts.mapInArrow(
                    partial(_extract_uncommon_word_contexts, common=common), schema
                )
            )
        words = worked_out(
            _reassign_word_classes, words, texts, common, uncommon, classes
        )
        common.destroy()
    return Lexicon(words, classes, *totals)


def get_most_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """The rows of the `limit` short words with the highest `count`. A histogram first rules out most others."""
    short = words.filter(F.octet_length("word") <= SHORT_WORD_BYTES)
    bands = (
        short.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    lowest = found = 0
    for _, band_start, size in sorted(bands, reverse=True):
        if found < limit:
            lowest, found = band_start, found + size
    return (
        short.filter(F.col("count") >= lowest)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def count_bigrams(
    rows: DataFrame, symbol_blocks: Callable[[Batches], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """How often each of `size` symbols follows each other one, in the arrays that `symbol_blocks` makes of batches.

    Every text closes with END, which thus also precedes the first word of the next.
    """

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size, np.int64)
        for symbols in symbol_blocks(batches):
            cells += np.bincount(
                np.roll(symbols, 1).astype(np.int64) * size + symbols,
                minlength=len(cells),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "count": cells[cells > 0]}
        )

    return _aggregate_count_matrix(rows, count, size)


def _aggregate_count_matrix(
    rows: DataFrame, count: Callable[[Batches], Batches], size: int
) -> np.ndarray:
    summed = (
        rows.mapInArrow(count, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    matrix = np.zeros(size * size, np.int64)
    matrix[summed[0].to_numpy()] = summed[1].to_numpy()
    return matrix.reshape(size, size)


def run_exchange_clustering(
    bigrams: np.ndarray, classes: int, max_sweeps: int = MAX_SWEEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol's class and the class bigram counts, after moving symbols for as long as the likelihood rises."""
    fixed = RARE + 1
    class_of = np.concatenate(
        [[END, RARE], fixed + np.arange(len(bigrams) - fixed) % (classes - fixed)]
    )
    members = np.eye(classes)[class_of]
    table = members.T @ bigrams @ members
    for _ in range(max_sweeps):
        earlier = class_of.copy()
        for symbol in range(fixed, len(bigrams)):
            home = class_of[symbol]
            loops = bigrams[symbol, symbol]
            after, before = (
                np.bincount(class_of, counts, classes)
                for counts in (bigrams[symbol], bigrams[:, symbol])
            )
            sizes, count = table.sum(axis=0), before.sum()
            after[home] -= loops
            before[home] -= loops
            sizes[home] -= count
            _update_class_bigrams(table, home, -after, -before, -loops)
            plain, own = _xlogx(table), table.diagonal()
            gain = (_xlogx(table + after) - plain).sum(axis=1) + (
                _xlogx(table + before[:, None]) - plain
            ).sum(axis=0)
            gain += (
                _xlogx(own + after + before + loops)
                - _xlogx(own + after)
                - _xlogx(own + before)
                + _xlogx(own)
            )
            gain -= 2 * (_xlogx(sizes + count) - _xlogx(sizes))
            class_of[symbol] = fixed + gain[fixed:].argmax()
            _update_class_bigrams(table, class_of[symbol], after, before, loops)
        if np.array_equal(earlier, class_of):
            break
    return class_of, table


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _update_class_bigrams(
    table: np.ndarray,
    word_class: int,
    after: np.ndarray,
    before: np.ndarray,
    loops: int,
) -> None:
    table[word_class] += after
    table[:, word_class] += before
    table[word_class, word_class] += loops


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches):
        yield pa.record_batch(
            tokenize(block["text"]).values.value_counts().flatten(), ["word", "count"]
        )


def _encode_words(words: pa.Array, core: pa.Array) -> np.ndarray:
    return pc.index_in(words, core).fill_null(RARE).to_numpy()


def _encode_batches(batches: Batches, core: pa.Array) -> Iterator[np.ndarray]:
    return (
        _encode_words(tokenize(block["text"]).values, core)
        for block in split_text_batches(batches)
    )


def _count_neighbours(
    batches: Batches, core: pa.Array, class_of: np.ndarray, classes: int
) -> Iterator[pa.RecordBatch]:
    """Per block and word outside the core, a `TALLY` for each of its neighbours."""
    for block in split_text_batches(batches):
        words = tokenize(block["text"]).values
        sequence = class_of.astype(np.uint8)[_encode_words(words, core)]
        places = np.flatnonzero(sequence == RARE)
        waiting = words.take(places).dictionary_encode()
        numbers = waiting.indices.to_numpy().astype(np.int64) << 8
        pairs = np.concatenate(
            [numbers | sequence[places - 1], numbers | classes + sequence[places + 1]]
        )
        yield _pack_neighbour_counts(
            waiting.dictionary, *np.unique(pairs, return_counts=True)
        )


def _pack_neighbour_counts(
    words: pa.Array, pairs: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """A row per word in the sorted `pairs`, each of which is a place in `words` followed by a neighbour's byte."""
    tallies = np.rec.fromarrays([pairs & 0xFF, counts], NEIGHBOUR_COUNT_DTYPE).view(
        np.uint8
    )
    bounds = find_run_bounds(pairs >> 8)
    neighbours = from_byte_buffer(
        tallies, bounds * NEIGHBOUR_COUNT_DTYPE.itemsize, pa.binary()
    )
    return pa.record_batch(
        {"word": words.take(pairs[bounds[:-1]] >> 8), "neighbours": neighbours}
    )


def _extract_uncommon_word_contexts(
    batches: Batches, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Each occurrence of a word that is not `common`, with the words on its two sides."""
    for block in split_text_batches(batches):
        words = tokenize(block["text"]).values
        places = np.flatnonzero(pc.invert(pc.is_in(words, common.value["word"])))
        columns = [words.take((places + step) % len(words)) for step in (0, -1, 1)]
        yield pa.record_batch(columns, ["word", "previous", "next"])


def _reassign_word_classes(
    words: DataFrame,
    texts: DataFrame,
    common: Broadcast,
    uncommon: DataFrame,
    classes: int,
) -> DataFrame:
    """Move every word to the class that best fits the present classes of its neighbours.

    The class of a `common` neighbour is looked up in the task. That of any other is joined to `uncommon`.
    """

    def list_common(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            tokens = tokenize(block["text"]).values.dictionary_encode()
            class_of = common.value["word_class"].take(
                pc.index_in(tokens.dictionary, common.value["word"])
            )
            numbers = tokens.indices.to_numpy().astype(np.int64)
            sequence = class_of.fill_null(-1).to_numpy().astype(np.int16)[numbers]
            sides = ((1, classes), (-1, 0))
            pairs = [
                (np.roll(numbers, step) << 8 | first + sequence)[sequence >= 0]
                for step, first in sides
            ]
            yield _pack_neighbour_counts(
                tokens.dictionary, *np.unique(np.concatenate(pairs), return_counts=True)
            )

    def add_up(batches: Batches) -> Iterator[pa.RecordBatch]:
        for summed, sums in _sum_neighbour_counts(batches, 2 * classes):
            rows, neighbours = np.nonzero(sums)
            yield _pack_neighbour_counts(
                summed, rows << 8 | neighbours, sums[rows, neighbours]
            )

    def count_transitions(batches: Batches) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((classes, 2 * classes))
        for batch in filter(len, batches):
            cells += _build_neighbour_matrix(
                batch["neighbours"], batch["word_class"].to_numpy(), *cells.shape
            )
        cells = cells[:, classes:].ravel().astype(np.int64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "count": cells[cells > 0]}
        )

    sides = F.stack(
        F.lit(2), "next", "word_class", "previous", F.col("word_class") + classes
    )
    joined = lookup_join(uncommon, words.drop("count"), "word").select(
        sides.alias("word", "neighbour")
    )
    tally = F.unhex(
        F.concat(F.lpad(F.hex("neighbour"), 2, "0"), F.lpad(F.hex("count"), 16, "0"))
    )
    joined = joined.groupBy("word", "neighbour").count().select("word", tally)
    tallies = texts.mapInArrow(list_common, NEIGHBOUR_COUNTS_SCHEMA).union(joined)
    totals = materialize(
        tallies.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(add_up, NEIGHBOUR_COUNTS_SCHEMA)
    )
    transitions = _aggregate_count_matrix(
        totals.join(words, "word").select("word_class", "neighbours"),
        count_transitions,
        classes,
    )
    return totals.mapInArrow(
        partial(_choose_classes, gains=_gains_per_neighbour(transitions)), WORDS_SCHEMA
    )


def _gains_per_neighbour(transitions: np.ndarray) -> np.ndarray:
    """What one neighbour (row) adds to the log likelihood when a word of negligible count joins a class (column)."""
    sizes = transitions.sum(axis=0)
    prior = np.tile((sizes + 1) / (sizes + 1).sum(), 2)[:, None]
    gains = np.log((np.vstack([transitions, transitions.T]) + prior) / (sizes + 1))
    return gains[:, RARE:]


def _choose_classes(batches: Batches, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for words, sums in _sum_neighbour_counts(batches, len(gains)):
        best = np.where(
            pc.equal(words, ""), END, RARE + (sums @ gains).round(6).argmax(axis=1)
        )
        yield pa.record_batch(
            {
                "word": words,
                "count": sums.sum(axis=1).astype(np.int64) // 2,
                "word_class": best,
            }
        )


def _build_neighbour_matrix(
    neighbours: pa.Array, rows: np.ndarray, height: int, width: int
) -> np.ndarray:
    """A matrix with a column per neighbour, in which each list of tallies is added to its one of `rows`."""
    data, bounds = to_byte_buffer(neighbours)
    tallies = data.view(NEIGHBOUR_COUNT_DTYPE)
    cells = (
        np.repeat(rows, np.diff(bounds) // NEIGHBOUR_COUNT_DTYPE.itemsize) * width
        + tallies["neighbour"]
    )
    return np.bincount(cells, tallies["count"], height * width).reshape(height, width)


def _sum_neighbour_counts(
    batches: Batches, width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum the adjacent rows of each word, carrying only the last word's sums into the next batch."""
    last_word = last_sums = None
    for batch in filter(len, batches):
        words = batch["word"].dictionary_encode()
        sums = _build_neighbour_matrix(
            batch["neighbours"], words.indices.to_numpy(), len(words.dictionary), width
        )
        if last_word is not None and last_word[0] == words.dictionary[0]:
            sums[:1] += last_sums
        elif last_word is not None:
            yield last_word, last_sums
        if len(sums) > 1:
            yield words.dictionary[:-1], sums[:-1]
        last_word = words.dictionary[-1:]
        last_sums = sums[-1:]
    if last_word is not None:
        yield last_word, last_sums
