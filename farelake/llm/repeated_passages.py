"""Exact substring deduplication across a corpus, using one suffix array per shard.

Sharding is content-defined, so matching windows share a shard. The anchor (minimizer) of a byte window is the
minimum hash of its k-grams; equal windows have equal anchors. Adjacent windows usually share an anchor and form a
segment. A segment whose anchor occurs only once cannot contain a repeat. For every other anchor, the distinct
segments and their occurrence counts form one shard, whose suffix array identifies the repeated windows.

Boilerplate causes skew: one anchor can have arbitrarily many distinct segments. These are salted across several
shards, each of which also emits its distinct windows so that cross-shard repeats are detected too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farelake.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    expand_counts,
    find_run_bounds,
    split_text_batches,
    rebatch_by_key,
)
from farelake.llm.documents import select_texts, worked_out
from farelake.llm.suffix_arrays import (
    build_permuted_lcp_array,
    encode_shards,
    build_suffix_array,
)
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize

SHARD_BYTES = 1 << 19
# Bytes a task sorts at a time, and bytes it hashes at a time (sized to fit in the CPU cache).
SORT_BYTES = 1 << 20
STRIDE_BYTES = 1 << 15
SEGMENT_WINDOWS = 4096
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`) and the `kept` UTF-8 bytes, which may
    contain partial characters. All occurrences are removed, including overlapping ones; matches never span documents.
    Null text is treated as empty. Each input row is a document and yields one row, even with a null `doc_id`, so
    duplicate rows lose their entire text unless it is shorter than `length`.
    """
    key = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    texts = (
        select_texts(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .withColumn("key", key)
    )
    removal_ranges = worked_out(_find_removal_ranges, texts, length, shard_bytes)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        lookup_join(texts, removal_ranges, "key")
        .drop("key")
        .mapInArrow(_remove_ranges, schema)
    )


def _find_removal_ranges(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the sorted byte `ranges` to remove, once per text `key` even if the text is duplicated."""
    segments = worked_out(_find_candidate_segments, texts, length)
    repeated_ranges = worked_out(
        _find_repeated_ranges,
        worked_out(_assign_shards, texts, segments, shard_bytes),
        length,
    )
    text_range = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    segment_ranges = lookup_join(
        segments, repeated_ranges, "anchor", "content", how="inner"
    )
    return segment_ranges.groupBy("key").agg(
        F.sort_array(F.collect_set(text_range)).alias("ranges")
    )


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Locate segments whose anchor occurs more than once. `content` is a hash, so no text is shuffled here."""
    split_segments = partial(
        _split_into_segments, length=length, choices=max(1, 2 * length // 3)
    )
    schema = (
        "key binary, anchor long, content long, offset int, size int, periodic boolean"
    )
    segments = materialize(
        texts.select("key", "text").mapInArrow(split_segments, schema)
    )
    anchors = segments.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.max("periodic")).alias("recurs")
    )
    return lookup_join(
        segments.drop("periodic"), anchors.filter("recurs"), "anchor", how="left_semi"
    )


def _assign_shards(
    texts: DataFrame, segments: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign each distinct segment a `shard`, with its `text`, number of `copies` and whether its anchor is `split`."""
    distinct_segments = segments.groupBy("anchor", "content", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "offset")).alias("sample")
    )
    distinct_segments = materialize(
        distinct_segments.select("anchor", "content", "size", "copies", "sample.*")
    )
    distinct_segments = lookup_join(
        distinct_segments,
        distinct_segments.groupBy("anchor").agg(F.sum("size").alias("load")),
        "anchor",
    )
    segments_by_key = distinct_segments.groupBy("key").agg(
        F.collect_list(F.struct(*distinct_segments.drop("key").columns)).alias("wanted")
    )
    num_shards = F.ceil(F.col("load") / shard_bytes)
    return (
        lookup_join(texts, segments_by_key, "key", how="inner")
        .select("text", F.inline("wanted"))
        .select(
            *("anchor", "content", "copies", "load"),
            F.xxhash64("anchor", F.pmod("content", num_shards)).alias("shard"),
            (num_shards > 1).alias("split"),
            F.expr("substring(text, offset + 1, size)").alias("text"),
        )
        .distinct()
    )


def _find_repeated_ranges(shards: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges (`start`, `end`) covering the repeated windows of each `anchor` and `content`.

    Shards of similar size are sorted together. Each shard emits a window once, so there is at most one row per
    window and shard.
    """
    schema = (
        "anchor long, content long, start long, end long, window long, settled boolean"
    )
    sorted_shards = shards.repartition("shard").sortWithinPartitions("load", "shard")
    shard_results = materialize(
        sorted_shards.mapInArrow(partial(_search_shards, length=length), schema)
    )
    window_counts = shard_results.dropna().withColumn(
        "shards", F.count("*").over(Window.partitionBy("anchor", "window"))
    )
    cross_shard_repeats = window_counts.filter(
        (F.col("shards") > 1) & ~F.col("settled")
    ).drop("shards")
    return (
        shard_results.filter(F.col("window").isNull())
        .union(cross_shard_repeats)
        .drop("window", "settled")
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _select_anchors(
    data: np.ndarray, bounds: np.ndarray, length: int, choices: int
) -> list[np.ndarray]:
    """Return the window offsets where a text or new anchor starts, those anchors, and the offsets where one recurs.

    A window's anchor is the minimum hash of its `choices` overlapping k-grams.
    """
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[bounds] = True
    stride_results = []
    for offset in range(0, len(data) - length + 1, STRIDE_BYTES):
        hashes = _rolling_reduce(
            data[offset : offset + STRIDE_BYTES + length].astype(np.uint64),
            length - choices + 1,
            _combine_hashes,
        )
        min_hashes = _rolling_reduce(hashes, choices, np.minimum)
        # Strides overlap: the first window of each is the last window of the previous one.
        is_boundary = is_text_start[offset + 1 : offset + len(min_hashes)] | (
            min_hashes[1:] != min_hashes[:-1]
        )
        run_starts = np.flatnonzero(np.append(offset == 0, is_boundary))
        recurrences = 1 + np.flatnonzero(
            (hashes[choices:] == min_hashes[1:]) & ~is_boundary
        )
        stride_results.append(
            (offset + run_starts, min_hashes[run_starts], offset + recurrences)
        )
    return [np.concatenate(parts) for parts in zip(*stride_results, strict=True)]


def _split_into_segments(
    batches: Batches, length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. Only `periodic` ones, in which the anchor recurs, can contain internal repeats."""
    for batch in split_text_batches(batches, 1 << 21):
        data, bounds = to_byte_buffer(batch["text"])
        if len(data) < length:
            continue
        run_starts, anchors, recurrences = _select_anchors(
            data, bounds, length, choices
        )
        row_idx = np.searchsorted(bounds, run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], len(data)), bounds[row_idx + 1] - length + 1
        )
        run_idx, chunk_idx = expand_counts(
            np.maximum(-((run_starts - run_ends) // SEGMENT_WINDOWS), 0)
        )
        starts = run_starts[run_idx] + SEGMENT_WINDOWS * chunk_idx
        ends = np.minimum(run_ends[run_idx], starts + SEGMENT_WINDOWS) + length - 1
        columns = {
            "key": batch["key"].take(row_idx[run_idx]),
            "anchor": anchors[run_idx].view(np.int64),
            "content": _hash_byte_ranges(data, starts, ends),
            "offset": (starts - bounds[row_idx[run_idx]]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "periodic": (
                np.searchsorted(recurrences, run_ends)
                > np.searchsorted(recurrences, run_starts)
            )[run_idx],
        }
        yield pa.record_batch(columns)


def _search_shards(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "shard"):
        shard_bounds = find_run_bounds(batch["shard"].to_numpy())
        _, bounds = to_byte_buffer(batch["text"])
        for start, stop in pairwise(
            shard_bounds[find_run_bounds(bounds[shard_bounds[:-1]] // SORT_BYTES)]
        ):
            yield from _find_repeats_in_segments(
                batch.slice(start, stop - start), length
            )


def _find_repeats_in_segments(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of consecutive repeated windows, then the distinct windows of split anchors with their hashes."""
    data, bounds = to_byte_buffer(segments["text"])
    shard_bounds = find_run_bounds(segments["shard"].to_numpy())
    text, sentinels = encode_shards(data, np.diff(bounds[shard_bounds]))
    segment_offsets = bounds[:-1] + np.repeat(
        np.arange(len(sentinels)), np.diff(shard_bounds)
    )
    segment_idx, window_starts = expand_counts(np.diff(bounds) - length + 1)

    # Suffixes starting with the same window are adjacent. Count only windows that fit within their segment.
    suffix_array = build_suffix_array(text, sentinels)
    run_id_by_offset = np.empty_like(suffix_array)
    run_id_by_offset[suffix_array] = np.cumsum(
        (build_permuted_lcp_array(text, suffix_array) < length)[suffix_array]
    )
    run_ids = run_id_by_offset[segment_offsets[segment_idx] + window_starts]
    is_repeated = (
        np.bincount(run_ids, segments["copies"].to_numpy()[segment_idx])[run_ids] > 1
    )

    def build_range_batch(
        first: np.ndarray, last: np.ndarray, hashes
    ) -> pa.RecordBatch:
        key_columns = {
            name: segments[name].take(segment_idx[first])
            for name in ("anchor", "content")
        }
        range_columns = {
            "start": window_starts[first],
            "end": window_starts[last] + length,
        }
        return pa.record_batch(
            key_columns
            | range_columns
            | {"window": hashes, "settled": is_repeated[first]}
        )

    repeated_idx = np.flatnonzero(is_repeated)
    range_bounds = find_run_bounds(
        repeated_idx - np.arange(len(repeated_idx)) + segment_idx[repeated_idx]
    )
    yield build_range_batch(
        repeated_idx[range_bounds[:-1]],
        repeated_idx[range_bounds[1:] - 1],
        pa.nulls(len(range_bounds) - 1, pa.int64()),
    )
    split_idx = np.flatnonzero(segments["split"].to_numpy(False)[segment_idx])
    split_idx = split_idx[np.unique(run_ids[split_idx], return_index=True)[1]]
    byte_offsets = bounds[segment_idx[split_idx]] + window_starts[split_idx]
    yield build_range_batch(
        split_idx,
        split_idx,
        _hash_byte_ranges(data, byte_offsets, byte_offsets + length),
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    chunks = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)


def _remove_ranges(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each text's ranges and remove the bytes they cover. Range starts and ends must both be ascending."""
    for batch in split_text_batches(batches):
        data, bounds = to_byte_buffer(batch["text"])
        row_idx = np.repeat(
            np.arange(len(batch)),
            batch["ranges"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            field.to_numpy() for field in batch["ranges"].flatten().flatten()
        )
        merged_bounds = find_run_bounds(row_idx + np.cumsum(starts > np.roll(ends, 1)))
        row_idx = row_idx[merged_bounds[:-1]]
        starts = starts[merged_bounds[:-1]]
        ends = ends[merged_bounds[1:] - 1]
        span_bounds = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        split_points = np.concatenate(
            [
                [0],
                (np.column_stack([starts, ends]) + bounds[row_idx, None]).ravel(),
                [len(data)],
            ]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
        ]
        cumulative_removed = np.append(0, np.cumsum(ends - starts))[span_bounds]
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": from_byte_buffer(
                retained_bytes, bounds - cumulative_removed, pa.binary()
            ),
        }
        yield pa.record_batch(columns)
