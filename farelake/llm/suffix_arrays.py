"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and LCP arrays, for many shards at once.

Each step of an induction scan depends on earlier writes, so a single shard cannot be vectorized. Shards have
disjoint buckets, however, so a task scans its shards in lockstep, with one array operation per position.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np

from farelake.llm.batches import expand_counts

# With fewer active shards than this, a scalar loop is faster than array operations.
MIN_VECTORIZED_SHARDS = 16


def encode_shards(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode consecutive shards of `data`, returning the symbols and the position of each terminating sentinel.

    A sentinel is the smallest symbol in its shard, and greater than all symbols in the preceding shards.
    """
    symbols = np.insert(data.astype(np.int32) + 1, np.cumsum(sizes), 0)
    return (
        symbols + np.repeat(257 * np.arange(len(sizes), dtype=np.int32), sizes + 1),
        np.cumsum(sizes + 1) - 1,
    )


def build_suffix_array(text: np.ndarray, sentinels: np.ndarray) -> np.ndarray:
    """Return the suffix array of text from `encode_shards`. The sorted suffixes are grouped by shard."""
    # A suffix is S-type (smaller than the next suffix) if the first symbol that differs from its leading one is greater.
    deltas = np.append(np.diff(text), 1)
    run_ends = np.flatnonzero(deltas)
    is_s_type = np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    is_lms[sentinels] = True
    lms_positions = np.flatnonzero(is_lms)

    shard_starts = np.append(0, sentinels[:-1] + 1)
    longest_first = np.argsort(shard_starts - sentinels)
    sizes = (sentinels - shard_starts + 1)[longest_first]
    bucket_ends = np.cumsum(np.bincount(text))
    # Predecessors that a scan must skip are written to an extra bucket past the end of the suffix array.
    discard_bucket = np.intp(len(bucket_ends))
    l_predecessor_buckets, s_predecessor_buckets = (
        np.roll(np.where(type_mask, text, discard_bucket), 1)
        for type_mask in (~is_s_type, is_s_type)
    )
    s_predecessor_buckets[shard_starts] = discard_bucket

    def induce(seeds: np.ndarray) -> np.ndarray:
        suffix_array = np.zeros(
            len(text) + sizes[:MIN_VECTORIZED_SHARDS].sum(), np.intp
        )
        seed_offsets = bucket_ends - np.cumsum(
            np.bincount(text[seeds], minlength=discard_bucket)
        )
        suffix_array[seed_offsets[text[seeds]] + np.arange(len(seeds))] = seeds
        _scan_shards(
            shard_starts[longest_first],
            sizes,
            1,
            suffix_array,
            l_predecessor_buckets,
            np.append(0, bucket_ends),
        )
        _scan_shards(
            sentinels[longest_first],
            sizes,
            -1,
            suffix_array,
            s_predecessor_buckets,
            np.append(bucket_ends, len(suffix_array)) - 1,
        )
        return suffix_array[: len(text)]

    initial_order = induce(
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    lms_order = (np.cumsum(is_lms) - 1)[initial_order.compress(is_lms[initial_order])]
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks.max() < len(ranks) - 1:
        lms_order = build_suffix_array(ranks, np.searchsorted(lms_positions, sentinels))
    return induce(lms_positions[lms_order])


def _scan_shards(
    starts: np.ndarray, sizes: np.ndarray, direction: int, *arrays: np.ndarray
) -> None:
    vectorized_steps = (
        sizes[MIN_VECTORIZED_SHARDS - 1] if len(sizes) >= MIN_VECTORIZED_SHARDS else 0
    )
    active_counts = np.searchsorted(-sizes, -np.arange(vectorized_steps)).tolist()
    _scan(
        (
            starts[:num_active] + direction * step
            for step, num_active in enumerate(active_counts)
        ),
        direction,
        *arrays,
    )
    remaining_shards = zip(starts[sizes > vectorized_steps].tolist(), sizes.tolist())
    remaining_ranges = (
        range(start + direction * vectorized_steps, start + direction * size, direction)
        for start, size in remaining_shards
    )
    _scan(chain.from_iterable(remaining_ranges), direction, *map(memoryview, arrays))


def _scan(
    positions: Iterable, direction: int, suffix_array, predecessor_buckets, next_free
) -> None:
    """Insert the predecessor of the suffix at each position, or array of positions, into its bucket."""
    for position in positions:
        start = suffix_array[position]
        bucket = predecessor_buckets[start]
        slot = next_free[bucket]
        suffix_array[slot] = start - 1
        next_free[bucket] = slot + direction


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings by `lms_order`. Equal substrings share a rank."""
    starts = lms_positions[lms_order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    candidates = np.flatnonzero(
        (sizes[1:] == sizes[:-1]) & (np.diff(text[starts]) == 0)
    )
    candidate_indices, offsets = expand_counts(sizes[candidates])
    pair_indices = candidates[candidate_indices]
    differs = np.ones(len(lms_order) - 1, bool)
    differs[candidates] = False
    differs[
        pair_indices[
            text[starts[pair_indices] + offsets]
            != text[starts[pair_indices + 1] + offsets]
        ]
    ] = True
    ranks = np.zeros(len(lms_order), np.int32)
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


def build_permuted_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and the one sorted before it.

    `text` comes from `encode_shards`. If both suffixes are preceded by the same symbol, the LCP is the previous
    value minus one. Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    Comparisons are vectorized and use longer strides as fewer pairs remain.
    """
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    match_ends = np.arange(len(text))
    starts = np.flatnonzero(np.roll(text, 1) != text[previous - 1])
    previous_starts = previous[starts]
    matched_length = 0
    while len(starts):
        offsets = (
            matched_length
            + np.arange(max(1, min(matched_length // 2, len(text) // len(starts))))[
                :, None
            ]
        )
        matches = text.take(starts + offsets, mode="clip") == text.take(
            previous_starts + offsets, mode="clip"
        )
        match_ends[starts] = (
            starts
            + matched_length
            + (matches.argmin(axis=0) if len(offsets) > 1 else 0)
        )
        active = np.flatnonzero(matches.all(axis=0))
        starts = starts[active]
        previous_starts = previous_starts[active]
        matched_length = matched_length + len(offsets)
    return np.maximum.accumulate(match_ends) - np.arange(len(text))
