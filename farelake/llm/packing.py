"""Pack tokenised documents into training sequences using best-fit decreasing, then swap-based local search."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, expand_counts, split_text_batches
from farelake.llm.byte_pairs import BpeEncoder
from farelake.llm.documents import select_texts
from farelake.scratch import materialize_with_metric

Bin = list[int]

# Limit the batch size because encoding uses about 20x as much memory as the input text.
ENCODED_BYTES = 5 << 20
SHARD_CHUNKS = 32_768
MAX_SWEEPS = 24


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into chunks only if it exceeds `capacity`.

    The first chunk holds the remainder and the rest are full. Each row has `doc_id`, `piece` (zero-based chunk index),
    `start` within the document, `length`, `ids_crc32` over little-endian 32-bit token IDs and, if `with_ids`, `ids`.
    A null or empty text yields only the end token. Duplicates and rows with a null `doc_id` are processed as usual.
    """
    encoder = BpeEncoder(tokenizer_path)

    def chunk_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ENCODED_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<i4", copy=False)
            doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_index, chunk_index = expand_counts(chunk_counts)
            end = (
                doc_lengths[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids_crc32": [
                    zlib.crc32(chunk) for chunk in np.split(ids, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns
                | ({"ids": pa.ListArray.from_arrays(offsets, ids)} if with_ids else {})
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return select_texts(docs).mapInArrow(
        chunk_batches, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = SHARD_CHUNKS
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    A full chunk forms its own sequence and is not shuffled. The rest are hash-partitioned into shards of about
    `shard_pieces` chunks, regardless of ID or length, and each shard is packed independently. Chunks of equal length
    are placed in stored order. Empty input produces no sequences.
    """
    is_partial = F.col("length") < capacity
    # Materialize the generated IDs so they stay stable across task retries.
    indexed = chunks.withColumn("sequence_id", F.monotonically_increasing_id())
    indexed, partial_count = materialize_with_metric(indexed, F.count_if(is_partial))
    full_chunks = indexed.filter(~is_partial).withColumn(
        "offset", F.lit(0).cast("long")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        bins = refine_bins(
            pack_best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
        )
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        sorted_chunks = shard.sort_by(
            [("length", "ascending"), ("sequence_id", "ascending")]
        )
        packed = sorted_chunks.take(lengths.argsort(stable=True).argsort())
        counts = np.array([len(bin_) for bin_ in bins])
        first_chunk_index = np.repeat(np.cumsum(counts) - counts, counts)
        shard_offsets = np.cumsum(lengths) - lengths
        return (
            packed.drop_columns(["sequence_id", "shard"])
            .append_column("sequence_id", packed["sequence_id"].take(first_chunk_index))
            .append_column(
                "offset", pa.array(shard_offsets - shard_offsets[first_chunk_index])
            )
        )

    n_shards = max(1, math.ceil(partial_count / shard_pieces))
    sharded = indexed.filter(is_partial).withColumn(
        "shard", F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards))
    )
    return full_chunks.unionByName(
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, full_chunks.schema)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _SizeBuckets:
    """LIFO buckets keyed by a small integer size. Bit n of `sizes` is set when bucket n is non-empty."""

    def __init__(self, max_size: int) -> None:
        self._stacks = [[] for _ in range(max_size + 1)]
        self.sizes = 0

    def put(self, size: int, item) -> None:
        self._stacks[size].append(item)
        self.sizes |= 1 << size

    def take(self, size: int):
        if len(self._stacks[size]) == 1:
            self.sizes ^= 1 << size
        return self._stacks[size].pop()


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each length, longest first, in the fullest bin that can hold it, opening a new bin if none can."""
    bins = []
    bins_by_free_space = _SizeBuckets(capacity)
    for length in sorted(lengths, reverse=True):
        if fit_mask := bins_by_free_space.sizes >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space.take(free_space)
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space.put(free_space - length, best_bin)
    return bins


def refine_bins(
    bins: list[Bin], capacity: int, max_sweeps: int = MAX_SWEEPS
) -> list[Bin]:
    """Swap chunks between underfull bins to increase the sum of squared bin loads, dropping empty bins.

    Stops when the bin count reaches its lower bound, when no swap improves the packing, or after `max_sweeps`.
    """
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    for _ in range(max_sweeps):
        if len(bins) == min_bins or not _run_swap_sweep(
            [bin_ for bin_ in bins if sum(bin_) < capacity], capacity
        ):
            break
        bins = [bin_ for bin_ in bins if bin_]
    return bins


def _run_swap_sweep(underfull: list[Bin], capacity: int) -> bool:
    """For each bin, fullest first, swap up to two of its chunks for one or two from an emptier bin."""
    underfull.sort(key=sum, reverse=True)
    candidates = _SizeBuckets(capacity)
    changed = False

    def add_candidates(rank: int) -> None:
        for total, subset in _swap_candidates_by_size(underfull[rank]).items():
            candidates.put(total, (rank, subset))

    for rank in range(len(underfull)):
        add_candidates(rank)
    for rank, receiver in enumerate(underfull):
        outgoing_by_size = {0: ()} | _swap_candidates_by_size(receiver)
        while receiver:
            fit_mask = (2 << capacity - sum(receiver)) - 1
            gains = {
                total: (candidates.sizes >> total & fit_mask).bit_length() - 1
                for total in outgoing_by_size
            }
            outgoing_size = max(gains, key=gains.get)
            if gains[outgoing_size] <= 0:
                break
            donor_rank, incoming = candidates.take(outgoing_size + gains[outgoing_size])
            donor = underfull[donor_rank]
            if (
                donor_rank > rank
                and _contains_chunks(donor, incoming)
                and sum(receiver) + gains[outgoing_size] > sum(donor)
            ):
                for source, target, subset in (
                    (donor, receiver, incoming),
                    (receiver, donor, outgoing_by_size[outgoing_size]),
                ):
                    for length in subset:
                        source.remove(length)
                        target.append(length)
                add_candidates(donor_rank)
                outgoing_by_size, changed = {0: ()} | _swap_candidates_by_size(
                    receiver
                ), True
    return changed


def _swap_candidates_by_size(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total length reachable with one or two of the bin's chunks to one such combination."""
    unique_lengths = set(lengths)
    pairs = {
        sum(pair): pair
        for pair in combinations_with_replacement(unique_lengths, 2)
        if _contains_chunks(lengths, pair)
    }
    return pairs | {length: (length,) for length in unique_lengths}


def _contains_chunks(lengths: Bin, subset: tuple[int, ...]) -> bool:
    return subset[0] in lengths and lengths.count(subset[-1]) >= subset.count(
        subset[-1]
    )
