"""Test that sequence packing is lossless and that local search reduces the sequence count."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations, product

import pytest

from farelake.llm import packing, queries
from farelake.llm.byte_pairs import get_tokenizer_path
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, prose
from tests.llm.test_tokens import reference_token_ids
from tests.rows import values

VOCABULARY = "byte_bpe_50k.json"
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(VOCABULARY, [text for _, text in rows]), strict=True
    ):
        ids = [*ids, 2]
        for index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            yield doc_id, index, end - len(chunk), len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def checked_sequence_lengths(packed_df):
    """Assert that each sequence's chunks are contiguous and return the token count per sequence."""
    spans_by_sequence = defaultdict(list)
    for seq_id, offset, length in values(packed_df, "sequence_id", "offset", "length"):
        spans_by_sequence[seq_id].append((offset, length))
    for offsets, lengths in (
        zip(*spans, strict=True) for spans in spans_by_sequence.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    return [sum(spans[-1]) for spans in spans_by_sequence.values()]


def test_packs_sample_with_minimal_padding(spark, sample_dir, sample_texts):
    packed_df = queries.packed_sequences(spark, sample_dir)

    assert values(packed_df, *PIECE_COLUMNS) == sorted(
        reference_pieces(list(sample_texts.items()), 1024)
    )
    lengths = checked_sequence_lengths(packed_df)
    assert max(lengths) <= 1024 and len(lengths) <= 1.01 * sum(lengths) / 1024


def test_sharded_packing_preserves_all_tokens_in_order(spark):
    rows = [(doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(200)]
    chunks_df = packing.chunk_documents(
        documents(spark, rows), get_tokenizer_path(VOCABULARY), 64, end_id=2
    )
    packed_df = packing.pack_chunks(chunks_df, 64, shard_pieces=30)

    sequences = dict(values(packing.build_sequences(packed_df), "sequence_id", "ids"))
    restored = defaultdict(list)
    for doc_id, _, seq_id, offset, length in values(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[seq_id][offset : offset + length]

    assert list(restored.values()) == [
        [*ids, 2] for ids in reference_token_ids(VOCABULARY, [text for _, text in rows])
    ]
    assert max(map(len, sequences.values())) == 64


def test_splits_only_documents_exceeding_capacity(spark):
    packed_df = queries.build_packing_plan(
        documents(spark, [(1, " a" * 1023), (2, " a" * 1024), (3, " a" * 2047)])
    )
    assert values(packed_df, "doc_id", "start", "length") == [
        (1, 0, 1024),
        (2, 0, 1),
        (2, 1, 1024),
        (3, 0, 1024),
        (3, 1024, 1024),
    ]


@pytest.mark.parametrize(
    ("bins", "improved"),
    [
        ([[6], [4]], [[4, 6]]),
        ([[4, 4], [3, 3, 3], [3]], [[3, 3, 4], [3, 3, 4]]),
        ([[5, 2, 2], [5], [6]], [[2, 2, 6], [5, 5]]),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_each_move_or_swap_type_eliminates_a_bin(bins, improved):
    assert sorted(map(sorted, packing.refine_bins(bins, 10))) == improved


def test_local_search_beats_best_fit_preserves_items_and_reaches_local_optimum():
    rng = random.Random(1)
    lengths = [rng.randint(200, 500) for _ in range(3000)]
    greedy_bin_count = len(packing.pack_best_fit_decreasing(lengths, 1024))

    bins = packing.refine_bins(packing.pack_best_fit_decreasing(lengths, 1024), 1024)

    assert Counter(chain(*bins)) == Counter(lengths) and max(map(sum, bins)) <= 1024
    assert len(bins) < 0.98 * greedy_bin_count
    underfull = [
        (sum(items), {0, *items, *map(sum, combinations(items, 2))})
        for items in bins
        if sum(items) < 1024
    ]
    for (load, target_sizes), (_, source_sizes) in combinations(
        sorted(underfull, key=lambda entry: -entry[0]), 2
    ):
        assert not any(
            0 < added - removed <= 1024 - load
            for removed, added in product(target_sizes, source_sizes)
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    packed_df = queries.build_packing_plan(odd_docs)

    assert values(packed_df, *PIECE_COLUMNS) == sort_rows(
        reference_pieces(ODD_ROWS, 1024)
    )
    assert max(checked_sequence_lengths(packed_df)) == 1024
    assert queries.build_packing_plan(no_docs).isEmpty()
