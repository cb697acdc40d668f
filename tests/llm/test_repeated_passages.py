"""Test suffix arrays against naive sorting, and passage removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.repeated_passages import remove_repeats
from farelake.llm.suffix_arrays import (
    build_permuted_lcp_array,
    encode_shards,
    build_suffix_array,
)
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, prose
from tests.rows import values


def reference_passage_removal(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[i : i + length])
        for _, data in texts
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        kept_bytes = b"".join(
            data[match.start() : match.end()]
            for match in re.finditer(b"\0+", repeat_mask)
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], kept_bytes


@pytest.mark.parametrize("alphabet", [1, 2, 3, 256])
@pytest.mark.parametrize("shards", [1, 5, 60])
def test_suffix_and_lcp_arrays_match_reference(alphabet, shards):
    rng = np.random.default_rng(shards)
    for _ in range(10):
        sizes = rng.integers(0, 90, shards)
        text, sentinels = encode_shards(
            rng.integers(0, alphabet, sizes.sum()).astype(np.uint8), sizes
        )
        suffixes = [text[start : start + 91].tolist() for start in range(len(text))]

        suffix_array = build_suffix_array(text, sentinels)

        assert suffix_array.tolist() == sorted(
            range(len(text)), key=suffixes.__getitem__
        )
        expected_lcp = [
            len(commonprefix([suffixes[left], suffixes[right]]))
            for left, right in pairwise(suffix_array)
        ]
        assert build_permuted_lcp_array(text, suffix_array)[suffix_array].tolist() == [
            0,
            *expected_lcp,
        ]


def test_sample_passage_removal_matches_reference(spark, sample_dir, sample_texts):
    assert values(queries.repeated_passages(spark, sample_dir)) == sorted(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_passage_removal(
            sample_texts.items(), 200
        )
    )


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rows = enumerate(
        ["ababab-", "1234", "12", "34", "wxyzPQRS", "wxyz.PQRS", "é€", "é€"]
    )
    assert values(
        remove_repeats(documents(spark, rows), 4), "doc_id", "spans", "kept"
    ) == [
        (0, [(0, 6)], b"-"),
        (1, [], b"1234"),
        (2, [], b"12"),
        (3, [], b"34"),
        (4, [(0, 8)], b""),
        (5, [(0, 4), (5, 9)], b"."),
        (6, [(0, 5)], b""),
        (7, [(0, 5)], b""),
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(1, 1000), (14, 1 << 20), (14, 300)]
)
def test_random_binary_alphabet_texts_match_reference(spark, length, shard_bytes):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    deduped_df = remove_repeats(documents(spark, rows), length, shard_bytes)
    assert values(deduped_df) == list(reference_passage_removal(rows, length))


def test_splits_oversized_boilerplate_shards_without_missing_repeats(spark):
    boilerplate = [prose(0, 60), prose(1, 26), "-" * 230]
    rows = [
        (i, f"{prose(i, 40)} {boilerplate[i % 3][i % 7 :]} {prose(1000 + i, 40)}")
        for i in range(2, 150)
    ]
    assert values(remove_repeats(documents(spark, rows), shard_bytes=1000)) == list(
        reference_passage_removal(rows, 200)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert values(remove_repeats(odd_docs)) == sort_rows(
        reference_passage_removal(ODD_ROWS, 200)
    )
    assert remove_repeats(no_docs).isEmpty()
