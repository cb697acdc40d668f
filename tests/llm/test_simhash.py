"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from farelake.llm import queries, simhash
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, prose
from tests.rows import values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_sample_clusters_match_all_pairs_reference(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = classes(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values(), 3)
    )
    min_doc_ids = {
        components[fp]: doc_id
        for doc_id, fp in sorted(fingerprints.items(), reverse=True)
    }

    assert len(min_doc_ids) < len(fingerprints)
    assert values(queries.simhash_groups(spark, sample_dir)) == sorted(
        (doc_id, f"{fp:016x}", min_doc_ids[components[fp]])
        for doc_id, fp in fingerprints.items()
    )


@pytest.mark.parametrize(
    ("distance", "block_points"), [(0, 1024), (3, 1024), (3, 16), (5, 64)]
)
def test_edges_preserve_components_for_chains_and_dense_cells(
    spark, distance, block_points
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    # These all map to the same point because every segment has one set bit, but few are close in Hamming distance.
    fingerprints += [
        0x5555555555555555 ^ sum(3 << 2 * axis for axis in rng.sample(range(9), 3))
        for _ in range(100)
    ]
    fingerprints = [fp - (fp >> 63 << 64) for fp in fingerprints]

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints * 2}))
    edges = values(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, block_points)
    )

    assert classes(fingerprints, edges) == classes(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("point_count", [0, 10**4, 10**7, 10**10])
def test_any_three_axes_are_excluded_by_at_least_one_grid_mask(point_count):
    masks = simhash.build_grid_masks(point_count, 3)
    for axes in combinations(range(simhash.AXES), 3):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert any(not mask & changed_bits for mask in masks)


def test_assigns_every_edge_case_row_to_a_cluster(odd_docs):
    clusters_df = simhash.cluster_near_duplicates(odd_docs)

    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in values(
            clusters_df, "doc_id", "fingerprint", "component_id"
        )
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ODD_ROWS]
    assert sort_rows(actual) == sort_rows(
        (doc_id, fp, doc_id if fp else 1) for doc_id, fp in fingerprints
    )


def test_keeps_one_complete_row_per_cluster(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)

    assert deduped_df.columns == odd_docs.columns
    expected = {(1, None)} | {row for row in ODD_ROWS if reference_fingerprint(row[1])}
    assert values(deduped_df, "doc_id", "text", "digest") == sort_rows(
        (*row, "digest") for row in expected
    )


def test_deduplicates_skewed_corpus_with_one_large_cluster(spark):
    rows = [
        (doc_id, prose(doc_id) if doc_id % 3 else f"{prose(0, 2000)} edit{doc_id}")
        for doc_id in range(90)
    ]
    assert len({reference_fingerprint(text) for _, text in rows[::3]}) > 1

    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))

    assert values(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in range(90) if doc_id % 3 or not doc_id
    ]


def test_handles_empty_input(no_docs):
    assert (
        simhash.cluster_near_duplicates(no_docs).isEmpty()
        and simhash.drop_near_duplicates(no_docs).isEmpty()
    )
