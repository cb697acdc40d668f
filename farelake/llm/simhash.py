"""Near-duplicate detection with SimHash fingerprints and a segment-popcount grid.

A fingerprint is split into 32 two-bit segments, and the popcount of each is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points never exceeds the
Hamming distance between their fingerprints. Points within distance d differ on at most d axes. The axes are
therefore partitioned into bands, with one unit grid for every combination of all but d bands, so nearby points
share a cell in at least one grid. Candidate pairs in a cell are filtered by Manhattan distance first, and then
verified by Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelake.llm.batches import Batches, rebatch_by_key
from farelake.llm.documents import (
    IDENTITY_COLUMNS,
    semi_join_by_identity,
    select_texts_with_identity,
    text_digest,
    unique_column_name,
    anti_join_by_identity,
)
from farelake.operators.graphs import connected_components
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize, materialize_with_metric

HASH_SEED = 42
AXES = 32
LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
COORDINATE_MATCH_PROBABILITY = 3 / 8
# Shuffling a row costs about as much as comparing this many pairs.
PAIRS_PER_ROW = 100
BLOCK_POINTS = 1024


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return the `doc_id`, `digest` and 64-bit SimHash `fingerprint` of each row.

    Text is split on ASCII whitespace after lowercasing A-Z. A bit is 1 if it is set in the XXH64 of more than half
    of the shingles, counting duplicates. Text shorter than a shingle is one shingle; null or blank text hashes to 0.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(
                compute_simhash(text.as_py())
                for text in batch["text"].cast(pa.large_binary())
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(packed, np.int64))
            )

    return select_texts_with_identity(docs).mapInArrow(
        fingerprint_batches, "doc_id long, digest long, fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return the output of `compute_fingerprints` with each row assigned to a near-duplicate cluster.

    Clusters are connected components of fingerprints within Hamming distance `max_distance`. There is one row per
    input row, including duplicates. Null and blank texts form one cluster. `component_id` is the cluster's smallest
    `doc_id`; nulls sort last, so it is null only if every ID in the cluster is null. `keeper` flags the cluster's
    canonical document identity, and `group_size` is the cluster's row count.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_size))
    edges = find_near_duplicate_edges(fingerprints, max_distance, block_points)
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = materialize(
        lookup_join(fingerprints, components, "fingerprint").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *IDENTITY_COLUMNS)
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(members, clusters, "component").select(
        *IDENTITY_COLUMNS,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("keeper"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all its columns, even if that row has exact duplicates."""
    clusters = cluster_near_duplicates(docs, shingle_size, max_distance).filter(
        F.col("group_size") > 1
    )
    identity_counts = clusters.groupBy(*IDENTITY_COLUMNS, "keeper").count()
    duplicates = materialize(
        identity_counts.filter(~F.col("keeper") | (F.col("count") > 1))
    )
    digest_col = unique_column_name(docs, "digest")
    canonical_duplicates = semi_join_by_identity(
        docs, duplicates.filter("keeper")
    ).withColumn(digest_col, text_digest())
    return anti_join_by_identity(docs, duplicates).union(
        canonical_duplicates.dropDuplicates(["doc_id", digest_col]).drop(digest_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all near-duplicate `fingerprint` pairs.

    Fingerprints are deduplicated first. A skewed cell is split into blocks of about `block_points`, and each pair
    of blocks is a tile that any task can search. Tasks emit a star graph per component rather than every matching pair.
    """
    points, point_count = materialize_with_metric(
        fingerprints.select("fingerprint").distinct(), F.count("*")
    )
    masks = build_grid_masks(point_count, max_distance)
    cell_keys = [
        F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(mask))
        for grid_id, mask in enumerate(masks)
    ]
    cell_points = points.withColumn(
        "point", _segment_counts(F.col("fingerprint"))
    ).withColumn("cell", F.explode(F.array(*cell_keys)))
    candidate_cells = cell_points.groupBy("cell").count().filter(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / block_points)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other_block")
    # Spark's size estimate ignores the explode, so hint a merge join to avoid auto-broadcasting the exploded side.
    tiles = (
        lookup_join(cell_points.hint("merge"), candidate_cells, "cell", how="inner")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            F.xxhash64(
                "cell", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "fingerprint",
            "point",
        )
    )
    search = partial(_search_tiles, max_distance=max_distance)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search, "source long, target long")
    )


def build_grid_masks(point_count: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting that grid's axes from a packed point.

    Any band count finds every pair within `max_distance`. More bands mean more grids with sparser cells, so
    the count with the lowest expected cost is chosen.
    """
    if not 0 <= max_distance < AXES:
        raise ValueError(f"max_distance must lie between 0 and {AXES - 1}")

    def estimate_cost_per_point(num_bands: int) -> float:
        expected_candidates = point_count * COORDINATE_MATCH_PROBABILITY ** (
            AXES * (num_bands - max_distance) / num_bands
        )
        return math.comb(num_bands, max_distance) * (
            1 + expected_candidates / 2 / PAIRS_PER_ROW
        )

    num_bands = min(range(max_distance + 1, AXES + 1), key=estimate_cost_per_point)
    band_masks = [
        sum(3 << 2 * axis for axis in range(band, AXES, num_bands))
        for band in range(num_bands)
    ]
    masks = [
        sum(selected_masks)
        for selected_masks in combinations(band_masks, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _segment_counts(fingerprint: Column) -> Column:
    """Convert a fingerprint to a packed point by replacing each two-bit segment with its popcount."""
    low = fingerprint.bitwiseAND(LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(LOW_BITS_MASK)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _search_tiles(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, fingerprints, points = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("tile", "fingerprint", "point")
        )
        # With unary-encoded coordinates (00, 01, 11), the Manhattan distance is the popcount of the XOR.
        unary = points | (points >> 1) & LOW_BITS_MASK
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        left = np.arange(len(tiles))
        for offset in count(1):
            left = left[left + offset < len(tiles)]
            left = left[tiles[left] == tiles[left + offset]]
            if not len(left):
                break
            candidates = left[
                np.bitwise_count(unary[left] ^ unary[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": nodes[roots][is_non_root]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`left`, `right`) pair with union-find and return the root of every node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
