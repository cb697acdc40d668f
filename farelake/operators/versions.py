"""Deduplication and change detection for deriving each record's current state from an append-only history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.sieve import bloom_rejected_rows, bloom_prefilter
from farelake.schemas import Entity
from farelake.scratch import materialize


def latest_version(
    history: DataFrame, entity: Entity, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version for each key (and `per` columns), breaking ties by the latest load.

    Spark keeps only each task's top-ranked row per key before the shuffle, so a key with many
    versions or duplicates does not cause skew.
    """
    newest_first = Window.partitionBy(entity.key, *per).orderBy(
        entity.version.desc_nulls_last(), F.desc("load_seq")
    )
    ranked = history.withColumn("_recency", F.row_number().over(newest_first))
    return ranked.filter(F.col("_recency") == 1).drop("_recency")


def merge_latest_versions(
    current: DataFrame, incoming: DataFrame, entity: Entity
) -> DataFrame:
    """Merge `incoming` into `current`, which has one row per key, keeping the `latest_version` of each record.

    Rows that the Bloom filter identifies as absent from `incoming` pass through without a shuffle.
    """
    candidates = bloom_prefilter(current, incoming, entity.key).unionByName(incoming)
    return bloom_rejected_rows(current, incoming, entity.key).unionByName(
        latest_version(candidates, entity)
    )


def recency(entity: Entity) -> Column:
    """Return a sort key that is highest for a record's current row, for use in aggregations."""
    return F.struct(entity.version.alias("version"), "load_seq")


def fingerprint(entity: Entity) -> Column:
    """Return a 64-bit hash of a row's source columns."""
    # xxhash64 skips nulls, so without the null flags a value could move to the next column undetected.
    return F.xxhash64(*entity.columns, *(F.isnull(name) for name in entity.columns))


def drop_unchanged_records(
    incoming: DataFrame, current: DataFrame, entity: Entity
) -> DataFrame:
    """Drop nearly all records whose `incoming` rows all match the version and `fingerprint` column in `current`.

    Other records keep all their rows. Rows are compared using just two hashes, so a load that overlaps
    earlier ones is pruned before any full rows are shuffled.
    """
    # The constant keeps this hash independent of the fingerprint, whose input also starts with the key.
    key_hash = F.xxhash64(F.lit(1), entity.key).alias("_record")
    state_hash = F.xxhash64("fingerprint", entity.version).alias("state")
    stored = bloom_prefilter(current, incoming, entity.key).select(
        key_hash, state_hash, F.lit(True).alias("is_held")
    )
    changed = (
        stored.unionByName(
            incoming.select(key_hash, state_hash, F.lit(False).alias("is_held"))
        )
        .groupBy("_record", "state")
        .agg(F.bool_or("is_held").alias("is_held"))
        .filter(~F.col("is_held"))
    )
    return bloom_prefilter(
        incoming.select("*", key_hash),
        materialize(changed.select("_record")),
        "_record",
    ).drop("_record")


def compute_changelog(
    current: DataFrame, incoming: DataFrame, entity: Entity
) -> DataFrame:
    """Compute the changes from merging `incoming` into `current`, which has one row per key and the same columns.

    A row that becomes current is emitted with `sign` 1, and the row it replaces with -1. Duplicate and
    stale rows produce no changes, even if they have a later `load_seq`.
    """

    def pack_versions(df: DataFrame, is_stored: bool) -> DataFrame:
        row = F.struct(recency(entity).alias("_recency"), *current.columns)
        return df.select(
            entity.key, row.alias("row"), F.lit(is_stored).alias("is_held")
        )

    def drop_metadata(row: Column) -> Column:
        return row.dropFields("_recency", "load_seq")

    order = F.col("row._recency")
    before = F.col("before")
    after = F.col("after")
    return (
        pack_versions(bloom_prefilter(current, incoming, entity.key), is_stored=True)
        .unionByName(pack_versions(incoming, is_stored=False))
        .groupBy(entity.key)
        .agg(
            F.max_by("row", F.when(F.col("is_held"), order)).alias("before"),
            F.max_by("row", order).alias("after"),
        )
        .filter(~drop_metadata(before).eqNullSafe(drop_metadata(after)))
        .select(explode_signed_rows(before, after))
        .drop("_recency")
    )


def explode_signed_rows(before: Column, after: Column) -> Column:
    """Explode the structs `before` and `after` into rows with `sign` -1 and 1 respectively, skipping null structs."""
    return F.inline(
        F.array_compact(
            F.array(
                before.withField("sign", F.lit(-1)), after.withField("sign", F.lit(1))
            )
        )
    )


def filter_changed_rows(
    incoming: DataFrame, current: DataFrame, entity: Entity
) -> DataFrame:
    """Return the `incoming` rows that would change `current` if applied as the latest load.

    These have a new key, or different values at the same or a later version. A later version alone is not
    enough: every load assigns a new timestamp to a row that has none, and that determines its business date.
    `current` has one row per key, from which only the version and the `fingerprint` column are read.
    """
    fingerprinted = incoming.withColumn("fingerprint", fingerprint(entity))
    candidates = drop_unchanged_records(fingerprinted, current, entity).drop(
        "fingerprint"
    )
    # Wrap in a struct so that a missing version sorts lowest, and a null struct can mean "not stored".
    version = F.struct(entity.version.alias("time"))
    stored = bloom_prefilter(current, candidates, entity.key).select(
        entity.key, version.alias("_version"), "fingerprint"
    )
    supersedes = (version >= F.col("_version")) & (
        fingerprint(entity) != F.col("fingerprint")
    )
    joined = candidates.join(stored, entity.key, "left")
    return joined.filter(F.col("_version").isNull() | supersedes).select(
        incoming.columns
    )
