"""Skew-resistant many-to-one joins that split hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import shuffle_partitions, splits_skewed_joins

# Hash buckets per shuffle partition for skew detection; enough that few keys share a bucket with a hot key.
BUCKETS_PER_PARTITION = 16


def lookup_join(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `facts` to a `dimension` with at most a few rows per join key, using null-safe equality.

    Hot keys are always split across tasks. Adaptive query execution (AQE) does this at no extra cost; in
    sessions where it would not, hot keys are detected in an extra pass over `facts` and salted.
    """
    if splits_skewed_joins(facts.sparkSession):
        return null_safe_join(facts, dimension, keys, how)
    return salted_join(facts, dimension, keys, how)


def null_safe_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join that is eligible for AQE skew handling.

    A dimension usually comes directly from a window or aggregation on its key. A plain equi-join would
    reuse that partitioning, but a skewed partition can only be split if each side has its own shuffle.
    The null-safe comparison forces those shuffles. Spark then also sees the actual size of the
    dimension, and broadcasts it only if it is below the session's broadcast threshold.
    """
    aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return facts.join(dimension.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Count `facts` per hash bucket, then perform a `null_safe_join` with hot buckets salted according to size."""
    num_partitions = shuffle_partitions(facts.sparkSession)
    # Equal values only have equal hashes if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    bucket = F.pmod(key_hash, F.lit(num_partitions * BUCKETS_PER_PARTITION)).cast("int")
    bucket_sizes = dict(facts.groupBy(bucket).count().collect())
    target_size = sum(bucket_sizes.values()) / num_partitions
    splits = {
        bucket_id: math.ceil(size / target_size)
        for bucket_id, size in bucket_sizes.items()
        if size > target_size
    }
    num_salts = (
        F.coalesce(
            F.map_from_arrays(F.lit([*splits]), F.lit([*splits.values()]))[bucket],
            F.lit(1),
        )
        if splits
        else F.lit(1)
    )
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_facts, replicated_dimension, [*keys, "_salt"], how
    ).drop("_salt")


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose `keys` occur in `other_df`."""
    return lookup_join(df, other_df.select(*keys).distinct(), *keys, how="left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose `keys` do not occur in `other_df`."""
    return lookup_join(df, other_df.select(*keys).distinct(), *keys, how="left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
