"""Bloom filters for looking up a batch's keys in a large table without shuffling that table.

A semi-join filters during the scan only if the key set is small enough to broadcast. Above that threshold,
the whole table is shuffled. A Bloom filter of the keys has a fixed maximum size, so it can always be
broadcast, and additional keys only increase the false positive rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words (32 MB), regardless of the number of keys.
# With 20 million keys, the false positive rate is about 1%.
FILTER_WORDS = 1 << 22
# Each broadcast row has several words of overhead, so many words are packed into one row.
WORDS_PER_ROW = 16
BITS_PER_KEY = 4


def _word_and_bits(keys: tuple[str, ...], words: int) -> tuple[Column, Column]:
    """Return a key's word index and 64-bit mask, derived from the upper and lower halves of its hash."""
    key_hash = F.xxhash64(*keys)
    positions = (
        F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 32) % words, reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _join_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: tuple[str, ...], words: int, how: str
) -> DataFrame:
    word_idx, mask = _word_and_bits(keys, words)
    row_idx = F.call_function("div", word_idx, F.lit(WORDS_PER_ROW))
    offset = (word_idx % WORDS_PER_ROW).cast("int")
    key_masks = other_df.select(
        row_idx.alias("_filter_row"), offset.alias("place"), mask.alias("bits")
    )
    word_aggs = (
        F.bit_or(F.when(F.col("place") == i, F.col("bits")).otherwise(0))
        for i in range(WORDS_PER_ROW)
    )
    bloom_filter = key_masks.groupBy("_filter_row").agg(
        F.array(*word_aggs).alias("_words")
    )
    might_contain = (row_idx == F.col("_filter_row")) & (
        F.bitwise_not(F.col("_words")[offset]).bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, *keys: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows of `df` whose `keys` occur in `other_df`, plus possible false positives.

    Key types must match on both sides. Rows with the same key are kept or dropped together, so per-key
    results are also correct for false positives.
    """
    return _join_bloom_filter(df, other_df, keys, words, "left_semi")


def bloom_rejected_rows(
    df: DataFrame, other_df: DataFrame, *keys: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows of `df` that `bloom_prefilter` drops. None of their `keys` occur in `other_df`."""
    return _join_bloom_filter(df, other_df, keys, words, "left_anti")
