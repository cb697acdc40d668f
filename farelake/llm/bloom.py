"""Bloom filters built with an aggregation and probed with a column expression, avoiding a join."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is embedded in the query plan, so its size is capped at this many 64-bit words (16 MB).
MAX_WORDS = 1 << 21
# Maximum number of probes to unroll. More would make the generated method too large for the JVM to compile.
COMPILED_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bit array is stored in `words` as `word_count` comma-separated longs.

    Filters with different `salt` values produce different false positives.
    """

    words: str
    word_count: int
    probes: int
    salt: int

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        key_count: int,
        error_rate: float,
        salt: int = 0,
        probes: int = 64,
    ) -> BloomFilter:
        """Build a filter from the single column of `keys`, setting at most `probes` bits per key.

        If `MAX_WORDS` is too small to meet `error_rate`, the false positive rate rises, but there are still no
        false negatives.
        """
        key_count, probes = max(key_count, 1), min(
            probes, math.ceil(-math.log2(error_rate))
        )
        word_count = min(
            MAX_WORDS,
            math.ceil(
                -probes * key_count / math.log1p(-(error_rate ** (1 / probes))) / 64
            ),
        )
        probes = min(probes, math.ceil(64 * word_count / key_count * math.log(2)))
        bit_indices = [
            _bit_index(F.col(keys.columns[0]), F.lit(probe), word_count, salt)
            for probe in range(probes)
        ]
        bit_masks = keys.select(
            F.explode(F.array(*bit_indices)).alias("bit")
        ).selectExpr("bit DIV 64 AS place", "shiftleft(1L, int(bit % 64)) AS word")
        zero_words = keys.sparkSession.range(word_count).selectExpr(
            "id AS place", "0L AS word"
        )
        words = (
            bit_masks.union(zero_words)
            .groupBy("place")
            .agg(F.bit_or("word").alias("word"))
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))[
            "word"
        ].cast("array<string>")
        return cls(
            words.agg(F.array_join(ordered_words, ",")).first()[0],
            word_count,
            probes,
            salt,
        )

    def might_contain(self, key: Column) -> Column:
        # Catalyst constant-folds this into a single array literal.
        words = F.split(F.lit(self.words), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.word_count, self.salt)
            return (
                F.getbit(
                    words[F.shiftright(bit, 6).cast("int")],
                    bit.bitwiseAND(63).cast("int"),
                )
                == 1
            )

        if self.probes > COMPILED_PROBES:
            return F.forall(F.lit(list(range(self.probes))), is_bit_set)
        return reduce(
            operator.and_, (is_bit_set(F.lit(probe)) for probe in range(self.probes))
        )


def _bit_index(key: Column, probe: Column, word_count: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(probe + (salt << 8), key), F.lit(64 * word_count))
