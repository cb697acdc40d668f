"""Exact percentiles for groups of any size.

Spark's built-in `percentile` collects all of a group's distinct values in one task. This module builds a
histogram first, then uses a range-partitioned cumulative count to find each value's sorted positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import lookup_join
from farelake.operators.ordered import with_running_aggregates, sum_before


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Compute `value_count` and one percentile column per entry of `fractions` for each group, ignoring nulls.

    Fraction p selects the value at zero-based position p * (n - 1) of the n sorted values. Fractional
    positions are interpolated linearly, or rounded down if `interpolate` is false.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_repeats"))
    )
    cumulative = with_running_aggregates(
        histogram, keys, [value_col], _below=sum_before("_repeats")
    )
    with_totals = lookup_join(
        cumulative,
        cumulative.groupBy(*keys).agg(F.sum("_repeats").alias("value_count")),
        *keys,
    )

    def value_at(position: Column) -> Column:
        contains_position = (F.col("_below") <= position) & (
            position < F.col("_below") + F.col("_repeats")
        )
        return F.max(F.when(contains_position, F.col(value_col)))

    def compute_percentile(fraction: float) -> Column:
        position = (F.col("value_count") - 1) * fraction
        lower = value_at(F.floor(position))
        if not interpolate:
            return lower
        return lower + (value_at(F.ceil(position)) - lower) * (
            position - F.floor(position)
        )

    return with_totals.groupBy(*keys, "value_count").agg(
        *(
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
