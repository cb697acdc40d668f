"""Interval joins and sweep-line operators. Each uses one ordered scan, avoiding a quadratic self-join per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import micros_between, whole_quotient
from farelake.functions.columns import ColumnOrName
from farelake.operators.joins import lookup_join
from farelake.operators.ordered import (
    OrderedGroups,
    max_before,
    with_running_aggregates,
    sum_before,
)
from farelake.scratch import materialize

# Overlap candidates are joined in blocks of this many consecutive intervals.
PAIR_BLOCK_SIZE = 32


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, tiebreaker: str
) -> DataFrame:
    """Return every pair of overlapping half-open intervals in each group, as the structs `first` and `second`.

    Intervals must end after they start, and `tiebreaker` must be unique. `first` has the earlier start, or the
    smaller `tiebreaker` if the starts are equal. With intervals numbered in that order, each one's matches are
    exactly the following intervals up to the last that starts before it ends. They are joined by number, so
    the cost scales with the output size, regardless of interval length or group size.
    """
    interval = F.struct(*(name for name in intervals.columns if name not in keys))
    endpoints = F.array(
        F.struct(F.col(start).alias("time"), F.lit(1).alias("opens")),
        F.struct(F.col(end).alias("time"), F.lit(0).alias("opens")),
    )
    events = intervals.select(
        *keys, tiebreaker, interval.alias("interval"), F.inline(endpoints)
    )
    start_counts = with_running_aggregates(
        events, keys, ["time", "opens", tiebreaker], opened=sum_before("opens")
    )
    numbered = materialize(
        start_counts.groupBy(*keys, "interval").agg(
            F.min("opened").alias("number"), (F.max("opened") - 1).alias("last_partner")
        )
    )

    def to_block_id(number: ColumnOrName) -> Column:
        return whole_quotient(number, F.lit(PAIR_BLOCK_SIZE))

    first_intervals = numbered.filter(F.col("last_partner") > F.col("number")).select(
        *keys,
        F.col("interval").alias("first"),
        (F.col("number") + 1).alias("first_partner"),
        "last_partner",
        F.explode(
            F.sequence(to_block_id(F.col("number") + 1), to_block_id("last_partner"))
        ).alias("block"),
    )
    second_intervals = numbered.select(
        *keys,
        F.col("interval").alias("second"),
        "number",
        to_block_id("number").alias("block"),
    )
    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent an oversized broadcast.
    return (
        lookup_join(
            first_intervals.hint("merge"), second_intervals, *keys, "block", how="inner"
        )
        .filter(F.col("number").between(F.col("first_partner"), F.col("last_partner")))
        .select(*keys, "first", "second")
    )


def concurrency_levels(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count each group's active half-open intervals (`level`) at every `time` when one starts or ends.

    An interval with a null end stays active indefinitely. An empty one adds a `time` without changing the level.
    """
    deltas = F.array(
        F.struct(F.col(start).alias("time"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("time"), F.lit(-1).alias("step")),
    )
    net_deltas = (
        intervals.select(*keys, F.inline(deltas))
        .filter(F.col("time").isNotNull())
        .groupBy(*keys, "time")
        .agg(F.sum("step").alias("step"))
    )
    cumulative = with_running_aggregates(
        net_deltas, keys, ["time"], level_before=sum_before("step")
    )
    return cumulative.select(
        *keys, "time", (F.col("level_before") + F.col("step")).alias("level")
    )


def find_peaks(levels: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Find each group's maximum level (`peak`) and its earliest time (`peak_time`) in `concurrency_levels` output."""
    peak_time = F.min_by("time", F.struct(-F.col("level"), "time"))
    return levels.groupBy(*keys).agg(
        F.max("level").alias("peak"), peak_time.alias("peak_time")
    )


def peak_concurrency(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each group's maximum number of concurrent intervals and when it was first reached."""
    return find_peaks(concurrency_levels(intervals, keys, start, end), keys)


def with_coverage(intervals: OrderedGroups, end: str) -> OrderedGroups:
    """Add each interval's incremental coverage within its group. Intervals must be ordered by start time.

    `covered_micros` is the time it covers beyond earlier intervals, and `gap_micros` is the gap just before it.
    Summed over a group, they give the length of the union of its intervals and the total length of its gaps.
    """
    start = intervals.order[0]
    return intervals.scan(covered_until=max_before(end)).with_columns(
        covered_micros=F.greatest(
            micros_between(F.greatest(start, "covered_until"), end), F.lit(0)
        ),
        gap_micros=F.greatest(micros_between("covered_until", start), F.lit(0)),
    )
