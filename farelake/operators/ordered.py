"""Running aggregates over ordered groups of any size.

A window partitioned by rider or bus sorts each group in a single task, and the shared walk-in account
alone holds a large share of all rows. This module range-partitions rows evenly by (group, order), so a large
group spans many partitions, called slices. Each slice is scanned by its own task, and a group's partial
aggregate at the end of a slice is carried into the next. The result is identical to that of a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, as_column
from farelake.operators.joins import null_safe_join
from farelake.scratch import materialize
from farelake.session import shuffle_partitions

SLICE = "_slice"
OPENS = "_opens_slice"
CLOSES = "_closes_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function that combines an earlier and a later partial result."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    initial: int | None = None

    def finish(self, aggregate: Column) -> Column:
        return (
            aggregate
            if self.initial is None
            else F.coalesce(aggregate, F.lit(self.initial))
        )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        as_column(value),
        aggregate=F.sum,
        combine=lambda earlier, later: F.coalesce(earlier, F.lit(0))
        + F.coalesce(later, F.lit(0)),
        initial=0,
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over preceding rows."""
    return RunningAggregate(as_column(value), aggregate=F.max, combine=F.greatest)


def previous(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value in the preceding rows."""
    return RunningAggregate(
        as_column(value),
        aggregate=lambda values: F.last(values, ignorenulls=True),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, ordered ascending by `order`, and range-partitioned into slices."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df` into slices. The `order` columns must uniquely identify a row within its group."""
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(partitioned.withColumn(SLICE, F.spark_partition_id()), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, OPENS)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates as new columns. Later scans can reference them and reuse the same slices.

        Spark may choose different range boundaries each time it runs a plan. The scanned slices are therefore
        materialized, so that carry values are computed from the same slices that they are applied to.
        """
        return self._scan(self._one_slice_per_task(), aggregates)

    def number_runs(
        self, output_col: str, value_col: str, continues_run: Callable[[Column], Column]
    ) -> DataFrame:
        """Number each group's runs of consecutive rows, starting from 1.

        A row stays in the current run if `continues_run` is true for the previous row's `value_col`, which must
        not be null. One scan is enough: each slice assumes that its first row starts a run, and in the few
        slices where it does not, the overcount is subtracted from that row onward.
        """

        def flag_run_start(previous_value: Column) -> Column:
            return F.when(continues_run(previous_value), 0).otherwise(1)

        slice_window = Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)
        flagged = self._one_slice_per_task().withColumn(
            "_begins", flag_run_start(F.lag(value_col).over(slice_window))
        )
        scanned = self._scan(
            flagged, {"_before": previous(value_col), "_begun": sum_before("_begins")}
        ).sliced
        cumulative_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        overcount = F.sum(F.col("_begins") - flag_run_start(F.col("_before"))).over(
            cumulative_window
        )
        corrections = scanned.filter(OPENS).select(
            SLICE, *self.keys, overcount.alias("_surplus")
        )
        with_corrections = null_safe_join(
            scanned, F.broadcast(corrections), [SLICE, *self.keys], "left"
        )
        run_number = (
            F.col("_begun") + F.col("_begins") - F.coalesce("_surplus", F.lit(0))
        )
        return with_corrections.select(*self.rows.columns, run_number.alias(output_col))

    def _one_slice_per_task(self) -> DataFrame:
        num_partitions = shuffle_partitions(self.sliced.sparkSession)
        return self.sliced.drop(OPENS).repartitionById(num_partitions, SLICE)

    def _scan(
        self, partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> OrderedGroups:
        scanned = materialize(self._scan_each_slice(partitioned, aggregates))
        # Safe to broadcast: there is one carry row per slice, so at most one per shuffle partition.
        joined = null_safe_join(
            scanned,
            F.broadcast(self._carries(scanned, aggregates)),
            [SLICE, *self.keys],
            "left",
        )
        combined = joined.withColumns(
            {
                name: agg.combine(F.col("_carry")[name], F.col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, sliced=combined.drop("_carry", CLOSES))

    def _scan_each_slice(
        self, partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute running aggregates independently within each slice, and flag its first and last rows."""
        slice_window = Window.partitionBy(SLICE).orderBy(*self.keys, *self.order)
        preceding = (
            Window.partitionBy(SLICE, *self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return partitioned.select(
            "*",
            *(
                agg.finish(agg.aggregate(agg.value).over(preceding)).alias(name)
                for name, agg in aggregates.items()
            ),
            F.lag(SLICE).over(slice_window).isNull().alias(OPENS),
            F.lead(SLICE).over(slice_window).isNull().alias(CLOSES),
        )

    def _carries(
        self, scanned: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For the first group in each slice, combine its partial aggregates from the preceding slices."""
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = [
            agg.aggregate(F.when(F.col(CLOSES), agg.combine(F.col(name), agg.value)))
            .over(preceding_slices)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            scanned.filter(F.col(OPENS) | F.col(CLOSES))
            .withColumn("_carry", F.struct(*carry_cols))
            .filter(OPENS)
            .select(SLICE, *self.keys, "_carry")
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to `df` in a single scan, grouped by `keys` and ordered by `order`."""
    return OrderedGroups.of(df, keys, order).scan(**aggregates).rows
