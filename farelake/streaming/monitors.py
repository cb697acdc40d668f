"""Streaming monitors. Every incoming row is treated as an event, even if it is not the latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    MICROS_PER_SECOND,
    epoch_micros,
    is_real,
    payment_method,
    seconds_between,
    week_start,
)
from farelake.records import has_status, rides
from farelake.schemas import BOARDINGS, PAYMENTS
from farelake.scratch import materialize_with_metric
from farelake.sources import StoredTable
from farelake.sources.table import partition_value
from farelake.sources.upsert import upsert
from farelake.streaming.live import LiveTable, collect_partition_values
from farelake.streaming.repeats import deduplicate_arrow_batches

QUARTER_HOUR = "15 minutes"


def _deduplicate_per_window(df: DataFrame, time_col: str, length: str) -> DataFrame:
    """Replace `time_col` with the bounds of each window containing it (15-minute slide), then deduplicate."""
    windowed_df = deduplicate_arrow_batches(df).withColumn(
        "window", F.window(time_col, length, QUARTER_HOUR)
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return windowed_df.withColumns(bounds).drop(time_col, "window").distinct()


class StageDemand(LiveTable):
    """Counts tap-ons per stage in 15-minute windows. Each boarding counts once, even if it is cancelled later."""

    name = "stage_demand"
    inputs = (BOARDINGS,)
    schema = "onboard_stage_id string, window_start timestamp_ntz, window_end timestamp_ntz, tap_ons bigint"

    def table(self) -> StoredTable:
        return self.home.table(self.name, split_by=week_start("window_start"))

    def transform(self, boardings: DataFrame) -> DataFrame:
        group_cols = ["onboard_stage_id", "window_start", "window_end"]
        taps = (
            rides(boardings)
            .filter(is_real("onboard_stage_id"))
            .select("id", "onboard_stage_id", "onboarded_at")
        )
        windowed_df = _deduplicate_per_window(taps, "onboarded_at", QUARTER_HOUR)
        return windowed_df.groupBy(*group_cols).agg(F.count("*").alias("tap_ons"))

    def apply_batch(self, batch_df: DataFrame) -> None:
        upsert(
            self.table(),
            batch_df,
            ["onboard_stage_id", "window_start"],
            earlier_parts=(),
        )


class PaymentFailureRate(LiveTable):
    """Tracks each method's failure rate in a sliding one-hour window. A payment with both outcomes counts as both."""

    name = "payment_failure_rate"
    inputs = (PAYMENTS,)
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, payment_method string, "
        "failed_payments bigint, successful_payments bigint, failure_rate double"
    )

    def table(self) -> StoredTable:
        return self.home.table(self.name, split_by=week_start("window_start"))

    def transform(self, payments: DataFrame) -> DataFrame:
        group_cols = ["window_start", "window_end", "payment_method"]
        outcomes = payments.filter(has_status("failed", "successful")).select(
            "id",
            "version_ts",
            payment_method().alias("payment_method"),
            has_status("failed").alias("failed"),
        )
        return (
            _deduplicate_per_window(outcomes, "version_ts", "1 hour")
            .groupBy(*group_cols)
            .agg(
                F.count_if("failed").alias("failed_payments"),
                F.count_if(~F.col("failed")).alias("successful_payments"),
                (F.count_if("failed") / F.count("*")).alias("failure_rate"),
            )
        )

    def apply_batch(self, batch_df: DataFrame) -> None:
        upsert(
            self.table(), batch_df, ["window_start", "payment_method"], earlier_parts=()
        )


class StuckPayments(LiveTable):
    """Tracks payments that were, or still are, pending for more than 30 minutes.

    Unresolved waits are measured up to the stream's maximum `version_ts`, stored in the commit metadata, so
    a payment is reported as soon as any row advances that time past its limit. A late row can change either
    end of a wait, so a payment's state keeps its earliest pending timestamp and all non-pending timestamps.
    """

    name = "stuck_payments"
    inputs = (PAYMENTS,)
    schema = "payment_id string, pending_since timestamp_ntz, resolved_at timestamp_ntz, wait_seconds double"
    limit_seconds = 1800

    def table(self) -> StoredTable:
        return self.home.table("pending_waits", split_by=week_start("pending_since"))

    def transform(self, payments: DataFrame) -> DataFrame:
        is_pending = has_status("pending")
        event_time = F.col("version_ts")
        state_df = payments.groupBy(F.col("id").alias("payment_id")).agg(
            F.min(F.when(is_pending, event_time)).alias("pending_since"),
            F.collect_set(F.when(~is_pending, event_time)).alias("other_times"),
            F.collect_set(
                F.when(is_pending, partition_value(week_start(event_time)))
            ).alias("parts"),
            F.max(event_time).alias("newest"),
        )
        resolution_times = F.filter(
            "other_times", lambda ts: ts >= F.col("pending_since")
        )
        return state_df.withColumn("resolved_at", F.array_min(resolution_times)).drop(
            "other_times"
        )

    def apply_batch(self, batch_df: DataFrame) -> None:
        state_df, max_event_micros = materialize_with_metric(
            batch_df, epoch_micros(F.max("newest"))
        )
        if max_event_micros is None:
            return
        table = self.table()
        waits = state_df.select("payment_id", "pending_since", "resolved_at").dropna(
            subset=["pending_since"]
        )
        exceeds_limit = (
            seconds_between("pending_since", "resolved_at") > self.limit_seconds
        )
        upsert(
            table,
            waits.filter(F.col("resolved_at").isNull() | exceeds_limit),
            ["payment_id"],
            outdated=waits,
            notes={
                "clock_micros": max(
                    max_event_micros,
                    table.commit.notes.get("clock_micros", max_event_micros),
                )
            },
            earlier_parts=collect_partition_values(state_df),
        )

    def present(self, table: StoredTable) -> DataFrame:
        end_micros = F.coalesce(
            epoch_micros("resolved_at"), F.lit(table.commit.notes["clock_micros"])
        )
        wait_seconds = (end_micros - epoch_micros("pending_since")) / MICROS_PER_SECOND
        return (
            table.read()
            .withColumn("wait_seconds", wait_seconds)
            .filter(F.col("wait_seconds") > self.limit_seconds)
        )
