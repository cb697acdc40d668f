"""Revenue reports: rollups, trends, route rankings and post-close restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import (
    money_or_zero,
    money_total,
    month_start,
    time_literal,
    week_start,
)
from farelake.marts.operations import aggregate_operations_by, with_route_labels
from farelake.marts.revenue import build_revenue_lines, aggregate_revenue_by
from farelake.operators.versions import latest_version
from farelake.schemas import PAYMENTS


def revenue_rollup(payments: DataFrame) -> DataFrame:
    """Roll up revenue by currency (`depth` 0), month (1), franchise (2) and revenue type (3).

    There is no grand total across currencies. `depth` distinguishes subtotals from payments with a null franchise.
    """
    rollup_cols = ["currency", "revenue_month", "franchise_id", "revenue_type"]
    revenue_lines = build_revenue_lines(payments).withColumn(
        "revenue_month", month_start("revenue_date")
    )
    rolled_up_levels = sum(F.grouping(col_name).cast("int") for col_name in rollup_cols)
    return (
        aggregate_revenue_by(revenue_lines, *rollup_cols)
        .groupingSets(
            [rollup_cols[: depth + 1] for depth in range(len(rollup_cols))],
            *rollup_cols,
        )
        .agg(
            (len(rollup_cols) - 1 - rolled_up_levels).alias("depth"),
            F.sum("successful_transactions").alias("successful_transactions"),
            money_total("total_revenue").alias("total_revenue"),
        )
        .select("depth", *rollup_cols, "successful_transactions", "total_revenue")
    )


def revenue_trend(payments: DataFrame) -> DataFrame:
    """Compute daily revenue per franchise and currency, with rolling 7-day, week-ago and month-to-date totals.

    The windows operate on daily totals, so each partition has at most one row per calendar day.
    """
    partition_cols = ["franchise_id", "currency"]
    daily_window = Window.partitionBy(*partition_cols).orderBy(
        F.unix_date("revenue_date")
    )
    windows = {
        "revenue_7d": daily_window.rangeBetween(-6, 0),
        "week_ago_revenue": daily_window.rangeBetween(-7, -7),
        "month_to_date": Window.partitionBy(
            *partition_cols, month_start("revenue_date")
        ).orderBy("revenue_date"),
    }
    return aggregate_revenue_by(
        build_revenue_lines(payments), *partition_cols, "revenue_date"
    ).select(
        *partition_cols,
        "revenue_date",
        "total_revenue",
        *(
            money_or_zero(F.sum("total_revenue").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def revenue_restatements(payment_history: DataFrame, closed_at: datetime) -> DataFrame:
    """Return the days before `closed_at` whose revenue or transaction count has changed since the close."""
    close_ts = time_literal(closed_at)

    def build_snapshot(history: DataFrame, at_close: bool) -> DataFrame:
        return build_revenue_lines(latest_version(history, PAYMENTS)).withColumn(
            "at_close", F.lit(at_close)
        )

    closed_lines = build_snapshot(
        payment_history.filter(F.col("version_ts") < close_ts), at_close=True
    )
    current_lines = build_snapshot(payment_history, at_close=False)
    at_close = F.col("at_close")
    amount = F.col("total_revenue")
    return (
        closed_lines.unionByName(current_lines)
        .filter(F.col("revenue_date").cast("timestamp_ntz") < close_ts)
        .groupBy("revenue_date", "franchise_id", "currency")
        .agg(
            F.count_if(at_close).alias("closed_transactions"),
            F.count_if(~at_close).alias("current_transactions"),
            money_total(F.when(at_close, amount)).alias("closed_revenue"),
            money_total(F.when(~at_close, amount)).alias("current_revenue"),
            money_total(F.when(at_close, -amount).otherwise(amount)).alias(
                "revenue_change"
            ),
        )
        .filter("closed_transactions != current_transactions OR revenue_change != 0")
    )


def top_routes_by_franchise(
    trip_operations: DataFrame, routes: DataFrame, top: int = 5
) -> DataFrame:
    """Return the `top` routes per franchise and week, ranked by linked revenue, then passengers, then route ID.

    The inputs are the `trip_operations_summary` and `route_context` marts.
    """
    partition_cols = ["week_start", "franchise_id"]
    routed_trips = trip_operations.dropna(subset=["route_id"]).withColumn(
        "week_start", week_start("trip_date")
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("linked_trip_revenue"), F.desc("total_passengers"), "route_id"
    )
    ranked = (
        aggregate_operations_by(routed_trips, *partition_cols, "route_id")
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top)
    )
    measures = ["total_trips", "total_passengers", "linked_trip_revenue"]
    return with_route_labels(ranked, routes).select(
        *partition_cols, "route_rank", "route_id", "route_code", *measures
    )
