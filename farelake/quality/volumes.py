"""Detect daily volume anomalies. A stalled extract fails no validation rule and shows up only as low volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import time_literal
from farelake.operators.joins import union_by_name
from farelake.operators.versions import recency
from farelake.schemas import TRAFFIC_ENTITIES, Entity
from farelake.sources import RawTables

# Loading a day twice adds one row per record. The threshold for flagging it is set slightly lower.
DOUBLED_ROWS_PER_RECORD = 0.75


def daily_volume_audit(
    tables: RawTables,
    run_time: datetime,
    baseline_weeks: int = 4,
    tolerance: float = 2.0,
    entities: Sequence[Entity] = TRAFFIC_ENTITIES,
) -> DataFrame:
    """Compare the `records` and `stored_rows` counts per table and creation date against a baseline.

    Returns one row per day, from the table's first record to the day before `run_time`. The baseline is the median
    of the last `baseline_weeks` non-empty days on the same weekday, regardless of age. `verdict` is the first match:
    `missing` (no records), `new` (no baseline yet), `low` or `high` (beyond a factor of `tolerance`), `doubled`
    (about one extra row per record) or `normal`. Each baseline window contains one row per calendar week.
    """

    def count_rows_per_key(entity: Entity) -> DataFrame:
        created = F.max_by(
            F.coalesce("created_at", "updated_at").cast("date"), recency(entity)
        ).alias("created_on")
        per_key = (
            tables.history(entity)
            .groupBy(entity.key)
            .agg(created, F.count("*").alias("rows"))
        )
        return per_key.select(
            F.lit(entity.raw_name).alias("table_name"), "created_on", "rows"
        )

    run_date = time_literal(run_time).cast("date")
    daily_counts = (
        union_by_name(map(count_rows_per_key, entities))
        .filter(F.col("created_on") < run_date)
        .groupBy("table_name", "created_on")
        .agg(F.count("*").alias("records"), F.sum("rows").alias("stored_rows"))
    )
    # Fill date gaps by exploding each non-empty day to cover the empty days that follow it.
    next_date = F.coalesce(
        F.lead("created_on").over(
            Window.partitionBy("table_name").orderBy("created_on")
        ),
        run_date,
    )
    calendar = (
        daily_counts.withColumn("empty_days", F.datediff(next_date, "created_on") - 1)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "table_name",
            F.date_add("created_on", F.col("later")).alias("created_on"),
            *(
                F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("records", "stored_rows")
            ),
        )
    )

    record_count = F.col("records")
    baseline = F.col("usual_records")
    partition_keys = ["table_name", F.weekday("created_on")]
    rolling_window = (
        Window.partitionBy(*partition_keys, record_count > 0)
        .orderBy("created_on")
        .rowsBetween(1 - baseline_weeks, 0)
    )
    prior_weeks_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("created_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, measure in {
        "usual_records": record_count,
        "usual_rows": F.col("stored_rows"),
    }.items():
        recent_values = F.sort_array(
            F.collect_list(F.when(record_count > 0, measure)).over(rolling_window)
        )
        median = F.expr(
            f"(get({name}, int((size({name}) - 1) / 2)) + get({name}, int(size({name}) / 2))) / 2"
        )
        calendar = calendar.withColumn(name, recent_values).withColumn(
            name, F.last(median, True).over(prior_weeks_window)
        )
    volume_status = (
        F.when(record_count == 0, "missing")
        .when(baseline.isNull(), "new")
        .when(record_count * tolerance < baseline, "low")
        .when(record_count > baseline * tolerance, "high")
        .when(
            F.col("stored_rows") / record_count
            >= F.col("usual_rows") / baseline + DOUBLED_ROWS_PER_RECORD,
            "doubled",
        )
        .otherwise("normal")
    )
    return calendar.withColumn("verdict", volume_status)
