"""Control totals for operators to review before and after a refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import count_total, money_total
from farelake.marts import Marts
from farelake.operators.joins import union_by_name
from farelake.schemas import ENTITIES, MART_ENTITIES, Entity
from farelake.sources import RawTables, Source
from farelake.sources.base import reading


def _with_check_name(check_name: str, totals: DataFrame) -> DataFrame:
    return totals.select(F.lit(check_name).alias("check_name"), "*")


def check_source_counts(
    source: Source, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the rows in each source table. Runs eagerly so that an error can identify the failing table."""
    counts = []
    for entity in entities:
        with reading(entity.name):
            counts.append((f"source_{entity.name}", source.read(entity).count()))
    return source.spark.createDataFrame(counts, "check_name string, records bigint")


def check_raw_counts(
    tables: RawTables, entities: Sequence[Entity] = MART_ENTITIES
) -> DataFrame:
    """Count the current records per raw table. Reads only the keys, since each has exactly one current record."""
    return _record_counts({entity: tables.keys(entity) for entity in entities})


def _record_counts(records: Mapping[Entity, DataFrame]) -> DataFrame:
    return union_by_name(
        _with_check_name(entity.raw_name, df.agg(F.count("*").alias("records")))
        for entity, df in records.items()
    )


def check_trip_operations(trip_operations: DataFrame) -> DataFrame:
    """Return the grand totals of `trip_operations_summary`."""
    totals = trip_operations.agg(
        F.count("*").alias("trip_rows"),
        count_total("calculated_passenger_count").alias("total_passengers"),
        money_total("linked_trip_revenue").alias("linked_trip_revenue"),
    )
    return _with_check_name("trip_operations_summary", totals)


def check_daily_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Return total collected revenue, which may differ from the revenue linked to trips."""
    total = daily_revenue.agg(
        money_total("total_revenue").alias("total_successful_revenue")
    )
    return _with_check_name("daily_revenue", total)


def check_payment_status(status_summary: DataFrame) -> DataFrame:
    """Return `payment_status_summary` ordered by descending transaction count."""
    return _with_check_name("payment_status_summary", status_summary).orderBy(
        F.desc("transaction_count"), "payment_status"
    )


def validation_report(
    records: Mapping[Entity, DataFrame],
    trip_operations: DataFrame,
    daily_revenue: DataFrame,
    status_summary: DataFrame,
) -> DataFrame:
    """Union the refresh checks, with null for missing metrics. `records` must have one row per current record."""
    column_mapping = {
        "trip_rows": "records",
        "transaction_count": "records",
        "linked_trip_revenue": "amount",
        "total_successful_revenue": "amount",
        "total_amount": "amount",
    }
    checks = [
        _record_counts(records),
        check_trip_operations(trip_operations),
        check_daily_revenue(daily_revenue),
        check_payment_status(status_summary),
    ]
    report = union_by_name(check.withColumnsRenamed(column_mapping) for check in checks)
    return report.select(
        "check_name", "payment_status", "records", "total_passengers", "amount"
    )


def mart_consistency_checks(marts: Marts) -> DataFrame:
    """Sum each shared measure in every mart that reports it, and flag whether the totals match."""
    revenue = {"collected_revenue": F.col("total_revenue")}
    successful_revenue = {
        "collected_revenue": F.when(
            F.col("payment_status") == "successful", F.col("total_amount")
        )
    }
    trip_measures = {
        "trips": F.lit(1),
        "passengers": F.col("calculated_passenger_count"),
        "linked_revenue": F.col("linked_trip_revenue"),
    }
    daily_measures = {
        **trip_measures,
        "trips": F.col("total_trips"),
        "passengers": F.col("total_passengers"),
    }
    measures_by_mart = {
        "daily_revenue": revenue,
        "revenue_by_type": revenue,
        "revenue_by_franchise": revenue,
        "payment_status_summary": successful_revenue,
        "trip_operations_summary": trip_measures,
        "trip_operations_route_enriched": trip_measures,
        "daily_operations_summary": daily_measures,
        "route_performance_summary": daily_measures,
    }
    totals = union_by_name(
        marts.named(mart)
        .agg(
            *(money_total(value).alias(measure) for measure, value in measures.items())
        )
        .unpivot([], list(measures), "measure", "total")
        .select("measure", F.lit(mart).alias("mart_name"), "total")
        for mart, measures in measures_by_mart.items()
    )
    measure_window = Window.partitionBy("measure")
    return totals.withColumn(
        "agrees",
        F.min("total").over(measure_window) == F.max("total").over(measure_window),
    )
