"""Entry points that train each model on the raw tables in `data_dir` and score held-out records.

Artifacts are written to `save_to` if given, otherwise to a scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.defaults import CUTOFF, TRAINING_END
from farelake.functions import time_literal
from farelake.marts import Marts
from farelake.models import (
    alighting,
    anomalies,
    durations,
    failures,
    forecast,
    segments,
)
from farelake.schemas import BOARDINGS, PAYMENTS, ROUTES, TRIPS
from farelake.scratch import materialize, scratch_path
from farelake.sources import StoredTable, current_tables, raw_tables


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_END,
    save_to: str | None = None,
) -> DataFrame:
    """Return predicted and actual durations for trips departing at or after `split`."""
    examples = materialize(
        durations.examples(*current_tables(spark, data_dir, TRIPS, ROUTES))
    )
    is_training = F.col("departure_time") < time_literal(split)
    model_path = save_to or scratch_path(spark, "trip-duration-model")
    durations.train(examples.filter(is_training), model_path)
    return durations.score(examples.filter(~is_training), model_path).select(
        "trip_id", "actual_minutes", "predicted_minutes"
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_END,
    save_to: str | None = None,
) -> DataFrame:
    """Return the failure probability and actual outcome for payments attempted at or after `split`."""
    examples = materialize(
        failures.examples(*current_tables(spark, data_dir, PAYMENTS))
    )
    is_training = F.col("created_at") < time_literal(split)
    model_path = save_to or scratch_path(spark, "payment-failure-model")
    failures.train(examples.filter(is_training), model_path)
    return failures.score(examples.filter(~is_training), model_path).select(
        "payment_id", "failed", "failure_probability"
    )


def alighting_stage_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_END,
    save_to: str | None = None,
) -> DataFrame:
    """Predict destinations for rides without a tap-off and, for evaluation, all rides at or after `split`."""
    examples = materialize(
        alighting.build_examples(*current_tables(spark, data_dir, BOARDINGS, TRIPS))
    )
    is_training = (F.col("onboarded_at") < time_literal(split)) & F.col(
        "actual_stage_id"
    ).isNotNull()
    model_path = save_to or scratch_path(spark, "alighting-stage-model")
    alighting.train(examples.filter(is_training), model_path)
    scored = alighting.score(examples.filter(~is_training), model_path)
    return scored.select("boarding_id", "actual_stage_id", "predicted_stage_id")


def route_ridership_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Return forecast and actual passengers per route for the seven days starting at `split`."""
    daily_totals = materialize(
        forecast.route_days(*current_tables(spark, data_dir, TRIPS, BOARDINGS))
    )
    return forecast.join_actuals(
        forecast.forecast_week(daily_totals, CUTOFF.date(), split.date()), daily_totals
    )


def rider_segments(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Return each rider's travel profile and segment, and save a summary of segment sizes and mean shares."""
    profiles = materialize(
        segments.build_travel_profiles(*current_tables(spark, data_dir, BOARDINGS))
    )
    segmented = segments.with_segments(profiles)
    summary_table = StoredTable(
        spark, save_to or scratch_path(spark, "rider-segment-summary")
    )
    summary_table.overwrite(segments.summarize_segments(segmented))
    return segmented


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed trip's anomaly score within its peer group and its most anomalous measure."""
    marts = Marts(raw_tables(spark, data_dir))
    measures = anomalies.compute_trip_measures(
        marts.trip_operations_summary, marts.route_context
    )
    return anomalies.anomaly_scores(measures)
