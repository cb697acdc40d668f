"""Evaluate each model on held-out records against the baseline it must outperform."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelake import cross_checks
from farelake.functions import ZERO_UUID
from farelake.marts import Marts
from farelake.models import anomalies, durations, failures, forecast, queries, segments
from farelake.schemas import BOARDINGS, PAYMENTS, ROUTES, TRIPS
from farelake.sources import TableFolder
from tests.compare import run_sql
from tests.rows import InMemoryTables, at, boarding, payment, trip, values


@pytest.fixture(scope="module", params=["sample_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def reference_result(statement_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(
        cross_checks.build_statements()[statement_name], data_dir
    ).to_pandas()


def run_query(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def is_valid_id(ids: pd.Series) -> pd.Series:
    return ids.notna() & (ids != ZERO_UUID)


@pytest.mark.parametrize("minutes", [0.25, 3000])
def test_predicted_durations_stay_within_training_range(spark, tmp_path, minutes):
    trips = [
        trip(
            str(day),
            departure_time=at(day),
            arrival_time=at(day) + timedelta(minutes=minutes),
        )
        for day in (1, 4)
    ]
    tables = InMemoryTables(spark, trips=trips)
    train_df = durations.examples(tables.current(TRIPS), tables.current(ROUTES))

    durations.train(train_df, str(tmp_path / "model"))

    assert (
        values(durations.score(train_df, str(tmp_path / "model")), "predicted_minutes")
        == [(minutes,)] * 2
    )


def test_forecast_preserves_weekly_seasonality_of_busy_routes_without_data_leakage(
    spark,
):
    monday = date(2026, 5, 4)
    train_dates = [monday - timedelta(days_ago) for days_ago in range(1, 29)]
    rows = [("weekdays", day, 100_000, 500) for day in train_dates if day.weekday() < 5]
    rows += [("daily", day, 100_000, 300) for day in train_dates] + [
        ("daily", monday, 1, 10**9)
    ]
    history_df = spark.createDataFrame(
        rows, "route_id string, trip_date date, trips bigint, passengers bigint"
    )

    predictions = [
        row[2]
        for row in values(forecast.forecast_week(history_df, train_dates[-1], monday))
    ]

    assert predictions == pytest.approx([300] * 7 + [500] * 5 + [0] * 2, abs=1)


def test_single_rider_forms_single_segment(spark):
    tables = InMemoryTables(
        spark, boarding_records=[boarding("b", "t", user_id="u", onboarded_at=at(1, 4))]
    )
    segmented_df = segments.with_segments(
        segments.build_travel_profiles(tables.current(BOARDINGS))
    )
    assert values(segments.summarize_segments(segmented_df)) == [(0, 1, 0.0, 1.0, 0.0)]


def test_models_can_be_trained_on_a_single_record(spark, tmp_path):
    tables = InMemoryTables(
        spark,
        trips=[trip("t", departure_time=at(1, 8), arrival_time=at(1, 9))],
        payment_transactions=[payment("p")],
    )
    duration_train_df = durations.examples(
        tables.current(TRIPS), tables.current(ROUTES)
    )
    failure_train_df = failures.examples(tables.current(PAYMENTS))
    durations.train(duration_train_df, str(tmp_path / "durations"))
    failures.train(failure_train_df, str(tmp_path / "failures"))

    assert durations.score(
        duration_train_df, str(tmp_path / "durations")
    ).first().predicted_minutes == pytest.approx(60)
    assert (
        0
        < failures.score(failure_train_df, str(tmp_path / "failures"))
        .first()
        .failure_probability
        < 0.5
    )


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (queries.trip_duration_model, "predicted_minutes", 1, 1440),
        (queries.payment_failure_model, "failure_probability", 0, 1),
        (queries.route_ridership_forecast, "forecast_passengers", 0, 1000),
        (queries.rider_segments, "segment", 0, 3),
        (queries.trip_anomaly_scores, "anomaly_score", 0, np.finfo(float).max),
    ],
)
def test_predictions_stay_within_bounds_on_edge_case_data(
    spark, awkward_dir, query, column, lowest, highest
):
    predictions = run_query(query, spark, awkward_dir)[column]
    assert len(predictions) and predictions.between(lowest, highest).all()


def test_injected_anomalies_are_flagged_on_correct_measure_with_low_overall_flag_rate(
    spark, large_sample_dir
):
    marts = Marts(TableFolder(spark, large_sample_dir))
    measures_df = anomalies.compute_trip_measures(
        marts.trip_operations_summary, marts.route_context
    )
    inliers_df = anomalies.anomaly_scores(measures_df).where(
        "anomaly_score < 1 AND peer_group = 'route_hour'"
    )
    inlier_ids = [trip_id for (trip_id,) in values(inliers_df.dropna(), "trip_id")]
    injected = dict(
        zip(
            inlier_ids,
            ["minutes", "distance_km", "revenue_per_passenger", "speed_kmh"],
            strict=False,
        )
    )
    for trip_id, measure in injected.items():
        measures_df = measures_df.withColumn(
            measure,
            F.col(measure) * F.when(F.col("trip_id") == trip_id, 500).otherwise(1),
        )

    scores_df = anomalies.anomaly_scores(measures_df)

    flagged = dict(
        values(scores_df.where("needs_review"), "trip_id", "unusual_measure")
    )
    assert len(injected) == 4 and injected.items() <= flagged.items()
    assert len(flagged) < 0.05 * scores_df.count()
