"""Predict trip duration from the route and departure time.

Route length and traffic have multiplicative effects, so a ridge regression is fitted to log duration.
Per-route residuals are stored in an offset table that is joined at scoring time. Routes with few or no
trips therefore rely mainly on the regression, and unknown routes on the time features alone.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.defaults import LOCAL_ZONE
from farelake.functions import (
    cleaned,
    finite_or_null,
    is_weekend,
    local_time,
    positive_or_null,
)
from farelake.models.clock import is_night, is_rush_hour
from farelake.operators.joins import lookup_join
from farelake.records import running_minutes, timed_runs

FEATURES = [
    "log_km",
    "no_km",
    "log_stages",
    "no_stages",
    "express",
    "intercity",
    "rush_hour",
    "night",
    "weekend",
]

# Shrinkage prior: a route's offset gets a weight of 0.5 at this trip count.
OFFSET_PRIOR_TRIPS = 1

# Fallback prediction when the training set is empty.
DEFAULT_DURATION_MINUTES = 45

# Longer trips are assumed to have been left open. They set the prediction cap only if all trips exceed this.
MAX_DURATION_MINUTES = 24 * 60


def examples(trips: DataFrame, routes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each timed trip with its `actual_minutes` label and the features available at departure."""
    route_attributes = routes.select(
        "route_id", "distance_km", "number_of_stages", "deployment_type"
    )
    local_ts = local_time("departure_time", zone)
    log_km = F.log(positive_or_null(finite_or_null("distance_km")))
    log_stages = F.log(positive_or_null("number_of_stages"))
    features = {
        "log_km": F.coalesce(log_km, F.lit(0)),
        "no_km": log_km.isNull(),
        "log_stages": F.coalesce(log_stages, F.lit(0)),
        "no_stages": log_stages.isNull(),
        "express": cleaned("deployment_type") == "express",
        "intercity": cleaned("deployment_type") == "intercity",
        "rush_hour": is_rush_hour(local_ts),
        "night": is_night(local_ts),
        "weekend": is_weekend(local_ts),
    }
    return lookup_join(timed_runs(trips), route_attributes, "route_id").select(
        F.col("id").alias("trip_id"),
        "route_id",
        "departure_time",
        running_minutes().alias("actual_minutes"),
        *(features[name].cast("double").alias(name) for name in FEATURES),
    )


def train(train_df: DataFrame, path: str) -> None:
    """Fit the regression and route offsets on `examples` rows, and save both with the observed duration range."""
    labelled = train_df.withColumn("label", F.log("actual_minutes"))
    if labelled.isEmpty():
        stages = [
            SQLTransformer(
                statement=f"SELECT *, ln({DEFAULT_DURATION_MINUTES}) AS prediction FROM __THIS__"
            )
        ]
    else:
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(solver="normal", regParam=0.001),
        ]
    regression = Pipeline(stages=stages).fit(labelled)
    regression.save(f"{path}/regression")

    # Use the median so that a trip closed hours late does not inflate its route's offset.
    median_residual = F.percentile_approx(F.col("label") - F.col("prediction"), 0.5)
    weight = F.count("*") / (F.count("*") + OFFSET_PRIOR_TRIPS)
    offsets = (
        regression.transform(labelled)
        .groupBy("route_id")
        .agg((median_residual * weight).alias("offset"))
    )
    offsets.write.parquet(f"{path}/route_offsets")
    minutes = F.col("actual_minutes")
    max_minutes = F.coalesce(
        F.max(F.when(minutes <= MAX_DURATION_MINUTES, minutes)), F.max(minutes)
    )
    train_df.agg(
        F.min(minutes).alias("shortest"), max_minutes.alias("longest")
    ).write.parquet(f"{path}/range")


def score(df: DataFrame, path: str) -> DataFrame:
    """Add `predicted_minutes` to `examples` rows using the saved model, clipped to the training range."""
    min_minutes, max_minutes = df.sparkSession.read.parquet(f"{path}/range").first()
    offsets = df.sparkSession.read.parquet(f"{path}/route_offsets")
    scored = lookup_join(
        PipelineModel.load(f"{path}/regression").transform(df), offsets, "route_id"
    )
    minutes = F.exp(F.col("prediction") + F.coalesce("offset", F.lit(0)))
    clipped_minutes = F.least(
        F.greatest(minutes, F.lit(min_minutes)), F.lit(max_minutes)
    )
    return scored.select(*df.columns, clipped_minutes.alias("predicted_minutes"))
