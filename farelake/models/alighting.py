"""Predict the alighting stage for passengers who did not tap off.

The prediction is the most frequent destination among the most similar training rides. Most passengers
make round trips, so the training data is augmented with reversed rides. The model is one lookup table per
context. The per-rider tables grow with the number of riders, so they are joined rather than collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import cleaned, is_real, real_or_null
from farelake.operators.joins import semi_join, lookup_join
from farelake.records import rides, with_trip
from farelake.scratch import materialize
from farelake.session import map_concurrently

# Join keys for matching a ride to training rides, in fallback order from most to least predictive.
CONTEXT_KEYS = {
    "rider_line_origin": ["user_id", "route_id", "direction", "onboard_stage_id"],
    "line_origin": ["route_id", "direction", "onboard_stage_id"],
    "rider_origin": ["user_id", "onboard_stage_id"],
    "line": ["route_id", "direction"],
    "origin": ["onboard_stage_id"],
}
FALLBACK_CONTEXT = "any_ride"


def build_examples(boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the context columns and label for each ride with a known boarding stage and time.

    The label, `actual_stage_id`, is null if the rider did not tap off.
    """
    valid_rides = rides(boardings).filter(
        is_real("onboard_stage_id") & F.col("onboarded_at").isNotNull()
    )
    return with_trip(valid_rides, trips, "route_id", "direction").select(
        F.col("id").alias("boarding_id"),
        "onboarded_at",
        "onboard_stage_id",
        real_or_null("user_id").alias("user_id"),
        real_or_null("route_id").alias("route_id"),
        cleaned("direction", "unknown").alias("direction"),
        real_or_null("alight_stage_id").alias("actual_stage_id"),
    )


def _reverse_rides(df: DataFrame) -> DataFrame:
    reversed_df = df.replace(
        {"outbound": "inbound", "inbound": "outbound"}, subset=["direction"]
    )
    return reversed_df.withColumns(
        {
            "onboard_stage_id": F.col("actual_stage_id"),
            "actual_stage_id": F.col("onboard_stage_id"),
        }
    )


def train(train_df: DataFrame, path: str) -> None:
    """Save the most frequent destination per context in `build_examples` rows, breaking ties by smallest ID."""
    labelled = train_df.dropna(subset=["actual_stage_id"])
    counts = materialize(
        labelled.groupBy(*CONTEXT_KEYS["rider_line_origin"], "actual_stage_id").count()
    )
    # Keep a reversed ride only if its destination is an observed alighting stage.
    augmented = counts.unionByName(
        materialize(semi_join(_reverse_rides(counts), counts, "actual_stage_id"))
    )

    def write_lookup_table(name: str) -> None:
        keys = CONTEXT_KEYS.get(name, [])
        valid_counts = augmented.dropna(subset=[*keys, "actual_stage_id"])
        destinations = valid_counts.groupBy(*keys, "actual_stage_id").agg(
            F.sum("count").alias("rides")
        )
        most_frequent = F.min_by(
            "actual_stage_id", F.struct(-F.col("rides"), "actual_stage_id")
        )
        destinations.groupBy(*keys).agg(most_frequent.alias(name)).write.parquet(
            f"{path}/{name}"
        )

    map_concurrently(
        train_df.sparkSession, write_lookup_table, [*CONTEXT_KEYS, FALLBACK_CONTEXT]
    )


def score(df: DataFrame, path: str) -> DataFrame:
    """Add `predicted_stage_id` to `build_examples` rows. It is null only if there were no training rides."""
    reader = df.sparkSession.read
    candidates = df
    for name, keys in CONTEXT_KEYS.items():
        candidates = lookup_join(candidates, reader.parquet(f"{path}/{name}"), *keys)
    fallback = F.lit(
        reader.parquet(f"{path}/{FALLBACK_CONTEXT}").first()[FALLBACK_CONTEXT]
    )
    return candidates.select(
        *df.columns, F.coalesce(*CONTEXT_KEYS, fallback).alias("predicted_stage_id")
    )
