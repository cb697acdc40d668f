"""Segment riders by time of travel using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.defaults import LOCAL_ZONE
from farelake.functions import is_weekend, local_time
from farelake.models.clock import is_night, is_rush_hour
from farelake.records import account_rides
from farelake.scratch import materialize_with_metric
from farelake.session import map_concurrently

SHARES = {
    "weekend_share": is_weekend,
    "rush_share": is_rush_hour,
    "night_share": is_night,
}

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
GRID_STEPS = 50


def build_travel_profiles(boardings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each rider's ride count and shares of weekend, rush-hour and night rides."""
    local_ts = local_time("onboarded_at", zone)
    shares = [
        (F.count_if(predicate(local_ts)) / F.count("*")).alias(name)
        for name, predicate in SHARES.items()
    ]
    return (
        account_rides(boardings)
        .groupBy("user_id")
        .agg(F.count("*").alias("rides"), *shares)
    )


def with_segments(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add `segment`, the ID of the centroid nearest to each rider's shares.

    Shares are binned into a fine grid, and k-means is fitted to the cell means weighted by rider count.
    Every rider contributes, but iteration cost is bounded by the grid size rather than the number of riders.
    """
    cell = F.struct(*(F.floor(F.col(name) * GRID_STEPS) for name in SHARES))
    grid, num_cells = materialize_with_metric(
        _mean_shares(profiles, cell.alias("cell")), F.count("*")
    )
    if num_cells < 2:
        return profiles.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(SHARES), outputCol="features")
    train_df = assembler.transform(grid)
    estimators = [
        KMeans(k=num_segments, weightCol="riders", tol=0.001, seed=seed)
        for seed in SEEDS
    ]
    models = map_concurrently(
        grid.sparkSession, lambda kmeans: kmeans.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # Assign segment IDs in sorted centroid order to keep them stable across runs.
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = best_model.transform(assembler.transform(profiles))
    return clustered.select(
        *profiles.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the rider count and mean shares per segment, to help analysts label the segments."""
    return _mean_shares(segmented, F.col("segment"))


def _mean_shares(profiles: DataFrame, group_key: Column) -> DataFrame:
    means = [F.avg(name).alias(name) for name in SHARES]
    return profiles.groupBy(group_key).agg(F.count("*").alias("riders"), *means)
