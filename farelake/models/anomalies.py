"""Score completed trips for anomalies against trips on the same route and hour, for auditing.

Passengers, revenue, duration and distance each get a robust z-score relative to the trip's peer group.
Revenue per passenger and speed are also scored, to catch values that are individually plausible but
mutually inconsistent. Using the median and interquartile range prevents outliers from masking each other.
The output includes the most anomalous measure and its expected value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.defaults import LOCAL_ZONE
from farelake.functions import finite_or_null, local_time, positive_or_null
from farelake.operators.joins import lookup_join
from farelake.records import running_minutes
from farelake.scratch import materialize

MEASURES = (
    "passengers",
    "revenue",
    "minutes",
    "distance_km",
    "revenue_per_passenger",
    "speed_kmh",
)

# Each trip is scored against the first group with at least MIN_PEERS trips, falling back to the last.
PEER_GROUPS = {
    "route_hour": ["route_id", "local_hour"],
    "route": ["route_id"],
    "similar_length": ["length_band"],
}
MIN_PEERS = 20

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the scale, so differences of about 10% are not anomalous in low-variance peer groups.
MIN_SCALE = 0.1

# Trips with an absolute robust z-score at or above this threshold are flagged for review.
REVIEW_SCORE_THRESHOLD = 5.0


def compute_trip_measures(
    trip_operations: DataFrame, routes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the measures for each completed trip from `trip_operations_summary` and `route_context`.

    Revenue is null for empty trips, since the passenger measure already captures an unusually empty trip.
    """
    passengers = F.col("calculated_passenger_count")
    revenue = F.col("linked_trip_revenue")
    distance = finite_or_null("distance_covered")
    completed = trip_operations.filter(F.col("trip_status") == "completed")
    length_band = F.floor(2 * F.log2(finite_or_null("distance_km"))).alias(
        "length_band"
    )
    return lookup_join(
        completed, routes.select("route_id", "route_code", length_band), "route_id"
    ).select(
        "trip_id",
        "trip_date",
        "franchise_id",
        "route_id",
        "route_code",
        "length_band",
        F.hour(local_time("departure_time", zone)).alias("local_hour"),
        passengers.alias("passengers"),
        F.when(passengers > 0, revenue).alias("revenue"),
        running_minutes().alias("minutes"),
        distance.alias("distance_km"),
        (revenue.cast("double") / positive_or_null(passengers)).alias(
            "revenue_per_passenger"
        ),
        finite_or_null(distance * 60 / positive_or_null(running_minutes())).alias(
            "speed_kmh"
        ),
    )


def anomaly_scores(measures: DataFrame) -> DataFrame:
    """Add the anomaly score, most anomalous measure and peer group to `compute_trip_measures` rows.

    `anomaly_score` is the largest absolute deviation; `deviation` is its signed value.
    """
    measures = materialize(measures)
    with_baselines = measures
    for name, keys in PEER_GROUPS.items():
        baselines = measures.groupBy(*keys).agg(
            _peer_group_stats(name).alias(name + "_peers")
        )
        with_baselines = lookup_join(with_baselines, baselines, *keys)
    *preferred, fallback = (F.col(name + "_peers") for name in PEER_GROUPS)
    peer_stats = F.coalesce(
        *(F.when(group["trips"] >= MIN_PEERS, group) for group in preferred), fallback
    )

    top_anomaly = F.array_max(
        F.array(*(_anomaly_struct(measure) for measure in MEASURES))
    )
    return (
        with_baselines.withColumn("peers", peer_stats)
        .withColumn("worst", top_anomaly)
        .select(
            *measures.columns,
            F.col("peers.group").alias("peer_group"),
            F.col("peers.trips").alias("peer_trips"),
            "worst.*",
            (F.col("worst.anomaly_score") >= REVIEW_SCORE_THRESHOLD).alias(
                "needs_review"
            ),
        )
    )


def _scaled(measure: str) -> Column:
    """Apply a signed log1p transform, which makes deviations relative and handles zero and negative values."""
    return F.signum(measure) * F.log1p(F.abs(measure))


def _peer_group_stats(group_name: str) -> Column:
    """Aggregate a peer group's size and the approximate quartiles of each measure, using bounded-size sketches."""
    quartiles = [
        F.percentile_approx(_scaled(name), [0.25, 0.5, 0.75]).alias(name)
        for name in MEASURES
    ]
    return F.struct(
        F.lit(group_name).alias("group"), F.count("*").alias("trips"), *quartiles
    )


def _anomaly_struct(measure: str) -> Column:
    q1, median, q3 = (F.col("peers")[measure][index] for index in range(3))
    deviation = (_scaled(measure) - median) / F.greatest(
        (q3 - q1) / NORMAL_IQR, F.lit(MIN_SCALE)
    )
    return F.struct(
        F.abs(deviation).alias("anomaly_score"),
        F.lit(measure).alias("unusual_measure"),
        deviation.alias("deviation"),
        (F.signum(median) * F.expm1(F.abs(median))).alias("typical_value"),
    )
