"""Analyses of the stage network inferred from passenger rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import MICROS_PER_SECOND, is_real, micros_between, real_or_null
from farelake.operators.graphs import iterate, page_rank, reach_by_hops, shortest_paths
from farelake.operators.joins import lookup_join
from farelake.operators.percentiles import exact_percentiles
from farelake.records import rides, stage_to_stage_rides, with_trip
from farelake.scratch import materialize

ORIGIN = "onboard_stage_id"
DESTINATION = "alight_stage_id"


def _stage_edges(boardings: DataFrame) -> DataFrame:
    """Return rides as edges from a `source` stage to a `target` stage, excluding self-loops."""
    edges = stage_to_stage_rides(boardings).withColumnsRenamed(
        {ORIGIN: "source", DESTINATION: "target"}
    )
    return edges.filter(F.col("source") != F.col("target"))


def stage_flow_rank(
    boardings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each stage's PageRank, with edges weighted by ride count. The scores sum to 1."""
    flows = (
        _stage_edges(boardings)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(flows, iterations, damping).withColumnRenamed("node", "stage_id")


def stage_travel_times(boardings: DataFrame) -> DataFrame:
    """Compute shortest travel times from the stage with the most departures, excluding waiting time.

    An edge's cost is the lower median of its ride durations, which is robust to a few missed tap-offs.
    """
    durations = _stage_edges(boardings).withColumn(
        "micros", micros_between("onboarded_at", "alighted_at")
    )
    edges = materialize(
        exact_percentiles(
            durations.filter(F.col("micros") > 0),
            ["source", "target"],
            "micros",
            {"cost": 0.5},
            interpolate=False,
        )
    )
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("value_count").alias("rides")
    )
    busiest_stage = departures.agg(
        F.min_by("node", F.struct(-F.col("rides"), "node"))
    ).first()[0]
    return shortest_paths(
        edges, departures.filter(F.col("node") == busiest_stage)
    ).select(
        F.col("node").alias("stage_id"),
        F.lit(busiest_stage).cast("string").alias("origin_stage_id"),
        (F.col("cost") / MICROS_PER_SECOND).alias("travel_seconds"),
    )


def stage_transfer_reach(boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the stages exactly 0, 1, 2, ... transfers away from each stage.

    A route's stages are inferred from where its passengers boarded or alighted, not from its stage list.
    """
    route_stages = (
        with_trip(
            rides(boardings), trips.filter(is_real("route_id")), "route_id", how="inner"
        )
        .select(
            F.explode(F.array(ORIGIN, DESTINATION)).alias("node"),
            F.col("route_id").alias("group"),
        )
        .filter(is_real("node"))
        .distinct()
    )
    return reach_by_hops(route_stages).select(
        F.col("node").alias("stage_id"),
        (F.col("hops") - 1).alias("transfers"),
        F.col("reached").alias("reachable_stages"),
    )


def od_matrix_balancing(boardings: DataFrame, iterations: int = 10) -> DataFrame:
    """Scale the origin-destination matrix to the tap-on and tap-off totals by iterative proportional fitting.

    Rides with one missing endpoint count toward the other endpoint's total. Each iteration fits the
    destination totals and then the origin totals. A cell is always its observed rides times an origin
    factor and a destination factor, so only the factors change and the matrix is materialized once.
    """
    flows = materialize(
        rides(boardings)
        .groupBy(
            *(
                real_or_null(endpoint).alias(endpoint)
                for endpoint in (ORIGIN, DESTINATION)
            )
        )
        .agg(F.count("*").alias("observed_rides"))
    )
    cells = flows.dropna()
    for endpoint in (ORIGIN, DESTINATION):
        cells = lookup_join(
            cells,
            flows.groupBy(endpoint).agg(
                F.sum("observed_rides").alias(f"{endpoint}_total")
            ),
            endpoint,
        )
    cells = materialize(cells)

    def fit_factors(
        endpoint: str, other_endpoint: str, other_factors: DataFrame
    ) -> DataFrame:
        """Compute the factors that scale each stage at `endpoint` to its marginal total."""
        scaled_rides = F.sum(
            F.col("observed_rides") * F.col(f"{other_endpoint}_factor")
        )
        return (
            lookup_join(cells, other_factors, other_endpoint, how="inner")
            .groupBy(endpoint)
            .agg(
                (F.max(f"{endpoint}_total") / scaled_rides).alias(f"{endpoint}_factor")
            )
        )

    def refit_factors(dest_factors: DataFrame) -> DataFrame:
        return fit_factors(
            DESTINATION, ORIGIN, fit_factors(ORIGIN, DESTINATION, dest_factors)
        )

    unit_factors = cells.select(ORIGIN, F.lit(1.0).alias(f"{ORIGIN}_factor")).distinct()
    dest_factors = materialize(
        iterate(
            fit_factors(DESTINATION, ORIGIN, unit_factors),
            refit_factors,
            iterations - 1,
        )
    )
    origin_factors = fit_factors(ORIGIN, DESTINATION, dest_factors)
    estimate = (
        F.col("observed_rides")
        * F.col(f"{DESTINATION}_factor")
        * F.col(f"{ORIGIN}_factor")
    )
    return lookup_join(
        lookup_join(cells, dest_factors, DESTINATION), origin_factors, ORIGIN
    ).select(ORIGIN, DESTINATION, "observed_rides", estimate.alias("estimated_rides"))
