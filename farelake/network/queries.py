"""Entry points that run the network analyses on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.network import accounts, stages
from farelake.schemas import BOARDINGS, PAYMENTS, TRIPS
from farelake.sources import current_tables


def linked_rider_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that pay for each other's rides."""
    return accounts.linked_rider_accounts(
        *current_tables(spark, data_dir, BOARDINGS, PAYMENTS)
    )


def stage_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's PageRank in the passenger flow graph."""
    return stages.stage_flow_rank(*current_tables(spark, data_dir, BOARDINGS))


def stage_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest stage to each reachable stage."""
    return stages.stage_travel_times(*current_tables(spark, data_dir, BOARDINGS))


def stage_transfer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stages reachable from each stage, by number of transfers required."""
    return stages.stage_transfer_reach(
        *current_tables(spark, data_dir, BOARDINGS, TRIPS)
    )


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the origin-destination matrix, scaled to include rides with a missing endpoint."""
    return stages.od_matrix_balancing(*current_tables(spark, data_dir, BOARDINGS))
