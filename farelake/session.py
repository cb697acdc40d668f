"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6

# Above this many shuffle partitions, Spark records only the mean size of a task's blocks, which hides skew from
# adaptive query execution (AQE). The setting records skewed block sizes too; it is read only at startup.
EXACTLY_SIZED_PARTITIONS = 2000
SKEWED_BLOCK_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables consist mostly of hexadecimal UUIDs, which the default codec cannot compress.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def splits_skewed_joins(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed join partitions."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(spark.conf.get(key).lower() != "true" for key in required_flags):
        return False
    return (
        shuffle_partitions(spark) <= EXACTLY_SIZED_PARTITIONS
        or float(spark.conf.get(SKEWED_BLOCK_SETTING, "0")) > 0
    )


def single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    if not runs_locally(spark):
        return {}
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already configured, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = (
        SparkSession.builder.appName("farelake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(SKEWED_BLOCK_SETTING, "5")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(
        spark, {**PREFERRED_SETTINGS, **single_machine_settings(spark)}
    )
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so executors stay busy while a job's last tasks finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
