"""Scratch files stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.errors import ConfigurationError
from farelake.files import StagingFolder
from farelake.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster. Local mode falls back to a temporary directory, deleted at process exit.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="farelake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> StagingFolder:
    """Return a unique staging folder under the checkpoint directory."""
    return StagingFolder(
        spark, _scratch_scope.get() or shared_folder(spark), f"{prefix}-"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    return scratch_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch files that the current thread created inside the block.

    DataFrames built inside the block may depend on those files, so write or show them before it exits.
    """
    folder = StagingFolder(spark, shared_folder(spark), "job-")
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss, and gives downstream joins the actual data size
    instead of an estimate.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]
