"""Parquet tables with atomic commits.

Spark's overwrite deletes before it writes, and its append exposes files one at a time. Here every write
is staged in a new folder, then a small numbered commit file lists the folders that make up the table. A
job that fails before committing leaves the table unchanged. Superseded folders stay on disk for active
readers; `unused_folders` lists them for cleanup by the storage retention policy.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake import files
from farelake.errors import CommitError, SourceError
from farelake.operators.joins import semi_join
from farelake.operators.sieve import bloom_prefilter

PARTITION_COLUMN = "part"
LAST_MERGE_KEY = "last_merged_folder"


@dataclass(frozen=True)
class Commit:
    """A table snapshot. `notes` holds metadata that must be committed atomically with the data.

    `only_tidies` marks a compaction commit, which rewrites the previous commit's records without changing them.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    only_tidies: bool = False


class StoredTable:
    """A table as of its latest commit. A write fails if another writer has committed since it was opened.

    If the date expression `split_by` is set, the table is partitioned by it and partitions can be overwritten individually.
    """

    def __init__(
        self, spark: SparkSession, location: str, split_by: Column | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self.split_by = split_by
        self.commit = self.commit_at(self._newest_number())

    @property
    def exists(self) -> bool:
        return self.commit.number > 0

    @property
    def part(self) -> Column:
        """Expression for a row's partition value. There is at most one partition per calendar day."""
        return F.lit("") if self.split_by is None else partition_value(self.split_by)

    def commit_at(self, version: int) -> Commit:
        if version == 0:
            return Commit()
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def appended_since(self, version: int) -> list[str] | None:
        """Return the folders added after commit `version`, or None if that commit's data has since been rewritten.

        Compactions immediately following that commit are skipped, since they preserve its records.
        """
        while version < self.commit.number and self.commit_at(version + 1).only_tidies:
            version += 1
        base_folders = set(self.commit_at(version).folders)
        if not base_folders <= set(self.commit.folders):
            return None
        return [folder for folder in self.commit.folders if folder not in base_folders]

    def parts_changed_since(self, version: int) -> set[str]:
        return {
            _parse_partition_value(folder)
            for folder in set(self.commit_at(version).folders)
            ^ set(self.commit.folders)
        }

    def folder_path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given `folders`."""
        if not self.exists:
            raise SourceError(f"no table has been stored at {self.location}")
        paths = [
            self.folder_path(folder)
            for folder in (self.commit.folders if folders is None else folders)
        ]
        schema = StructType.fromJson(self.commit.schema)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema.toNullable())
        )

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        return self.read(
            [
                folder
                for folder in self.commit.folders
                if _parse_partition_value(folder) in partitions
            ]
        )

    def read_other_parts(self, partitions: Collection[str]) -> DataFrame:
        return self.read(
            [
                folder
                for folder in self.commit.folders
                if _parse_partition_value(folder) not in partitions
            ]
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {
            row[PARTITION_COLUMN]
            for row in df.select(self.part.alias(PARTITION_COLUMN)).distinct().collect()
        }

    def folders_holding(self, keys_df: DataFrame) -> set[str]:
        """Return the folders with at least one row matching `keys_df`, using all of its columns as join keys."""
        if not self.commit.folders:
            return set()
        folder_col = F.regexp_extract(
            "_metadata.file_path", r".*/data/(.+)/[^/]+$", 1
        ).alias("_folder")
        candidates = bloom_prefilter(
            self.read().select(*keys_df.columns, "_metadata"), keys_df, *keys_df.columns
        )
        matches = semi_join(
            candidates.select(*keys_df.columns, folder_col).distinct(),
            keys_df,
            *keys_df.columns,
        )
        return {
            row["_folder"] for row in matches.select("_folder").distinct().collect()
        }

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.publish([], schema)

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> int:
        """Append `df` and return its row count. An empty append to an existing table is a no-op."""
        folders, metrics = self.stage(df)
        if folders or not self.exists:
            self.publish(self.commit.folders + folders, df.schema, notes)
        return metrics["rows"]

    def overwrite(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> int:
        """Overwrite the table with `df` and return the new row count. `df` may be derived from this table."""
        folders, metrics = self.stage(df)
        self.publish(folders, df.schema, notes)
        return metrics["rows"]

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        *,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with the rows of `df` and `carried_over`. Partitions left empty are dropped."""
        retained = [
            folder
            for folder in self.commit.folders
            if _parse_partition_value(folder) not in partitions
        ]
        folders, _ = self.stage(df, carried_over=carried_over)
        self.publish(retained + folders, df.schema, notes)

    def merge_appends(self, at_least: int) -> None:
        """Compact the folders appended since the last compaction, once their count reaches `at_least`."""
        folders = self.commit.folders
        last_compacted = self.commit.notes.get(LAST_MERGE_KEY)
        start = folders.index(last_compacted) + 1 if last_compacted in folders else 0
        if len(folders) - start >= at_least:
            df = self.read(folders[start:])
            compacted, _ = self.stage(df)
            self.publish(
                folders[:start] + compacted,
                df.schema,
                {LAST_MERGE_KEY: compacted[-1]},
                only_tidies=True,
            )

    def stage(
        self,
        df: DataFrame,
        *metric_exprs: Column,
        carried_over: DataFrame | None = None,
    ) -> tuple[list[str], dict[str, Any]]:
        """Write `df` without committing; return the staged folders and metrics (row count and any `metric_exprs`).

        Rows `carried_over` from this table's files are written too. They are already clustered, so they skip the shuffle.
        """
        target = files.StagingFolder(self.spark, f"{self.location}/data")
        partition_by = [] if self.split_by is None else [PARTITION_COLUMN]
        if partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df = df.withColumn(PARTITION_COLUMN, self.part).hint(
                "rebalance", PARTITION_COLUMN
            )
        if carried_over is not None:
            df = df.unionByName(
                carried_over.withColumn(PARTITION_COLUMN, self.part)
                if partition_by
                else carried_over
            )
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"), *metric_exprs)
        observed_df.write.partitionBy(*partition_by).parquet(target.path)
        metrics = observation.get
        if not metrics["rows"]:
            target.discard()
            return [], metrics
        return (
            self._folders_of_write(target.name) if partition_by else [target.name]
        ), metrics

    def publish(
        self,
        folders: list[str],
        schema: StructType,
        notes: Mapping[str, Any] | None = None,
        only_tidies: bool = False,
    ) -> None:
        """Atomically commit `folders` as the table's new snapshot."""
        notes = {**self.commit.notes, **(notes or {})}
        commit = Commit(
            self.commit.number + 1, folders, schema.jsonValue(), notes, only_tidies
        )
        try:
            files.create_text_file(
                self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise CommitError(
                f"another job has changed {self.location}; run this one again"
            ) from error
        self.commit = commit

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, including any write still in progress."""
        if not files.exists(self.spark, f"{self.location}/data"):
            return []
        all_folders = []
        for name in files.list_subfolders(self.spark, f"{self.location}/data"):
            all_folders += self._folders_of_write(name)
        return [
            self.folder_path(folder)
            for folder in sorted(set(all_folders) - set(self.commit.folders))
        ]

    def _folders_of_write(self, name: str) -> list[str]:
        subfolders = files.list_subfolders(self.spark, self.folder_path(name))
        return [
            f"{name}/{folder}"
            for folder in subfolders
            if folder.startswith(f"{PARTITION_COLUMN}=")
        ] or [name]

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _newest_number(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def partition_value(date_col: Column) -> Column:
    return F.coalesce(date_col.cast("date").cast("string"), F.lit("undated"))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]
