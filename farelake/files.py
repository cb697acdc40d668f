"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename `path` to `target`, which must not exist yet."""
    filesystem, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    filesystem, hadoop_path = _resolve_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class StagingFolder:
    """A randomly named staging folder owned by this run. The library never deletes anything outside such folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self._spark = spark
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def discard(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only the relative `subpath` within it."""
        if ".." in subpath.split("/"):
            raise ValueError(f"{subpath} leads out of {self.path}")
        filesystem, hadoop_path = _resolve_path(self._spark, f"{self.path}/{subpath}")
        filesystem.delete(hadoop_path, True)
