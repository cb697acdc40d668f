"""Shared helpers for selecting `doc_id` and `text` and joining operator results back to the original rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.scratch import materialize_with_metric, scratch_path, scratch_scope
from farelake.session import apply_default_settings

IDENTITY_COLUMNS = ("doc_id", "digest")

BROADCAST_BYTES = 32 << 20
# Estimated size of a hash table row, excluding its note.
ROW_BYTES = 100


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def text_digest() -> Column:
    """Hash `text` to distinguish rows with a shared or null `doc_id`."""
    return F.xxhash64(text_or_empty())


def select_texts_with_identity(docs: DataFrame) -> DataFrame:
    """Select `text` along with the `IDENTITY_COLUMNS`."""
    return select_texts(docs, text_digest().alias("digest"))


def semi_join_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Keep the rows of `docs` whose identity is in `identities`, preserving all columns."""
    return _join_notes(
        docs, identities.select(*IDENTITY_COLUMNS, F.lit("")).distinct(), "left_semi"
    )


def anti_join_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose identity is in `identities`, preserving all columns."""
    return _join_notes(
        docs, identities.select(*IDENTITY_COLUMNS, F.lit("")).distinct(), "left_anti"
    )


def with_note(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Left join `notes` to `docs` by identity, appending the `note` string as the last column (null if unmatched)."""
    return _join_notes(docs, notes.select(*IDENTITY_COLUMNS, "note"), "left")


def _join_notes(docs: DataFrame, notes: DataFrame, how: str) -> DataFrame:
    """Join by identity, broadcasting `notes` if its measured size fits `BROADCAST_BYTES` and shuffling otherwise."""
    id_col, digest_col, note_col = (
        unique_column_name(docs, f"listed_{name}")
        for name in (*IDENTITY_COLUMNS, "note")
    )
    notes, n_bytes = materialize_with_metric(
        notes.toDF(id_col, digest_col, note_col),
        F.sum(F.octet_length(note_col) + ROW_BYTES),
    )
    condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_digest() == F.col(digest_col)
    )
    return docs.join(
        F.broadcast(notes) if (n_bytes or 0) <= BROADCAST_BYTES else notes,
        condition,
        how,
    ).drop(id_col, digest_col)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def worked_out(steps: Callable[..., DataFrame], df: DataFrame, *args) -> DataFrame:
    """Write `steps(df, *args)` to shared scratch storage and read it back, discarding intermediate data.

    Spark removes each step's shuffle files when it finishes. Intermediate tables are deleted after the final write.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    applied_settings = apply_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        with scratch_scope(spark):
            result = steps(df, *args)
            result.write.parquet(path)
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
    return spark.read.schema(result.schema).parquet(path)
