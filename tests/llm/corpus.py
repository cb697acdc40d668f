"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sa vor ne pi dal é ün".split()

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    digest Digest_ fingerprint component count keeper key words position seed parts secret scan note listed_doc_id
    judgement kept row length offset sequence_id held_out spans start c f candidate place score gap host path
""".split()


def prose(seed: int, num_words: int = 80) -> str:
    """Generate deterministic sentences of synthetic words that pass the quality rules."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [". ", ".\n"]) for word in words
    ).strip()


# Edge cases: nulls, blanks, a duplicate row, a duplicate ID, every kind of whitespace, and a very long text and word.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, prose(4)),
    (4, prose(4)),
    (5, prose(5)),
    (5, prose(6)),
    (None, prose(7)),
    (None, None),
    (-6, "One"),
    (7, "ÉA two\u00a0words\x1f\x00 𝔘😀 終了\u2028x"),
    (2**62, prose(8, 60_000)),
    (9, "x" * 30_000),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES}
        | {"source": F.lit(None).cast("string")}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.rows.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_statement(statement: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(statement).to_arrow_table()
