"""Compare Spark results with DuckDB query results and with each other."""

from __future__ import annotations

import math
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.schemas import ENTITIES


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB SQL statement over the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for entity in ENTITIES:
            for table in (entity.name, entity.raw_name):
                path = Path(folder, f"{table}.parquet")
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this includes the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def corrupt_input_files(df: DataFrame) -> None:
    """Deliberately corrupt the test-written input files of `df`, so that any later read of them fails."""
    assert df.inputFiles()
    for uri in df.inputFiles():
        Path(unquote(urlparse(uri).path)).write_bytes(b"not Parquet")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float values first, so that the order is robust to floating-point error."""
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table, expected_table = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
