"""CSV exports of the source tables, for sites without direct database access.

The format matches the output of database export commands: UTF-8, a header row, quotes doubled inside
quoted values, null as an empty field and the empty string as `""`. Values may contain line breaks, so
files are not splittable; export a large table as multiple files to read it in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schemas import Entity
from farelake.sources.base import Source, passes_cutoff, reading
from farelake.sources.nested_text import with_json_text

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport(Source):
    """A folder with one subfolder of CSV files per source table."""

    spark: SparkSession
    location: str
    # Set explicitly, because auto-detection also normalizes line breaks inside values.
    line_ending: str = "\n"

    def read(self, entity: Entity, cutoff: datetime | None = None) -> DataFrame:
        """Read the CSV files with the declared schema. A header mismatch or malformed record fails the load."""
        reader = self.spark.read.schema(entity.schema).options(
            **CSV_OPTIONS,
            lineSep=self.line_ending,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            unescapedQuoteHandling="RAISE_ERROR",
            # Empty fields are always null. A sentinel that matches no value prevents `""` from becoming null too.
            nullValue=uuid4().hex,
        )
        with reading(entity.name):
            df = reader.csv(f"{self.location}/{entity.name}")
            df.first()
            df = with_json_text(df, entity)
        # Spark would push a simple predicate down to the CSV parser, which then silently skips malformed records.
        return df.filter(
            passes_cutoff(F.greatest("created_at", "updated_at"), entity, cutoff)
        )


def write_export(
    df: DataFrame, entity: Entity, location: str, rows_per_file: int = 500_000
) -> CsvExport:
    """Write a table to the export at `location` and return the export. The table must not already exist there."""
    export = CsvExport(df.sparkSession, location)
    df.select(*entity.columns).write.options(
        **CSV_OPTIONS,
        lineSep=export.line_ending,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(f"{location}/{entity.name}")
    return export
