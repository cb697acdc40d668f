"""Register stored tables as views and external tables in the Spark catalog. All operations are metadata-only."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farelake.sources.table import StoredTable

FOLDER = "stored_folder"


def quoted(*name: str) -> str:
    """Quote a single-part or multipart name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_shared(spark: SparkSession) -> bool:
    """Return whether the session's catalog is a metastore, where views persist across applications."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_sql_literal(location)}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view. `name` must already be quoted."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def scan_statement(table: StoredTable) -> str:
    """Build a SQL query that reads the table's current snapshot in a single scan of its folders."""
    schema = table.read([]).schema
    if not table.commit.folders:
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ]
        return f"SELECT {', '.join(null_columns)} WHERE false"
    folder_glob = table.folder_path("{" + ",".join(table.commit.folders) + "}")
    return f"SELECT {', '.join(map(quoted, schema.names))} FROM {quoted('parquet', folder_glob)}"


def link(table: StoredTable, name: str) -> None:
    """Register an unpartitioned stored table as an external table. `name` must already be quoted.

    Each folder becomes a catalog partition. Spark fetches partitions from the catalog whenever it plans a query,
    but lists a path only once, so this lets views on the table pick up folders that `sync` adds later.
    """
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.read([]).schema.toDDL()}, {FOLDER} STRING) USING parquet "
        f"PARTITIONED BY ({FOLDER}) LOCATION {_sql_literal(table.location)}"
    )
    sync(table, name)


def sync(table: StoredTable, name: str) -> None:
    """Sync catalog partitions with the table's commit. Adds run before drops, so readers never miss a record."""
    spark = table.spark
    registered = {
        row.partition.partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_specs = [
        f"PARTITION ({FOLDER} = {_sql_literal(folder)}) LOCATION {_sql_literal(table.folder_path(folder))}"
        for folder in table.commit.folders
        if folder not in registered
    ]
    if add_specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_specs)}")
    drop_specs = [
        f"PARTITION ({FOLDER} = {_sql_literal(folder)})"
        for folder in registered - set(table.commit.folders)
    ]
    if drop_specs:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(drop_specs)}")
