"""Tests that each source type reads rows unchanged or raises an error identifying the table."""

import json
import random
from datetime import datetime, timedelta
from uuid import UUID, uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.defaults import CUTOFF, SNAPSHOT_TIME
from farelake.errors import SourceError
from farelake.plans.extract import extract
from farelake.plans.queries import extract_routes, validated_payment_load
from farelake.quality.checks import check_source_counts
from farelake.schemas import (
    BOARDINGS,
    BUSES,
    COUNT,
    ENTITIES,
    MEASURE,
    PAYMENTS,
    ROUTES,
    TIME,
    TRIPS,
)
from farelake.sources import CsvExport, TableFolder
from farelake.sources.csv_export import write_export
from tests.compare import assert_same_rows
from tests.rows import InMemoryTables, route, trip, values


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table boarding_records"):
        check_source_counts(TableFolder(spark, str(tmp_path)))


def test_schema_error_lists_missing_columns_and_type_mismatches(
    spark, awkward_dir, tmp_path
):
    payments_df = TableFolder(spark, awkward_dir).read(PAYMENTS)
    invalid_df = payments_df.drop("currency").withColumn(
        "amount", F.col("amount").cast("double")
    )
    invalid_df.write.parquet(str(tmp_path / "payment_transactions.parquet"))

    with pytest.raises(
        SourceError,
        match=r"amount is double, not decimal\(18,2\); column currency is missing",
    ):
        TableFolder(spark, str(tmp_path)).read(PAYMENTS)


def test_tz_timestamps_and_wider_decimals_are_cast_on_read_but_fail_validated_load(
    spark, awkward_dir, tmp_path
):
    type_overrides = {
        pa.timestamp("us"): pa.timestamp("us", "UTC"),
        pa.decimal128(18, 2): pa.decimal128(30, 2),
    }
    payments = pq.read_table(f"{awkward_dir}/payment_transactions.parquet")
    schema = pa.schema(
        (field.name, type_overrides.get(field.type, field.type))
        for field in payments.schema
    )
    pq.write_table(payments.cast(schema), tmp_path / "payment_transactions.parquet")

    assert_same_rows(TableFolder(spark, str(tmp_path)).read(PAYMENTS), payments)
    with pytest.raises(SourceError, match="created_at is timestamp, not timestamp_ntz"):
        validated_payment_load(spark, str(tmp_path))


def test_read_selects_columns_by_name_and_ignores_extra_columns(
    spark, awkward_dir, tmp_path
):
    buses_df = TableFolder(spark, awkward_dir).read(BUSES)
    buses_df.select(F.lit(1).alias("extra"), *reversed(buses_df.columns)).write.parquet(
        str(tmp_path / "buses.parquet")
    )
    assert_same_rows(TableFolder(spark, str(tmp_path)).read(BUSES), buses_df)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_extracted_routes_match_source(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    extracted_by_id = {
        row.route_id: row.asDict()
        for row in extract_routes(spark, source_dir).collect()
    }
    source_routes = pq.read_table(f"{source_dir}/routes.parquet").to_pylist()

    assert len(extracted_by_id) == len(source_routes)
    for expected in source_routes:
        actual = extracted_by_id[expected["route_id"]]
        assert actual.pop("version_ts") == (
            expected["updated_at"] or expected["created_at"] or SNAPSHOT_TIME
        )
        if expected["stage_ids"] is not None:
            expected["stage_ids"] = json.dumps(
                expected["stage_ids"], separators=(",", ":")
            )
        for column in ("start_coordinates", "end_coordinates"):
            actual[column] = actual[column] and {
                "lat": None,
                "lng": None,
                **json.loads(actual[column]),
            }
        assert repr(actual) == repr(expected)


@pytest.mark.parametrize("entity", ENTITIES, ids=repr)
def test_csv_export_round_trip_preserves_values(spark, awkward_dir, tmp_path, entity):
    df = TableFolder(spark, awkward_dir).read(entity)
    assert_same_rows(
        write_export(df, entity, str(tmp_path), rows_per_file=100).read(entity), df
    )


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
@pytest.mark.parametrize("entity", ENTITIES, ids=repr)
def test_reading_external_csv_export_preserves_values(
    spark, awkward_dir, tmp_path, entity, line_ending
):
    df = TableFolder(spark, awkward_dir).read(entity)
    records = [
        entity.columns,
        *df.select([F.col(name).cast("string") for name in df.columns]).collect(),
    ]
    lines = [
        ",".join(
            "" if value is None else '"' + value.replace('"', '""') + '"'
            for value in record
        )
        for record in records
    ]
    (tmp_path / entity.name).mkdir()
    (tmp_path / entity.name / "all.csv").write_bytes(line_ending.join(lines).encode())

    assert_same_rows(CsvExport(spark, str(tmp_path), line_ending).read(entity), df)


CSV_HEADER = ",".join(BOARDINGS.columns)
VALID_CSV_ROW = "b1,,,,,,,,,,2026-04-01 08:00:00.5,,alighted,1.5,,"

# These malformed files are synthetic test data.
MALFORMED_CSV_FILES = {
    "swapped header": [
        CSV_HEADER.replace("trip_id,user_id", "user_id,trip_id"),
        VALID_CSV_ROW,
    ],
    "unreadable time": [CSV_HEADER, VALID_CSV_ROW.replace("2026-04-01", "April")],
    "unreadable number in an old row": [
        CSV_HEADER,
        VALID_CSV_ROW.replace("1.5", "far").replace("2026", "2020"),
    ],
    "short record": [CSV_HEADER, VALID_CSV_ROW[:-1]],
    "long record": [CSV_HEADER, VALID_CSV_ROW + ",more"],
}


@pytest.mark.parametrize("lines", MALFORMED_CSV_FILES.values(), ids=MALFORMED_CSV_FILES)
def test_single_malformed_csv_file_fails_entire_load(spark, warehouse, tmp_path, lines):
    table_dir = tmp_path / "boarding_records"
    table_dir.mkdir()
    (table_dir / "sound.csv").write_text("\n".join([CSV_HEADER, *[VALID_CSV_ROW] * 5]))
    export = CsvExport(spark, str(tmp_path))
    assert export.read(BOARDINGS, CUTOFF).first().created_at == datetime(
        2026, 4, 1, 8, 0, 0, 500_000
    )
    (table_dir / "broken.csv").write_text("\n".join(lines))

    with pytest.raises(Exception, match="broken.csv"):
        extract(export, warehouse, [BOARDINGS], CUTOFF, SNAPSHOT_TIME)

    assert warehouse.history(BOARDINGS).isEmpty()


@pytest.fixture(scope="module")
def database_trips():
    rng = random.Random(5)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        None,
        CUTOFF - microsecond,
        CUTOFF,
        CUTOFF + microsecond,
        datetime(2026, 3, 29, 2, 30),
    ]
    boundary_values = [0, (1 << 126) - 1, (1 << 127) - 1, (1 << 128) - 1]
    trip_ids = [
        str(UUID(int=value))
        for value in boundary_values + [rng.getrandbits(128) for _ in range(96)]
    ]
    return [
        trip(
            trip_id,
            created_at=rng.choice(timestamps),
            updated_at=rng.choice(timestamps),
            status=rng.choice([None, "", "done  ", "終了"]),
            passenger_count=rng.choice([None, 7]),
            start_mileage=rng.choice([None, 0.1]),
        )
        for trip_id in trip_ids
    ]


@pytest.fixture(scope="module")
def database_url(spark, database_trips):
    """Create an in-memory Derby database in the Spark JVM, with native column types, and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    sql_types = {TIME: "TIMESTAMP", COUNT: "INTEGER", MEASURE: "DOUBLE"}
    columns_ddl = ", ".join(
        f"{name} {sql_types.get(dtype, 'VARCHAR(40)')}"
        for name, dtype in TRIPS.fields.items()
    )
    connection.createStatement().execute(
        f"CREATE TABLE trips ({columns_ddl}, private_note VARCHAR(40))"
    )
    insert = connection.prepareStatement(
        f"INSERT INTO trips VALUES ({'?, ' * len(TRIPS.columns)}'unread')"
    )
    for row in database_trips:
        for position, name in enumerate(TRIPS.columns, start=1):
            insert.setString(
                position, None if row.get(name) is None else str(row[name])
            )
        insert.execute()
    connection.close()
    return url


def create_routes_export(spark, tmp_path, **columns):
    """Create a CSV export of routes from the given string values for each column."""
    rows = [
        route(str(i), **dict(zip(columns, row_values)))
        for i, row_values in enumerate(zip(*columns.values()))
    ]
    return write_export(
        InMemoryTables(spark, routes=rows).read(ROUTES),
        ROUTES,
        str(tmp_path / "export"),
    )


def test_array_and_point_literals_are_converted_to_json(spark, tmp_path):
    large_array = ["s" * 36] * 5000
    array_cases = {
        "{a,NULL,a}": '["a",null,"a"]',
        r'{"NULL","","x,y","q\"\\ {é}"}': r'["NULL","","x,y","q\"\\ {é}"]',
        "{}": "[]",
        "{"
        + ",".join(large_array)
        + "}": json.dumps(large_array, separators=(",", ":")),
        '["json"]': '["json"]',
        None: None,
    }
    point_cases = {
        "(0.3476,32.5825)": '{"lat":0.3476,"lng":32.5825}',
        "(,-1e-7)": '{"lng":-1.0E-7}',
        "(1,)": '{"lat":1.0}',
        "(,)": "{}",
        '{"lat":1.5}': '{"lat":1.5}',
        None: None,
    }

    routes_df = create_routes_export(
        spark, tmp_path, stage_ids=array_cases, end_coordinates=point_cases
    ).read(ROUTES)

    converted = values(routes_df, "route_id", "stage_ids", "end_coordinates")
    assert [row[1:] for row in converted] == list(
        zip(array_cases.values(), point_cases.values(), strict=True)
    )


# These malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("column", "text"),
    [
        ("stage_ids", "{a,b"),
        ("stage_ids", "{a,,b}"),
        ("start_coordinates", "(north,3)"),
        ("end_coordinates", "(1)"),
    ],
)
def test_malformed_array_or_point_is_reported_before_any_write(
    spark, warehouse, tmp_path, column, text
):
    with pytest.raises(SourceError, match=f"column {column} of 1"):
        extract(
            create_routes_export(spark, tmp_path, **{column: [None, text]}),
            warehouse,
            [ROUTES],
            None,
            SNAPSHOT_TIME,
        )
    assert not warehouse.exists()
