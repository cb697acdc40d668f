"""Schemas and extraction modes for the five entities of the ticketing system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

UUID = StringType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
COUNT = IntegerType()
MEASURE = DoubleType()
FLAG = BooleanType()


class Extraction(Enum):
    """Extraction mode: incremental with an exclusive or inclusive cutoff, or a full snapshot."""

    AFTER_CUTOFF = auto()
    FROM_CUTOFF = auto()
    SNAPSHOT = auto()


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """A source table and the append-only raw table that stores its history.

    The first field is the primary key. The warehouse stores `enums` columns as strings, and `lists`
    and `points` columns as JSON strings. A `stamped` entity gets a `version_ts` column at load time.
    """

    name: str
    fields: Mapping[str, DataType]
    extraction: Extraction
    enums: tuple[str, ...] = ()
    lists: tuple[str, ...] = ()
    points: tuple[str, ...] = ()
    stamped: bool = True

    def __repr__(self) -> str:
        return self.name

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def flattened(self) -> tuple[str, ...]:
        return (*self.enums, *self.lists, *self.points)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.fields.items()]
        )

    @property
    def raw_schema(self) -> StructType:
        schema = self.schema.add("version_ts", TIME) if self.stamped else self.schema
        return schema.add("load_seq", LongType())

    @property
    def version_sql(self) -> str:
        """SQL expression for a raw row's version timestamp. Null, possible only in unstamped rows, ranks as oldest."""
        return "version_ts" if self.stamped else "coalesce(updated_at, created_at)"

    @property
    def version(self) -> Column:
        return F.expr(self.version_sql)


# Column names and order match the tables in the operational database.

BOARDINGS = Entity(
    "boarding_records",
    dict(
        id=UUID,
        trip_id=UUID,
        user_id=UUID,
        payment_txn_id=UUID,
        onboard_stage_id=UUID,
        verified_by_id=UUID,
        alighted_at=TIME,
        alight_stage_id=UUID,
        onboarded_at=TIME,
        seat_number=TEXT,
        created_at=TIME,
        updated_at=TIME,
        status=TEXT,
        alighting_distance=MEASURE,
        boarding_distance=MEASURE,
        passenger_name=TEXT,
    ),
    Extraction.AFTER_CUTOFF,
    stamped=False,
)

PAYMENTS = Entity(
    "payment_transactions",
    dict(
        id=UUID,
        user_id=UUID,
        ticket_id=UUID,
        pass_id=UUID,
        amount=MONEY,
        currency=TEXT,
        external_id=TEXT,
        reference_id=TEXT,
        payment_method=TEXT,
        status=TEXT,
        financial_transaction_id=TEXT,
        franchise_id=UUID,
        created_at=TIME,
        updated_at=TIME,
    ),
    Extraction.AFTER_CUTOFF,
)

TRIPS = Entity(
    "trips",
    dict(
        id=UUID,
        bus_id=UUID,
        route_id=UUID,
        driver_id=UUID,
        conductor_id=UUID,
        departure_time=TIME,
        arrival_time=TIME,
        created_at=TIME,
        updated_at=TIME,
        status=TEXT,
        passenger_count=COUNT,
        total_passengers_carried=COUNT,
        start_mileage=MEASURE,
        end_mileage=MEASURE,
        distance_covered=MEASURE,
        direction=TEXT,
        billing_method=TEXT,
        franchise_id=UUID,
    ),
    Extraction.FROM_CUTOFF,
    enums=("status", "direction", "billing_method"),
)

ROUTES = Entity(
    "routes",
    dict(
        route_id=UUID,
        route_code=TEXT,
        name=TEXT,
        distance_km=MEASURE,
        fare_amount=MONEY,
        city_id=UUID,
        stage_ids=TEXT,
        created_at=TIME,
        updated_at=TIME,
        deployment_type=TEXT,
        number_of_stages=COUNT,
        max_fare=MONEY,
        destination_city_id=UUID,
        start_stage_name=TEXT,
        end_stage_name=TEXT,
        status=TEXT,
        start_coordinates=TEXT,
        end_coordinates=TEXT,
        deleted_at=TIME,
        stage_buffer=MEASURE,
        price_km=MONEY,
        franchise_id=UUID,
    ),
    Extraction.SNAPSHOT,
    enums=("deployment_type", "status"),
    lists=("stage_ids",),
    points=("start_coordinates", "end_coordinates"),
)

BUSES = Entity(
    "buses",
    dict(
        id=UUID,
        bus_type_id=UUID,
        city_id=UUID,
        plate_number=TEXT,
        fleet_number=TEXT,
        capacity=COUNT,
        standing=COUNT,
        seating=COUNT,
        has_ac=FLAG,
        has_wifi=FLAG,
        created_at=TIME,
        updated_at=TIME,
        status=TEXT,
        franchise_id=UUID,
    ),
    Extraction.SNAPSHOT,
    enums=("status",),
)

# Entity groups, each in load order: tables that grow with traffic, mart inputs, and all tables.
TRAFFIC_ENTITIES = (BOARDINGS, PAYMENTS, TRIPS)
MART_ENTITIES = (*TRAFFIC_ENTITIES, ROUTES)
ENTITIES = (*MART_ENTITIES, BUSES)
