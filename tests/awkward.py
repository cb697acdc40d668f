"""Generate random synthetic test tables with ties, nulls, boundary values and malformed text.

Only the warehouse's invariants are guaranteed: keys, versions and load sequence numbers are not null, source
keys are unique, and raw rows with the same key and load are exact duplicates.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.defaults import BOOKS_CLOSED_AT, CUTOFF, SNAPSHOT_TIME, TRAINING_END
from farelake.functions import ZERO_UUID
from farelake.schemas import (
    BOARDINGS,
    BUSES,
    COUNT,
    ENTITIES,
    FLAG,
    MEASURE,
    MONEY,
    PAYMENTS,
    ROUTES,
    TIME,
    TRIPS,
    Entity,
)

KEY_COUNTS = {BOARDINGS: 900, PAYMENTS: 600, TRIPS: 260, ROUTES: 12, BUSES: 4}
FOREIGN_KEY_TARGETS = {
    "trip_id": TRIPS,
    "payment_txn_id": PAYMENTS,
    "route_id": ROUTES,
    "bus_id": BUSES,
}

# The jobs' cutoff times, and a time in the Central European daylight saving gap.
TIMESTAMPS = [
    CUTOFF,
    datetime(2026, 3, 29, 2, 30),
    datetime(2026, 4, 26, 21),
    BOOKS_CLOSED_AT,
    TRAINING_END,
]
RARE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    SNAPSHOT_TIME,
    datetime(2026, 6, 1),
    datetime(2999, 1, 1),
]
OFFSET_SECONDS = [0, 0, 0, 120, 300, 900, 1800, 2700, 5400, -3600, 86400, 7 * 86400]

STATUSES = {
    BOARDINGS: ["onboarded", "alighted", "alighted", "cancelled"],
    PAYMENTS: ["SUCCESSFUL"] * 4 + ["FAILED", "PENDING", "REFUNDED"],
    TRIPS: ["completed"] * 4 + ["in_progress", "cancelled"],
    ROUTES: ["active", "suspended"],
    BUSES: ["active", "retired"],
}
LABELS = {
    "payment_method": ["MOBILE_MONEY", "cash", "PRÉPAYÉ"],
    "direction": ["outbound", "inbound"],
    "billing_method": ["flat", "stage"],
    "deployment_type": ["city", "express"],
}
TEXTS = [
    "",
    " ",
    " 007 ",
    "NULL",
    "null",
    "\\N",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "#x",
    "名前 🚌",
]
TEXTS += ["one\ntwo", "one\r\ntwo\r", "\n", "\t", "\ufeffx", "long " * 9000]
AMOUNTS = [
    "1000.00",
    "1000.00",
    "1500.00",
    "0.00",
    "0.01",
    "100.00",
    "-100.01",
    "9999999999999999.99",
]
MEASURES = [
    0.0,
    -0.0,
    0.1,
    1.5,
    7.25,
    12.0,
    31.0,
    -3.0,
    1e15,
    float("nan"),
    float("inf"),
    float("-inf"),
]
BAD_STAGE_LISTS = [
    '["stage-1","sta',
    "",
    "null",
    "{}",
    '"stage-1"',
    "['stage-1','stage-2']",
    '["a","b"] x',
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.keys = {
            entity: [ZERO_UUID, "", "ｚ", "🚌"]
            + [f"{self.random.getrandbits(32):08x}" for _ in range(count)]
            for entity, count in KEY_COUNTS.items()
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, values: list):
        """Return the last value with probability 1/3 to simulate skew; otherwise sample uniformly."""
        return values[-1] if self.chance(1 / 3) else self.random.choice(values)

    def moment(self) -> datetime:
        base = self.random.choice(RARE_TIMESTAMPS if self.chance(0.04) else TIMESTAMPS)
        jitter_micros = self.random.choice([0, 0, 0, 0, 1, -1])
        return base + timedelta(
            seconds=self.random.choice(OFFSET_SECONDS), microseconds=jitter_micros
        )

    def label(self, labels: list[str]) -> str:
        label = self.random.choice(labels)
        return self.random.choice(
            [label] * 9
            + [label.swapcase(), f"  {label} ", f"{label}\t", f"\xa0{label}", " "]
        )

    def stage(self) -> str:
        return self.skewed(
            [ZERO_UUID, "", *(f"stage-{number}" for number in range(14))]
        )

    def value(self, entity: Entity, name: str):
        data_type = entity.fields[name]
        choice = self.random.choice
        if self.chance(0.1):
            return None
        if name in FOREIGN_KEY_TARGETS:
            return (
                "dangling"
                if self.chance(0.05)
                else self.skewed(self.keys[FOREIGN_KEY_TARGETS[name]])
            )
        if name.endswith("_stage_id"):
            return self.stage()
        if name == "stage_ids":
            return [
                None if self.chance(0.1) else self.stage()
                for _ in range(choice([0, 1, 6, 9, 14]))
            ]
        if name.endswith("_coordinates"):
            return {
                "lat": choice([None, 0.312345678901, -1e-7]),
                "lng": choice([None, 32.5]),
            }
        if name == "status":
            return self.label(STATUSES[entity])
        if name in LABELS:
            return self.label(LABELS[name])
        if name == "currency":
            return choice(["UGX"] * 8 + ["USD", "ugx", " UGX", "", "UGX\n", "ÜGX"])
        if name == "user_id":
            return self.skewed(
                [
                    ZERO_UUID,
                    "",
                    "ｚ",
                    "🚌",
                    *(f"user-{number}" for number in range(300)),
                ]
            )
        if name.endswith("_id"):
            return choice([ZERO_UUID, ZERO_UUID, f"{name}-1", f"{name}-2"])
        if data_type == TIME:
            return self.moment()
        if data_type == MONEY:
            return Decimal(choice(AMOUNTS))
        values_by_type = {
            MEASURE: MEASURES,
            COUNT: [0, 1, 2, 3, 40, -1, 2**31 - 1, -(2**31)],
            FLAG: [True, False],
        }
        return choice(
            values_by_type.get(data_type, TEXTS if self.chance(0.2) else TEXTS[:-1])
        )

    def changed(self, entity: Entity, row: dict) -> dict:
        columns = [*self.random.sample(entity.columns[1:], 3), "status", "updated_at"]
        return {
            **row,
            **{name: self.value(entity, name) for name in columns if self.chance(0.6)},
        }

    def as_loaded(self, entity: Entity, row: dict, load_seq: int) -> dict:
        json_fields = {
            name: json.dumps(value)
            for name, value in row.items()
            if isinstance(value, (list, dict))
        }
        if entity is ROUTES and self.chance(0.25):
            json_fields["stage_ids"] = self.random.choice(BAD_STAGE_LISTS)
        version_ts = row["updated_at"] or row["created_at"] or self.moment()
        return {**row, **json_fields, "version_ts": version_ts, "load_seq": load_seq}

    def tables(self, entity: Entity) -> tuple[list[dict], list[dict]]:
        source_rows, raw_rows = [], []
        for key in self.keys[entity]:
            row = {
                **{name: self.value(entity, name) for name in entity.columns},
                entity.key: key,
            }
            for load_seq in self.random.sample(
                range(1, 13), self.random.choice([0, 1, 1, 1, 2, 2, 3, 6])
            ):
                row = self.changed(entity, row)
                raw_rows += [
                    self.as_loaded(entity, row, load_seq)
                ] * self.random.choice([1, 1, 1, 1, 3])
            if self.chance(0.9):
                source_rows.append(
                    self.changed(entity, row) if self.chance(0.3) else row
                )
        self.random.shuffle(raw_rows)
        return source_rows, raw_rows


def _source_schema(entity: Entity) -> pa.Schema:
    point_type = pa.struct([("lat", pa.float64()), ("lng", pa.float64())])
    nested_types = {
        "stage_ids": pa.list_(pa.string()),
        "start_coordinates": point_type,
        "end_coordinates": point_type,
    }
    return pa.schema(
        (field.name, nested_types.get(field.name, field.type))
        for field in to_arrow_schema(entity.schema)
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all ten source and raw tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        schemas = {
            entity.name: _source_schema(entity),
            entity.raw_name: to_arrow_schema(entity.raw_schema),
        }
        for name, schema in schemas.items():
            pq.write_table(
                pa.Table.from_pylist(rows.get(name, []), schema),
                folder / f"{name}.parquet",
            )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    rows = {}
    for entity in ENTITIES:
        rows[entity.name], rows[entity.raw_name] = generator.tables(entity)
    return write_tables(folder, **rows)
