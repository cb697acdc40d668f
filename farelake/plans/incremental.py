"""Incrementally update materialized marts from changes to the raw tables.

Each mart commit stores a checkpoint: the ledger commits it reflects. An update applies the changes since that
checkpoint and commits the new checkpoint atomically with the mart's rows. Updates are therefore idempotent: after
any number of loads, a rerun or a crash, the result equals a full rebuild. Only changed partitions are rewritten.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import business_date, money_total, week_start
from farelake.functions.columns import ColumnOrName
from farelake.marts import Marts, operations, passengers, revenue
from farelake.marts.columns import ROUTE_DAY_KEYS
from farelake.operators.joins import semi_join, union_by_name
from farelake.operators.sieve import bloom_prefilter
from farelake.plans.ledger import Ledger
from farelake.records import is_collected, is_ride, rides
from farelake.schemas import (
    BOARDINGS,
    MART_ENTITIES,
    PAYMENTS,
    TRAFFIC_ENTITIES,
    TRIPS,
    Entity,
)
from farelake.scratch import materialize, materialize_with_metric
from farelake.session import map_concurrently
from farelake.sources import RawTables, StoredTable, Warehouse
from farelake.sources.upsert import upsert

log = logging.getLogger(__name__)


class PendingChanges(RawTables):
    """Advances the ledgers of `entities` and exposes the changes not yet applied to `marts`."""

    def __init__(
        self, warehouse: Warehouse, entities: Sequence[Entity], *marts: StoredTable
    ) -> None:
        self._ledgers = advance_ledgers(warehouse, entities)
        self._unseen = {
            entity: ledger.changes_since(
                min(mart.commit.notes.get(entity.name, 0) for mart in marts)
            )
            for entity, ledger in self._ledgers.items()
        }
        self.marks = {
            entity.name: ledger.current.commit.number
            for entity, ledger in self._ledgers.items()
        }
        self.is_empty = all(
            self.marks.items() <= mart.commit.notes.items() for mart in marts
        )
        self.needs_rebuild = any(changes is None for changes in self._unseen.values())

    def history(self, entity: Entity) -> DataFrame:
        return self.current(entity)

    def current(self, entity: Entity) -> DataFrame:
        return self._ledgers[entity].current.read()

    def changes(self, entity: Entity) -> DataFrame:
        return self._unseen[entity]


def advance_ledgers(
    warehouse: Warehouse, entities: Sequence[Entity]
) -> dict[Entity, Ledger]:
    return dict(
        map_concurrently(
            warehouse.spark, lambda e: (e, Ledger(warehouse, e).advance()), entities
        )
    )


def daily_revenue_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("daily_revenue", split_by=F.col("revenue_date"))


def payment_status_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("payment_status_summary")


def trip_operations_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("trip_operations_summary", split_by=week_start("trip_date"))


def trip_passenger_revenue_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "trip_passenger_revenue_summary", split_by=week_start("first_boarding_time")
    )


def route_days_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("route_days", split_by=week_start("trip_date"))


def update_daily_revenue(warehouse: Warehouse) -> int:
    """Incrementally update `daily_revenue` and return the number of date partitions rewritten."""
    mart = daily_revenue_table(warehouse)
    return _update_payment_totals(
        warehouse, mart, "daily_revenue", revenue.revenue_labels(), is_collected()
    )


def update_payment_status(warehouse: Warehouse) -> None:
    """Incrementally update `payment_status_summary`."""
    mart = payment_status_table(warehouse)
    _update_payment_totals(
        warehouse, mart, "payment_status_summary", [revenue.status_label()], F.lit(True)
    )


def update_trip_operations(
    warehouse: Warehouse, passenger_mart: StoredTable | None = None
) -> int:
    """Incrementally update `trip_operations_summary` and return the number of trips recomputed.

    If `passenger_mart` is given, the intermediate `trip_passenger_revenue_summary` is written to it.
    """
    mart = trip_operations_table(warehouse)
    pending = PendingChanges(warehouse, TRAFFIC_ENTITIES, mart, passenger_mart or mart)
    if pending.is_empty:
        return 0
    if pending.needs_rebuild:
        rebuilt = Marts(pending)
        if passenger_mart:
            passenger_mart.overwrite(
                rebuilt.trip_passenger_revenue_summary, pending.marks
            )
            rebuilt.substitute("trip_passenger_revenue_summary", passenger_mart.read())
        return mart.overwrite(rebuilt.trip_operations_summary, pending.marks)

    affected_trips, old_partitions = materialize_with_metric(
        _find_affected_trips(pending), F.collect_set(mart.part)
    )
    trip_rides = materialize(
        _bloom_semi_join(rides(pending.current(BOARDINGS)), affected_trips, "trip_id")
    )
    payments = bloom_prefilter(
        pending.current(PAYMENTS),
        trip_rides.select(F.col("payment_txn_id").alias("id")),
        "id",
    )
    passenger_revenue = passengers.trip_passenger_revenue_summary(trip_rides, payments)
    if passenger_mart:
        passenger_revenue = materialize(passenger_revenue)
        upsert(
            passenger_mart,
            passenger_revenue,
            ["trip_id"],
            outdated=affected_trips,
            notes=pending.marks,
        )
    context = _bloom_semi_join(
        operations.trip_context(pending.current(TRIPS)), affected_trips, "trip_id"
    )
    updates = operations.trip_operations_summary(context, passenger_revenue)
    recomputed_count = upsert(
        mart, updates, ["trip_id"], notes=pending.marks, earlier_parts=old_partitions
    )
    log.info("recomputed %d trips of %s", recomputed_count, mart.location)
    return recomputed_count


def update_route_days(warehouse: Warehouse) -> None:
    """Re-aggregate the changed weekly partitions of `trip_operations_summary` by day, franchise and route."""
    trips = trip_operations_table(warehouse)
    totals = route_days_table(warehouse)
    changed_weeks = trips.parts_changed_since(
        totals.commit.notes.get("trips_commit", 0)
    )
    if changed_weeks or not totals.exists:
        updates = operations.aggregate_operations_by(
            trips.read_parts(changed_weeks), *ROUTE_DAY_KEYS
        )
        totals.replace_parts(
            changed_weeks, updates, {"trips_commit": trips.commit.number}
        )


def update_all(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Update the tables that all marts can be cheaply derived from to the same load, and return them by name."""

    def update_trips(warehouse: Warehouse) -> None:
        update_trip_operations(warehouse, trip_passenger_revenue_table(warehouse))
        update_route_days(warehouse)

    pinned = warehouse.pinned(MART_ENTITIES)
    ledgers = advance_ledgers(pinned, MART_ENTITIES)
    updates = [update_trips, update_daily_revenue, update_payment_status]
    map_concurrently(warehouse.spark, lambda update: update(pinned), updates)
    return {entity.name: ledger.current for entity, ledger in ledgers.items()} | {
        "daily_revenue": daily_revenue_table(warehouse),
        "payment_status_summary": payment_status_table(warehouse),
        "trip_passenger_revenue_summary": trip_passenger_revenue_table(warehouse),
        "trip_operations_summary": trip_operations_table(warehouse),
        "route_days": route_days_table(warehouse),
    }


def apply_payment_deltas(
    mart: StoredTable, deltas: DataFrame, notes: Mapping[str, Any]
) -> int:
    """Apply signed payment deltas to an aggregate mart and return the number of partitions rewritten.

    The mart's last two columns must be the payment count and total amount. `deltas` has the mart's grouping
    columns, an `amount`, and a `sign` that adds (1) or retracts (-1) the payment.
    """
    *keys, count, amount = mart.read([]).columns

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum(count).alias(count), money_total(amount).alias(amount)
        )

    net = aggregate(
        deltas.withColumns(
            {count: F.col("sign"), amount: F.col("sign") * F.col("amount")}
        )
    )
    corrections, parts = materialize_with_metric(
        net.filter((F.col(count) != 0) | (F.col(amount) != 0)), F.collect_set(mart.part)
    )
    mart.replace_parts(
        parts,
        aggregate(mart.read_parts(parts).unionByName(corrections)).filter(
            F.col(count) > 0
        ),
        notes,
    )
    log.info("rewrote %d parts of %s", len(parts), mart.location)
    return len(parts)


def _update_payment_totals(
    warehouse: Warehouse,
    mart: StoredTable,
    name: str,
    group_cols: Sequence[Column],
    predicate: Column,
) -> int:
    pending = PendingChanges(warehouse, [PAYMENTS], mart)
    if pending.is_empty:
        return 0
    if pending.needs_rebuild:
        mart.overwrite(Marts(pending).named(name), pending.marks)
        return len(mart.commit.folders)
    deltas = (
        pending.changes(PAYMENTS)
        .filter(predicate)
        .select(*group_cols, "amount", "sign")
    )
    return apply_payment_deltas(mart, deltas, pending.marks)


def _find_affected_trips(pending: PendingChanges) -> DataFrame:
    """Return modified trips, with their old and new `trip_date`, and trips whose rides or fares changed."""

    def net_changes(changes: DataFrame, *tracked_cols: ColumnOrName) -> DataFrame:
        return (
            changes.groupBy(*tracked_cols)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )

    trip_diff = net_changes(
        pending.changes(TRIPS), *TRIPS.columns, business_date().alias("trip_date")
    )
    ride_diff = net_changes(
        pending.changes(BOARDINGS).filter(is_ride()),
        "trip_id",
        "payment_txn_id",
        "onboarded_at",
    )
    fares = net_changes(
        pending.changes(PAYMENTS).filter(is_collected()),
        F.col("id").alias("payment_txn_id"),
        "amount",
    )
    rides_with_fare_changes = _bloom_semi_join(
        rides(pending.current(BOARDINGS)), fares, "payment_txn_id"
    )
    affected = [
        trip_diff.selectExpr("id AS trip_id", "trip_date"),
        ride_diff,
        rides_with_fare_changes,
    ]
    return union_by_name(affected).select("trip_id", "trip_date").distinct()


def _bloom_semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Semi-join on `key`, using a Bloom filter to drop most non-matching rows before the shuffle."""
    return semi_join(bloom_prefilter(left, right, key), right, key)
