"""Mart lineage: the upstream tables and marts that each mart is built from."""

from __future__ import annotations

from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.marts import operations, passengers, revenue
from farelake.schemas import BOARDINGS, PAYMENTS, ROUTES, TRIPS
from farelake.sources import RawTables

# Marts that are rollups or subsets of a wider mart. Once it is materialized, they need not read any raw table.
_ROLLUPS = {
    "daily_revenue": {
        "revenue_by_type": lambda df: revenue.aggregate_revenue_by(df, "revenue_type"),
        "revenue_by_franchise": lambda df: revenue.aggregate_revenue_by(
            df, "franchise_id"
        ),
    },
    "trip_passenger_revenue_summary": {
        "trip_passenger_summary": lambda df: df.drop(
            "successful_payment_transactions", "linked_trip_revenue"
        ),
        "trip_revenue_summary": lambda df: df.filter(
            F.col("successful_payment_transactions") > 0
        ).drop("passenger_count", "first_boarding_time", "last_boarding_time"),
    },
}


class Marts:
    """The marts built from one set of raw tables. Each table is loaded lazily, when a mart first needs it.

    Payment and trip dates are computed in the time zone `zone`.
    """

    def __init__(self, tables: RawTables, zone: str = "UTC") -> None:
        self._current = cache(tables.current)
        self._zone = zone

    def named(self, name: str) -> DataFrame:
        if name not in MART_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Replace a mart with `df`, such as a materialized copy, so that downstream marts built later use it."""
        setattr(self, name, df)
        for rollup_name, build_rollup in _ROLLUPS.get(name, {}).items():
            setattr(self, rollup_name, build_rollup(df))

    @cached_property
    def trip_passenger_summary(self) -> DataFrame:
        return passengers.trip_passenger_summary(self._current(BOARDINGS))

    @cached_property
    def payment_status_summary(self) -> DataFrame:
        return revenue.payment_status_summary(self._current(PAYMENTS))

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return revenue.daily_revenue(self._current(PAYMENTS), self._zone)

    @cached_property
    def revenue_by_type(self) -> DataFrame:
        return revenue.revenue_by_type(self._current(PAYMENTS))

    @cached_property
    def revenue_by_franchise(self) -> DataFrame:
        return revenue.revenue_by_franchise(self._current(PAYMENTS))

    @cached_property
    def route_context(self) -> DataFrame:
        return operations.route_context(self._current(ROUTES))

    @cached_property
    def trip_context(self) -> DataFrame:
        return operations.trip_context(self._current(TRIPS), self._zone)

    @cached_property
    def trip_revenue_summary(self) -> DataFrame:
        return passengers.trip_revenue_summary(
            self._current(BOARDINGS), self._current(PAYMENTS)
        )

    @cached_property
    def trip_passenger_revenue_summary(self) -> DataFrame:
        return passengers.trip_passenger_revenue_summary(
            self._current(BOARDINGS), self._current(PAYMENTS)
        )

    @cached_property
    def trip_operations_summary(self) -> DataFrame:
        return operations.trip_operations_summary(
            self.trip_context, self.trip_passenger_revenue_summary
        )

    @cached_property
    def daily_operations_summary(self) -> DataFrame:
        return operations.daily_operations_summary(self.trip_operations_summary)

    @cached_property
    def trip_operations_route_enriched(self) -> DataFrame:
        return operations.trip_operations_route_enriched(
            self.trip_operations_summary, self.route_context
        )

    @cached_property
    def route_performance_summary(self) -> DataFrame:
        return operations.route_performance_summary(
            self.trip_operations_summary, self.route_context
        )


MART_NAMES = tuple(
    name for name, member in vars(Marts).items() if isinstance(member, cached_property)
)
