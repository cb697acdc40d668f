"""Spark SQL definitions of the marts, for permanent views that must be queryable without this package.

A `{name}` placeholder refers to another statement in this module or to a table's current rows. Joins to a
just-deduplicated table are null-safe; see `operators.joins.null_safe_join` for the reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from farelake.defaults import HOME_CURRENCY
from farelake.functions import ZERO_UUID
from farelake.marts import columns
from farelake.marts.revenue import DAILY_REVENUE_KEYS
from farelake.records import BOARDED_STATUSES

BUSINESS_DATE = "date(coalesce(created_at, updated_at, version_ts))"


def _select_sql(names: Iterable[str] = (), **exprs: str) -> str:
    """Build a SELECT clause listing `names` in order, followed by any remaining computed columns in `exprs`."""
    output_names = dict.fromkeys([*names, *exprs])
    return "SELECT " + ", ".join(
        f"{exprs[name]} AS {name}" if name in exprs else name for name in output_names
    )


def _group_by_sql(rows: str, *keys: str, **aggregates: str) -> str:
    return f"{_select_sql(keys, **aggregates)} FROM {rows} GROUP BY {', '.join(keys)}"


def _clean_label_sql(column: str, default: str = "unknown") -> str:
    return f"coalesce(lower(trim({column})), '{default}')"


def _money_sql(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28, 2))"


def _sum_aggregates(*count_columns: str, money: str) -> dict[str, str]:
    return {
        **{name: f"sum({name})" for name in count_columns},
        money: _money_sql(f"sum({money})"),
    }


_RIDES = "{boarding_lines} WHERE trip_id IS NOT NULL"
_COLLECTED_PAYMENTS = "{payment_lines} WHERE payment_status = 'successful'"
_ROUTE_JOIN = "LEFT JOIN {route_labels} ON route_id <=> route_join_id"
_PASSENGER_AGGREGATES = {
    "passenger_count": "count(*)",
    "first_boarding_time": "min(onboarded_at)",
    "last_boarding_time": "max(onboarded_at)",
}
_FARE_AGGREGATES = {
    "successful_payment_transactions": "count(paid_id)",
    "linked_trip_revenue": _money_sql("sum(amount)"),
}
_REVENUE_AGGREGATES = _sum_aggregates("successful_transactions", money="total_revenue")
_MEAN_LOAD = "rint({} / {} * 100) / 100"

STATEMENTS = {
    # Narrow projections of current payments and boardings. `trip_id` is null unless the passenger boarded.
    "payment_lines": _select_sql(
        ["id", "amount"],
        payment_status=_clean_label_sql("status", ""),
        franchise_id=f"nullif(franchise_id, '{ZERO_UUID}')",
        revenue_date=BUSINESS_DATE,
        currency=f"coalesce(currency, '{HOME_CURRENCY}')",
        payment_method="coalesce(upper(trim(payment_method)), 'UNKNOWN')",
        revenue_type=f"if(pass_id != '{ZERO_UUID}', 'pass', if(ticket_id != '{ZERO_UUID}', 'ticket', 'wallet'))",
    )
    + " FROM {payment_transactions}",
    "boarding_lines": _select_sql(
        ["payment_txn_id", "onboarded_at"],
        trip_id=f"if({_clean_label_sql('status')} IN {BOARDED_STATUSES}, trip_id, NULL)",
    )
    + " FROM {boarding_records}",
    "payment_status_summary": _group_by_sql(
        "{payment_lines}",
        "payment_status",
        transaction_count="count(*)",
        total_amount=_money_sql("sum(amount)"),
    ),
    "daily_revenue": _group_by_sql(
        _COLLECTED_PAYMENTS,
        *DAILY_REVENUE_KEYS,
        successful_transactions="count(*)",
        total_revenue=_money_sql("sum(amount)"),
    ),
    "revenue_by_type": _group_by_sql(
        "{daily_revenue}", "revenue_type", **_REVENUE_AGGREGATES
    ),
    "revenue_by_franchise": _group_by_sql(
        "{daily_revenue}", "franchise_id", **_REVENUE_AGGREGATES
    ),
    "parties": _group_by_sql(
        _RIDES, "trip_id", "payment_txn_id", **_PASSENGER_AGGREGATES
    ),
    "fares": f"SELECT id AS paid_id, amount FROM {_COLLECTED_PAYMENTS}",
    "trip_passenger_summary": _group_by_sql(_RIDES, "trip_id", **_PASSENGER_AGGREGATES),
    "trip_revenue_summary": _group_by_sql(
        "{parties} JOIN {fares} ON payment_txn_id <=> paid_id",
        "trip_id",
        **_FARE_AGGREGATES,
    ),
    "trip_passenger_revenue_summary": _group_by_sql(
        "{parties} LEFT JOIN {fares} ON payment_txn_id <=> paid_id",
        "trip_id",
        passenger_count="sum(passenger_count)",
        first_boarding_time="min(first_boarding_time)",
        last_boarding_time="max(last_boarding_time)",
        **_FARE_AGGREGATES,
    ),
    "route_context": _select_sql(
        columns.ROUTE_CONTEXT_COLUMNS,
        route_join_id="route_id",
        route_name="name",
        route_status=_clean_label_sql("status"),
        deployment_type=_clean_label_sql("deployment_type"),
    )
    + " FROM {routes} WHERE deleted_at IS NULL",
    "route_labels": "SELECT route_join_id, route_code, route_name, start_stage_name, end_stage_name"
    " FROM {route_context}",
    "trip_context": _select_sql(
        columns.TRIP_CONTEXT_COLUMNS,
        trip_id="id",
        trip_date=BUSINESS_DATE,
        trip_status=_clean_label_sql("status"),
        recorded_passenger_count="passenger_count",
        direction=_clean_label_sql("direction"),
        billing_method=_clean_label_sql("billing_method"),
    )
    + " FROM {trips}",
    "trip_operations_summary": _select_sql(
        columns.TRIP_OPERATIONS_COLUMNS,
        calculated_passenger_count="coalesce(passenger_count, 0)",
        successful_payment_transactions="coalesce(successful_payment_transactions, 0)",
        linked_trip_revenue=_money_sql("linked_trip_revenue"),
    )
    + " FROM {trip_context} LEFT JOIN {trip_passenger_revenue_summary} USING (trip_id)",
    "trip_operations_route_enriched": _select_sql(columns.ROUTE_ENRICHED_COLUMNS)
    + f" FROM {{trip_operations_summary}} {_ROUTE_JOIN}",
    "route_days": _group_by_sql(
        "{trip_operations_summary}",
        *columns.ROUTE_DAY_KEYS,
        total_trips="count(*)",
        **{
            f"{status}_trips": f"count_if(trip_status = '{status}')"
            for status in ("completed", "in_progress")
        },
        total_passengers="sum(calculated_passenger_count)",
        **_sum_aggregates(
            "successful_payment_transactions", money="linked_trip_revenue"
        ),
        avg_passengers_per_trip=_MEAN_LOAD.format(
            "sum(calculated_passenger_count)", "count(*)"
        ),
    ),
    "route_performance_summary": f"{_select_sql(columns.ROUTE_PERFORMANCE_COLUMNS)} FROM {{route_days}} {_ROUTE_JOIN}",
    "daily_operations_summary": _group_by_sql(
        "{route_days}",
        "trip_date",
        "franchise_id",
        **_sum_aggregates(
            "total_trips",
            "completed_trips",
            "in_progress_trips",
            "total_passengers",
            "successful_payment_transactions",
            money="linked_trip_revenue",
        ),
        avg_passengers_per_trip=_MEAN_LOAD.format(
            "sum(total_passengers)", "sum(total_trips)"
        ),
    ),
}

# Projections of a stored `trip_passenger_revenue_summary`, which avoid rescanning boardings.
STORED_MART_PROJECTIONS = {
    "trip_passenger_summary": _select_sql(["trip_id", *_PASSENGER_AGGREGATES])
    + " FROM {trip_passenger_revenue_summary}",
    "trip_revenue_summary": _select_sql(["trip_id", *_FARE_AGGREGATES])
    + " FROM {trip_passenger_revenue_summary} WHERE successful_payment_transactions > 0",
}


def statement(name: str, sources: Mapping[str, str]) -> str:
    """Return the SQL for `name` with its placeholders recursively expanded into subqueries.

    `sources` must provide a query for each referenced table and may override any statement.
    """
    template = {**STATEMENTS, **sources}[name]
    return re.sub(
        r"(?<= )\{([a-z_]+)\}",
        lambda match: f"({statement(match[1], sources)})",
        template,
    )
