"""Tests for mart business rules, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from farelake.functions import ZERO_UUID
from farelake.marts import MART_NAMES, Marts
from farelake.quality import checks
from farelake.schemas import BOARDINGS, PAYMENTS
from tests.rows import InMemoryTables, at, boarding, payment, route, trip, values


@pytest.fixture
def marts(spark):
    return lambda **rows_by_table: Marts(InMemoryTables(spark, **rows_by_table))


def test_thirteen_marts_are_defined():
    assert len(MART_NAMES) == 13


def test_deduplication_keeps_latest_version_and_breaks_ties_by_load_seq(spark):
    history = [
        payment("a", 20, updated_at=at(3), load_seq=1),
        payment("a", 10, updated_at=at(2), load_seq=2),
        payment("b", 30, load_seq=1),
        payment("b", 40, load_seq=2),
        payment("b", 40, load_seq=2),
    ]
    current_df = InMemoryTables(spark, payment_transactions=history).current(PAYMENTS)
    assert values(current_df, "id", "amount") == [("a", 20), ("b", 40)]


def test_boarding_with_null_timestamps_ranks_as_oldest_version(spark):
    history = [
        boarding("a", "dated"),
        boarding("a", "undated", created_at=None, load_seq=2),
    ]
    assert values(
        InMemoryTables(spark, boarding_records=history).current(BOARDINGS), "trip_id"
    ) == [("dated",)]


def test_refunded_payment_is_excluded_from_revenue(marts):
    result = marts(
        payment_transactions=[
            payment("a"),
            payment("a", status="REFUNDED", updated_at=at(2)),
        ]
    )
    assert values(result.daily_revenue) == []
    assert values(result.payment_status_summary) == [("refunded", 1, 100)]


def test_older_version_does_not_restore_soft_deleted_route(marts):
    result = marts(
        routes=[
            route("r", name="Ring"),
            route("r", name="Ring", deleted_at=at(2), updated_at=at(2)),
        ],
        trips=[trip("t", route_id="r")],
    )
    assert values(result.route_context) == []
    assert values(result.trip_operations_route_enriched, "route_id", "route_name") == [
        ("r", None)
    ]


def test_trip_date_is_derived_from_created_at(marts):
    result = marts(
        trips=[trip("t", created_at=at(1), departure_time=at(2), updated_at=at(3))]
    )
    assert values(result.trip_context, "trip_date") == [(date(2026, 4, 1),)]


def test_dates_use_configured_time_zone(spark):
    late_utc = at(1, 22, 30)
    tables = InMemoryTables(
        spark,
        trips=[trip("t", created_at=late_utc)],
        payment_transactions=[payment("p", created_at=late_utc)],
    )
    result = Marts(tables, zone="Africa/Kampala")
    assert values(result.trip_context, "trip_date") == [(date(2026, 4, 2),)]
    assert values(result.daily_revenue, "revenue_date") == [(date(2026, 4, 2),)]


def test_status_normalization_fills_only_nulls_and_trims_only_spaces(marts):
    statuses = [None, "  ", " Completed ", "completed\t"]
    result = marts(
        trips=[trip(str(index), status=status) for index, status in enumerate(statuses)]
    )
    normalized_statuses = [
        status for _, status in values(result.trip_context, "trip_id", "trip_status")
    ]
    assert normalized_statuses == ["unknown", "", "completed", "completed\t"]


def test_currencies_are_not_normalized_or_converted(marts):
    currencies = [None, "UGX", "ugx", "USD"]
    result = marts(
        payment_transactions=[
            payment(str(currency), currency=currency) for currency in currencies
        ]
    )
    assert values(result.daily_revenue, "currency", "total_revenue") == [
        ("UGX", 200),
        ("USD", 100),
        ("ugx", 100),
    ]
    assert values(result.revenue_by_franchise) == [(None, 4, 400)]


def test_only_revenue_marts_map_zero_uuid_franchise_to_null(marts):
    result = marts(
        payment_transactions=[payment("a"), payment("b", franchise_id=ZERO_UUID)],
        trips=[trip("a"), trip("b", franchise_id=ZERO_UUID)],
    )
    assert values(result.daily_revenue, "franchise_id") == [(None,)]
    assert values(result.daily_operations_summary, "franchise_id") == [
        (None,),
        (ZERO_UUID,),
    ]


def test_revenue_by_type_prioritizes_pass_over_ticket_and_counts_null_amounts(marts):
    payments = [
        payment("a", pass_id="p", ticket_id="t"),
        payment("b", pass_id=ZERO_UUID, ticket_id="t"),
        payment("c", None, ticket_id=ZERO_UUID),
    ]
    revenue_df = marts(payment_transactions=payments).revenue_by_type
    assert values(revenue_df) == [
        ("pass", 1, 100),
        ("ticket", 1, 100),
        ("wallet", 1, 0),
    ]


def test_payment_is_deduplicated_per_trip_and_fully_attributed_to_each_trip(marts):
    result = marts(
        payment_transactions=[payment("shared"), payment("own")],
        boarding_records=[
            boarding("1", "A", "shared"),
            boarding("2", "A", "shared"),
            boarding("3", "B", "shared"),
            boarding("4", "B", "own"),
            boarding("5", "C", "own", status="cancelled"),
        ],
    )
    assert values(result.trip_revenue_summary) == [("A", 1, 100), ("B", 2, 200)]
    assert values(checks.check_daily_revenue(result.daily_revenue)) == [
        ("daily_revenue", 200)
    ]


def test_passengers_are_counted_per_boarding_and_average_includes_empty_trips(marts):
    result = marts(
        trips=[trip("A"), trip("B", status="cancelled")],
        boarding_records=[
            boarding("1", "A", user_id="u"),
            boarding("2", "A", user_id="u"),
            boarding("3", "X"),
        ],
    )
    assert values(
        result.trip_operations_summary, "trip_id", "calculated_passenger_count"
    ) == [("A", 2), ("B", 0)]
    assert values(result.trip_passenger_revenue_summary, "trip_id") == [("A",), ("X",)]
    assert values(result.daily_operations_summary, "avg_passengers_per_trip") == [
        (1.0,)
    ]


@pytest.mark.parametrize(
    ("passengers", "trips", "mean"), [(1, 8, 0.12), (3, 8, 0.38), (23, 40, 0.57)]
)
def test_average_passengers_rounds_half_even_to_two_decimals(
    marts, passengers, trips, mean
):
    result = marts(
        trips=[trip(str(index)) for index in range(trips)],
        boarding_records=[boarding(str(index), "0") for index in range(passengers)],
    )
    assert values(result.route_performance_summary, "avg_passengers_per_trip") == [
        (mean,)
    ]


def test_consistency_checks_detect_mismatched_mart(marts):
    result = marts(payment_transactions=[payment("a"), payment("b", ticket_id="t")])
    result.substitute(
        "revenue_by_type", result.revenue_by_type.filter("revenue_type = 'wallet'")
    )
    mismatches_df = checks.mart_consistency_checks(result).filter("NOT agrees")
    assert values(mismatches_df.select("measure").distinct()) == [
        ("collected_revenue",)
    ]
