"""Tests for statements, profiles and rankings, using small inputs with hand-calculated expected results."""

from datetime import date, datetime

from farelake.finance import assurance, passes, statements
from farelake.fleet import loading, service
from farelake.functions import ZERO_UUID
from farelake.marts import Marts
from farelake.quality import audits
from farelake.ridership import demand, riders
from farelake.schemas import BOARDINGS, BUSES, PAYMENTS, TRIPS
from tests.rows import InMemoryTables, at, boarding, payment, route, trip, values

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)
FIRST_WEEK_START = date(2026, 3, 30)


def test_revenue_per_ride_includes_unused_passes(table):
    sales = [
        payment("used", 60, pass_id="1"),
        payment("unused", 30, pass_id="2"),
        payment("fare", pass_id=ZERO_UUID),
    ]
    rides = [
        boarding("a", "t", "used"),
        boarding("b", "u", "used"),
        boarding("c", "t", "unused", status="no_show"),
    ]

    usage_df = passes.pass_usage(
        table(BOARDINGS, *rides, boarding("d", "t", "fare")), table(PAYMENTS, *sales)
    )

    assert values(usage_df) == [(APRIL, None, "UGX", 2, 1, 2, 90, 45)]


def test_rollup_distinguishes_subtotals_from_null_franchise(table):
    sales = [
        payment("a", 10, franchise_id="f"),
        payment("b", 5, franchise_id="f", pass_id="x"),
        payment("c", 1),
    ]

    rollup_df = statements.revenue_rollup(
        table(PAYMENTS, *sales, payment("d", 7, currency="USD"))
    )

    assert values(rollup_df.filter("depth = 0"), "currency", "total_revenue") == [
        ("UGX", 16),
        ("USD", 7),
    ]
    assert values(
        rollup_df.filter("currency = 'UGX' AND depth > 0").drop("currency")
    ) == [
        (1, APRIL, None, None, 3, 16),
        (2, APRIL, None, None, 1, 1),
        (2, APRIL, "f", None, 2, 15),
        (3, APRIL, None, "wallet", 1, 1),
        (3, APRIL, "f", "pass", 1, 5),
        (3, APRIL, "f", "wallet", 1, 10),
    ]


def test_revenue_trend_uses_calendar_day_windows_and_resets_month_to_date(table):
    daily_amounts = {at(23): 1, at(24): 10, at(30): 100, datetime(2026, 5, 1): 1000}
    payments_df = table(
        PAYMENTS,
        *(
            payment(str(day), amount, created_at=day)
            for day, amount in daily_amounts.items()
        ),
    )

    assert values(
        statements.revenue_trend(payments_df).drop("franchise_id", "currency")
    ) == [
        (date(2026, 4, 23), 1, 1, 0, 1),
        (date(2026, 4, 24), 10, 11, 0, 11),
        (date(2026, 4, 30), 100, 110, 1, 111),
        (MAY, 1000, 1100, 10, 1000),
    ]


def test_route_ranking_breaks_revenue_ties_by_passengers_then_id(spark):
    marts = Marts(
        InMemoryTables(
            spark,
            trips=[trip(key, route_id=key) for key in "abcd"] + [trip("no route")],
            boarding_records=[
                boarding("1", "d", "p"),
                boarding("2", "c"),
                boarding("3", "no route", "p"),
            ],
            payment_transactions=[payment("p")],
            routes=[route("d", route_code="D1")],
        )
    )

    top_routes_df = statements.top_routes_by_franchise(
        marts.trip_operations_summary, marts.route_context, top=3
    )

    assert values(
        top_routes_df,
        "week_start",
        "route_rank",
        "route_id",
        "route_code",
        "linked_trip_revenue",
    ) == [
        (FIRST_WEEK_START, 1, "d", "D1", 100),
        (FIRST_WEEK_START, 2, "c", None, 0),
        (FIRST_WEEK_START, 3, "a", None, 0),
    ]


def test_reconciles_collected_revenue_to_linked_revenue(table):
    payments_df = table(
        PAYMENTS, payment("top-up", 1), payment("transfer", 10), payment("stray", 100)
    )
    rides = [
        boarding("a", "t", "transfer"),
        boarding("b", "t", "transfer"),
        boarding("c", "u", "transfer"),
    ]

    reconciliation_df = assurance.revenue_link_reconciliation(
        table(BOARDINGS, *rides, boarding("d", "unknown", "stray")),
        payments_df,
        table(TRIPS, trip("t"), trip("u")),
    )

    assert values(reconciliation_df) == [(APRIL, None, 111, 1, 10, 100, 20)]


def test_two_minute_headway_is_bunched_and_single_departure_has_null_headway(table):
    outbound = [
        trip(str(n), route_id="r", direction="OUT ", departure_time=at(1, 8, n))
        for n in (0, 2, 20)
    ]
    others = [
        {**outbound[0], "id": "back", "direction": None},
        {**outbound[0], "id": "off", "status": "cancelled"},
    ]

    assert values(service.route_headways(table(TRIPS, *outbound, *others))) == [
        ("r", "out", APRIL, 3, 600, 1080, 1),
        ("r", "unknown", APRIL, 1, None, None, 0),
    ]


def test_passenger_count_variance_uses_absolute_differences(table):
    reported_counts = {"over": 2, "under": 0, "right": 1, "silent": None}
    trips = [
        trip(key, conductor_id="c", total_passengers_carried=count)
        for key, count in reported_counts.items()
    ]
    rides = [
        boarding(str(i), trip_id)
        for i, trip_id in enumerate(["under", "under", "right", "silent"])
    ]

    variance_df = loading.passenger_count_variance(
        table(TRIPS, *trips), table(BOARDINGS, *rides)
    )

    assert values(variance_df) == [(None, "c", 3, 3, 3, 1, 1, 4 / 3)]


def test_load_factor_is_null_for_unknown_bus_or_zero_capacity(spark, table):
    trips = [trip(key, bus_id=key) for key in ("small", "unknown", "zero")]
    marts = Marts(
        InMemoryTables(
            spark,
            trips=trips,
            boarding_records=[boarding(key, "small") for key in "abc"],
        )
    )
    buses_df = table(
        BUSES,
        {"id": "small", "capacity": 2, "plate_number": "UA 1"},
        {"id": "zero", "capacity": 0},
    )

    enriched_df = loading.trip_operations_bus_enriched(
        marts.trip_operations_summary, buses_df
    )

    assert values(
        enriched_df, "trip_id", "plate_number", "capacity", "load_factor"
    ) == [
        ("small", "UA 1", 2, 1.5),
        ("unknown", None, None, None),
        ("zero", None, 0, None),
    ]


def test_hourly_ridership_converts_utc_to_local_weekday_and_hour(table):
    taps = [
        ("u", at(5, 21)),
        ("u", at(12, 21, 59)),
        (ZERO_UUID, at(5, 21)),
        ("v", at(5, 20)),
        ("v", None),
    ]
    rides = [
        boarding(str(i), "t", user_id=user, onboarded_at=timestamp)
        for i, (user, timestamp) in enumerate(taps)
    ]

    hourly_df = demand.hourly_ridership(
        table(BOARDINGS, *rides), table(TRIPS, trip("t", route_id="r"))
    )

    assert values(hourly_df) == [("r", 1, 0, 3, 1, 0.75), ("r", 7, 23, 1, 1, 0.25)]


def test_invalid_duration_or_distance_is_excluded_only_from_affected_metric(table):
    defaults = {
        "onboard_stage_id": "a",
        "alight_stage_id": "b",
        "onboarded_at": at(1, 8),
        "boarding_distance": 1.0,
    }
    alightings = [(at(1, 8, 10), 3.5), (at(1, 7), 2.0), (at(1, 8, 30), float("nan"))]
    rides = [
        boarding(str(ts), "t", alighted_at=ts, alighting_distance=km, **defaults)
        for ts, km in alightings
    ]

    matrix_df = demand.origin_destination_matrix(
        table(BOARDINGS, *rides, {**rides[0], "alight_stage_id": ZERO_UUID})
    )

    assert values(matrix_df) == [("a", "b", 3, 1200, 3.5)]


def test_retention_counts_riders_returning_after_inactive_week(table):
    days = {
        "loyal": [1, 5, 6, 13],
        "occasional": [2, 14],
        "once": [3],
        "once too": [4],
        "later": [7],
    }
    rides = [
        boarding(f"{user}{day}", "t", user_id=user, onboarded_at=at(day))
        for user in days
        for day in days[user]
    ]

    assert values(riders.rider_retention(table(BOARDINGS, *rides))) == [
        (FIRST_WEEK_START, 0, 4, 4, 1),
        (FIRST_WEEK_START, 1, 1, 4, 0.25),
        (FIRST_WEEK_START, 2, 2, 4, 0.5),
        (date(2026, 4, 6), 0, 1, 1, 1),
    ]


def test_column_profile_uses_only_latest_record_versions(spark):
    bus_ids = [None, "", "  ", "\t", ZERO_UUID, "bus", "bus"]
    trips = [
        trip(str(i), bus_id=bus_id, load_seq=2) for i, bus_id in enumerate(bus_ids)
    ] + [trip("0", bus_id="old")]

    df = audits.raw_column_profile(InMemoryTables(spark, trips=trips)).filter(
        "column_name IN ('bus_id', 'amount')"
    )

    assert values(df) == [
        ("raw_payment_transactions", "amount", 0, 0, 0, 0, 0),
        ("raw_trips", "bus_id", 7, 1, 2, 1, 5),
    ]


def test_integrity_audit_counts_each_foreign_key_in_exactly_one_category(spark):
    route_ids = [None, ZERO_UUID, "unknown", "unknown", "deleted", "restored"]
    tables = InMemoryTables(
        spark,
        trips=[trip(str(i), route_id=route_id) for i, route_id in enumerate(route_ids)],
        routes=[
            route("deleted", deleted_at=at(2)),
            route("restored", deleted_at=at(2)),
            route("restored", load_seq=2),
        ],
    )

    assert values(audits.reference_integrity_audit(tables)) == [
        ("boarding_payment", 0, 0, 0, 0, 0, 0),
        ("boarding_trip", 0, 0, 0, 0, 0, 0),
        ("trip_bus", 6, 6, 0, 0, 0, 0),
        ("trip_route", 6, 1, 1, 2, 1, 1),
    ]


def test_reconciliation_reports_missing_rows_and_mismatched_columns(spark):
    source = InMemoryTables(
        spark,
        trips=[trip("same"), trip("new"), trip("edited", bus_id="bus", status=None)],
    )
    warehouse_trips = [
        trip("same", status="old"),
        trip("same", load_seq=2),
        trip("deleted"),
        trip("edited"),
    ]

    assert values(
        audits.source_warehouse_reconciliation(
            source, InMemoryTables(spark, trips=warehouse_trips)
        )
    ) == [
        ("trips", "deleted", "missing_in_source", None),
        ("trips", "edited", "differs", "bus_id,status"),
        ("trips", "new", "missing_in_raw", None),
    ]
