"""Test report edge cases on datasets small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from farelake.defaults import SNAPSHOT_TIME
from farelake.finance import allocation, assurance, passes, payments, statements
from farelake.fleet import crews, loading, service, timetables, vehicles
from farelake.functions import ZERO_UUID
from farelake.network import stages
from farelake.plans import facts
from farelake.quality import audits, volumes
from farelake.ridership import demand, riders
from farelake.schemas import BOARDINGS, BUSES, PAYMENTS, ROUTES, TRIPS
from tests.rows import InMemoryTables, at, boarding, payment, route, trip, values

ONE_MICROSECOND = timedelta(microseconds=1)


def run(key: str, start_hour: int, end_hour: int, **fields) -> dict:
    """Build a completed trip on 1 April that departs and arrives at the given hours."""
    defaults = {"bus_id": "bus", "route_id": "r", "driver_id": "d"}
    return trip(
        key,
        departure_time=at(1, start_hour),
        arrival_time=at(1, end_hour),
        **{**defaults, **fields},
    )


def boarding_between_stages(
    key: str, origin: str | None, destination: str | None, **fields
) -> dict:
    return boarding(
        key, "t", onboard_stage_id=origin, alight_stage_id=destination, **fields
    )


def test_duplicate_charge_window_includes_exactly_five_minutes(table):
    times = {
        "a": at(1),
        "b": at(1),
        "c": at(1, 12, 5),
        "d": at(1, 12, 10) + ONE_MICROSECOND,
    }
    charges = [
        payment(key, user_id="u", reference_id="order", created_at=time)
        for key, time in times.items()
    ]

    result_df = payments.duplicate_charges(table(PAYMENTS, *charges))

    assert values(result_df, "payment_id", "previous_payment_id", "gap_seconds") == [
        ("b", "a", 0),
        ("c", "b", 300),
    ]


def test_retry_recovery_counts_earlier_but_not_simultaneous_failures(table):
    times = [at(1, 12, 0) - ONE_MICROSECOND, at(1, 12, 0), at(1, 12, 20), at(1, 12, 30)]
    failures = [
        payment(str(time), 7, status="FAILED", user_id="u", created_at=time)
        for time in times
    ]
    success = payment("0", user_id="u", created_at=at(1, 12, 30))

    recovery_df = payments.payment_retry_recovery(table(PAYMENTS, *failures, success))

    assert values(recovery_df) == [(date(2026, 4, 1), "UNKNOWN", 4, 2, 1200, 14)]


def test_transition_duration_is_measured_from_start_of_previous_status(table):
    statuses = [(6, "PENDING"), (7, " pending"), (8, "SUCCESSFUL")]
    history = [
        payment("p", status=status, updated_at=at(1, hour), load_seq=hour)
        for hour, status in statuses
    ]
    transitions_df = payments.payment_status_transitions(table(PAYMENTS, *history))
    assert values(transitions_df) == [("pending", "successful", 1, 7200, 7200)]


@pytest.mark.parametrize("sign", [1, -1])
def test_shared_payment_rounding_remainder_is_allocated_to_first_boarding(table, sign):
    boardings_df = table(
        BOARDINGS,
        boarding("1", "B", "p"),
        boarding("2", "A", "p"),
        boarding("3", "A", "p"),
    )

    allocations_df = allocation.allocated_trip_revenue(
        boardings_df, table(PAYMENTS, payment("p", 100 * sign))
    )

    assert values(allocations_df) == [
        ("A", 2, 0, Decimal("66.66") * sign),
        ("B", 1, 0, Decimal("33.34") * sign),
    ]


def test_fare_compliance_uses_tariff_as_of_boarding_time(table):
    tariffs = [
        route("r", fare_amount=Decimal(100), updated_at=at(2)),
        route("r", fare_amount=Decimal(150), updated_at=at(5), load_seq=2),
    ]
    times = {
        "before any": at(1),
        "old tariff": at(5) - ONE_MICROSECOND,
        "new tariff": at(5),
    }

    compliance_df = assurance.fare_compliance_as_of(
        table(
            BOARDINGS,
            *(
                boarding(key, "t", key, onboarded_at=time)
                for key, time in times.items()
            ),
        ),
        table(PAYMENTS, *map(payment, times)),
        table(TRIPS, trip("t", route_id="r")),
        table(ROUTES, *tariffs),
    )

    assert values(compliance_df, "no_tariff", "below_fare", "within_tariff") == [
        (1, 1, 1)
    ]


def test_unpaid_boardings_are_classified_by_reason(table):
    payment_ids = ["good", "bad", None, ZERO_UUID, "lost"]
    boardings_df = table(
        BOARDINGS, *(boarding(str(key), "t", key) for key in payment_ids)
    )
    unpaid_df = assurance.unpaid_boardings(
        boardings_df, table(PAYMENTS, payment("good"), payment("bad", status=None))
    )
    assert values(unpaid_df) == [(None, 5, 1, 1, 2, 1, 0.8)]


def test_refund_exactly_at_period_close_is_restatement(table):
    history = [
        payment("kept"),
        payment("p"),
        payment("p", status="REFUNDED", updated_at=at(9, 0), load_seq=2),
    ]
    restatements_df = statements.revenue_restatements(
        table(PAYMENTS, *history), closed_at=at(9, 0)
    )
    assert values(restatements_df) == [
        (date(2026, 4, 1), None, "UGX", 2, 1, 200, 100, -100)
    ]


def test_overlapping_trips_are_not_double_counted_in_bus_utilisation(table):
    trips_df = table(
        TRIPS,
        run("long", 6, 10),
        run("inside", 7, 8),
        run("across", 9, 11),
        run("later", 13, 14),
    )
    assert values(
        vehicles.bus_daily_utilisation(trips_df), "service_hours", "idle_hours"
    ) == [(6, 2)]
    assert values(vehicles.overlapping_bus_trips(trips_df), "second_trip_id") == [
        ("across",),
        ("inside",),
    ]
    assert values(
        service.peak_vehicle_requirement(trips_df), "peak_vehicles", "peak_time"
    ) == [(2, at(1, 7))]


def test_odometer_continuity_skips_invalid_readings(table):
    trips_df = table(
        TRIPS,
        run("a", 6, 7, start_mileage=10.0, end_mileage=20.0),
        run("b", 8, 9, start_mileage=20.0, end_mileage=float("nan")),
        run("c", 10, 11, start_mileage=15.0, end_mileage=40.0),
    )
    assert values(vehicles.odometer_continuity(trips_df)) == [
        ("a", "bus", None, None, 10, False),
        ("c", "bus", "a", -5, 25, True),
    ]


def test_rest_of_exactly_eight_hours_ends_duty(table):
    duties_df = crews.driver_duties(
        table(TRIPS, run("a", 0, 5), run("b", 7, 12), run("c", 20, 21))
    )
    assert values(duties_df) == [
        ("d", 1, at(1, 0), at(1, 12), 2, 10, 2, True),
        ("d", 2, at(1, 20), at(1, 21), 1, 1, 0, False),
    ]


def test_peak_occupancy_applies_alightings_first_and_handles_missing_tap_offs(table):
    intervals = [
        (at(1, 6), at(1, 7)),
        (at(1, 7), None),
        (at(1, 9), at(1, 10)),
        (at(1, 9), at(1, 9)),
    ]
    boardings = [
        boarding(str(key), "t", onboarded_at=on, alighted_at=off)
        for key, (on, off) in enumerate(intervals)
    ]

    peaks_df = loading.trip_peak_occupancy(
        table(BOARDINGS, *boardings),
        table(TRIPS, run("t", 6, 11)),
        table(BUSES, {"id": "bus", "capacity": 1}),
    )

    assert values(peaks_df) == [("t", 2, at(1, 9), 1, True)]


def test_wait_of_exactly_45_minutes_counts_as_transfer(table):
    boardings_df = table(
        BOARDINGS,
        boarding_between_stages(
            "1", "home", "hub", user_id="u", onboarded_at=at(1, 6), alighted_at=at(1, 7)
        ),
        boarding_between_stages(
            "2", "hub", None, user_id="u", onboarded_at=at(1, 7, 45)
        ),
        boarding_between_stages(
            "3",
            "work",
            "home",
            user_id="u",
            onboarded_at=at(1, 8, 30) + ONE_MICROSECOND,
        ),
    )
    journeys_df = riders.rider_journeys(boardings_df).drop(
        "user_id", "started_at", "ended_at"
    )
    assert values(journeys_df) == [(1, 2, "home", None), (2, 1, "work", "home")]


def test_segment_loads_use_first_occurrence_of_repeated_stage(table):
    segment_loads_df = demand.route_segment_load(
        table(ROUTES, route("r", stage_ids=' ["a", null, "b", "c", "a"] ')),
        table(TRIPS, trip("t", route_id="r")),
        table(
            BOARDINGS,
            boarding_between_stages("1", "a", "c"),
            boarding_between_stages("2", "b", "c"),
            boarding_between_stages("3", "c", "a"),
            boarding_between_stages("4", "b", "elsewhere"),
        ),
    )
    assert values(segment_loads_df) == [
        ("r", 1, "a", "b", 1, 1),
        ("r", 2, "b", "c", 2, 1),
        ("r", 3, "c", "a", 0, 0),
    ]


def test_route_stages_is_empty_for_truncated_json_or_trailing_data(table):
    # These malformed JSON arrays are synthetic test data.
    valid = '["a","b",null]'
    malformed = [valid[:length] for length in range(len(valid))] + [
        valid + tail for tail in ("]", ",[]", " x", valid)
    ]
    assert (
        values(
            demand.route_stages(
                table(ROUTES, *(route(text, stage_ids=text) for text in malformed))
            )
        )
        == []
    )


def test_od_balancing_distributes_missing_tap_offs_across_known_destinations(table):
    destinations = ["x", "x", "x", "y", None, ZERO_UUID, None, None]
    df = table(
        BOARDINGS,
        *(
            boarding_between_stages(str(key), "a", stage)
            for key, stage in enumerate(destinations)
        ),
    )
    balanced_df = stages.od_matrix_balancing(df, iterations=2)
    assert values(balanced_df) == [
        ("a", "x", 3, pytest.approx(6)),
        ("a", "y", 1, pytest.approx(2)),
    ]


def test_load_audits_distinguish_late_duplicate_and_stale_rows(spark):
    first_batch = [trip(key, created_at=at(10)) for key in "abc"]
    second_batch = [
        *[trip("a", created_at=at(10), load_seq=2)] * 2,
        trip("b", created_at=at(10), updated_at=at(11), load_seq=2),
        trip("c", created_at=at(9), load_seq=2),
        trip("late", created_at=at(5), load_seq=2),
    ]
    tables = InMemoryTables(spark, trips=first_batch + second_batch)

    assert values(audits.raw_load_audit(tables))[1] == (
        "raw_trips",
        2,
        5,
        1,
        1,
        1,
        1,
        1,
    )
    audit_df = audits.extract_overlap_audit(
        tables, SNAPSHOT_TIME, overlap_hours=[0, 24, 120]
    )
    assert values(audit_df, "overlap_hours", "missed_changes") == [
        (0, 2),
        (24, 1),
        (120, 0),
    ]


def test_pass_revenue_is_settled_with_operating_franchises(table):
    boardings_df = table(
        BOARDINGS,
        boarding("1", "own", "p"),
        boarding("2", "rival", "p"),
        boarding("3", "unknown", "p"),
    )
    trips_df = table(
        TRIPS, trip("own", franchise_id="red"), trip("rival", franchise_id="blue")
    )

    df = allocation.franchise_settlement(
        boardings_df, table(PAYMENTS, payment("p", 100, franchise_id="red")), trips_df
    )

    assert values(
        df,
        "collecting_franchise_id",
        "operating_franchise_id",
        "allocated_revenue",
        "is_owed",
    ) == [
        ("red", None, Decimal("33.33"), False),
        ("red", "blue", Decimal("33.33"), True),
        ("red", "red", Decimal("33.34"), False),
    ]


def test_shared_pass_alert_requires_boarding_before_earlier_ride_taps_off(table):
    intervals_by_pass = {
        "shared": [(at(1, 8), at(1, 12)), (at(1, 9), at(1, 10)), (at(1, 11), None)],
        "changes_buses": [(at(1, 8), at(1, 9)), (at(1, 9), at(1, 10))],
        "never_taps_off": [(at(1, 8), None), (at(1, 9), None)],
    }
    boardings = [
        boarding(
            f"{pass_id} {on}",
            "t",
            pass_id,
            onboarded_at=on,
            alighted_at=off,
            user_id="holder",
        )
        for pass_id, intervals in intervals_by_pass.items()
        for on, off in intervals
    ]
    sales_df = table(
        PAYMENTS, *(payment(pass_id, pass_id=pass_id) for pass_id in intervals_by_pass)
    )

    assert values(
        passes.shared_pass_alerts(table(BOARDINGS, *boardings), sales_df)
    ) == [("shared", 3, 1, 2, at(1, 11))]


def test_volume_audit_flags_low_missing_and_high_days_against_weekday_baseline(spark):
    wednesday_counts = {1: 4, 8: 2, 15: 1, 29: 5}
    trips = [
        trip(f"{day}-{i}", created_at=at(day))
        for day, count in wednesday_counts.items()
        for i in range(count)
    ]

    audit_df = volumes.daily_volume_audit(
        InMemoryTables(spark, trips=trips), run_time=at(30)
    )

    assert [
        row[1:]
        for row in values(
            audit_df, "created_on", "records", "usual_records", "verdict"
        )[::7]
    ] == [
        (4, None, "new"),
        (2, 4, "normal"),
        (1, 3, "low"),
        (0, 2, "missing"),
        (5, 2, "high"),
    ]


def test_volume_audit_flags_every_day_of_ten_week_outage_as_missing(spark):
    trips = [trip(str(day), created_at=at(day)) for day in range(1, 8)]

    audit_df = volumes.daily_volume_audit(
        InMemoryTables(spark, trips=trips), run_time=at(8) + timedelta(weeks=10)
    )

    assert (
        values(audit_df, "verdict", "usual_records")
        == [("missing", 1)] * 70 + [("new", None)] * 7
    )


def test_volume_audit_flags_day_loaded_twice(spark):
    trips = [
        trip(f"{day}-{i}", created_at=at(day)) for day in (1, 8, 15) for i in range(4)
    ]
    duplicates = [{**row, "load_seq": 2} for row in trips[4:9]]

    audit_df = volumes.daily_volume_audit(
        InMemoryTables(spark, trips=trips + duplicates), run_time=at(16)
    )

    assert [
        row[1:]
        for row in values(audit_df, "created_on", "records", "stored_rows", "verdict")[
            ::7
        ]
    ] == [
        (4, 4, "new"),
        (4, 8, "doubled"),
        (4, 5, "normal"),
    ]


def test_overlap_audit_counts_missed_corrections_undated_rows_and_per_table_boundary_rows(
    spark,
):
    def build_rows(make_row):
        return [
            make_row("newest", created_at=at(10)),
            make_row("corrected", created_at=at(2)),
            make_row("corrected", created_at=at(2), status="other", load_seq=2),
            make_row("a day late", created_at=at(9), load_seq=2),
            *(
                {
                    **make_row("undated", created_at=None, load_seq=seq),
                    "version_ts": at(seq),
                }
                for seq in (2, 3)
            ),
        ]

    boardings = build_rows(lambda key, **fields: boarding(key, "t", **fields))
    tables = InMemoryTables(
        spark,
        boarding_records=boardings,
        payment_transactions=build_rows(payment),
        trips=build_rows(trip),
    )

    audit_df = audits.extract_overlap_audit(tables, SNAPSHOT_TIME, overlap_hours=[24])

    assert values(
        audit_df, "table_name", "changes", "missed_changes", "undated_changes"
    ) == [
        ("raw_boarding_records", 5, 3, 1),
        ("raw_payment_transactions", 5, 3, 1),
        ("raw_trips", 5, 2, 1),
    ]


def test_peak_vehicle_requirement_counts_overnight_trips_on_both_days(table):
    # Midnight in the local time zone is 21:00 UTC.
    late = trip(
        "late", route_id="r", departure_time=at(1, 20, 30), arrival_time=at(1, 22)
    )
    early = {**late, "id": "early", "departure_time": at(1, 21, 15)}
    peaks_df = service.peak_vehicle_requirement(
        table(TRIPS, late, early, {**late, "id": "lone", "route_id": "s"})
    )
    assert values(peaks_df) == [
        ("r", date(2026, 4, 1), 1, at(1, 20, 30)),
        ("r", date(2026, 4, 2), 2, at(1, 21, 15)),
        ("s", date(2026, 4, 1), 1, at(1, 20, 30)),
        ("s", date(2026, 4, 2), 1, at(1, 21)),
    ]


def test_transfer_flows_exclude_shared_accounts(table):
    def build_transfer(user_id, wait_minutes):
        return [
            boarding(
                f"{user_id} 1",
                "a",
                user_id=user_id,
                onboarded_at=at(1, 8),
                alighted_at=at(1, 9),
            ),
            boarding(
                f"{user_id} 2",
                "b",
                user_id=user_id,
                onboarded_at=at(1, 9, wait_minutes),
            ),
        ]

    walk_ins = [
        boarding(str(n), f"trip {n}", user_id="walk-in", onboarded_at=at(2, 8, n))
        for n in range(21)
    ]
    boardings_df = table(
        BOARDINGS,
        *build_transfer("rider", 10),
        *build_transfer("walk-in", 1),
        *walk_ins,
    )

    flows_df = riders.route_transfer_flows(
        boardings_df, table(TRIPS, trip("a", route_id="A"), trip("b", route_id="B"))
    )

    assert values(flows_df) == [("A", "B", 1, 1, 600, 1)]


def test_stage_times_are_interpolated_when_taps_are_missing(table):
    routes_df = table(ROUTES, route("r", stage_ids='["e","b","d",null,"c","b","a"]'))
    boardings_df = table(
        BOARDINGS,
        boarding("0", "t", alight_stage_id="e", alighted_at=at(1, 8, 30)),
        boarding("1", "t", onboard_stage_id="b", onboarded_at=at(1, 8, 20)),
        boarding(
            "2",
            "t",
            onboard_stage_id="c",
            onboarded_at=at(1, 7),
            alight_stage_id="b",
            alighted_at=at(1, 8, 50),
        ),
        boarding(
            "3", "t", status="cancelled", onboard_stage_id="d", onboarded_at=at(1, 8, 5)
        ),
    )

    times_df = timetables.trip_stage_times(
        routes_df, table(TRIPS, run("t", 8, 9, direction=" Inbound")), boardings_df
    )

    assert [row[2:] for row in values(times_df)] == [
        ("a", 0, "trip"),
        ("b", 1200, "tap"),
        ("c", 1800, "interpolated"),
        ("d", 2400, "interpolated"),
        ("b", 3000, "interpolated"),
        ("e", 3600, "trip"),
    ]


def test_boarding_facts_keep_one_row_per_boarding_despite_unmatched_joins(spark):
    group_boardings = [boarding(key, "t", "p") for key in "abca"]
    tables = InMemoryTables(
        spark,
        boarding_records=[
            *group_boardings,
            boarding("d", "?", "f"),
            boarding("e", "t", "?"),
        ],
        payment_transactions=[payment("p", 100), payment("f", status="FAILED")],
        trips=[trip("t", route_id="r", bus_id="bus")],
        routes=[route("r", name="Ring", deleted_at=at(2))],
        buses=[{"id": "bus", "plate_number": " UA 1"}],
    )

    columns = "boarding_id direction route_name plate_number payment_status currency allocated_revenue".split()
    assert values(facts.boarding_facts(tables), *columns) == [
        ("a", "unknown", None, " UA 1", "successful", "UGX", Decimal("33.34")),
        ("b", "unknown", None, " UA 1", "successful", "UGX", Decimal("33.33")),
        ("c", "unknown", None, " UA 1", "successful", "UGX", Decimal("33.33")),
        ("d", None, None, None, "failed", "UGX", 0),
        ("e", "unknown", None, " UA 1", None, None, 0),
    ]


@pytest.mark.parametrize("step", [1, 10**9])
def test_payment_history_reports_handle_any_load_seq_range(spark, step):
    statuses = enumerate(
        ["PENDING", "PENDING", "FAILED", "PENDING", "FAILED", "FAILED"]
    )
    rows = [
        payment("p", status=status, updated_at=at(1, hour), load_seq=hour * step)
        for hour, status in statuses
    ]
    tables = InMemoryTables(spark, payment_transactions=rows * 2)

    assert values(payments.payment_status_transitions(tables.history(PAYMENTS))) == [
        ("failed", "pending", 1, 3600, 3600),
        ("pending", "failed", 2, 5400, 7200),
    ]
    assert values(
        audits.raw_load_audit(tables, [PAYMENTS]), "new_keys", "newer_versions"
    ) == [(0, 1)] * 5 + [(1, 0)]
