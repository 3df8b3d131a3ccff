"""Tests for audits, planning reports and monitors, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from chainage.keys import Period
from chainage.plans import audits, condition, deflection, messages, planning, traffic
from chainage.plans.roughness import segment_condition
from chainage.sources.coefficients import Coefficients
from chainage.streaming.measurements import HourlyTraffic, LatestRoughness
from chainage.streaming.monitors import DeliveryLag, JobStatus
from tests.helpers import (
    MONDAY_6AM,
    ROUTE_A,
    ROUTE_B,
    StreamSourceFolder,
    assert_single_row,
    count,
    make_traffic_counts,
    make_delivery,
    lane,
    make_pci_row,
    reading,
    make_deflection_reading,
    collect_tuples,
)

TEN_AM = datetime(2025, 8, 1, 10)
POINTS_SCHEMA = (
    "survey_year int, linkid string, sta int, corr_fwd_d1 double, corr_d0_d200 double"
)


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_ratings_that_span_segments_or_are_unmatched_reduce_coverage(tables):
    inventory_df = tables("road_inventory", lane(0), lane(0), lane(10))
    ratings = [
        make_pci_row(0, 10, 80),
        make_pci_row(0, 10, 70),
        make_pci_row(5, 15, 80),
        make_pci_row(0, 5, 80, lane_code="R1"),
        make_pci_row(0, 5, None),
    ]
    result_df = audits.pavement_coverage(
        inventory_df,
        tables("pavement_condition", *ratings, make_pci_row(0, 5, 9, linkid=ROUTE_B)),
    )
    assert collect_tuples(
        result_df, "linkid", "ratings", "placed_ratings", "coverage"
    ) == [(ROUTE_A, 4, 2, 0.5), (ROUTE_B, 1, 0, 0)]


def test_duplicate_count_posts_inflate_official_aadt(tables):
    post = {"noprop": "01", "ruas": "0000001", "trafpost": "C1"}
    posts_df = tables(
        "count_posts",
        post,
        post,
        post | {"sffx": " "},
        post | {"noprop": "02", "ruas": "0000002"},
    )
    counts_df = tables(
        "traffic_counts",
        *make_traffic_counts(64),
        *make_traffic_counts(64, linkid=ROUTE_B)
    )
    monday_factors = {
        "lookup_name": "day_factor",
        "day_of_week": "MONDAY",
        "class_1": Decimal("1.1"),
        "class_2": Decimal(9),
    }
    result_df = traffic.audit_duplicate_posts(
        counts_df, posts_df, traffic.TrafficRules(Coefficients([monday_factors]))
    )
    # AADT sums ten vehicle classes, each rounded separately: 64 * 1.1 to 70, and 192 * 1.1 to 211.
    assert_single_row(
        result_df, linkid=ROUTE_A, post_count=3, counted_aadt=700, official_aadt=2110
    )


def test_design_deflection_is_mean_plus_two_standard_deviations(tables):
    points = [
        (ROUTE_A, 1.0, 0.2),
        (ROUTE_A, 2.0, None),
        (ROUTE_A, 3.0, 0.4),
        (ROUTE_A, None, 9.0),
        (ROUTE_B, 5.0, None),
    ]
    result_df = deflection.compute_design_deflections(
        tables.other(
            POINTS_SCHEMA, [(2025, route, 0, *values) for route, *values in points]
        )
    )
    assert collect_tuples(result_df) == approx_rows(
        (2025, ROUTE_A, 3, 2, 0.5, 4, 0.3), (2025, ROUTE_B, 1, 5, None, None, None)
    )


def test_rollup_weights_by_length_and_keeps_routes_with_null_group_keys(tables):
    schema = """survey_year int, semester int, prov_id string, balai_code long, satker_ppk_id string,
        total_length double, mantap_km double, iri double"""
    routes = [
        ("01", 7, "w", 10.0, 10.0, 2.0),
        ("01", 7, None, 30.0, 6.0, 10.0),
        ("02", None, "w", 0.0, 0.0, 5.0),
    ]
    result_df = condition.roll_up_condition(
        tables.other(
            schema,
            [(2025, 2, *row) for row in [*routes, ("03", 9, "x", None, None, 4.0)]],
        )
    )
    assert collect_tuples(result_df.drop("survey_year", "semester")) == approx_rows(
        ("network", "all", 3, 40, 16, 40, 8),
        ("office", "7", 2, 40, 16, 40, 8),
        ("office", None, 1, 0, 0, None, None),
        ("province", "01", 2, 40, 16, 40, 8),
        ("province", "02", 1, 0, 0, None, None),
        ("work_unit", "w", 2, 10, 10, 100, 2),
        ("work_unit", None, 1, 30, 6, 20, 10),
    )


def test_grade_transitions_require_same_segment_in_consecutive_main_surveys(tables):
    consecutive_rows = [
        (2024, 2, 0, 4),
        (2025, 2, 0, 4),
        (2024, 2, 10, 4),
        (2025, 2, 10, 4.0001),
        (2024, 2, 20, 1),
        (2025, 2, 20, 8),
    ]
    excluded_rows = [
        (2023, 2, 30, 3),
        (2025, 2, 30, 13),
        (2024, 1, 40, 3),
        (2025, 2, 40, 13),
    ]
    cases = [
        (start, iri, {"survey_year": year, "semester": semester})
        for year, semester, start, iri in consecutive_rows + excluded_rows
    ]
    lanes = [
        lane(start, **period, segment_length=None if start == 20 else 0.1)
        for start, _, period in cases
    ]
    readings = [reading(start, iri, **period) for start, iri, period in cases]
    result_df = planning.count_grade_transitions(
        segment_condition(
            tables("road_inventory", *lanes), tables("roughness", *readings)
        )
    )
    assert collect_tuples(result_df) == approx_rows(
        (2025, "01", "good", "fair", 2, 0.1, 2 / 3),
        (2025, "01", "good", "good", 1, 0.1, 1 / 3),
    )


def test_priorities_use_latest_count_as_of_survey_year_and_break_exact_ties_by_linkid(
    tables,
):
    unstable_km = {
        "a": 0.3,
        "b": 0.1,
        "B": 0.3,
        "c": 2.0,
        "d": 1.0,
        "e": 0.2,
        "sound": 0.0,
        "uncounted": 9.0,
    }
    routes = [(2025, 2, route, "01", km) for route, km in unstable_km.items()]
    aadt_rows = [(2025, route, 1) for route in ("a", "B", "d", "e", "sound")]
    aadt_rows += [
        (2025, "b", 3),
        (2023, "c", 99),
        (2024, "c", 5),
        (2026, "c", 99),
        (2026, "uncounted", 1),
    ]
    result_df = planning.rank_maintenance_priorities(
        tables.other(
            "survey_year int, semester int, linkid string, prov_id string, tdk_mantap_km double",
            routes,
        ),
        tables.other("survey_year int, linkid string, aadt long", aadt_rows),
    )
    expected = [
        (1, "c", 2024, 10),
        (2, "d", 2025, 1),
        (3, "B", 2025, 0.3),
        (4, "a", 2025, 0.3),
        (5, "b", 2025, 0.3),
    ]
    assert (
        collect_tuples(result_df, "priority_no", "linkid", "count_year", "exposure")
        == expected
    )


def test_request_is_out_of_order_only_if_inventory_is_strictly_later_or_missing(tables):
    deliveries = [
        make_delivery(1, "verified.iri", routes=["a", "b", "b"]),
        make_delivery(
            2, envelope={"received_at": TEN_AM + timedelta(seconds=1)}, routes=["a"]
        ),
        make_delivery(3, "verified.pci"),
        make_delivery(4, routes=[]),
        make_delivery(5, "verified.pci", routes=["c"]),
        make_delivery(6, "verified.pci", semester=1, routes=["a"]),
    ]
    result_df = messages.find_out_of_order_requests(
        messages.validate_deliveries(tables("refresh_messages", *deliveries))
    )
    assert collect_tuples(
        result_df, "delivery_id", "linkid", "second(inventory_at)"
    ) == [(1, "b", 4), (3, None, 4), (6, "a", None)]


def test_length_reconciliation_excludes_versions_starting_or_ending_at_period_end(
    tables,
):
    period_end = datetime(2026, 1, 1)
    lanes = [
        lane(0),
        lane(0, segment_length=0.3),
        lane(None),
        lane(linkid=ROUTE_B, segment_length=None),
        lane(linkid="new"),
    ]
    versions = [
        {"linkid": route, "sk_length": km}
        for route, km in ((ROUTE_A, 0.5), (ROUTE_A, 0.8), (ROUTE_B, 0), ("old", 3))
    ]
    versions += [
        {"linkid": ROUTE_A, "sk_length": 9, date_column: period_end}
        for date_column in ("fromdate", "todate")
    ]
    result_df = audits.reconcile_lengths(
        tables("road_inventory", *lanes),
        tables("road_network", *versions),
        [Period(2025, 2)],
    )
    assert collect_tuples(result_df.drop("survey_year", "semester")) == approx_rows(
        (ROUTE_A, 0.4, 2, 0.8, 0.5),
        (ROUTE_B, 0, 1, 0, None),
        ("new", 0.1, 0, None, None),
        ("old", None, 1, 3, None),
    )


def test_deduplicates_readings_on_all_measurements_treating_nan_as_null(tables):
    readings = [
        make_deflection_reading(
            7, fwd_d1=float("nan"), update_date=TEN_AM, remarks="again"
        ),
        make_deflection_reading(3, from_sta=99),
        make_deflection_reading(4, fwd_d1=0.0),
        make_deflection_reading(5, survey_direc="n"),
    ]
    result_df = deflection.deduplicate_readings(
        tables("deflection_readings", *readings)
    )
    assert collect_tuples(result_df, "objectid", "copies", "last_update") == [
        (3, 2, TEN_AM),
        (4, 1, None),
        (5, 1, None),
    ]


def test_boundary_point_matches_segment_starting_at_that_station(tables):
    segments_df = segment_condition(
        tables("road_inventory", lane(0), lane(10), lane(0, semester=1)),
        tables("roughness", reading(0, 3), reading(10, 9), reading(0, 3, semester=1)),
    )
    points = [
        (0, 1.0, None),
        (9, 3.0, 0.5),
        (10, 7.0, None),
        (20, 8.0, 1.0),
        (5, None, 4.0),
    ]
    result_df = planning.overlay_deflections(
        segments_df,
        tables.other(POINTS_SCHEMA, [(2025, ROUTE_A, *point) for point in points]),
    )
    columns = [
        "from_sta",
        "grade",
        "point_count",
        "mean_d0",
        "max_d0",
        "mean_curvature",
    ]
    assert collect_tuples(result_df, *columns) == [
        (0, "good", 2, 2, 3, 0.5),
        (10, "poor", 1, 7, 7, None),
    ]


def test_periods_are_numbered_per_survey_and_route_counts_are_case_sensitive(tables):
    readings = [
        reading(0, 3, linkid=route, semester=1) for route in ("1k", "1K", "1k", None)
    ]
    readings += [
        reading(0, 3, survey_year=2024, update_date=TEN_AM),
        reading(0, 3, survey_year=2024),
    ]
    surveys = {
        "road_inventory": tables("road_inventory", lane(semester=1)),
        "roughness": tables("roughness", *readings),
    }
    assert collect_tuples(audits.summarise_periods(surveys)) == [
        ("road_inventory", 2025, 1, 1, 1, 1, None, True),
        ("roughness", 2024, 2, 1, 2, 1, TEN_AM, False),
        ("roughness", 2025, 1, 2, 4, 2, None, True),
    ]


def test_job_status_uses_latest_delivery_and_breaks_ties_by_highest_id(
    warehouse, tmp_path
):
    latest_received_at = TEN_AM + timedelta(minutes=5)
    source = StreamSourceFolder(JobStatus(warehouse), tmp_path)
    source.deliver(
        [
            make_delivery(
                9, envelope={"received_at": latest_received_at, "run_ok": False}
            ),
            make_delivery(2, job_id="odd", semester=3),
        ]
    )
    success_envelope = {
        "received_at": latest_received_at,
        "run_ok": True,
        "run_count": 1,
        "retry_count": 2,
    }
    result_df = source.deliver(
        [
            make_delivery(8, envelope=success_envelope),
            make_delivery(1),
            make_delivery(3, without="job_id"),
        ]
    )
    first_received_at = TEN_AM + timedelta(seconds=1)
    second_received_at = TEN_AM + timedelta(seconds=2)
    assert collect_tuples(result_df) == [
        (
            "job-1",
            3,
            first_received_at,
            latest_received_at,
            2,
            "dead",
            "refresh_failed",
            True,
        ),
        (
            "odd",
            1,
            second_received_at,
            second_received_at,
            0,
            "dead",
            "invalid_payload",
            False,
        ),
    ]


def test_lag_is_grouped_by_utc_date_and_exactly_one_hour_is_not_stale(
    warehouse, tmp_path
):
    emitted_at = datetime(2025, 7, 31, 23)
    lags = [
        timedelta(hours=1),
        timedelta(hours=1, microseconds=4),
        timedelta(0),
        timedelta(seconds=-200),
    ]
    deliveries = [
        make_delivery(
            delivery_id,
            envelope={"received_at": emitted_at + lag},
            emitted_at="2025-08-01T06:00:00+07:00",
        )
        for delivery_id, lag in enumerate(lags)
    ]
    result_df = StreamSourceFolder(DeliveryLag(warehouse), tmp_path).deliver(
        [*deliveries, make_delivery(9, semester=3)]
    )
    assert collect_tuples(result_df) == [
        ("verified.rni", date(2025, 7, 31), 4, 1750.000001, 3600.000004, 1, 1)
    ]


def test_hourly_traffic_rolls_minute_sixty_into_next_hour_and_deduplicates_reuploads(
    warehouse, tmp_path
):
    source = StreamSourceFolder(HourlyTraffic(warehouse), tmp_path)
    source.deliver(
        [count(MONDAY_6AM, 2), count(MONDAY_6AM, 2, survey_hours=5, survey_minute=60)]
    )
    duplicate_row = count(MONDAY_6AM, 2, update_date=TEN_AM)
    result_df = source.deliver(
        [
            duplicate_row,
            count(MONDAY_6AM, None, survey_minute=45, num_veh1=-1),
            count(MONDAY_6AM, linkid=None),
        ]
    )
    assert_single_row(
        result_df,
        hour_start=MONDAY_6AM,
        row_count=3,
        quarters=2,
        light_vehicles=2 * 10 - 1,
        heavy_vehicles=2 * 12,
    )


def test_latest_reading_replaces_entire_row_and_breaks_ties_by_highest_iri(
    warehouse, tmp_path
):
    previous_day = TEN_AM - timedelta(days=1)
    source = StreamSourceFolder(LatestRoughness(warehouse), tmp_path)
    source.deliver(
        [
            reading(0, 3, update_date=TEN_AM),
            reading(10, 3, update_date=TEN_AM, iri_pok=8),
            reading(20, 9),
        ]
    )
    late_readings = [
        reading(0, 9, update_date=previous_day),
        reading(10, 4, update_date=TEN_AM),
        reading(20, 1, update_date=previous_day),
    ]
    result_df = source.deliver([*late_readings, reading(20, None, update_date=TEN_AM)])
    expected = [
        (0, 3, None, TEN_AM),
        (10, 4, None, TEN_AM),
        (20, 1, None, previous_day),
    ]
    assert (
        collect_tuples(result_df, "from_sta", "iri", "iri_pok", "update_date")
        == expected
    )
