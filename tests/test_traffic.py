"""Test the traffic formulas on inputs small enough to verify by hand. All coefficients are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from chainage.functions.clock import WEEKDAYS
from chainage.functions.codes import ALL_VEHICLES
from chainage.keys import Period
from chainage.plans import counts, traffic
from chainage.plans.traffic import CAR_EQUIVALENTS, TrafficRules
from chainage.sources.coefficients import Coefficients, read_damage_factors
from tests.helpers import (
    MONDAY_6AM,
    ROUTE_A,
    assert_single_row,
    count,
    make_traffic_counts,
    lane,
    collect_tuples,
)

UNIT_DAY_FACTORS = [
    {"lookup_name": "day_factor", "day_of_week": day, "class_1": 1, "class_2": 1}
    for day in WEEKDAYS
]
WHOLE_DAY_BAND = {"lookup_name": "flow_band", "band": 1, "hda_lv": 1.0, "hda_hv": 1.0}
CAPACITY_COEFFICIENTS = {
    "lookup_name": "capacity",
    "road_type": 1,
    "terrain": 1,
    **dict(
        zip(traffic.CAPACITY_TERMS, (1000, 0.2, 0.1, 0.01, 0.9, -0.001, 1, 0.5, 2, 250))
    ),
}


def rules(*rows: dict, **options) -> TrafficRules:
    return TrafficRules(Coefficients(rows), **options)


def make_pce_knot(flow: float, default_pce: float = 1, **pce_overrides: float) -> dict:
    curve_key = {"lookup_name": "pce", "road_type": 1, "terr": "F"}
    return {
        **curve_key,
        "flow": flow,
        **dict.fromkeys(CAR_EQUIVALENTS, default_pce),
        **pce_overrides,
    }


def make_flat_lane(start: int = 0, width: float | None = 7, **overrides) -> dict:
    return lane(
        start,
        **{
            "lane_width": width,
            "l_terrain_type": "T1",
            "r_terrain_type": "T1",
            **overrides,
        },
    )


def post(trafpost: str | None) -> dict:
    return {
        "noprop": ROUTE_A[:2],
        "ruas": ROUTE_A[2:],
        "sffx": "  ",
        "trafpost": trafpost,
    }


@pytest.fixture
def daily(tables):
    """Return a factory for one route's daily traffic, given counts in vehicle class order (remaining classes are 0)."""
    schema = ", ".join(
        ["survey_year int", "linkid string", *(f"{name} long" for name in ALL_VEHICLES)]
    )

    def make_daily_traffic(*vehicle_counts: int | None, year: int = 2025):
        return tables.other(
            schema,
            [(year, ROUTE_A, *vehicle_counts, *[0] * (12 - len(vehicle_counts)))],
        )

    return make_daily_traffic


def test_computes_cesa_and_aadt(daily):
    factors = read_damage_factors()
    totals_df = counts.with_traffic_totals(
        daily(20139, 859, 2103, 518, 7, 1, 51, 577, 31, 0, 28, 8), factors
    )
    assert totals_df.first().cesa == pytest.approx(635.99144315, abs=1e-7)
    assert_single_row(
        counts.with_traffic_totals(
            daily(100, 50, 20, 10, 5, 4, 3, 2, 1, 1, 0, 7), factors
        ),
        aadt=96,
    )
    assert_single_row(
        counts.with_traffic_totals(daily(None, None), {}, growth_factor=1),
        cesa=2 * 365 / 1e6,
        aadt=0,
    )


@pytest.mark.parametrize(
    ("posts", "once_per_route", "expected"),
    [
        (["C1"], False, 64),
        (["A1"], False, (160 + 160 + 64) / 3),
        ([], False, (160 + 160 + 64) / 3),
        (["c1"], False, (160 + 160 + 64) / 3),
        (["C1", "C1", "A1", None], False, 4 * 64),
        (["C1", "C1", "A1", None], True, 64),
    ],
)
def test_count_post_type_determines_window_size(
    tables, posts, once_per_route, expected
):
    result_df = traffic.daily_traffic(
        tables("traffic_counts", *make_traffic_counts(256)),
        tables("count_posts", *map(post, posts)),
        rules(*UNIT_DAY_FACTORS, once_per_route=once_per_route),
    )
    assert_single_row(result_df, num_veh1=expected, aadt=10 * expected)


def test_windows_are_sized_by_slot_count_not_elapsed_time(tables):
    first_row = count(MONDAY_6AM, survey_hours=5, survey_minute=60)
    rows_after_gap = make_traffic_counts(63, MONDAY_6AM + timedelta(hours=2))
    partial_window_rows = make_traffic_counts(3, MONDAY_6AM + timedelta(days=3))
    slots_df = counts.aggregate_slots(
        tables("traffic_counts", first_row, *rows_after_gap, *partial_window_rows),
        tables("count_posts", post("C1")),
    )
    windows_df = counts.aggregate_windows(slots_df, Coefficients(UNIT_DAY_FACTORS[:1]))
    assert collect_tuples(
        windows_df,
        "survey_hours",
        "slot_count",
        "is_used",
        "elapsed_minutes",
        "day_factor",
    ) == [
        (5, 64, True, 120 + 63 * 15, 1),
        (6, 3, False, 45, None),
    ]


def test_daily_traffic_rounds_half_away_from_zero(tables):
    first_row = count(MONDAY_6AM, 0, num_veh1=50, num_veh2=-50, num_veh3=None)
    other_rows = make_traffic_counts(
        63, MONDAY_6AM + timedelta(minutes=15), 0, num_veh3=None
    )
    factor = {**UNIT_DAY_FACTORS[0], "class_2": "1.15"}
    result_df = traffic.daily_traffic(
        tables("traffic_counts", first_row, *other_rows),
        tables("count_posts"),
        rules(factor),
    )
    assert_single_row(result_df, num_veh1=58, num_veh2=-58, num_veh3=None)


def test_vehicle_classes_are_inferred_from_input_schema(tables):
    counts_df = (
        tables("traffic_counts", *make_traffic_counts(64))
        .drop("num_veh7b")
        .selectExpr("*", "2L AS num_veh9")
    )
    result_df = traffic.daily_traffic(
        counts_df, tables("count_posts"), rules(*UNIT_DAY_FACTORS)
    )
    assert "num_veh7b" not in result_df.columns
    assert_single_row(result_df, num_veh9=128, aadt=9 * 64 + 128)


@pytest.mark.parametrize(
    ("flow", "use_exact_knots", "expected"),
    [
        (50, False, 2),
        (100, False, 2),
        (150, False, 2.5),
        (200, False, 5),
        (200, True, 3),
        (10_000, False, 8),
    ],
)
def test_pce_is_interpolated_and_clamped(
    tables, daily, flow, use_exact_knots, expected
):
    traffic_rules = rules(
        WHOLE_DAY_BAND,
        make_pce_knot(300, 8),
        make_pce_knot(100, 2),
        make_pce_knot(200, 3),
        use_exact_knots=use_exact_knots,
    )
    loads_df = traffic.flow_band_loads(
        daily(0, flow), tables("road_inventory", make_flat_lane()), traffic_rules
    )
    assert_single_row(loads_df, flow=flow, pce_02=expected, pceh=flow * expected)


@pytest.mark.parametrize(
    ("width", "expected"),
    [(5, 1.6625), (6, 1.25), (8, 1.25), (9, 0.8375), (None, 1.25)],
)
def test_motorcycle_pce_depends_on_lane_width(tables, daily, width, expected):
    inventory_df = tables("road_inventory", make_flat_lane(width=width))
    loads_df = traffic.flow_band_loads(
        daily(150),
        inventory_df,
        rules(WHOLE_DAY_BAND, make_pce_knot(100, 1), make_pce_knot(200, 1.5)),
    )
    assert_single_row(loads_df, pce_01=expected, pce_02=1.25)


def test_light_and_heavy_vehicles_use_separate_flow_shares(tables, daily):
    bands = [
        {**WHOLE_DAY_BAND, "hda_lv": 0.0528, "hda_hv": 0.0493},
        {**WHOLE_DAY_BAND, "band": 2, "hda_lv": 0.01, "hda_hv": 0},
    ]
    traffic_rules = rules(*bands, make_pce_knot(100, 0, pce_01=1, pce_06=1))
    volume_df = traffic.peak_volume(
        daily(1000, 7, 0, 0, 0, 100, 7),
        tables("road_inventory", make_flat_lane()),
        traffic_rules,
    )
    assert_single_row(volume_df, volume=57.73)


def test_volume_is_null_when_pce_curve_or_count_is_missing(tables, daily):
    traffic_rules = rules(WHOLE_DAY_BAND, make_pce_knot(100))
    hilly_inventory_df = tables("road_inventory", make_flat_lane(r_terrain_type="T3"))
    assert_single_row(
        traffic.peak_volume(daily(10), hilly_inventory_df, traffic_rules), volume=None
    )
    assert_single_row(
        traffic.peak_volume(
            daily(None), tables("road_inventory", make_flat_lane()), traffic_rules
        ),
        volume=None,
    )


def test_route_profile_breaks_ties_by_flatter_terrain_and_higher_road_type(tables):
    inventory_df = tables(
        "road_inventory",
        make_flat_lane(0, 4, road_type=28),
        make_flat_lane(10, 6, road_type=28),
        make_flat_lane(20, 9, road_type=2, l_terrain_type="T3"),
        make_flat_lane(30, None, road_type=2, l_terrain_type="T3"),
        make_flat_lane(
            40, None, road_type=None, l_terrain_type="T", r_terrain_type=None
        ),
    )
    assert_single_row(
        traffic.build_route_profiles(inventory_df),
        terrain=1,
        lane_width=7,
        road_type=28,
        road_group=5,
    )


@pytest.mark.parametrize(
    ("slow", "shoulder", "side_factor"),
    [
        (100, None, 0.9),
        (300, None, 1.0),
        (300, 0.54, 0.98),
        (300, 2, 0.9),
        (9999, None, 3.0),
        (None, None, None),
    ],
)
def test_capacity_applies_side_friction_factor(
    tables, daily, slow, shoulder, side_factor
):
    inventory_df = tables(
        "road_inventory", make_flat_lane(width=5, l_out_shwidth=shoulder)
    )
    result_df = traffic.route_capacity(
        daily(*[0] * 11, slow), inventory_df, rules(CAPACITY_COEFFICIENTS)
    )
    assert_single_row(
        result_df, capacity=side_factor and 1000 * 0.95 * 0.97 * side_factor
    )


def test_segment_without_capacity_lowers_mean_capacity(tables, daily):
    inventory_df = tables(
        "road_inventory", make_flat_lane(0, 5), make_flat_lane(10, 5, road_type=None)
    )
    traffic_rules = rules(
        WHOLE_DAY_BAND, make_pce_knot(100, pce_01=0), CAPACITY_COEFFICIENTS
    )
    capacity = 1000 * 0.95 * 0.97 * 0.9 / 2
    result_df = traffic.volume_to_capacity(daily(0, 50), inventory_df, traffic_rules)
    assert_single_row(
        result_df, volume=50, capacity=capacity, vcr=50 / capacity, num_veh2=50
    )
    keep_null_rules = replace(traffic_rules, missing_as_zero=False)
    assert_single_row(
        traffic.volume_to_capacity(daily(0, 50), inventory_df, keep_null_rules),
        volume=50,
        vcr=None,
    )


def test_uses_latest_inventory_as_of_each_count_year(tables, daily):
    periods = [Period(2018, 2), Period(2022, 1), Period(2022, 2), Period(2025, 1)]
    inventory_df = tables(
        "road_inventory",
        *(
            make_flat_lane(survey_year=year, semester=semester)
            for year, semester in periods
        ),
    )
    daily_df = (
        daily(year=2020)
        .union(daily(year=2022))
        .union(daily(year=2024))
        .union(daily(year=2026))
    )
    result_df = traffic.volume_to_latest_capacity(
        daily_df, inventory_df, periods, rules(WHOLE_DAY_BAND)
    )
    assert collect_tuples(
        result_df, "survey_year", "inventory_year", "inventory_semester", "in_year"
    ) == [
        (2022, 2022, 2, True),
        (2024, 2022, 2, False),
        (2026, 2025, 1, False),
    ]


def test_peak_hour_can_span_midnight(tables):
    start_time = datetime(2025, 3, 3, 23)
    volumes = [1, 1, 5, 5, 10, 5, 5]
    rows = [
        count(start_time + timedelta(minutes=15 * i), 0, num_veh1=volume)
        for i, volume in enumerate(volumes)
    ]
    rows[4] |= {
        "survey_date": start_time.date(),
        "survey_hours": 23,
        "survey_minute": 60,
        "num_veh8": 500,
    }
    peak_df = counts.find_peak_hours(
        counts.quarter_hour_volumes(tables("traffic_counts", *rows))
    )
    assert_single_row(
        peak_df,
        peak_start=start_time.replace(minute=30),
        peak_vehicles=25,
        peak_hour_factor=25 / 40,
        hour_count=4,
    )
