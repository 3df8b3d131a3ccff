"""Test condition and inventory reports on small inputs with hand-computed results."""

from datetime import datetime

import pytest

from chainage.functions.grades import IRI_GRADING, PCI_GRADING, PCI_GRADING_WITH_POOR
from chainage.keys import Period
from chainage.plans import condition, inventory, network, pavement, roughness, stations
from chainage.plans.condition import ConditionIndex
from tests.helpers import (
    ROUTE_A,
    ROUTE_B,
    assert_single_row,
    assert_same_rows,
    lane,
    make_pci_row,
    reading,
    collect_tuples,
)

IRI_COLUMNS = ["iri", "iri_pok"]
NOW = datetime(2026, 1, 1)
EARLIER = datetime(2020, 1, 1)
LATER = datetime(2030, 1, 1)


@pytest.fixture
def surveys(tables):
    """Return inventory and roughness for two paved segments (mean IRI exactly 4 and 8) and an unpaved one graded bad."""
    paved_lanes = [
        lane(start, lane_code=code) for start in (0, 10) for code in ("L1", "R1")
    ]
    readings = [
        reading(0, 3, iri_pok=9),
        reading(0, 5, lane_code="R1"),
        reading(10, 7),
        reading(10, 9, lane_code="R1"),
        reading(20, 17, iri_pok=1),
    ]
    return tables("road_inventory", *paved_lanes, lane(20, surf_type=1)), tables(
        "roughness", *readings
    )


@pytest.fixture
def lanes(surveys):
    return roughness.lane_totals(*surveys, IRI_COLUMNS)


@pytest.fixture
def segments(surveys):
    return roughness.measured_segments(*surveys, IRI_COLUMNS)


def test_lanes_are_averaged_before_grading(segments):
    assert_single_row(
        condition.centreline_condition(segments),
        prov_id="01",
        iri=29 / 3,
        total_length=0.3,
        p_good_km=0.1,
        p_fair_km=0.1,
        up_bad_km=0.1,
        iri_marginal_p=0.1,
        mantap_psn=200 / 3,
        up_tdk_mantap_psn=0,
        up_tdk_mantap_psn_corrected=100 / 3,
    )


def test_lane_condition_grades_each_lane_separately(lanes):
    report_df = condition.lane_condition(lanes)
    assert_single_row(
        report_df,
        iri=8.2,
        total_length=0.5,
        p_good_km=0.1,
        p_fair_km=0.2,
        p_poor_km=0.1,
        up_bad_km=0.1,
    )


def test_max_lane_rule_grades_by_worst_lane(segments):
    report_df = condition.condition_by_lane_rule(segments, "max")
    assert_single_row(
        report_df, lane_rule="max", iri=17, p_good_km=0, p_fair_km=0.1, p_poor_km=0.1
    )


def test_total_length_includes_rows_with_null_budget_index(lanes, segments):
    index = ConditionIndex("iri_pok", IRI_GRADING)
    expected = {"iri_pok": 5, "p_poor_km": 0.1, "up_good_km": 0.1, "fair_km": 0}
    assert_single_row(
        condition.centreline_condition(segments, index), total_length=0.3, **expected
    )
    assert_single_row(
        condition.lane_condition(lanes, index.name), total_length=0.5, **expected
    )


def test_grade_thresholds_are_inclusive_and_exact(tables):
    thresholds = {5: (4, 8, 12), 2: (10, 12, 16)}
    cases = [
        (surface, threshold + offset)
        for surface in thresholds
        for threshold in thresholds[surface]
        for offset in (0, 0.0001)
    ]
    cases += [(21, 1), (22, 1), (0, 1), (None, 1)]
    graded_df = roughness.segment_condition(
        tables(
            "road_inventory",
            *(lane(10 * n, surf_type=surface) for n, (surface, _) in enumerate(cases)),
        ),
        tables(
            "roughness",
            *(reading(10 * n, round(iri, 4)) for n, (_, iri) in enumerate(cases)),
        ),
    )
    boundary_grades = ["good", "fair", "fair", "poor", "poor", "bad"]
    grades = [grade for _, grade in collect_tuples(graded_df, "from_sta", "grade")]
    assert grades == [*boundary_grades, *boundary_grades, "good", None, None, None]


def test_duplicate_join_keys_are_weighted_by_pair_count(tables):
    graded_df = roughness.segment_condition(
        tables(
            "road_inventory", lane(), lane(), lane(lane_code="R1"), lane(lane_code=None)
        ),
        tables(
            "roughness",
            reading(0, 2),
            reading(0, 4),
            reading(0, None),
            reading(0, 13, lane_code="R1"),
            reading(0, 50, lane_code="r1"),
            reading(0, 50, lane_code=None),
        ),
    )
    assert_single_row(graded_df, pair_count=5, iri=5)


def test_heavily_duplicated_key_does_not_explode_join(tables):
    explode_expr = "explode(sequence(1, 200000)) AS copy"
    graded_df = roughness.segment_condition(
        tables("road_inventory", lane()).selectExpr("*", explode_expr),
        tables("roughness", reading(0, 4)).selectExpr("*", explode_expr),
    )
    assert_single_row(graded_df, pair_count=200_000**2, grade="good")


def test_kilometre_and_decametre_stations_produce_same_segments(tables):
    starts = range(0, 15_400, 10)
    inventory_df = tables("road_inventory", *map(lane, starts))
    decametres_df = tables("roughness", *(reading(start, 3) for start in starts))
    kilometres_df = tables(
        "roughness",
        *(reading(start / 100, 3, to_sta=(start + 10) / 100) for start in starts),
    )
    expected_df = roughness.segment_condition(inventory_df, decametres_df)
    assert expected_df.count() == len(starts)
    assert_same_rows(
        roughness.segment_condition(inventory_df, kilometres_df), expected_df
    )


def test_infers_station_unit_from_smallest_positive_span(tables):
    survey_df = tables(
        "roughness",
        *(reading(5, 1, to_sta=end, survey_year=2023) for end in (None, 5, 4)),
        *(reading(5, 1, to_sta=end, survey_year=2024) for end in (5.9999, 15)),
        *(reading(5, 1, to_sta=end) for end in (6, 4.9)),
    )
    assert stations.infer_station_scales(survey_df) == {
        Period(2023, 2): None,
        Period(2024, 2): 100,
        Period(2025, 2): 1,
    }
    units = collect_tuples(
        stations.station_units(survey_df), "survey_year", "unusable_rows", "is_mixed"
    )
    assert units == [(2023, 3, False), (2024, 0, True), (2025, 1, False)]


@pytest.mark.parametrize(
    ("grading", "poor"), [(PCI_GRADING, 0), (PCI_GRADING_WITH_POOR, 0.05)]
)
def test_pavement_grades(tables, grading, poor):
    ratings = [
        make_pci_row(0, 5, 40),
        make_pci_row(5, 10, 55),
        make_pci_row(10, 15, 70),
        make_pci_row(15, 20, 71),
    ]
    cross_segment_rating = make_pci_row(8, 13, 0)
    intervals_df = pavement.aggregate_rated_intervals(
        tables("road_inventory", lane(0), lane(10)),
        tables("pavement_condition", *ratings, cross_segment_rating),
    )
    expected_lengths = {
        "total_length": 0.2,
        "p_good_km": 0.05,
        "p_fair_km": 0.05,
        "p_poor_km": poor,
        "p_bad_km": 0.05,
    }
    assert_single_row(
        condition.centreline_condition(intervals_df, ConditionIndex("pci", grading)),
        pci=59,
        **expected_lengths,
    )
    assert_single_row(
        condition.centreline_condition(
            intervals_df, ConditionIndex("pci", grading), route_rule="max"
        ),
        pci=71,
        **expected_lengths,
    )


def test_overlay_splits_rating_across_overlapping_segments(tables):
    ratings_df = tables(
        "pavement_condition",
        make_pci_row(0, 8, 100),
        make_pci_row(8, 13, 50, lane_code="R1"),
        make_pci_row(0, 5, -1),
    )
    overlay_df = pavement.overlay_ratings(
        tables("road_inventory", lane(0), lane(10), lane(13)), ratings_df
    )
    rows = collect_tuples(
        overlay_df, "from_sta", "ratings", "rated_km", "pci", "min_pci"
    )
    assert rows == [(0, 2, 0.1, 90, 50), (10, 1, 0.03, 50, 50)]


def test_official_length_scales_lengths_but_not_percentages(tables, segments):
    network_df = tables(
        "road_network",
        {"linkid": ROUTE_A, "sk_length": 0.6},
        {"linkid": ROUTE_A, "sk_length": 0.5, "fromdate": EARLIER, "todate": LATER},
        {"linkid": ROUTE_A, "sk_length": 9, "todate": NOW},
        {"linkid": ROUTE_A, "sk_length": 9, "fromdate": NOW},
    )
    report_df = condition.centreline_condition(segments)
    scaled_df = network.scale_to_official_length(
        report_df, condition.LENGTH_COLUMNS, network_df, NOW
    )
    assert_single_row(
        scaled_df,
        total_length=0.6,
        p_good_km=0.2,
        mantap_km=0.4,
        mantap_psn=200 / 3,
        iri=29 / 3,
    )
    unmatched_df = network.scale_to_official_length(
        report_df, condition.LENGTH_COLUMNS, network_df.filter("false"), NOW
    )
    assert_single_row(
        unmatched_df, total_length=None, p_good_km=None, mantap_psn=200 / 3
    )


def test_route_without_office_falls_back_to_province(tables):
    routes_df = tables.other("linkid string", [(ROUTE_A,), (ROUTE_B,), ("970000001",)])
    assignments_df = tables(
        "route_assignments",
        {"linkid": ROUTE_A, "map_name": "office", "balai_code": 8},
        {"linkid": ROUTE_A, "map_name": "office", "balai_code": 7, "end_date": LATER},
        {"linkid": ROUTE_A, "map_name": "province", "prov_name": "Mapped"},
        {"linkid": ROUTE_B, "map_name": "office", "balai_code": 1, "end_date": NOW},
        {
            "linkid": ROUTE_B,
            "map_name": "province",
            "prov_name": "Not open-ended",
            "end_date": LATER,
        },
    )
    provinces_df = tables(
        "provinces", {"prov_id": "02", "prov_name": "Second", "balai_code": 22}
    )
    offices_df = network.with_org_units(routes_df, assignments_df, provinces_df, NOW)
    assert collect_tuples(offices_df, "balai_code", "office_source") == [
        (7, "route"),
        (22, "province"),
        (None, None),
    ]
    province_names_df = network.with_province(routes_df, assignments_df, provinces_df)
    assert collect_tuples(province_names_df, "prov_name", "name_source") == [
        ("Mapped", "route"),
        ("Second", "prefix"),
        (None, None),
    ]


@pytest.mark.parametrize(("median", "standard"), [(None, 0), (0, 0), (1, 0.1)])
def test_surface_widths_are_summed_only_for_divided_roads(tables, median, standard):
    lane_rows = [
        lane(lane_code=code, lane_width=3.5, surf_width=4, med_width=median)
        for code in ("L1", "R1")
    ]
    summary_df = inventory.width_summary(tables("road_inventory", *lane_rows))
    assert_single_row(
        summary_df,
        lane_width=7,
        width_cat_3=0.1,
        std_width=standard,
        sub_std_width=0.1 - standard,
    )


def test_mean_width_denominator_includes_segments_with_null_width(tables):
    summary_df = inventory.width_summary(
        tables("road_inventory", lane(0, lane_width=6), lane(10))
    )
    assert_single_row(
        summary_df, total_length=0.2, lane_width=3, width_cat_1=0, width_cat_2=0.1
    )


def test_segment_is_classified_by_max_type_code(tables):
    inventory_df = tables(
        "road_inventory",
        lane(0, surf_type=1, road_type=1),
        lane(0, surf_type=21, road_type=7, lane_code="R1"),
        lane(None, surf_type=None, road_type=27),
        lane(0, linkid=None),
    )
    assert_single_row(
        inventory.road_type_summary(inventory_df),
        total_length=0.2,
        road_type_1=0,
        road_type_2=0.1,
    )
    assert_single_row(
        inventory.pavement_summary(inventory_df),
        total_length=0.2,
        aspal=0,
        rigid=0.1,
        tanah=0,
    )
    assert_single_row(
        inventory.pavement_lane_summary(inventory_df),
        total_length=0.3,
        aspal=0,
        rigid=0.1,
        tanah=0.1,
    )
