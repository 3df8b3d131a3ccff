"""Tests for audits and planning reports, using inputs small enough to verify by hand."""

import pytest

from chainage.plans import audits, budget, planning
from chainage.plans.roughness import segment_condition
from tests.helpers import ROUTE_A, assert_single_row, lane, reading, collect_tuples


@pytest.fixture
def graded(tables):
    """Return a factory that builds graded segments from (year, start, iri) tuples."""

    def make_segments(*cases: tuple):
        return segment_condition(
            tables(
                "road_inventory",
                *(lane(start, survey_year=year) for year, start, _ in cases),
            ),
            tables(
                "roughness",
                *(reading(start, iri, survey_year=year) for year, start, iri in cases),
            ),
        )

    return make_segments


def test_detects_gaps_and_overlaps_across_block_boundaries(tables):
    intervals = [
        (0, 10),
        (10, 20),
        (15, 30),
        (20, 25),
        (22, 23),
        (50_000, 90_000),
        (60_000, 80_000),
        (9, 3),
        (7, 7),
    ]
    findings_df = audits.find_gaps_and_overlaps(
        tables("road_inventory", *(lane(start, to_sta=end) for start, end in intervals))
    )
    assert collect_tuples(
        findings_df, "from_sta", "to_sta", "finding", "max_depth"
    ) == [
        (15, 25, "overlap", 3),
        (30, 50_000, "gap", 0),
        (60_000, 80_000, "overlap", 2),
    ]


def test_change_detection_uses_previous_inventory_of_same_route(tables):
    old_lanes = [
        lane(0, survey_year=2022),
        lane(10, survey_year=2022),
        lane(20, survey_year=2022),
    ]
    new_lanes = [lane(0), lane(0), lane(10, surf_type=None), lane(30)]
    changes_df = audits.detect_inventory_changes(
        tables(
            "road_inventory",
            *old_lanes,
            *new_lanes,
            lane(survey_year=2024, linkid="other"),
        )
    )
    assert collect_tuples(
        changes_df,
        "from_sta",
        "old_year",
        "change_kind",
        "old_surf_type",
        "new_surf_type",
    ) == [
        (10, 2022, "changed", 5, None),
        (20, 2022, "removed", 5, None),
        (30, 2022, "added", None, 5),
    ]


def test_coverage_counts_each_row_once(tables):
    coverage_df = audits.roughness_coverage(
        tables("road_inventory", lane(0), lane(0), lane(10), lane(20, lane_code=None)),
        tables(
            "roughness",
            *[reading(0, 3)] * 3,
            reading(10, None),
            reading(20, 3, lane_code=None),
        ),
    )
    assert_single_row(
        coverage_df,
        lane_rows=4,
        matched_rows=2,
        readings=4,
        orphan_readings=1,
        coverage=0.5,
    )


def test_fair_segment_ends_unstable_stretch(graded):
    segments_df = graded(
        (2025, 9990, 9), (2025, 10_000, 13), (2025, 10_010, 8), (2025, 10_020, 9)
    )
    actual = collect_tuples(
        planning.find_unstable_stretches(segments_df),
        "from_sta",
        "to_sta",
        "bad_km",
        "mean_iri",
    )
    assert actual == [(9990, 10_010, 0.1, 11), (10_020, 10_030, 0, 9)]


def test_forecast_applies_observed_transition_rates(graded):
    segments_df = graded((2024, 0, 3), (2024, 10, 3), (2025, 0, 3), (2025, 10, 6))
    actual = collect_tuples(
        planning.forecast_condition(segments_df, years=2),
        "years_ahead",
        "good_km",
        "fair_km",
    )
    assert actual == [
        pytest.approx(row)
        for row in [(0, 0.1, 0.1), (1, 0.05, 0.15), (2, 0.025, 0.175)]
    ]


def test_null_budget_revision_ranks_as_latest(tables):
    cases = [
        ("A", 1, 2025),
        ("A", 3, 2024),
        ("A", 3, 2024),
        ("B", 5, 2023),
        ("B", None, 2022),
    ]
    cases += [(None, 2, 2021), ("", 1, 2020)]
    budget_lines_df = tables(
        "budget_lines",
        *(
            dict(zip(("satker_code", "pok_status", "budget_year"), case))
            for case in cases
        ),
    )
    assert collect_tuples(
        budget.keep_latest_revision(budget_lines_df), "budget_year"
    ) == [(2020,), (2021,), (2022,), (2024,), (2024,)]


def test_budget_overlay_weights_segments_by_overlap_length(tables, graded):
    extents = [(0.125, 0.05), (0.05, 0.125), (7.0, 8.0), (float("nan"), 1.0)]
    budget_lines = [
        {"linkid": ROUTE_A, "budget_year": 2025, "start_ind": start, "end_ind": end}
        for start, end in extents
    ]
    stretches_df = budget.budgeted_stretches(tables("budget_lines", *budget_lines))
    overlay_df = planning.overlay_budget(
        graded((2024, 0, 9), (2024, 10, 12), (2025, 0, 3)), stretches_df
    )
    assert collect_tuples(overlay_df.drop("linkid", "budget_year")) == [
        (5, 12.5, 2, 0.075, 0.05, 10, 3),
        (700, 800, 1, 0, 0, None, None),
    ]


def test_out_of_range_budget_line_is_reported_with_null_stations(tables, graded):
    budget_lines = [
        {"linkid": ROUTE_A, "budget_year": 2025, "start_ind": 0.0, "end_ind": end}
        for end in (1e6, 1e300)
    ]
    overlay_df = planning.overlay_budget(
        graded((2025, 0, 3)),
        budget.budgeted_stretches(tables("budget_lines", *budget_lines)),
    )
    assert_single_row(
        overlay_df, from_sta=None, to_sta=None, line_count=2, km_after=0, iri_after=None
    )
