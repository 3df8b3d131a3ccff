"""Tests for deflection formulas and output tables. All correction factors are synthetic."""

import pytest

from chainage.errors import CoefficientError, MissingColumnError
from chainage.jobs.deflection import (
    calculate_deflections,
    deflection_table,
    refresh_deflections,
    store_deflections,
)
from chainage.plans import deflection
from chainage.sources.coefficients import Coefficients
from tests.helpers import (
    ROUTE_A,
    ROUTE_B,
    assert_single_row,
    assert_same_rows,
    make_deflection_reading,
    collect_tuples,
)

LOOKUPS = Coefficients(
    [
        {"lookup_name": "d0_temp", "ampt_tlap": 1.0, "th50": 2.0, "th100": 4.0},
        {"lookup_name": "d200_temp", "ampt_tlap": 1.0, "th50": 3.0, "th100": None},
        {"lookup_name": "bb_d0_temp", "ampt_tlap": 1.0, "th50": 2.0},
        {"lookup_name": "bb_d0_d200_temp", "ampt_tlap": 1.0, "th50": 3.0},
        {"lookup_name": "bb_d0_fwd", "surf_thickness": 60.0, "factor": 9.0},
        {"lookup_name": "bb_d0_fwd", "surf_thickness": 40.0, "factor": 0.5},
    ]
)


def test_drop_closest_to_standard_load_is_normalised_and_corrected(tables):
    drops = tables(
        "deflection_readings",
        make_deflection_reading(1, force_kn=30.0, fwd_d1=100.0, fwd_d2=80.0),
        make_deflection_reading(2, force_kn=42.0, fwd_d1=110.0, fwd_d2=88.0),
    )
    norm_d0 = 40 / 42 * 0.110
    norm_d200 = 40 / 42 * 0.088
    assert_single_row(
        deflection.correct_deflections(drops, "FWD", LOOKUPS),
        source_id=2,
        norm_fwd_d1=norm_d0,
        norm_fwd_d2=norm_d200,
        d0_d200=norm_d0 - norm_d200,
        corr_d0_d200=2 * norm_d0 - 3 * norm_d200,
    )
    assert_single_row(
        deflection.correct_deflections(drops, "FWD", LOOKUPS, standard_load=30),
        norm_fwd_d1=0.1,
    )


def test_closest_drops_break_ties_by_lowest_id_and_exclude_invalid_rows(tables):
    drops = tables(
        "deflection_readings",
        make_deflection_reading(2, force_kn=39.0),
        make_deflection_reading(1, force_kn=41.0),
        make_deflection_reading(3, force_kn=40.5, sta=6),
        make_deflection_reading(4, force_kn=float("nan"), sta=7),
        make_deflection_reading(5, force_kn=None, sta=8),
        make_deflection_reading(6, force_kn=40.0, survey_direc=None),
    )
    assert collect_tuples(deflection.select_closest_drops(drops), "objectid") == [
        (1,),
        (3,),
    ]
    assert collect_tuples(
        deflection.select_closest_drops(drops, location=deflection.INTERVAL_KEY),
        "objectid",
    ) == [(3,)]


def test_temperature_ratio(tables):
    cases = [
        (41.0, 10),
        (32.8, 12),
        (-32.8, 12),
        (20.0, 18),
        (0.0, 18),
        (None, 18),
        (78.0, 5),
    ]
    cases_df = tables.other("asphalt_temp double, tenths int", cases)
    assert cases_df.filter(
        f"NOT tenths <=> {deflection.temperature_ratio_tenths()}"
    ).isEmpty()


def test_lookup_uses_nearest_thickness_and_returns_null_for_missing_factor(tables):
    lwd_values = {"load_kg": 40.0, "lwd_d0": 1000.0, "lwd_d1": 1000.0}
    thicknesses = [75.0, 75.1, None, float("nan")]
    readings = tables(
        "deflection_readings",
        *(
            make_deflection_reading(n, "LWD", **lwd_values, surf_thickness=thickness)
            for n, thickness in enumerate(thicknesses)
        ),
        make_deflection_reading(4, "LWD", **lwd_values, asphalt_temp=30.0),
        make_deflection_reading(5, "LWD", **{**lwd_values, "load_kg": 0.0}),
    )
    result = deflection.correct_deflections(readings, "LWD", LOOKUPS)
    assert collect_tuples(result, "source_id", "corr_lwd_d0", "corr_lwd_d1") == [
        (0, 2, 3),
        (1, 4, None),
        (2, 2, 3),
        (3, 2, 3),
        (4, None, None),
        (5, None, None),
    ]


def test_separate_lookup_tables_have_their_own_thicknesses(tables):
    lookups = Coefficients.read_separate(
        d0_temp=tables.other(
            "OBJECTID int, AMPT_TLAP double, TH50 double, TH100 double",
            [(1, 1.0, 2.0, 4.0)],
        ),
        d200_temp=tables.other(
            "AMPT_TLAP double, TH25 double, TH70 double", [(1.0, 3.0, 5.0)]
        ),
    )
    readings = tables(
        "deflection_readings",
        make_deflection_reading(1, "LWD", load_kg=40.0, lwd_d0=1000.0, lwd_d1=1000.0),
    )
    assert_single_row(
        deflection.correct_deflections(readings, "LWD", lookups),
        corr_lwd_d0=2,
        corr_lwd_d1=5,
    )


def test_benkelman_beam_rebound_deflections(tables):
    readings = tables(
        "deflection_readings",
        make_deflection_reading(1, "BB", bb_d1=100.0, bb_d2=200.0, bb_d3=300.0),
    )
    result = deflection.correct_deflections(readings, "BB", LOOKUPS)
    assert_single_row(
        result,
        bb_d0=200,
        bb_d0_d200=100,
        bb_d0_corr=400,
        bb_d0_d200_corr=300,
        fwd_d0=200,
        fwd_d0_d200=None,
    )


def test_invalid_inputs_are_rejected(tables):
    readings = tables("deflection_readings")
    with pytest.raises(ValueError, match="instrument"):
        deflection.correct_deflections(readings, "fwd", LOOKUPS)
    with pytest.raises(ValueError, match="station"):
        deflection.correct_deflections(readings, "BB", LOOKUPS, location=())
    with pytest.raises(MissingColumnError, match="survey_direc"):
        deflection.correct_deflections(readings.drop("survey_direc"), "FWD", LOOKUPS)
    duplicate_lookups = Coefficients(
        {"lookup_name": "d0_temp", "ampt_tlap": ratio, "th50": 1.0}
        for ratio in (1.2, 1.21)
    )
    with pytest.raises(CoefficientError):
        deflection.correct_deflections(readings, "LWD", duplicate_lookups)


def test_supports_custom_column_names(tiny):
    renamed = tiny.table("deflection_readings").withColumnsRenamed(
        {"force_kn": "FORCE", "linkid": "Route Id"}
    )
    result = calculate_deflections(
        tiny.with_tables(deflection_readings=renamed),
        "FWD",
        column_names={"force_kn": "FORCE", "linkid": "Route Id"},
    )
    assert_same_rows(result, calculate_deflections(tiny, "FWD"))


def test_output_table_excludes_remarks_and_other_instruments_columns(tiny, warehouse):
    rows_written = refresh_deflections(tiny, warehouse, "LWD", semester=2)
    assert refresh_deflections(tiny, warehouse, "LWD", semester=2) == rows_written > 0
    stored = deflection_table(warehouse, "LWD").read()
    assert {"objectid", "semester", "load_kg", "lwd_d0", "corr_d0_d200"} <= set(
        stored.columns
    )
    assert not {"remarks", "survey_date", "update_date", "force_kn", "bb_d1"} & set(
        stored.columns
    )
    assert collect_tuples(stored, "count(*)", "count(DISTINCT objectid)") == [
        (rows_written, rows_written)
    ]


def test_write_replaces_rows_in_scope_and_assigns_new_ids(tables, warehouse):
    schema = "source_id long, survey_year int, linkid string"
    initial_rows = [
        (1, 2024, ROUTE_A),
        (2, 2025, ROUTE_A),
        (3, 2025, ROUTE_B),
        (4, 2025, None),
    ]
    table = deflection_table(warehouse, "BB")
    store_deflections(warehouse, "BB", tables.other(schema, initial_rows))
    ids_before = dict(collect_tuples(table.read(), "source_id", "objectid"))

    assert (
        store_deflections(
            warehouse,
            "BB",
            tables.other(schema, [(5, None, ROUTE_A)]),
            2025,
            ROUTE_A,
            2,
        )
        == 1
    )
    assert store_deflections(warehouse, "BB", tables.other(schema, []), 2024) == 0
    ids_after = dict(collect_tuples(table.read(), "source_id", "objectid"))
    assert ids_after.pop(5) > max(ids_before.values())
    assert ids_after == {source_id: ids_before[source_id] for source_id in (1, 3, 4)}
    assert_single_row(
        table.read().filter("source_id = 5"), survey_year=2025, semester=2
    )
