"""Content fingerprints, and the deflection jobs that rest on them. All faults are made up for the tests."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainage.jobs import reconcile
from chainage.jobs.deflection import deflection_table, load_backlog, refresh_deflections
from chainage.jobs.reconcile import findings_table, reconcile_deflections
from chainage.operators.fingerprints import find_changed_groups, compute_fingerprints
from chainage.plans.deflection import INSTRUMENTS
from chainage.plans.reconciliation import Tolerances, align_to_schema, compare_rows
from tests.helpers import stop, make_deflection_reading, collect_tuples


def make_beam_reading(objectid: int, linkid: str | None, **overrides) -> dict:
    return make_deflection_reading(
        objectid,
        "BB",
        linkid=linkid,
        **{"bb_d1": 0.0, "bb_d2": 0.5, "bb_d3": 1.0, **overrides},
    )


def test_fingerprints_reflect_values_duplicates_and_nulls_but_not_row_order(tables):
    def fingerprint_rows(rows: list[tuple], num_partitions: int):
        return compute_fingerprints(
            tables.other("k string, a int, b int", rows).repartition(num_partitions),
            ["k"],
            ["a", "b"],
        )

    unchanged_rows = [("same", 1, 2), ("same", 3, 4), ("same", None, None)]
    before = [
        *unchanged_rows,
        ("moved", 1, None),
        ("crossed", 1, 2),
        ("crossed", 3, 4),
        *[("twice", 1, 1)] * 2,
        (None, 1, 1),
    ]
    after = [
        ("moved", None, 1),
        ("crossed", 1, 4),
        ("crossed", 3, 2),
        *[("twice", 2, 2)] * 2,
        ("new", 1, 1),
    ]
    assert collect_tuples(
        find_changed_groups(
            fingerprint_rows(before, 1),
            fingerprint_rows([*after, *unchanged_rows[::-1]], 5),
            ["k"],
        ),
        "k",
        "change",
    ) == [
        ("crossed", "changed"),
        ("moved", "changed"),
        ("new", "added"),
        ("twice", "changed"),
        (None, "withdrawn"),
    ]


def test_backlog_load_recomputes_edited_groups_and_deletes_withdrawn_groups(
    tiny, tables, warehouse
):
    def load(*readings: dict) -> dict[int, tuple]:
        load_backlog(
            tiny.with_tables(
                deflection_readings=tables("deflection_readings", *readings)
            ),
            warehouse,
        )
        return {
            row[0]: row[1:]
            for row in collect_tuples(table.read(), "source_id", "objectid", "bb_d0")
        }

    table = deflection_table(warehouse, "BB")
    before = load(
        make_beam_reading(1, "edited"),
        make_beam_reading(2, "edited"),
        make_beam_reading(3, "withdrawn"),
        make_beam_reading(4, "same"),
    )
    after = load(
        make_beam_reading(1, "edited", bb_d3=2.0),
        make_beam_reading(2, "edited"),
        make_beam_reading(4, "same", remarks="not stored"),
    )
    assert after.keys() == {1, 2, 4} and after[4] == before[4]
    assert [after[source_id][1] for source_id in (1, 2)] == [2, 1] and min(
        after[1], after[2]
    ) > max(before.values())


def test_compares_measured_columns_exactly_and_derived_columns_within_tolerance(tables):
    schema = "source_id long, survey_year int, linkid string, asphalt_temp double, bb_d0 double, fwd_d0 double"
    nan, inf = float("nan"), float("inf")
    pairs = [
        ((40.0, 1.0, 1.0), (40.0, 1.0000009, 1.00019)),
        ((nan, None, inf), (None, nan, inf)),
        ((40.0, 1.0, 1.0), (40.00000001, 1.0, 1.0)),
        ((40.0, 1.0, 1.0), (40.0, 1.0000011, 1.00021)),
        ((40.0, 0.0, inf), (40.0, None, -inf)),
    ]
    stored, expected = (
        [(i, 2025, None, *pair[side]) for i, pair in enumerate(pairs)]
        for side in (0, 1)
    )
    stored += [(5, 2025, "old", 1.0, 1.0, 1.0), stored[0]]
    expected = tables.other(schema, [*expected, (5, 2025, "new", 1.0, 1.0, 1.0)])
    aligned_dfs = (
        align_to_schema(df, expected) for df in (tables.other(schema, stored), expected)
    )
    assert collect_tuples(
        compare_rows(*aligned_dfs, INSTRUMENTS["BB"], Tolerances()),
        "source_id",
        "finding",
        "differences",
    ) == [
        *[
            (0, "kept", []),
            (0, "removed", []),
            (1, "kept", []),
            (2, "changed", ["asphalt_temp"]),
        ],
        *((source_id, "changed", ["bb_d0", "fwd_d0"]) for source_id in (3, 4)),
        *[(5, "added", []), (5, "removed", [])],
    ]


def test_reconciliation_verifies_repairs_after_failure_and_is_idempotent(
    tiny, tables, warehouse, monkeypatch
):
    table = deflection_table(warehouse, "BB")
    findings = findings_table(warehouse)
    coefficients = tiny.coefficients()
    unchanged_readings = [
        make_beam_reading(2, "edited"),
        make_beam_reading(4, "same"),
        make_beam_reading(5, "outdated", surf_thickness=300.0),
    ]
    unchanged_readings.append(make_beam_reading(6, "nearly", surf_thickness=100.0))
    old_coefficients_df = tiny.table_as_found("coefficients").withColumns(
        {"th300": F.lit(7.0), "th100": F.col("th100") + 1e-5}
    )
    old_readings_df = tables(
        "deflection_readings",
        make_beam_reading(1, "edited"),
        make_beam_reading(3, None),
        *unchanged_readings,
    )
    refresh_deflections(
        tiny.with_tables(
            deflection_readings=old_readings_df, coefficients=old_coefficients_df
        ),
        warehouse,
        "BB",
        semester=2,
    )
    readings_df = tables(
        "deflection_readings",
        make_beam_reading(1, "edited", bb_d3=2.0),
        make_beam_reading(7, "new"),
        *unchanged_readings,
    )

    def run_reconciliation(**options) -> list[tuple]:
        result_df = reconcile_deflections(
            {"BB": table}, readings_df, coefficients, findings, **options
        )
        return collect_tuples(
            result_df, "source_id", "finding", "repaired", "old_d0", "new_d0"
        )

    def read_by_source_id(*columns: str) -> dict[int, object]:
        return {
            row[0]: row[1:] if columns[1:] else row[1]
            for row in collect_tuples(table.read(), "source_id", *columns)
        }

    old_ids = read_by_source_id("objectid")
    old_d0 = read_by_source_id("fwd_d0")
    compared_dfs = []
    expected_findings = dict(
        enumerate(["changed", "kept", "removed", "kept", "changed", "kept", "added"], 1)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            reconcile,
            "compare_rows",
            lambda *args: compared_dfs.append(args[1]) or compare_rows(*args),
        )
        assert run_reconciliation(repair=False) == [
            (n, expected_findings[n], False, old_d0.get(n), old_d0.get(n))
            for n in expected_findings
        ]
        assert ("same",) not in collect_tuples(compared_dfs[0], "linkid")
        patch.setattr(table, "replace", stop)
        with pytest.raises(ConnectionError):
            run_reconciliation()
    assert (
        read_by_source_id("objectid") == old_ids
        and findings.read().filter("repaired").isEmpty()
    )

    assert run_reconciliation() == [
        (
            n,
            expected_findings[n],
            n not in (4, 6),
            old_d0.get(n),
            read_by_source_id("fwd_d0").get(n),
        )
        for n in expected_findings
    ]
    assert read_by_source_id(f"objectid > {max(old_ids.values())}", "semester") == {
        **dict.fromkeys((1, 2, 5), (True, 2)),
        **dict.fromkeys((4, 6), (False, 2)),
        7: (True, None),
    }
    files_before = set(Path(table.path).rglob("*.parquet"))
    assert [row[:3] for row in run_reconciliation()] == [
        (n, "kept", False) for n in (1, 2, 4, 5, 6, 7)
    ]
    assert set(Path(table.path).rglob("*.parquet")) == files_before
