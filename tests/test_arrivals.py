"""Test source file ledgers and the incremental jobs that use them to skip already processed files."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from chainage.jobs.arrivals import Arrivals
from chainage.jobs.ledgers import period_ledger, route_ledger
from chainage.jobs.marts import MartRun, read_mart_rows, refresh_marts
from chainage.jobs.staging import STAGED_COLUMNS, stage_changes, staging_table
from chainage.keys import PERIOD_KEY, Period
from chainage.operators.scope import EVERYTHING, Scope
from chainage.plans.stations import scales_from_summaries
from chainage.sinks import file_ledger
from chainage.sinks.table import ParquetTable
from tests.helpers import (
    SurveyFolder,
    make_arrow_table,
    assert_same_rows,
    lane,
    make_pci_row,
    reading,
    stop,
    collect_tuples,
    unreadable,
)

INVENTORY = "road_inventory"
ROUGHNESS = "roughness"
PAVEMENT = "pavement_condition"
JULY = datetime(2025, 7, 1)
AUGUST = datetime(2025, 8, 1)


@pytest.fixture
def folder(spark, tmp_path) -> SurveyFolder:
    return SurveyFolder(spark, tmp_path / "survey files")


def test_ledger_tracks_added_modified_and_deleted_files(folder, warehouse, monkeypatch):
    monkeypatch.setattr(file_ledger, "FILES_AT_ONCE", 2)
    ledger = route_ledger(folder.data, warehouse, INVENTORY, "test")
    unchanged_file = folder.add(
        INVENTORY, "50% [é]", lane(linkid="a"), lane(linkid="a"), lane(linkid=None)
    )
    deleted_file = folder.add(INVENTORY, "gone", lane(linkid="b"))
    folder.add(INVENTORY, "rewritten", lane(linkid="c"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_copy_in", stop)
        ledger.catch_up()
    assert ledger.catch_up().files().count() == 3

    deleted_file.unlink()
    folder.add(INVENTORY, "rewritten", lane(linkid="d"), lane(10, linkid="d"))
    folder.add(INVENTORY, "empty")
    with unreadable(unchanged_file):
        assert collect_tuples(ledger.catch_up().summaries(), "linkid", "row_count") == [
            ("a", 2),
            ("d", 2),
            (None, 1),
        ]
        assert collect_tuples(
            ledger.rows_in(Scope(routes="D", ignore_case=True)), "from_sta"
        ) == [(0,), (10,)]
        assert ledger.files().count() == 3 and not list(ledger.changes())


def test_ledger_reads_only_requested_period_tables(folder, warehouse):
    for name, span in (("roughness_2_2024", 0.1), ("ROUGHNESS_1_2025", 10)):
        arrow_table = make_arrow_table(
            ROUGHNESS, [reading(0, 3, to_sta=span)]
        ).drop_columns(PERIOD_KEY)
        pq.write_table(arrow_table, folder.root / f"{name}.parquet")
    ledger = period_ledger(folder.data, warehouse, ROUGHNESS)
    with unreadable(folder.root / "ROUGHNESS_1_2025.parquet"):
        assert scales_from_summaries(ledger.catch_up(Scope(2024, 2)).summaries()) == {
            Period(2024, 2): 100
        }
    with unreadable(folder.root / "roughness_2_2024.parquet"):
        assert scales_from_summaries(ledger.catch_up().summaries()) == {
            Period(2024, 2): 100,
            Period(2025, 1): 1,
        }


def test_route_refresh_reuses_cached_station_unit_until_new_file_changes_it(
    folder, warehouse
):
    def refresh_and_collect_lengths() -> list[tuple]:
        refresh_marts(folder.data, warehouse, "condition_lane_iri", 2025, 2, "a")
        return collect_tuples(read_mart_rows(warehouse), "total_length")

    # The reading at station 1 joins to the short lane if the unit is decametres, and to the long lane if kilometres.
    folder.add(
        INVENTORY,
        "all",
        lane(1, linkid="a", segment_length=0.05),
        lane(100, linkid="a"),
    )
    folder.add(ROUGHNESS, "a", reading(1, 3, linkid="a"))
    other_routes_file = folder.add(ROUGHNESS, "others", reading(0, 3, linkid="b"))
    assert refresh_and_collect_lengths() == [(0.05,)]
    with unreadable(other_routes_file):
        assert refresh_and_collect_lengths() == [(0.05,)]
        folder.add(ROUGHNESS, "in kilometres", reading(0, 3, to_sta=0.1, linkid="c"))
        assert refresh_and_collect_lengths() == [(0.1,)]


def test_staging_reads_only_files_of_changed_routes(folder, warehouse):
    def stage_and_collect_actions() -> list[tuple]:
        return collect_tuples(
            stage_changes(folder.data, warehouse, EVERYTHING),
            "linkid",
            "load_action",
            "rows_after",
        )

    route_b_file = folder.add(INVENTORY, "b", lane(linkid="b", update_date=JULY))
    other_routes_file = folder.add(
        INVENTORY, "others", lane(linkid="a"), lane(linkid="c", update_date=JULY)
    )
    assert stage_and_collect_actions() == [(route, "added", 1) for route in "abc"]
    with unreadable(route_b_file, other_routes_file):
        assert stage_and_collect_actions() == [(route, "kept", 1) for route in "abc"]
    folder.add(INVENTORY, "edit", lane(10, linkid="b", update_date=AUGUST))
    with unreadable(other_routes_file):
        assert stage_and_collect_actions() == [
            ("a", "kept", 1),
            ("b", "reloaded", 2),
            ("c", "kept", 1),
        ]


def run_ingestion(loader: Arrivals) -> list[tuple]:
    """Run the loader and return (mart, semester, route, length, written by this run) for each stored mart row."""
    started_at = loader.take_in().started
    mart_df = read_mart_rows(
        loader.warehouse, "total_length double, update_date timestamp_ntz"
    )
    return [
        (*row[:-1], row[-1] == started_at)
        for row in collect_tuples(mart_df.drop("survey_year"))
    ]


def test_yearly_marts_update_on_file_changes_in_either_semester(
    folder, tiny, warehouse
):
    lane_mart = "pavement_summary_lane"
    pci_mart = "condition_mean_pci"
    loader = Arrivals(folder.data.root, tiny, warehouse, select=[lane_mart, pci_mart])
    assert run_ingestion(loader) == []

    second_semester_file = folder.add(
        INVENTORY, "second", lane(linkid="a"), lane(linkid="b"), lane(linkid=None)
    )
    unchanged_file = folder.add(
        INVENTORY, "untouched", lane(linkid="c"), lane(linkid="d")
    )
    assert run_ingestion(loader) == [
        (lane_mart, 2, route, 0.1, True) for route in "abcd"
    ]

    folder.add(INVENTORY, "first", *[lane(linkid="a", semester=1)] * 2)
    folder.add(
        PAVEMENT,
        "ratings",
        make_pci_row(0, 5, 80, linkid="b"),
        make_pci_row(0, 5, 80, linkid="c"),
    )
    with unreadable(unchanged_file, second_semester_file):
        assert run_ingestion(loader) == [
            *((pci_mart, 2, route, 0.05, True) for route in "bc"),
            *((lane_mart, 2, route, 0.1, route == "a") for route in "abcd"),
        ]

    second_semester_file.unlink()
    expected = [
        (pci_mart, 2, "c", 0.05),
        (lane_mart, 1, "a", 0.2),
        (lane_mart, 2, "c", 0.1),
        (lane_mart, 2, "d", 0.1),
    ]
    assert run_ingestion(loader) == [(*row, row[2] == "a") for row in expected]
    assert_same_rows(
        staging_table(warehouse).read(),
        folder.data.table(INVENTORY).select(*STAGED_COLUMNS),
    )

    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(warehouse.root).rglob("*")
    }
    with unreadable(*folder.root.glob("*/*.parquet")):
        assert run_ingestion(loader) == [(*row, False) for row in expected]
    assert {
        file: file.stat().st_mtime_ns for file in Path(warehouse.root).rglob("*")
    } == mtimes_before

    (folder.root / f"{INVENTORY}.parquet").rename(folder.root / "unmounted")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loader.take_in()


def test_station_unit_change_rebuilds_whole_period_even_after_failed_run(
    folder, tiny, warehouse, monkeypatch
):
    mart = "condition_lane_iri"
    loader = Arrivals(folder.data.root, tiny, warehouse, select=mart)
    route_keys = [{"linkid": "a"}, {"linkid": "b"}, {"linkid": "b", "semester": 1}]
    folder.add(
        INVENTORY,
        "all",
        lane(100, linkid="a"),
        *(lane(1, segment_length=0.05, **key) for key in route_keys),
    )
    folder.add(
        ROUGHNESS, "in decametres", *(reading(1, 3, **key) for key in route_keys)
    )
    assert run_ingestion(loader) == [
        (mart, 1, "b", 0.05, True),
        (mart, 2, "a", 0.05, True),
        (mart, 2, "b", 0.05, True),
    ]

    folder.add(ROUGHNESS, "in kilometres", reading(0, 3, to_sta=0.1, linkid=None))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MartRun, "build", stop)
        loader.take_in()
    assert run_ingestion(loader) == [
        (mart, 1, "b", 0.05, False),
        (mart, 2, "a", 0.1, True),
    ]
