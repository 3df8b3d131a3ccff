"""Tests for incremental loading of traffic and deflection files, and for files withdrawn before ingestion."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainage.jobs.arrivals import (
    COUNTS,
    DEFLECTIONS,
    Arrivals,
    DeflectionArrivals,
    TrafficArrivals,
)
from chainage.jobs.deflection import deflection_table, load_backlog
from chainage.jobs.mart_definitions import INVENTORY, ROUGHNESS
from chainage.jobs.marts import read_mart_rows, rebuild_marts
from chainage.jobs.traffic import TrafficJob, traffic_table
from tests.helpers import (
    SurveyFolder,
    make_arrow_table,
    assert_same_rows,
    make_traffic_counts,
    lane,
    reading,
    stop,
    make_deflection_reading,
    collect_tuples,
    unreadable,
)
from tests.test_arrivals import run_ingestion
from tests.test_withdrawals import with_register


@pytest.fixture
def folder(spark, tmp_path) -> SurveyFolder:
    return SurveyFolder(spark, tmp_path / "survey files")


def make_flat_lane(route: str, **overrides) -> dict:
    return lane(linkid=route, lane_width=7, l_terrain_type="T1", **overrides)


def make_lwd_reading(object_id: int, route: str | None, **overrides) -> dict:
    return make_deflection_reading(
        object_id,
        "LWD",
        **{
            "linkid": route,
            "load_kg": 1000.0,
            "lwd_d0": 300.0,
            "lwd_d1": 100.0,
            **overrides,
        }
    )


def test_traffic_loader_handles_files_in_any_order_and_recovers_from_failure(
    folder, tiny, warehouse, monkeypatch
):
    def read_stored_keys() -> list[tuple]:
        return collect_tuples(
            traffic_table(warehouse).read(), "counted_linkid", "semester"
        )

    loader = TrafficArrivals(folder.data.root, tiny, warehouse)
    counts = make_traffic_counts(160, linkid="A")
    folder.add(
        COUNTS, "first day", *counts[:100], *make_traffic_counts(160, linkid="a")
    )
    unrelated_files = [
        folder.add(
            COUNTS,
            "other",
            *make_traffic_counts(160, linkid="B"),
            *make_traffic_counts(4, linkid=None)
        )
    ]
    assert loader.take_in() == 0

    folder.add(INVENTORY, "spring", make_flat_lane("A", semester=1))
    folder.add(INVENTORY, "autumn", make_flat_lane("A"), make_flat_lane("a"))
    unrelated_files.append(
        folder.add(
            INVENTORY, "other", make_flat_lane("B"), make_flat_lane("never counted")
        )
    )
    assert loader.take_in() == 2 and read_stored_keys() == [("B", 2), ("a", 2)]

    folder.add(COUNTS, "second day", *counts[100:])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TrafficJob, "calculate", stop)
        loader.take_in()
    with unreadable(*unrelated_files):
        assert loader.take_in() == 3
    expected = TrafficJob(with_register(folder, tiny)).calculate()
    actual = (
        traffic_table(warehouse)
        .read()
        .drop("linkid")
        .withColumnRenamed("counted_linkid", "linkid")
    )
    assert_same_rows(actual.select(*expected.columns), expected)

    loader.withdrawals(INVENTORY).withdraw("spring.parquet", "a draft")
    with unreadable(*unrelated_files):
        loader.take_in()
    with unreadable(*folder.root.glob("*/*.parquet")):
        assert loader.take_in() == 0 and read_stored_keys() == [
            ("A", 2),
            ("B", 2),
            ("a", 2),
        ]


def test_deflections_are_recomputed_only_where_files_and_content_both_changed(
    folder, tiny, warehouse
):
    def read_object_ids() -> dict[int, int]:
        return dict(
            collect_tuples(
                deflection_table(warehouse, "LWD").read(), "source_id", "objectid"
            )
        )

    loader = DeflectionArrivals(folder.data.root, tiny, warehouse)
    assert loader.take_in() == {}
    unrelated_file = folder.add(DEFLECTIONS, "other", make_lwd_reading(1, "other"))
    folder.add(
        DEFLECTIONS,
        "crew",
        make_lwd_reading(2, "same"),
        make_lwd_reading(3, "edited"),
        make_lwd_reading(4, "dropped"),
        make_lwd_reading(5, None),
    )
    assert loader.take_in() == {"FWD": 0, "LWD": 5, "BB": 0}
    ids_before = read_object_ids()

    folder.add(
        DEFLECTIONS,
        "crew",
        make_lwd_reading(3, "edited", lwd_d0=400.0),
        make_lwd_reading(5, None, lwd_d0=1.0),
    )
    folder.add(DEFLECTIONS, "split off", make_lwd_reading(2, "same"))
    with unreadable(unrelated_file):
        assert loader.take_in()["LWD"] == 2
    assert {
        source_id: object_id == ids_before[source_id]
        for source_id, object_id in read_object_ids().items()
    } == {1: True, 2: True, 3: False, 5: False}
    with unreadable(*folder.root.glob("*/*.parquet")):
        assert loader.take_in() == {}


def test_per_instrument_year_tables_preserve_extra_sensor_columns(
    folder, tiny, warehouse
):
    table = make_arrow_table(DEFLECTIONS, [make_lwd_reading(1, "a")]).drop_columns(
        ["instrument", "survey_year"]
    )
    pq.write_table(
        table.append_column("lwd_d2", pa.array([40.0])),
        folder.root / "LWD_2_2024.parquet",
    )
    DeflectionArrivals(folder.data.root, tiny, warehouse).take_in()
    assert collect_tuples(
        deflection_table(warehouse, "LWD").read(), "survey_year", "lwd_d2"
    ) == [(2024, 40.0)]
    assert not any(load_backlog(with_register(folder, tiny), warehouse).values())


def test_withdrawal_applies_to_file_read_only_by_another_job(folder, tiny, warehouse):
    mart = "condition_lane_iri"
    loader = Arrivals(folder.data.root, tiny, warehouse, select=mart)
    # The reading at station 1 matches the short lane if stations are in decametres, and the long lane if in kilometres.
    folder.add(
        INVENTORY,
        "all",
        lane(1, linkid="a", segment_length=0.05),
        lane(100, linkid="a"),
        lane(linkid="b"),
    )
    folder.add(ROUGHNESS, "decametres", reading(1, 3, linkid="a"))
    loader.take_in()
    folder.add(ROUGHNESS, "wrong unit", reading(0, 3, to_sta=0.1, linkid="b"))
    rebuild_marts(with_register(folder, tiny), warehouse, mart)
    assert collect_tuples(read_mart_rows(warehouse), "linkid", "total_length") == [
        ("a", 0.1),
        ("b", 0.1),
    ]

    # Deliberately corrupt this file.
    folder.add(ROUGHNESS, "wrong format").write_bytes(b"not Parquet")
    loader.withdrawals(ROUGHNESS).withdraw("wrong *", "sent by mistake")
    assert run_ingestion(loader) == [(mart, 2, "a", 0.05, True)]
