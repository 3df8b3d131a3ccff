"""Tests for withdrawing survey files, which excludes them from processing without deleting them."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from chainage.errors import MissingPeriodError, SurveyError
from chainage.jobs.alignment import align_surveys
from chainage.jobs.arrivals import Arrivals
from chainage.jobs.deflection import deflection_table, load_backlog, refresh_deflections
from chainage.jobs.marts import MartRun, read_mart_rows, rebuild_marts, refresh_marts
from chainage.jobs.staging import stage_period_tables
from chainage.jobs.traffic import TrafficJob, count_year_table, traffic_table
from chainage.jobs.withdrawals import WithdrawalRegistry, exclude_withdrawn_files
from chainage.keys import PERIOD_KEY, Period
from chainage.operators.scope import EVERYTHING
from chainage.sinks import file_ledger
from chainage.sources.catalog import SurveyData
from chainage.streaming.refresh import TrafficWorker
from tests.helpers import (
    StreamSourceFolder,
    SurveyFolder,
    make_arrow_table,
    make_traffic_counts,
    make_delivery,
    lane,
    reading,
    stop,
    make_deflection_reading,
    collect_tuples,
    unreadable,
)
from tests.test_arrivals import INVENTORY, ROUGHNESS, run_ingestion

COUNTS = "traffic_counts"
DEFLECTIONS = "deflection_readings"


@pytest.fixture
def folder(spark, tmp_path) -> SurveyFolder:
    return SurveyFolder(spark, tmp_path / "survey files")


def names(entries) -> list[str]:
    return [entry.path.rpartition("/")[2].removesuffix(".parquet") for entry in entries]


def test_patterns_match_whole_path_components_and_first_reason_is_preserved(
    folder, warehouse, monkeypatch
):
    for name in ("a+b 50% [é]", "crew-4", "crew-41", "old-crew-4"):
        folder.add(INVENTORY, name, lane())
    registry = WithdrawalRegistry(folder.data, warehouse, INVENTORY)
    assert names(registry.withdraw("crew-4.parquet", "first")) == ["crew-4"]
    assert names(registry.withdraw("road_*/crew-*", "second")) == ["crew-41"]
    assert names(registry.withdraw("a+b 50% [é].*", "third")) == ["a+b 50% [é]"]

    with pytest.raises(SurveyError, match="no file crew-5"):
        registry.withdraw("crew-5*", "mistyped")
    with pytest.raises(SurveyError, match="no withdrawn file old-"):
        registry.reinstate("old-*")
    monkeypatch.setattr("chainage.jobs.withdrawals.MAX_WITHDRAWN", 3)
    with pytest.raises(SurveyError, match="no more than 3"):
        registry.withdraw("old-*", "one too many")

    assert names(registry.reinstate("*[é].parquet")) == ["a+b 50% [é]"]
    assert [entry.reason for entry in registry.entries()] == ["first", "second"]


def test_withdrawn_route_falls_back_to_earlier_semester_or_is_deleted_until_corrected(
    folder, tiny, warehouse
):
    mart = "pavement_summary_lane"
    loader = Arrivals(folder.data.root, tiny, warehouse, select=mart)
    valid_file = folder.add(
        INVENTORY,
        "sound",
        *[lane(linkid="a", semester=1)] * 2,
        lane(linkid="c"),
        lane(linkid="d")
    )
    invalid_file = folder.add(
        INVENTORY, "wrong", lane(linkid="a"), lane(linkid="b"), lane(10, linkid="c")
    )
    loader.take_in()
    with unreadable(valid_file, invalid_file):
        losses = collect_tuples(
            loader.losses(INVENTORY, "wrong.*"), "linkid", "rows_lost", "rows_left"
        )
    assert losses == [("a", 1, 0), ("b", 1, 0), ("c", 1, 1)]

    loader.withdrawals(INVENTORY).withdraw("wrong.*", "of another province")
    with unreadable(invalid_file):
        remaining_rows = run_ingestion(loader)
    assert remaining_rows == [
        (mart, 1, "a", 0.2, True),
        (mart, 2, "c", 0.1, True),
        (mart, 2, "d", 0.1, False),
    ]

    folder.add(INVENTORY, "wrong", lane(linkid="b"))
    assert [row for row in run_ingestion(loader) if row[-1]] == [
        (mart, 2, "b", 0.1, True)
    ]


def test_withdrawal_reverts_period_station_unit_even_after_failed_run(
    folder, tiny, warehouse, monkeypatch
):
    mart = "condition_lane_iri"
    loader = Arrivals(folder.data.root, tiny, warehouse, select=mart)
    # The reading at station 1 matches the short lane if stations are in decametres, and the long one if in kilometres.
    folder.add(
        INVENTORY,
        "all",
        lane(1, linkid="a", segment_length=0.05),
        lane(100, linkid="a"),
    )
    folder.add(ROUGHNESS, "decametres", reading(1, 3, linkid="a"))
    folder.add(ROUGHNESS, "kilometres", reading(0, 3, to_sta=0.1, linkid="b"))
    assert run_ingestion(loader) == [(mart, 2, "a", 0.1, True)]

    loader.withdrawals(ROUGHNESS).withdraw("kilometres.parquet", "in the wrong unit")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MartRun, "build", stop)
        loader.take_in()
    assert run_ingestion(loader) == [(mart, 2, "a", 0.05, True)]


def test_withdrawn_corrupt_file_is_not_read_even_when_file_list_exceeds_limit(
    folder, tiny, warehouse, monkeypatch
):
    loader = Arrivals(folder.data.root, tiny, warehouse)
    for route in "ab":
        folder.add(INVENTORY, route, lane(linkid=route))
    # Deliberately corrupt file.
    folder.add(INVENTORY, "broken").write_bytes(b"not Parquet")
    loader.withdrawals(INVENTORY).withdraw("broken.parquet", "unreadable")
    ledger = loader.ledger(INVENTORY).catch_up()
    monkeypatch.setattr(file_ledger, "FILES_AT_ONCE", 1)
    assert collect_tuples(ledger.rows_in(EVERYTHING), "linkid") == [("a",), ("b",)]


def with_register(folder: SurveyFolder, reference_data: SurveyData) -> SurveyData:
    table_names = (
        "coefficients",
        "count_posts",
        "road_network",
        "route_assignments",
        "provinces",
    )
    return folder.data.with_tables(
        **{name: reference_data.table_as_found(name) for name in table_names}
    )


def test_mart_rebuild_and_refresh_exclude_withdrawn_files(folder, tiny, warehouse):
    data = with_register(folder, tiny)
    mart = "condition_lane_iri"
    folder.add(INVENTORY, "sound", lane(linkid="a"), lane(10, linkid="a"))
    folder.add(ROUGHNESS, "sound", reading(0, 3, linkid="a"), reading(0, 3, linkid="b"))
    invalid_files = [
        folder.add(
            INVENTORY,
            "wrong",
            lane(linkid="b", update_date=datetime(2025, 8, 1)),
            lane(semester=1),
        ),
        folder.add(
            ROUGHNESS,
            "wrong",
            reading(10, 3, linkid="a"),
            reading(0, 3, to_sta=0.1, linkid="c"),
        ),
    ]
    for survey in (INVENTORY, ROUGHNESS):
        WithdrawalRegistry(data, warehouse, survey).withdraw(
            "wrong.parquet", "of another province"
        )
    with unreadable(*invalid_files):
        rebuild_marts(data, warehouse, mart)
        refresh_marts(data, warehouse, mart, 2025, 2, ["a", "b"], through_staging=True)
        assert collect_tuples(
            align_surveys(data, warehouse, 2).table(ROUGHNESS), "linkid"
        ) == [("a",), ("b",)]
        with pytest.raises(MissingPeriodError):
            refresh_marts(data, warehouse, mart, 2025, 1)
    assert collect_tuples(read_mart_rows(warehouse), "linkid", "total_length") == [
        ("a", 0.1)
    ]


def test_schema_inference_ignores_withdrawn_files(folder, warehouse):
    # Deliberately corrupt file whose path sorts first.
    folder.add(INVENTORY, "survey_year=2024/semester=2/a").write_bytes(b"not Parquet")
    folder.add(INVENTORY, "survey_year=2025/semester=2/b+c 50% [é]{x}", lane())
    registry = WithdrawalRegistry(folder.data, warehouse, INVENTORY)
    registry.withdraw("a.parquet", "unreadable")
    data = exclude_withdrawn_files(folder.data, warehouse)
    assert collect_tuples(data.table_as_found(INVENTORY), *PERIOD_KEY, "lane_code") == [
        (2025, 2, "L1")
    ]
    assert data.periods(INVENTORY) == [Period(2025, 2)]
    registry.withdraw("b*", "the last one")
    assert exclude_withdrawn_files(data, warehouse).table_as_found(INVENTORY).isEmpty()


def test_staging_skips_withdrawn_period_table(folder, warehouse):
    pq.write_table(
        make_arrow_table(INVENTORY, [lane()]).drop_columns(PERIOD_KEY),
        folder.root / "rni_1_2020.parquet",
    )
    # Deliberately corrupt file.
    (folder.root / "rni_2_2020.parquet").write_bytes(b"not Parquet")
    WithdrawalRegistry(folder.data, warehouse, INVENTORY).withdraw(
        "rni_2_2020.parquet", "unreadable"
    )
    assert stage_period_tables(folder.data, warehouse) == 1


def test_traffic_job_and_running_worker_exclude_files_withdrawn_after_startup(
    folder, tiny, warehouse, tmp_path
):
    data = with_register(folder, tiny)
    folder.add(
        INVENTORY,
        "all",
        *(lane(linkid=route, lane_width=7, l_terrain_type="T1") for route in "AB")
    )
    for route in "AB":
        folder.add(COUNTS, route, *make_traffic_counts(160, linkid=route))
    job = TrafficJob(data)
    source = StreamSourceFolder(TrafficWorker(data, warehouse), tmp_path)
    source.deliver([make_delivery(1, "verified.rtc")])
    assert collect_tuples(traffic_table(warehouse).read(), "linkid") == [("A",), ("B",)]

    WithdrawalRegistry(data, warehouse, COUNTS).withdraw(
        "B.parquet", "counted during road works"
    )
    source.deliver([make_delivery(2, "verified.rtc")])
    assert collect_tuples(traffic_table(warehouse).read(), "linkid") == [("A",)]
    assert job.refresh(warehouse) == job.refresh_on_latest_inventory(warehouse) == 1
    assert collect_tuples(count_year_table(warehouse).read(), "linkid") == [("A",)]


def test_deflection_jobs_exclude_withdrawn_files(folder, tiny, warehouse):
    data = with_register(folder, tiny)
    for object_id, name in enumerate(("sound", "wrong")):
        folder.add(
            DEFLECTIONS,
            name,
            make_deflection_reading(
                object_id,
                "LWD",
                linkid=name,
                load_kg=1000.0,
                lwd_d0=300.0,
                lwd_d1=100.0,
            ),
        )
    load_backlog(data, warehouse)
    WithdrawalRegistry(data, warehouse, DEFLECTIONS).withdraw(
        "wrong.parquet", "uncalibrated"
    )
    load_backlog(data, warehouse)
    assert collect_tuples(deflection_table(warehouse, "LWD").read(), "linkid") == [
        ("sound",)
    ]
    assert refresh_deflections(data, warehouse, "LWD") == 1
