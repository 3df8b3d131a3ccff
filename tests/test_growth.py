"""Scalability tests: task memory and the number of survey scans stay bounded as the road network grows."""

import re
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from chainage.jobs.arrivals import Arrivals, TrafficArrivals
from chainage.jobs.mart_definitions import MARTS
from chainage.jobs.marts import MartRun, WriteMode, refresh_marts
from chainage.keys import Period
from chainage.operators import scope as scopes
from chainage.operators.bloom import BloomFilter
from chainage.plans import messages
from chainage.session import SURVEY_TASK_SIZE_CONF, bounded_tasks
from chainage.sinks import table as storage
from chainage.sinks.table import ParquetTable
from chainage.streaming.refresh import (
    MartWorker,
    RefreshRequest,
    RunReport,
    _build_scope,
)
from tests.helpers import (
    StreamSourceFolder,
    SurveyFolder,
    make_traffic_counts,
    make_delivery,
    lane,
    make_pci_row,
    collect_tuples,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def computed(monkeypatch) -> list[tuple[str, str]]:
    """Record each checkpointed DataFrame's physical plan and the ``maxPartitionBytes`` in effect at the time."""
    captured = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        captured.append(
            (
                df._jdf.queryExecution().executedPlan().toString(),
                df.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY),
            )
        )
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return captured


def test_large_source_is_sorted_by_multiple_tasks_regardless_of_core_count(
    spark, tmp_path
):
    session = spark.newSession()
    source_path = str(tmp_path / "source")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    df = session.range(300_000, numPartitions=1).selectExpr(
        "0 AS part", "sha2(string(id), 256) AS linkid"
    )
    df.write.option("parquet.block.row.count.limit", 10_000).parquet(
        source_path, compression="none"
    )
    table = ParquetTable(session, str(tmp_path / "table"), ["part"], looked_up="linkid")
    assert table.overwrite(session.read.parquet(source_path)) == 300_000
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        )
        < 150_000
    )


def test_bounded_tasks_keeps_smaller_limits_and_restores_session_conf(spark):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    original_conf = [session.conf.get(key, None) for key in SURVEY_TASK_SIZE_CONF]
    with pytest.raises(ZeroDivisionError), bounded_tasks(session):
        with bounded_tasks(session):
            pass
        assert [int(session.conf.get(key)) for key in SURVEY_TASK_SIZE_CONF] == [
            1 << 20,
            256 << 10,
            16 << 20,
        ]
        raise ZeroDivisionError
    assert [
        session.conf.get(key, None) for key in SURVEY_TASK_SIZE_CONF
    ] == original_conf


def test_upsert_is_staged_in_bounded_row_groups(spark, tmp_path, monkeypatch):
    def copy_in_spy(table: ParquetTable, manifest: dict) -> None:
        for metadata in map(
            pq.read_metadata, Path(table.path, manifest["folder"]).glob("*.parquet")
        ):
            row_group_sizes.extend(
                metadata.row_group(index).num_rows
                for index in range(metadata.num_row_groups)
            )
        original_copy_in(table, manifest)

    row_group_sizes = []
    original_copy_in = ParquetTable._copy_in
    table = ParquetTable(spark, str(tmp_path / "table"), ["part"], looked_up="linkid")
    df = spark.range(5_000).selectExpr("0 AS part", "string(id) AS linkid")
    table.append(df)
    monkeypatch.setattr(storage, "ROWS_PER_GROUP", 1_000)
    monkeypatch.setattr(ParquetTable, "_copy_in", copy_in_spy)
    assert table.upsert(df.filter("linkid = '7'"), ["linkid"]) == 1
    assert (
        sum(row_group_sizes) == table.read().count() == 5_000
        and max(row_group_sizes) == 1_000
    )


def test_survey_join_uses_bounded_split_size(tiny, warehouse, computed):
    refresh_marts(tiny, warehouse, "condition_mean_iri")
    assert [split_size for plan, split_size in computed if "SortMergeJoin" in plan] == [
        str(SURVEY_TASK_SIZE_CONF[MAX_PARTITION_BYTES_KEY])
    ]


def test_catch_up_processes_outage_retries_in_one_batch(tiny, warehouse, tmp_path):
    def fake_handle(requests: DataFrame) -> DataFrame:
        """Simulate an outage that ends after the first batch."""
        batches.append((now[0], collect_tuples(requests, "delivery_id")))
        return (
            RunReport(True, 1)
            if batches[1:]
            else RunReport(False, run_error="database")
        ).given_to(requests)

    now, batches = [0.0], []
    worker = MartWorker(
        tiny, warehouse, clock=lambda: now[0], pause=lambda _: now.insert(0, now[0] + 2)
    )
    worker.handle = fake_handle
    attempts = StreamSourceFolder(worker, tmp_path).deliver(
        [make_delivery(n, envelope={"retry_count": n}) for n in range(3)]
    )
    assert batches == [(0, [(0,), (1,), (2,)]), (8, [(0,), (1,), (2,)])]
    assert collect_tuples(
        attempts.filter("outcome = 'done'"), "delivery_id", "retry_count"
    ) == [(0, 1), (1, 2), (2, 3)]


def test_batch_scope_deduplicates_routes_and_omits_those_covered_by_whole_periods(
    tables,
):
    route_deliveries = (
        make_delivery(delivery_id, routes=["a", "b"], semester=1 + delivery_id % 2)
        for delivery_id in range(20)
    )
    requests = messages.validate_deliveries(
        tables("refresh_messages", *route_deliveries, make_delivery(20, semester=1))
    )
    refresh_requests = [
        RefreshRequest(
            messages.INVENTORY_VERIFIED, Period(2025, semester), semester == 1
        )
        for semester in (1, 2)
    ]
    scope = _build_scope(requests, refresh_requests)
    assert collect_tuples(scope.routes) == [
        (2025, 2, "a"),
        (2025, 2, "b"),
    ] and scope.whole_periods == {Period(2025, 1)}


def test_incremental_load_semi_joins_each_survey_to_its_routes_once(
    spark, tiny, warehouse, tmp_path, computed
):
    folder = SurveyFolder(spark, tmp_path / "surveys")
    folder.add("road_inventory", "lanes", lane())
    folder.add("pavement_condition", "ratings", make_pci_row(0, 5, 80))
    report = Arrivals(
        str(folder.root), tiny, warehouse, select="condition_mean_pci"
    ).take_in()
    assert report.marts["condition_mean_pci"].rows == 1
    (join_plan,) = (
        plan
        for plan, _ in computed
        if re.search(r"FileScan parquet \[[^]]*\bpci#", plan)
    )
    assert join_plan.count("LeftSemi") == 2


@pytest.mark.parametrize("name", ["condition_mean_pci", "road_type_summary"])
def test_scope_above_broadcast_limit_does_not_shuffle_surveys(
    tiny, tables, warehouse, monkeypatch, computed, name
):
    monkeypatch.setattr(scopes, "MAX_BROADCAST_ROUTES", 0)
    # An undersized Bloom filter gives many false positives among the out-of-scope routes.
    monkeypatch.setattr(scopes, "BloomFilter", partial(BloomFilter, max_bits=1))
    route_keys = [{"linkid": str(route)} for route in range(4_000)] + [
        {"linkid": "1", "survey_year": 2024}
    ]
    data = tiny.with_tables(
        road_inventory=tables("road_inventory", *(lane(**key) for key in route_keys)),
        pavement_condition=tables(
            "pavement_condition", *(make_pci_row(0, 5, 80, **key) for key in route_keys)
        ),
    )
    routes = [(str(route),) for route in range(0, 4_000, 2)]
    scope = scopes.Scope(
        routes=tables.other("linkid string", routes * 2),
        whole_periods=[Period(2024, 2)],
    )
    assert scope.narrow(data.table("road_inventory")).count() > 2_100
    MartRun(data, warehouse).build(
        [MARTS[name]], {MARTS[name].survey: (scope, WriteMode.REPLACE)}
    ).checked()
    assert collect_tuples(MARTS[name].table(warehouse).read(), "linkid") == sorted(
        [*routes, ("1",)]
    )
    assert not any("_slice" in plan for plan, _ in computed)


def test_routes_without_counts_do_not_cause_incremental_load_to_shuffle_counts(
    spark, tiny, warehouse, tmp_path, monkeypatch, computed
):
    monkeypatch.setattr(scopes, "MAX_BROADCAST_ROUTES", 250)
    folder = SurveyFolder(spark, tmp_path / "surveys")
    folder.add(
        "road_inventory",
        "lanes",
        lane(),
        *(lane(linkid=str(route)) for route in range(300)),
    )
    folder.add("traffic_counts", "counts", *make_traffic_counts(64))
    assert TrafficArrivals(str(folder.root), tiny, warehouse).take_in() == 1
    (daily_plan,) = (plan for plan, _ in computed if "survey_minute" in plan)
    assert "_slice" not in daily_plan
