"""Check that streaming results are independent of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainage.errors import SurveyError
from chainage.jobs.mart_definitions import MART_GROUPS, MARTS
from chainage.jobs.marts import read_mart_rows, rebuild_marts, refresh_marts
from chainage.jobs.traffic import TrafficJob, traffic_table
from chainage.keys import PERIOD_KEY, Period
from chainage.operators.scope import Scope
from chainage.reports import streams_sql
from chainage.session import materialize
from chainage.sinks.partitioning import partition_by_route
from chainage.sources.catalog import SurveyData
from chainage.streaming import refresh
from chainage.streaming.job import BatchLog
from chainage.streaming.measurements import (
    CountSessions,
    HourlyTraffic,
    LatestRoughness,
)
from chainage.streaming.monitors import (
    DeadLetters,
    DeliveryLag,
    JobStatus,
    MergedRequests,
)
from chainage.streaming.refresh import MartWorker, TrafficWorker
from chainage.streaming.worker import Worker
from tests.helpers import (
    MONDAY_6AM,
    ROUTE_A,
    ROUTE_B,
    StreamSourceFolder,
    assert_single_row,
    assert_same_rows,
    count,
    make_traffic_counts,
    make_delivery,
    lane,
    connect_duckdb,
    make_pci_row,
    reading,
    collect_tuples,
)

TRUNK_ROUTE = "070000001"


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (DeadLetters, streams_sql.DEAD_DELIVERIES_SQL),
        (MergedRequests, streams_sql.STREAM_TRIGGER_COALESCING_SQL),
        (JobStatus, streams_sql.STREAM_JOB_STATUS_SQL),
        (DeliveryLag, streams_sql.STREAM_TRIGGER_LAG_SQL),
        (HourlyTraffic, streams_sql.STREAM_HOURLY_TRAFFIC_SQL),
        (CountSessions, streams_sql.STREAM_COUNT_SESSIONS_SQL),
        (LatestRoughness, streams_sql.STREAM_LATEST_ROUGHNESS_SQL),
    ],
    ids=lambda value: getattr(value, "name", "sql"),
)
def test_out_of_order_batches_with_replay_match_batch_result(
    damaged_dir, warehouse, tmp_path, job, expected
):
    rows = pq.read_table(f"{damaged_dir}/{job.source}.parquet")
    first, second, third = np.array_split(
        np.random.default_rng(1).permutation(rows.num_rows), 3
    )
    source = StreamSourceFolder(job(warehouse), tmp_path)
    source.deliver(rows.slice(0, 0))
    source.deliver(rows.take(first))
    source.deliver(rows.take(second), stop_once=True)
    assert_same_rows(
        source.deliver(rows.take(third)).drop("detail"),
        connect_duckdb(damaged_dir).sql(expected),
    )


def test_batch_log_compacts_old_batches_and_is_idempotent_on_replay(spark, warehouse):
    log = BatchLog(warehouse, "log", slots=3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        log.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_tuples(log.read()) == [(i,) for i in range(8)]
    assert len(list(Path(warehouse.path("log")).glob("batch_group=*"))) == 3 + 2


def test_late_count_merges_two_sessions(warehouse, tmp_path):
    source = StreamSourceFolder(CountSessions(warehouse), tmp_path)
    assert (
        source.deliver(
            [count(MONDAY_6AM), count(MONDAY_6AM + timedelta(hours=2))]
        ).count()
        == 2
    )
    merged_df = source.deliver([count(MONDAY_6AM, survey_minute=60), count(MONDAY_6AM)])
    assert_single_row(
        merged_df, first_time=MONDAY_6AM, row_count=4, quarters=3, expected_quarters=9
    )


def test_merged_request_preserves_route_list(warehouse, tmp_path):
    job = MergedRequests(warehouse)
    source = StreamSourceFolder(job, tmp_path)
    source.deliver([make_delivery(1, routes=["a", "b"])])
    assert_single_row(
        source.deliver([make_delivery(2, routes=["b", "c"])]),
        deliveries=2,
        jobs=1,
        route_count=3,
        all_routes=False,
    )
    assert collect_tuples(job.routes(), "linkid") == [("a",), ("b",), ("c",)]


def test_supports_source_partitioned_by_period(spark, tiny, warehouse, tmp_path):
    tiny.table("roughness").write.partitionBy("survey_year", "semester").parquet(
        str(tmp_path / "roughness.parquet")
    )
    result_df = LatestRoughness(warehouse).catch_up(
        SurveyData(spark, str(tmp_path)).stream("roughness")
    )
    assert_same_rows(
        result_df,
        connect_duckdb(tiny.root).sql(streams_sql.STREAM_LATEST_ROUGHNESS_SQL),
    )


class FlakyWorker(Worker):
    """Fake worker that fails each job ``int(job_id)`` times before succeeding."""

    name = "flaky"

    def __init__(self, warehouse):
        self.now, self.attempted_at = 0.0, []
        super().__init__(
            warehouse,
            clock=lambda: self.now,
            pause=lambda delay: setattr(self, "now", self.now + delay),
        )

    def handle(self, requests):
        self.attempted_at += [
            (delivery_id, self.now)
            for (delivery_id,) in collect_tuples(requests, "delivery_id")
        ]
        return requests.selectExpr(
            "*",
            "coalesce(retry_count, 0) >= int(job_id) AS run_ok",
            "1 AS run_count",
            "IF(run_ok, NULL, 'connection') AS run_error",
            "string(NULL) AS run_detail",
        )


def test_failures_are_retried_with_backoff_until_done_or_dead_lettered(
    warehouse, tmp_path
):
    worker = FlakyWorker(warehouse)
    deliveries = [
        make_delivery(delivery_id, job_id=str(delivery_id)) for delivery_id in (0, 2, 9)
    ]
    attempts_df = StreamSourceFolder(worker, tmp_path).deliver(
        deliveries, stop_once=True
    )
    assert collect_tuples(
        attempts_df, "delivery_id", "second(received_at) - delivery_id", "outcome"
    ) == [
        (0, 0, "done"),
        *(
            (2, elapsed, outcome)
            for elapsed, outcome in ((0, "retry"), (2, "retry"), (6, "done"))
        ),
        *(
            (9, elapsed, outcome)
            for elapsed, outcome in (
                (0, "retry"),
                (2, "retry"),
                (6, "retry"),
                (14, "dead"),
            )
        ),
    ]
    assert sorted(
        {now for delivery_id, now in worker.attempted_at if delivery_id == 9}
    ) == [0, 2, 2 + 4, 2 + 4 + 8]
    failed_body = deliveries[2]["body"]
    assert_single_row(
        worker.dead_letters(),
        delivery_id=9,
        reason="retry_saturated",
        retry_count=3,
        body=failed_body,
    )


def test_long_backoff_does_not_block_shorter_retries_or_new_messages(
    warehouse, tmp_path
):
    worker = FlakyWorker(warehouse)
    source = StreamSourceFolder(worker, tmp_path)

    def wait_for_attempts(min_attempts: int) -> list[tuple]:
        while query.isActive and len(worker.attempted_at) < min_attempts:
            time.sleep(0.05)
        query.processAllAvailable()
        return worker.attempted_at

    source.add(
        [
            make_delivery(8, job_id="3", envelope={"retry_count": 2}),
            make_delivery(2, job_id="1"),
        ]
    )
    query = worker.start(source.data.stream(worker.source), every="100 milliseconds")
    try:
        run_with_timeout(lambda: wait_for_attempts(2))
        source.add([make_delivery(0, job_id="0")])
        run_with_timeout(lambda: wait_for_attempts(3))
        worker.now = 2
        run_with_timeout(lambda: wait_for_attempts(4))
        worker.now = 8
        assert run_with_timeout(lambda: wait_for_attempts(5)) == [
            (2, 0),
            (8, 0),
            (0, 0),
            (2, 2),
            (8, 8),
        ]
    finally:
        query.stop()


def test_mart_worker_refreshes_requested_scope(tiny, tables, warehouse, tmp_path):
    keys = [
        {"semester": semester, "linkid": route}
        for semester in (1, 2)
        for route in (ROUTE_A, ROUTE_B)
    ]
    data = tiny.with_tables(
        road_inventory=tables(
            "road_inventory", lane(survey_year=2024), *(lane(**key) for key in keys)
        ),
        pavement_condition=tables(
            "pavement_condition", *(make_pci_row(0, 5, 80, **key) for key in keys)
        ),
    )
    worker = MartWorker(data, warehouse)
    source = StreamSourceFolder(worker, tmp_path)

    def assert_mart_rows(*rows: tuple) -> None:
        expected = sorted(
            (mart, *row) for mart in MART_GROUPS["pavement"] for row in rows
        )
        assert (
            collect_tuples(read_mart_rows(warehouse), "mart", "linkid", "semester")
            == expected
        )

    source.deliver(
        [
            make_delivery(1, "verified.pci", routes=[ROUTE_A]),
            make_delivery(2, "verified.pci", year=2024),
            make_delivery(3, "verified.pci", year=2031),
            make_delivery(4, "verified.pci", semester=7),
            make_delivery(5, "verified.rtc"),
        ]
    )
    assert_mart_rows((ROUTE_A, 2))
    source.deliver([make_delivery(6, "verified.pci", semester=1)], stop_once=True)
    assert_mart_rows((ROUTE_A, 2), (ROUTE_B, 1))
    source.deliver(
        [
            make_delivery(
                7, "verified.pci", year=2031, routes=["unknown"], full_refresh=True
            )
        ]
    )
    assert_mart_rows((ROUTE_A, 2), (ROUTE_B, 2))

    assert collect_tuples(
        worker.read().filter("outcome = 'done'"), "delivery_id", "handled"
    ) == [(1, 4), (6, 4), (7, 4)]
    assert collect_tuples(worker.dead_letters(), "delivery_id", "reason", "detail") == [
        (2, "refresh_failed", "pavement_condition lacks this period"),
        (3, "refresh_failed", "road_inventory lacks this period"),
        (4, "invalid_payload", "semester is not the number 1 or 2"),
    ]


def test_failing_traffic_period_does_not_block_other_periods(
    tiny, warehouse, tmp_path, monkeypatch
):
    original_store_traffic = refresh.store_traffic

    def store_or_fail_for_2024(target, results, scope):
        if Period(2024, 2) in scope.periods:
            raise SurveyError("a failure made up for the test")
        return original_store_traffic(target, results, scope)

    monkeypatch.setattr(refresh, "store_traffic", store_or_fail_for_2024)
    deliveries = [
        make_delivery(year, "verified.rtc", year=year, routes=[TRUNK_ROUTE])
        for year in (2024, 2025, 2026)
    ]
    attempts_df = StreamSourceFolder(TrafficWorker(tiny, warehouse), tmp_path).deliver(
        deliveries
    )
    assert collect_tuples(attempts_df, "delivery_id", "reason", "handled") == [
        (2024, "traffic_calculation_failed", None),
        (2025, None, 1),
        (2026, "traffic_calculation_failed", None),
    ]
    assert_same_rows(
        traffic_table(warehouse).read().drop("counted_linkid"),
        TrafficJob(tiny).calculate(2025, 2, TRUNK_ROUTE),
    )


def inject_failure(df, column: str, condition: str):
    """Return ``df`` with ``column`` raising a division-by-zero error on rows that match ``condition``."""
    failing_col = F.expr(f"{column} / IF({condition}, 0, 1)").cast(
        df.schema[column].dataType
    )
    return materialize(df).withColumn(column, failing_col)


def run_with_timeout(func):
    """Call ``func`` and return its result, raising an error if it times out."""
    pool = ThreadPoolExecutor(1)
    try:
        return pool.submit(func).result(timeout=600)
    finally:
        pool.shutdown(wait=False)


def deliver_all(source: StreamSourceFolder, deliveries: list[dict], single_batch: bool):
    for batch in (
        [deliveries] if single_batch else [[delivery] for delivery in deliveries]
    ):
        attempts_df = source.deliver(batch)
    return attempts_df


@pytest.mark.parametrize("together", [True, False], ids=["together", "apart"])
def test_runtime_error_in_one_period_fails_only_its_request(
    tiny, tables, warehouse, tmp_path, together
):
    def make_surveys(pci: int):
        return tiny.with_tables(
            road_inventory=tables("road_inventory", lane(survey_year=2024), lane()),
            pavement_condition=tables(
                "pavement_condition",
                make_pci_row(0, 5, pci, survey_year=2024),
                make_pci_row(0, 5, pci),
            ),
        )

    refresh_marts(make_surveys(80), warehouse, "pavement")
    failing_df = inject_failure(
        make_surveys(60).table("pavement_condition"), "pci", "survey_year = 2024"
    )
    source = StreamSourceFolder(
        MartWorker(
            make_surveys(60).with_tables(pavement_condition=failing_df), warehouse
        ),
        tmp_path,
    )
    deliveries = [
        make_delivery(year, "verified.pci", year=year) for year in (2025, 2024)
    ]
    attempts_df = run_with_timeout(lambda: deliver_all(source, deliveries, together))
    assert collect_tuples(attempts_df, "delivery_id", "reason", "handled") == [
        (2024, "refresh_failed", None),
        (2025, None, 4),
    ]
    for name in MART_GROUPS["pavement"]:
        assert collect_tuples(
            MARTS[name].table(warehouse).read(), "survey_year", "pci"
        ) == [(2024, 80), (2025, 60)]


def test_single_route_refresh_skips_other_periods_and_buckets(
    spark, tiny, tables, warehouse, tmp_path
):
    def write_surveys(folder: str, iri: float, **lane_overrides):
        keys = [
            {"survey_year": year, "linkid": str(route)}
            for year in (2024, 2025)
            for route in range(12)
        ]
        rows_by_table = {
            "road_inventory": [lane(**key, **lane_overrides) for key in keys],
            "roughness": [reading(0, iri, **key) for key in keys],
        }
        for name in rows_by_table:
            tables(name, *rows_by_table[name]).coalesce(1).write.partitionBy(
                *PERIOD_KEY
            ).parquet(f"{tmp_path}/{folder}/{name}.parquet")
        return tiny.with_tables(
            **{
                name: SurveyData(spark, f"{tmp_path}/{folder}").table(name)
                for name in rows_by_table
            }
        )

    rebuild_marts(write_surveys("old", 3), warehouse, "roughness")
    data = write_surveys("new", 9, update_date=MONDAY_6AM)
    bucket = partition_by_route(warehouse.route_buckets)
    [(bucket_id,)] = collect_tuples(
        tables.other("linkid string", [("7",)]), bucket.expression
    )
    other_partition_files = [
        file
        for file in Path(warehouse.root).rglob("part-*")
        if f"2025/semester=2/{bucket.column}={bucket_id}" not in str(file)
    ]
    # Corrupt the files outside the scope so that any read or rewrite of them is detected.
    out_of_scope_files = [
        *other_partition_files,
        *tmp_path.glob("new/*/survey_year=2024/*/part-*"),
    ]
    for file in out_of_scope_files:
        file.write_bytes(b"spoilt")

    attempts_df = StreamSourceFolder(
        MartWorker(data, warehouse, max_retries=0), tmp_path
    ).deliver([make_delivery(1, "verified.iri", routes=["7"])])
    assert_single_row(attempts_df, outcome="done", handled=8)
    assert len(other_partition_files) > 9 and all(
        file.read_bytes() == b"spoilt" for file in out_of_scope_files
    )
    scope = Scope(2025, 2, "7")
    assert_single_row(
        scope.select(
            MARTS["condition_mean_iri_sk"].table(warehouse).read_buckets_of(scope)
        ),
        iri=9,
    )


def test_inventory_and_roughness_messages_survive_batching_and_restart(
    tiny, tables, warehouse, tmp_path
):
    keys = [{"linkid": ROUTE_A}, {"linkid": ROUTE_B}]
    data = tiny.with_tables(
        road_inventory=tables("road_inventory", *(lane(**key) for key in keys)),
        roughness=tables("roughness", *(reading(0, 3, **key) for key in keys)),
        pavement_condition=tables(
            "pavement_condition", *(make_pci_row(0, 5, 80, **key) for key in keys)
        ),
    )
    source = StreamSourceFolder(MartWorker(data, warehouse), tmp_path)
    source.deliver([make_delivery(1, "verified.iri", routes=[ROUTE_B])])
    attempts_df = source.deliver(
        [
            make_delivery(2, "verified.rni", routes=[ROUTE_A]),
            make_delivery(3, "verified.iri"),
        ],
        stop_once=True,
    )
    assert collect_tuples(attempts_df, "delivery_id", "handled") == [
        (1, 8),
        (2, 19),
        (3, 8),
    ]
    expected = [(mart, ROUTE_A) for mart in MARTS] + [
        (mart, ROUTE_B) for mart in MART_GROUPS["roughness"]
    ]
    assert collect_tuples(read_mart_rows(warehouse), "mart", "linkid") == sorted(
        expected
    )


@pytest.fixture
def counted(tiny, tables):
    """Survey data with inventory and traffic counts for four routes; two route IDs differ only in case."""
    routes = [ROUTE_A, ROUTE_B, "03k", "03K"]
    return tiny.with_tables(
        road_inventory=tables(
            "road_inventory", *(lane(linkid=route) for route in routes)
        ),
        traffic_counts=tables(
            "traffic_counts",
            *(row for route in routes for row in make_traffic_counts(64, linkid=route)),
        ),
    )


@pytest.mark.parametrize("together", [True, False], ids=["together", "apart"])
def test_handled_row_count_is_reported_per_traffic_message(
    counted, warehouse, tmp_path, together
):
    route_filters = [[ROUTE_A, ROUTE_A], ["unknown"], None]
    source = StreamSourceFolder(TrafficWorker(counted, warehouse), tmp_path)
    deliver_all(
        source,
        [
            make_delivery(i, "verified.rtc", routes=routes)
            for i, routes in enumerate(route_filters)
        ],
        together,
    )
    attempts_df = source.deliver(
        [make_delivery(3, "verified.rtc", routes=["03k", "03K"])], stop_once=together
    )
    assert collect_tuples(attempts_df, "delivery_id", "handled") == [
        (0, 1),
        (1, 0),
        (2, 4),
        (3, 2),
    ]
    assert traffic_table(warehouse).read().count() == 4


def test_failing_route_fails_only_messages_that_include_it(
    counted, warehouse, tmp_path
):
    failing_df = inject_failure(
        counted.table("traffic_counts"), "num_veh2", f"linkid = '{ROUTE_B}'"
    )
    source = StreamSourceFolder(
        TrafficWorker(counted.with_tables(traffic_counts=failing_df), warehouse),
        tmp_path,
    )
    route_filters = [[ROUTE_A], [ROUTE_B], None]
    attempts_df = source.deliver(
        [
            make_delivery(i, "verified.rtc", routes=routes)
            for i, routes in enumerate(route_filters)
        ]
    )
    assert collect_tuples(attempts_df, "delivery_id", "outcome", "handled") == [
        (0, "done", 1),
        (1, "dead", None),
        (2, "dead", None),
    ]
    assert_single_row(traffic_table(warehouse).read(), linkid=ROUTE_A)
