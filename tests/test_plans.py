"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from chainage.jobs.deflection import refresh_deflections
from chainage.jobs.mart_definitions import MARTS
from chainage.jobs.marts import refresh_marts
from chainage.jobs.staging import rebuild_staging, staging_table
from chainage.jobs.traffic import TrafficJob
from chainage.operators.scope import Scope
from chainage.plans import inventory
from chainage.reports import planning, traffic
from chainage.session import materialize, get_shared_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def computed(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written to Parquet."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            return method(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return plans


def count_column_scans(column: str, plans: list[str]) -> int:
    return len(re.findall(rf"FileScan parquet \[[^]]*\b{column}#", "".join(plans)))


def test_full_refresh_computes_survey_joins_and_segment_metrics_once(
    tiny, warehouse, computed
):
    refresh_marts(
        tiny, warehouse, [name for name, mart in MARTS.items() if not mart.is_derived]
    )
    assert [
        count_column_scans(column, computed)
        for column in ("iri", "road_type", "lane_width")
    ] == [1, 1, 1]


def test_traffic_job_scans_inventory_once(tiny, warehouse, computed):
    TrafficJob(tiny).refresh(warehouse)
    assert count_column_scans("semester", computed) == 1


def test_deflection_ids_are_assigned_without_shuffle_sort_or_coalesce(
    tiny, warehouse, computed
):
    refresh_deflections(tiny, warehouse, "LWD")
    assert count_column_scans("lwd_d0", computed) == 1 and not re.search(
        r"Coalesce|Exchange|Sort \[", "".join(computed)
    )


def test_scope_enables_partition_pruning_predicate_pushdown_and_column_pruning(
    tiny, warehouse, plan_of
):
    rebuild_staging(tiny, warehouse)
    plan = plan_of(
        inventory.pavement_summary(
            Scope(2025, 2, ["a", "b"]).select(staging_table(warehouse).read())
        )
    )
    assert re.search(
        r"PartitionFilters: .*survey_year#\d+ = 2025.*semester#\d+ = 2", plan
    )
    assert re.search(r"PushedFilters: .*In\(linkid, \[a,b\]\)", plan)
    assert (
        "ReadSchema: struct<linkid:string,from_sta:decimal(12,4),segment_length:decimal(12,4),surf_type:int>"
        in plan
    )


def test_segments_are_never_shuffled_by_route_alone(as_if_large, tiny_dir, plan_of):
    plan = plan_of(planning.segment_condition(as_if_large, tiny_dir))
    shuffle_keys = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffle_keys and all("from_sta" in key for key in shuffle_keys)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "report", [traffic.traffic_capacity, planning.pci_segment_overlay]
)
def test_only_bounded_hot_key_list_is_broadcast(as_if_large, tiny_dir, plan_of, report):
    plan_tree = plan_of(report(as_if_large, tiny_dir)).split("\n\n")[0]
    assert set(re.findall(r"BroadcastExchange \(\d+\)\n\W*(\w+)", plan_tree)) == {
        "TakeOrderedAndProject"
    }


def test_materialize_checkpoints_to_shared_folder(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()
