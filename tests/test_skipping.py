"""Tests for data skipping and shuffle avoidance, verified with Spark metrics and query plans."""

import re
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest

from chainage.jobs.alignment import align_surveys
from chainage.jobs.staging import rebuild_staging, staging_table
from chainage.keys import Period
from chainage.operators import scope as scopes
from chainage.operators.bloom import BloomFilter
from chainage.operators.scope import Scope
from chainage.plans import roughness
from chainage.session import materialize
from chainage.sinks.table import ROWS_PER_PAGE, ParquetTable
from chainage.streaming.measurements import HourlyTraffic
from tests.helpers import (
    MONDAY_6AM,
    StreamSourceFolder,
    SurveyFolder,
    assert_same_rows,
    count,
    lane,
    sum_plan_metric,
    reading,
    collect_tuples,
    unreadable,
)


@pytest.mark.parametrize(
    ("max_bits", "most_passing"), [(1 << 30, 0.02), (40_960, 0.45)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives_and_size(
    spark, max_bits, most_passing
):
    bloom = BloomFilter(spark.range(20_000), ["id"], 20_000, max_bits)
    candidates_df, absent_df = bloom.divide(spark.range(120_000), ["id"])
    assert (
        absent_df.filter("id < 20000").isEmpty()
        and candidates_df.count() + absent_df.count() == 120_000
    )
    assert candidates_df.count() - 20_000 < most_passing * 100_000
    assert collect_tuples(bloom.pages, "64 * sum(size(_words))") <= [
        (min(max_bits, 12 * 20_000),)
    ]


def test_out_of_scope_rows_are_not_shuffled_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(scopes, "MAX_BROADCAST_ROUTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = materialize(
        session.range(200_000).selectExpr(
            "string(id % 20000) AS linkid", "id AS from_sta"
        )
    )
    scope = Scope(routes=session.range(1000).selectExpr("string(id) AS linkid"))
    for filtered_df, expected_count in (
        (scope.select(df), 10_000),
        (scope.exclude(df), 190_000),
    ):
        count_df = filtered_df.groupBy().count()
        assert (
            10_000
            < sum_plan_metric(count_df, "Exchange", "shuffleRecordsWritten")
            < 25_000
        )
        assert collect_tuples(count_df) == [(expected_count,)]


def test_staged_route_lookup_scans_few_extra_rows(spark, tiny, tables, warehouse):
    routes_df = spark.range(300_000, numPartitions=1).selectExpr(
        "string(least(id % 1000, 900)) AS linkid"
    )
    inventory_df = routes_df.crossJoin(
        tables("road_inventory", lane()).drop("linkid").hint("broadcast")
    )
    warehouse = replace(warehouse, route_buckets=1)
    rebuild_staging(tiny.with_tables(road_inventory=inventory_df), warehouse)
    for routes, expected in (
        ("417", 300),
        (tables.other("linkid string", [("417",)]), 300),
        ("900", 30_000),
        ("41a", 0),
    ):
        scope = Scope(2025, 2, routes)
        count_df = (
            scope.select(staging_table(warehouse).read_buckets_of(scope))
            .groupBy()
            .count()
        )
        scanned = sum_plan_metric(count_df, "Scan parquet", "numOutputRows")
        assert collect_tuples(count_df) == [
            (expected,)
        ] and expected <= scanned <= expected + (expected and 2 * ROWS_PER_PAGE)


def test_high_cardinality_column_gets_parquet_bloom_filter(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), ["part"], looked_up="linkid")
    table.append(
        spark.range(45_000, numPartitions=1).selectExpr(
            "0 AS part", "md5(string(id)) AS linkid"
        )
    )
    (file,) = Path(table.path).rglob("*.parquet")
    assert duckdb.sql(
        f"SELECT bloom_filter_length < 100000 FROM parquet_metadata('{file}')"
    ).fetchall() == [(True,)]
    assert (
        sum_plan_metric(
            Scope(routes="8, absent").select(table.read()),
            "Scan parquet",
            "numOutputRows",
        )
        == 0
    )


def test_bucketed_surveys_join_without_shuffle_and_split_skewed_route(tiny, warehouse):
    sources = tiny, align_surveys(tiny, warehouse, 4)
    unbucketed, bucketed = (
        (data.table("road_inventory"), data.table("roughness")) for data in sources
    )
    for transform in (roughness.measured_segments, roughness.lane_totals):
        _, join_subplan = (
            transform(*bucketed)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("SortMergeJoin")
        )
        assert (
            "Exchange" not in join_subplan
            and len(re.findall("Bucketed: true", join_subplan)) == 2
        )
        assert_same_rows(transform(*bucketed), transform(*unbucketed))
    trunk_df = bucketed[0].filter(
        "linkid = '070000001' AND survey_year = 2025 AND semester = 2"
    )
    row_counts = [
        n
        for _, n in collect_tuples(
            trunk_df.selectExpr("input_file_name() AS file").groupBy("file").count()
        )
    ]
    assert len(row_counts) == 4 and max(row_counts) < sum(row_counts) / 2


def test_only_changed_periods_are_rebucketed_after_catalog_reset(
    spark, warehouse, tmp_path
):
    def collect_segments() -> list[tuple]:
        data = align_surveys(folder.data, warehouse, 2)
        segments_df = roughness.segment_condition(
            data.table("road_inventory"), data.table("roughness")
        )
        return collect_tuples(segments_df, "survey_year", "from_sta")

    folder = SurveyFolder(spark, tmp_path / "surveys")
    years = (2023, 2024, 2025)
    inventory_file = folder.add(
        "road_inventory",
        "all",
        *(lane(sta, survey_year=year) for year in years for sta in (1, 100)),
    )
    deleted_file, unchanged_file, _ = (
        folder.add("roughness", str(year), reading(1, 3, survey_year=year))
        for year in years
    )
    assert collect_segments() == [(year, 1) for year in years]

    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    deleted_file.unlink()
    folder.add("roughness", "in kilometres", reading(7, 3, to_sta=7.1))
    with unreadable(inventory_file, unchanged_file):
        assert collect_segments() == [(2024, 1), (2025, 100)]
    with pytest.raises(ValueError, match="other columns or buckets"):
        align_surveys(folder.data, warehouse, 3)


def test_partitioned_survey_periods_are_listed_without_reading_rows(spark, tmp_path):
    folder = SurveyFolder(spark, tmp_path / "surveys")
    names = [
        f"survey_year={year}/semester=2/{index}"
        for year in (2025, 2024)
        for index in range(9)
    ]
    files = [folder.add("roughness", name, reading(0, 3)) for name in names]
    folder.add("roughness", "survey_year=2026/semester=1/empty")
    # Make the smallest file of each period fully corrupt to verify that not every footer is read.
    for file in files[::9]:
        file.with_name("spoilt.parquet").write_bytes(b"spoilt")
    with unreadable(*files):
        assert folder.data.periods("roughness") == [Period(2024, 2), Period(2025, 2)]


def test_unpartitioned_survey_periods_are_read_from_rows(tiny, tables):
    assert tiny.periods("pavement_condition") == [(2024, 2), (2025, 1), (2025, 2)]
    assert tiny.with_tables(roughness=tables("roughness", reading(0, 3))).periods(
        "roughness"
    ) == [(2025, 2)]


def test_overwrite_does_not_read_existing_files(tables, warehouse):
    schema = "survey_year int, linkid string"
    table = warehouse.route_table("routes", ["survey_year"])
    table.overwrite(tables.other(schema, [(2024, "a"), (2025, "b"), (None, "c")]))
    # Corrupt the existing files so that any attempt to read them fails.
    for file in Path(table.path).rglob("*.parquet"):
        file.write_bytes(b"spoilt")
    assert table.overwrite(tables.other(schema, [(2025, "d")])) == 1
    assert collect_tuples(table.read()) == [(2025, "d")]


def test_count_upload_rewrites_only_its_hourly_traffic_bucket(warehouse, tmp_path):
    source = StreamSourceFolder(HourlyTraffic(warehouse), tmp_path)
    output_dir = Path(warehouse.path(HourlyTraffic.name))
    source.deliver([count(MONDAY_6AM, linkid=str(route)) for route in range(20)])
    files_before = set(output_dir.rglob("*.parquet"))
    assert collect_tuples(
        source.deliver([count(MONDAY_6AM, linkid="7", survey_minute=15)]),
        "sum(row_count)",
    ) == [(21,)]
    assert (
        len(files_before)
        > 1
        == len(
            {file.parent for file in files_before ^ set(output_dir.rglob("*.parquet"))}
        )
    )
