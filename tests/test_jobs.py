"""Tests for the staging, mart and traffic jobs: scoped refreshes, reruns and failure handling."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from chainage.errors import MissingColumnError, MissingPeriodError, StationUnitError
from chainage.functions.grades import PCI_GRADING_WITH_POOR
from chainage.jobs.mart_definitions import MART_GROUPS, MARTS, MartOptions, select_marts
from chainage.jobs.marts import (
    MartRun,
    WriteMode,
    read_mart_rows,
    rebuild_marts,
    refresh_marts,
)
from chainage.jobs.staging import (
    STAGED_COLUMNS,
    rebuild_staging,
    refresh_staging,
    staging_table,
)
from chainage.jobs.traffic import TrafficJob, store_traffic, traffic_table
from chainage.operators.scope import EVERYTHING, Scope
from chainage.plans import condition
from tests.helpers import (
    ROUTE_A,
    ROUTE_B,
    assert_single_row,
    assert_same_rows,
    make_traffic_counts,
    lane,
    make_pci_row,
    reading,
    collect_tuples,
)

JULY, AUGUST, SEPTEMBER = (datetime(2025, month, 1) for month in (7, 8, 9))
TRUNK_ROUTE = "070000001"


@pytest.fixture
def surveyed(tiny, tables):
    """Return a factory that builds survey data from the given rows, using the sample register and lookup tables."""

    def make_survey_data(inventory, roughness=(), pavement=()):
        return tiny.with_tables(
            road_inventory=tables("road_inventory", *inventory),
            roughness=tables("roughness", *roughness),
            pavement_condition=tables("pavement_condition", *pavement),
        )

    return make_survey_data


def test_staging_rebuild_drops_periods_missing_from_source(surveyed, warehouse):
    rebuild_staging(surveyed([lane(survey_year=2024), lane()]), warehouse)
    assert (
        rebuild_staging(surveyed([lane(), lane(), lane(linkid=None)]), warehouse) == 3
    )
    assert (
        collect_tuples(staging_table(warehouse).read(), "survey_year") == [(2025,)] * 3
    )


def test_staging_raises_on_missing_period_or_column(surveyed, tiny, warehouse):
    with pytest.raises(MissingPeriodError):
        rebuild_staging(surveyed([]), warehouse)
    with pytest.raises(MissingPeriodError, match="2030/1"):
        refresh_staging(tiny, warehouse, 2030, 1)
    with pytest.raises(MissingColumnError, match="med_width"):
        rebuild_staging(
            tiny.with_tables(
                road_inventory=tiny.table("road_inventory").drop("med_width")
            ),
            warehouse,
        )
    assert refresh_staging(tiny, warehouse).isEmpty()
    assert staging_table(warehouse).read().isEmpty()


def test_staging_refresh_fully_reloads_edited_routes_using_per_route_watermarks(
    surveyed, warehouse
):
    initial_rows = [
        lane(0, update_date=JULY),
        lane(0, linkid=ROUTE_B),
        lane(0, linkid="unchanged", update_date=JULY),
    ]
    new_rows = [
        lane(10, update_date=SEPTEMBER),
        lane(10, linkid=ROUTE_B, update_date=AUGUST),
        lane(linkid="new"),
    ]
    rebuild_staging(surveyed(initial_rows), warehouse)
    data = surveyed([*initial_rows, *new_rows])

    route_report_df = refresh_staging(data, warehouse, 2025, 2, ROUTE_A)
    assert_single_row(
        route_report_df,
        load_action="reloaded",
        rows_before=1,
        rows_after=2,
        high_water=SEPTEMBER,
    )
    load_actions = collect_tuples(
        refresh_staging(data, warehouse, 2025, 2), "linkid", "load_action"
    )
    assert load_actions == [
        (ROUTE_A, "kept"),
        (ROUTE_B, "reloaded"),
        ("new", "added"),
        ("unchanged", "kept"),
    ]
    assert set(
        collect_tuples(refresh_staging(data, warehouse, 2025, 2), "load_action")
    ) == {("kept",)}
    assert_same_rows(
        staging_table(warehouse).read(),
        data.table("road_inventory").select(*STAGED_COLUMNS),
    )


def test_route_reload_rewrites_one_bucket(surveyed, warehouse):
    warehouse = replace(warehouse, route_buckets=16)
    initial_rows = [lane(linkid=str(route)) for route in range(40)]
    rebuild_staging(surveyed(initial_rows), warehouse)
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    refresh_staging(
        surveyed([*initial_rows, lane(10, linkid="7", update_date=JULY)]),
        warehouse,
        2025,
        2,
    )
    assert (
        len(
            {
                file.parent
                for file in files_before ^ set(Path(warehouse.root).rglob("*.parquet"))
            }
        )
        == 1
    )
    assert staging_table(warehouse).read().count() == 41


def test_short_route_reload_skips_other_partitions_of_long_route(surveyed, warehouse):
    warehouse = replace(warehouse, route_buckets=1)
    initial_rows = [
        lane(),
        *(lane(start, linkid=TRUNK_ROUTE) for start in (0, 50_000, 900_000)),
    ]
    rebuild_staging(surveyed(initial_rows), warehouse)
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    refresh_staging(
        surveyed([*initial_rows, lane(10, update_date=JULY)]), warehouse, 2025, 2
    )
    unchanged_files = map(
        str, files_before & set(Path(warehouse.root).rglob("*.parquet"))
    )
    assert collect_tuples(
        warehouse.spark.read.parquet(*unchanged_files), "from_sta"
    ) == [(50_000,), (900_000,)]


def test_scoped_refresh_rewrites_only_rows_in_scope(surveyed, warehouse):
    lanes = [lane(), lane(linkid=ROUTE_B), lane(semester=1)]
    mart_name = "condition_mean_iri"
    table = MARTS[mart_name].table(warehouse)
    initial_readings = [
        reading(0, 3),
        reading(0, 3, linkid=ROUTE_B),
        reading(0, 3, semester=1),
    ]
    refresh_marts(surveyed(lanes, initial_readings), warehouse, mart_name)
    rows_before = collect_tuples(
        table.read(), "semester", "linkid", "objectid", "update_date", "iri"
    )
    assert {*condition.LENGTH_COLUMNS, *condition.PERCENTAGE_COLUMNS} <= set(
        table.read().columns
    )

    updated_data = surveyed(lanes, [reading(0, 9), reading(0, 9, semester=1)])
    report = refresh_marts(
        updated_data, warehouse, mart_name, 2025, 2, [ROUTE_A, ROUTE_B]
    )
    assert (
        refresh_marts(updated_data, warehouse, mart_name, 2025, 1, [])
        .marts[mart_name]
        .rows
        == 0
    )
    out_of_scope, refreshed, without_result = collect_tuples(
        table.read(), "semester", "linkid", "objectid", "update_date", "iri"
    )
    assert [out_of_scope, without_result] == [rows_before[0], rows_before[2]]
    assert refreshed[2] > max(row[2] for row in rows_before) and refreshed[3:] == (
        report.started,
        9,
    )


def test_station_unit_is_inferred_before_filtering_routes(surveyed, warehouse):
    km_readings = [reading(1, 3, to_sta=3), reading(0, 3, to_sta=0.1, linkid=ROUTE_B)]
    report = refresh_marts(
        surveyed([lane(100)], km_readings),
        warehouse,
        "condition_lane_iri",
        2025,
        2,
        ROUTE_A,
    )
    assert report.marts["condition_lane_iri"].rows == 1


def test_requested_period_must_exist_and_have_station_unit(surveyed, warehouse):
    data = surveyed([lane()], [reading(0, 3, to_sta=None)])
    with pytest.raises(MissingPeriodError, match="pavement_condition"):
        refresh_marts(data, warehouse, "pavement", 2025, 2)
    with pytest.raises(StationUnitError):
        refresh_marts(data, warehouse, "roughness", 2025, 2)
    assert read_mart_rows(warehouse).isEmpty()
    assert refresh_marts(
        data, warehouse, "condition_mean_iri"
    ).periods_without_unit == [(2025, 2)]


def test_missing_survey_fails_only_dependent_marts(surveyed, warehouse):
    with pytest.raises(
        MissingPeriodError,
        match="(?s)roughness has no rows.*could not build .*condition_mean_iri",
    ):
        refresh_marts(
            surveyed([lane()], pavement=[make_pci_row(0, 5, 80)]),
            warehouse,
            "all",
            2025,
            2,
        )
    assert {
        mart for (mart,) in collect_tuples(read_mart_rows(warehouse), "mart")
    } == set(MARTS) - set(MART_GROUPS["roughness"])


def test_max_iri_mart_stores_one_lane_rule_at_a_time(surveyed, warehouse):
    data = surveyed(
        [lane(), lane(lane_code="R1")], [reading(0, 3), reading(0, 9, lane_code="R1")]
    )
    for rule, iri in (("mean", 6), ("max", 9)):
        refresh_marts(
            data, warehouse, "condition_max_iri", options=MartOptions(lane_rule=rule)
        )
        assert_single_row(
            MARTS["condition_max_iri"].table(warehouse).read(), lane_rule=rule, iri=iri
        )
    with pytest.raises(ValueError, match="lane rule"):
        MartOptions(lane_rule="both")


def test_rebuild_writes_all_marts_in_group_and_drops_stale_rows(surveyed, warehouse):
    stale_data = surveyed(
        [lane(linkid=ROUTE_B)], pavement=[make_pci_row(0, 5, 80, linkid=ROUTE_B)]
    )
    refresh_marts(stale_data, warehouse, "pavement")
    km_data = surveyed([lane(10)], pavement=[make_pci_row(0.1, 0.15, 50)])
    options = MartOptions(
        pci_grading=PCI_GRADING_WITH_POOR, convert_pci_stations=True, org_units=True
    )
    report = rebuild_marts(km_data, warehouse, "pavement", options)
    assert {
        name: status.rows for name, status in report.marts.items()
    } == dict.fromkeys(MART_GROUPS["pavement"], 1)
    assert set(collect_tuples(read_mart_rows(warehouse), "linkid")) == {(ROUTE_A,)}
    assert_single_row(
        MARTS["condition_max_pci"].table(warehouse).read(),
        p_poor_km=0.05,
        satker_ppk_id=None,
    )


def test_yearly_mart_keeps_last_written_semester(surveyed, warehouse):
    data = surveyed([lane(semester=1, surf_type=1), lane()])
    table = MARTS["pavement_summary"].table(warehouse)
    refresh_marts(data, warehouse, "pavement_summary")
    assert_single_row(table.read(), semester=2, aspal=0.1)
    refresh_marts(data, warehouse, "pavement_summary", 2025, 1, through_staging=True)
    assert_single_row(table.read(), semester=1, tanah=0.1)


def test_mart_failure_skips_only_its_downstream_mart(surveyed, warehouse):
    width_mart, *other_marts = select_marts(
        ["width_summary", "width_summary_sk", "pavement_summary"]
    )
    failing_mart = replace(width_mart, recipe=lambda df, _: df.select("no_such_column"))
    report = MartRun(surveyed([lane()]), warehouse).build(
        [failing_mart, *other_marts], {width_mart.survey: (EVERYTHING, WriteMode.MERGE)}
    )
    statuses = {name: status.status for name, status in report.marts.items()}
    assert statuses == {
        "width_summary": "failed",
        "width_summary_sk": "skipped",
        "pavement_summary": "written",
    }
    with pytest.raises(ExceptionGroup, match="width_summary"):
        report.checked()


def test_rejects_unknown_mart_or_lane_rule():
    assert [len(select_marts(group)) for group in MART_GROUPS] == [19, 8, 4]
    with pytest.raises(ValueError, match="nonsense"):
        select_marts(["all", "nonsense"])
    with pytest.raises(ValueError, match="lane rule"):
        MartOptions(lane_rule="median")


def test_route_scoped_traffic_matches_filtered_full_run(tiny):
    renamed_df = tiny.table("road_inventory").withColumnRenamed(
        "l_terrain_type", "LEFT_TERRAIN"
    )
    job = TrafficJob(
        tiny.with_tables(road_inventory=renamed_df),
        column_names={"l_terrain_type": "LEFT_TERRAIN"},
    )
    expected_df = Scope(2025, 2, TRUNK_ROUTE).select(TrafficJob(tiny).calculate())
    assert not expected_df.isEmpty()
    assert_same_rows(job.calculate(2025, 2, TRUNK_ROUTE), expected_df)


def test_traffic_requires_inventory(tiny, tables, warehouse):
    counts_df = tables(
        "traffic_counts",
        *make_traffic_counts(64, datetime(2026, 3, 2, 6), linkid=TRUNK_ROUTE),
    )
    job = TrafficJob(tiny.with_tables(traffic_counts=counts_df))
    with pytest.raises(MissingPeriodError, match="road_inventory"):
        job.refresh(warehouse, 2026, 2)
    with pytest.raises(MissingPeriodError, match="2019"):
        job.calculate_with_latest_inventory(2021)
    assert_single_row(
        job.calculate_with_latest_inventory(2026, TRUNK_ROUTE),
        inventory_year=2025,
        in_year=False,
    )


def test_store_traffic_overwrites_scope_case_insensitively(tables, warehouse):
    schema = "linkid string, vcr double"
    assert (
        store_traffic(
            warehouse,
            tables.other(schema, [("1k", 0.1), ("1K", 0.2), ("2", 0.3)]),
            Scope(2025, 2),
        )
        == 3
    )
    assert (
        store_traffic(warehouse, tables.other(schema, [("1k", 0.4)]), Scope(2025, 1))
        == 1
    )
    assert store_traffic(warehouse, tables.other(schema, []), Scope(2025, 2, "1k")) == 0
    stored_rows = collect_tuples(
        traffic_table(warehouse).read(), "semester", "linkid", "counted_linkid", "vcr"
    )
    assert stored_rows == [(1, "1K", "1k", 0.4), (2, "2", "2", 0.3)]
