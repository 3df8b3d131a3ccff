"""Tests for maintenance jobs: provisional traffic refreshes, backfills, backlog loads and dead-letter replay."""

from datetime import datetime

import pytest

from chainage.errors import MissingPeriodError
from chainage.functions.grades import iri_grading
from chainage.jobs import backfill
from chainage.jobs.backfill import backfill_marts
from chainage.jobs.deflection import deflection_table, load_backlog
from chainage.jobs.mart_definitions import MartOptions
from chainage.jobs.marts import refresh_marts
from chainage.jobs.traffic import TrafficJob, count_year_table
from chainage.plans import messages
from chainage.plans.traffic import TrafficRules
from chainage.sinks.table import ParquetTable
from chainage.streaming.replay import (
    get_repair_table,
    replay_dead_letters,
    read_resent_messages,
)
from chainage.streaming.worker import Worker
from tests.helpers import (
    ROUTE_A,
    ROUTE_B,
    StreamSourceFolder,
    assert_single_row,
    make_traffic_counts,
    make_delivery,
    lane,
    reading,
    stop,
    make_deflection_reading,
    collect_tuples,
)


def test_provisional_traffic_is_recomputed_when_newer_inventory_arrives(
    tiny, tables, warehouse
):
    start_times = [datetime(2024, 3, 4, 6), datetime(2026, 3, 2, 6)]
    counts = [
        row
        for start in start_times
        for route in ("1k", "1K", "gone")
        for row in make_traffic_counts(64, start, linkid=route)
    ]
    old_lanes = [lane(survey_year=2024, linkid=route) for route in ("1k", "1K", "gone")]

    def make_job(*lanes: dict) -> TrafficJob:
        return TrafficJob(
            tiny.with_tables(
                traffic_counts=tables("traffic_counts", *counts),
                road_inventory=tables("road_inventory", *lanes),
            ),
        )

    def read_stored_rows(year: int) -> list[tuple]:
        df = count_year_table(warehouse).read().filter(f"survey_year = {year}")
        return collect_tuples(
            df,
            "linkid",
            "inventory_year",
            "inventory_semester",
            "in_year",
            "update_date",
        )

    assert make_job(*old_lanes).refresh_on_latest_inventory(warehouse) == 6
    finalized_rows = read_stored_rows(2024)
    updated_job = make_job(*old_lanes, lane(linkid="1k"), lane(linkid="1K"))
    assert [updated_job.refresh_on_latest_inventory(warehouse) for _ in range(2)] == [
        2,
        0,
    ]
    assert updated_job.refresh_on_latest_inventory(warehouse, 2026, "1k") == 1
    assert [row[:-1] for row in read_stored_rows(2026)] == [
        ("1K", 2025, 2, False)
    ] * 2 and read_stored_rows(2024) == finalized_rows
    with pytest.raises(MissingPeriodError, match="2019"):
        updated_job.refresh_on_latest_inventory(warehouse, 2023)


def test_traffic_supports_column_mappings_and_custom_aadt_exclusions(tiny):
    renamed_data = tiny.with_tables(
        traffic_counts=tiny.table("traffic_counts").withColumnRenamed(
            "survey_hours", "HOUR"
        ),
        count_posts=tiny.table("count_posts").withColumnRenamed("trafpost", "Post"),
    )
    rules = TrafficRules(tiny.coefficients(), aadt_omits=["num_veh8"])
    job = TrafficJob(
        renamed_data,
        rules,
        count_column_names={"survey_hours": "HOUR"},
        post_column_names={"trafpost": "Post"},
    )
    assert collect_tuples(job.daily(), "linkid", "aadt") == collect_tuples(
        TrafficJob(tiny).daily(), "linkid", "aadt + nvl(num_veh1, 0)"
    )


def test_resumed_backfill_reports_changes_against_original_snapshot(
    tiny, tables, warehouse, monkeypatch
):
    def make_survey_data(**iri_by_route: float):
        return tiny.with_tables(
            road_inventory=tables(
                "road_inventory", *(lane(linkid=route) for route in iri_by_route)
            ),
            roughness=tables(
                "roughness",
                *(reading(0, iri, linkid=route) for route, iri in iri_by_route.items()),
            ),
        )

    mart_name = "condition_mean_iri"
    strict_options = MartOptions(iri_grading=iri_grading(paved_limits=(4, 6, 12)))
    refresh_marts(make_survey_data(fair=7, good=3, lost=3), warehouse, mart_name)
    data = make_survey_data(fair=7, good=3, new=3)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "_changes", stop)
        backfill_marts(data, warehouse, mart_name, strict_options)

    changes_df = backfill_marts(data, warehouse, mart_name, strict_options)
    assert collect_tuples(
        changes_df.filter(f"mart = '{mart_name}'"),
        "linkid",
        "change_kind",
        "old_poor_km",
        "new_poor_km",
    ) == [
        ("fair", "changed", 0, 0.1),
        ("good", "kept", 0, 0),
        ("lost", "removed", 0, None),
        ("new", "added", None, 0),
    ]
    assert (
        collect_tuples(
            backfill_marts(data, warehouse, mart_name, strict_options), "change_kind"
        )
        == [("kept",)] * 6
    )
    with pytest.raises(ValueError, match="condition marts"):
        backfill_marts(data, warehouse, "width_summary", strict_options)


def test_backlog_load_recomputes_whole_groups_and_recovers_from_failure(
    tiny, tables, warehouse, monkeypatch
):
    def load(*readings: dict) -> dict[str, int]:
        data = tiny.with_tables(
            deflection_readings=tables("deflection_readings", *readings)
        )
        return load_backlog(data, warehouse, {"BB": "beam"}, first_id=500)

    initial_readings = [
        make_deflection_reading(1, force_kn=45.0),
        make_deflection_reading(2, "BB"),
        make_deflection_reading(3, "BB", linkid=None),
        make_deflection_reading(4, "BB", linkid=None, survey_year=2024),
    ]
    assert load(*initial_readings) == {"FWD": 1, "LWD": 0, "BB": 3}
    beam_table = deflection_table(warehouse, "BB", "beam")
    ids_before = dict(collect_tuples(beam_table.read(), "source_id", "objectid"))
    assert sorted(ids_before.values()) == [500, 501, 502]

    all_readings = [
        *initial_readings,
        make_deflection_reading(5, force_kn=40.0),
        make_deflection_reading(6, "BB", linkid=None),
    ]
    original_replace = ParquetTable.replace
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            ParquetTable,
            "replace",
            lambda table, *args, **kwargs: (
                stop if "ledger" in table.path else original_replace
            )(table, *args, **kwargs),
        )
        load(*all_readings)
    assert [list(load(*all_readings).values()) for _ in range(2)] == [
        [1, 0, 2],
        [0, 0, 0],
    ]
    ids_after = collect_tuples(beam_table.read(), "source_id", "objectid")
    assert [
        (source_id, objectid == ids_before.get(source_id))
        for source_id, objectid in ids_after
    ] == [(2, True), (3, False), (4, True), (6, False)]
    assert_single_row(deflection_table(warehouse, "FWD").read(), source_id=5)


def test_dead_letters_are_resent_unless_later_runs_cover_every_request(tables):
    failed_run = {"run_ok": False}
    successful_run = {"run_ok": True, "run_count": 1}
    deliveries = [
        make_delivery(0, envelope=successful_run),
        make_delivery(1, envelope=failed_run, routes=["a", "a"]),
        make_delivery(2, envelope=failed_run, routes=["a", "b"]),
        make_delivery(3, envelope=failed_run, routes=["a", "b"]),
        make_delivery(4, envelope=failed_run),
        make_delivery(5, envelope=failed_run, routes=["a"], full_refresh=True),
        make_delivery(6, envelope=failed_run, semester=1, routes=["z"]),
        make_delivery(7, semester=3),
        make_delivery(8, envelope=successful_run, routes=["a"]),
        make_delivery(9, envelope=successful_run, semester=1),
        make_delivery(9, envelope=failed_run | {"delivery_id": 10}, semester=1),
    ]
    outcomes_df = messages.decide_outcomes(
        messages.validate_deliveries(tables("refresh_messages", *deliveries))
    )
    triage_df = messages.triage_dead_letters(
        messages.dead_letters(outcomes_df), outcomes_df
    )
    assert collect_tuples(triage_df, "delivery_id", "open_requests", "action") == [
        (1, 0, "superseded"),
        (2, 1, "duplicate"),
        *((delivery_id, 1, "resend") for delivery_id in (3, 4, 5)),
        (6, 0, "superseded"),
        (7, None, "repair"),
        (10, 1, "resend"),
    ]


class ResentOnlyWorker(Worker):
    """Stub worker that succeeds only for resent messages, which have negative delivery IDs."""

    name = "mended"

    def handle(self, requests):
        return requests.selectExpr(
            "*",
            "delivery_id < 0 AS run_ok",
            "1 AS run_count",
            "string(NULL) AS run_error",
            "'' AS run_detail",
        )


def test_dead_letter_is_replayed_exactly_once(warehouse, tmp_path):
    worker = ResentOnlyWorker(warehouse)
    stream_source = StreamSourceFolder(worker, tmp_path)
    failing_delivery = make_delivery(1, envelope={"retry_count": 2}, routes=[ROUTE_A])
    invalid_delivery = make_delivery(2, year="x")
    stream_source.deliver([failing_delivery, invalid_delivery])
    for _ in range(2):
        replay_dead_letters(worker.dead_letters(), worker.read(), warehouse)
    assert_single_row(
        read_resent_messages(warehouse),
        dead_id=1,
        routing_key="verified.rni",
        body=failing_delivery["body"],
        retry_count=None,
    )
    assert_single_row(
        get_repair_table(warehouse).read(),
        body=invalid_delivery["body"],
        reason="invalid_payload",
    )

    attempts_df = stream_source.deliver([make_delivery(3, routes=[ROUTE_B])])
    assert collect_tuples(attempts_df, "delivery_id", "outcome") == [
        (-1, "done"),
        (1, "dead"),
        (2, "dead"),
        (3, "dead"),
    ]
    triage_df = replay_dead_letters(worker.dead_letters(), attempts_df, warehouse)
    assert collect_tuples(triage_df, "delivery_id", "action") == [
        (1, "superseded"),
        (2, "repair"),
        (3, "resend"),
    ]
    assert collect_tuples(
        read_resent_messages(warehouse), "dead_id", "delivery_id"
    ) == [(1, -1), (3, -2)]
