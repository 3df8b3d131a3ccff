"""Test the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chainage.cli import main
from chainage.jobs.backfill import change_report_table
from chainage.jobs.deflection import deflection_table
from chainage.jobs.mart_definitions import MARTS
from chainage.jobs.marts import read_mart_rows
from chainage.jobs.reconcile import findings_table
from chainage.jobs.traffic import traffic_table
from chainage.streaming.monitors import DeadLetters
from tests.helpers import collect_tuples


@pytest.fixture
def run(spark, tiny_dir, warehouse):
    return lambda command: main(
        [*command.split(), "--data", tiny_dir, "--warehouse", warehouse.root], spark
    )


def test_builds_marts_for_single_route(run, warehouse):
    run(
        "marts --select width_summary width_summary_sk --year 2025 --semester 2 --routes 070000001"
    )
    assert collect_tuples(
        read_mart_rows(warehouse), "mart", "survey_year", "linkid"
    ) == [
        ("width_summary", 2025, "070000001"),
        ("width_summary_sk", 2025, "070000001"),
    ]


def test_deflection_and_stream_commands_write_output(run, warehouse):
    run("deflection FWD --by-interval --semester 2")
    assert set(
        collect_tuples(deflection_table(warehouse, "FWD").read(), "semester")
    ) == {(2,)}
    run("stream dead_letters")
    assert not DeadLetters(warehouse).read().isEmpty()


def test_rule_overrides_apply_to_marts_and_backfill_reverts_them(run, warehouse):
    run(
        "marts --full --select condition_mean_pci --pci-limits 200 150 -9 --fill-pci-poor-band --org-units"
    )
    mart_df = MARTS["condition_mean_pci"].table(warehouse).read()
    assert "satker_ppk_id" in mart_df.columns and collect_tuples(
        mart_df, "sum(mantap_km)", "sum(poor_km) > 0"
    ) == [(0, True)]
    run("backfill --select condition_mean_pci")
    assert collect_tuples(
        change_report_table(warehouse).read(),
        "sum(new_poor_km)",
        "sum(old_poor_km) > 0",
    ) == [(0, True)]


def test_deflection_respects_table_and_first_id_options(run, warehouse):
    run("deflection BB --table beam --first-id 7000")
    assert collect_tuples(
        deflection_table(warehouse, "BB", "beam").read(), "min(objectid)"
    ) == [(7000,)]


def test_verify_only_writes_findings_but_not_deflections(run, warehouse):
    run("deflection-reconcile --verify-only")
    assert set(
        collect_tuples(findings_table(warehouse).read(), "finding", "repaired")
    ) == {("added", False)}
    assert not deflection_table(warehouse, "FWD").exists()


def test_incremental_load_matches_backfill_on_aligned_surveys(run, warehouse):
    run("arrivals --select condition_lane_iri")
    run("backfill --select condition_lane_iri --aligned-buckets 2")
    assert set(
        collect_tuples(change_report_table(warehouse).read(), "change_kind")
    ) == {("kept",)}


def test_withdrawal_can_be_previewed_applied_and_reverted(run, warehouse, capsys):
    run("arrivals --select condition_lane_iri")
    file_args = "roughness roughness.parquet --select condition_lane_iri"
    rows_before = collect_tuples(read_mart_rows(warehouse))
    run(f"withdraw {file_args} --preview")
    assert (
        "routes_emptied" in capsys.readouterr().out
        and not Path(warehouse.path("withdrawals")).exists()
    )
    run(f"withdraw {file_args} --reason uncalibrated")
    assert rows_before and read_mart_rows(warehouse).isEmpty()
    run(f"reinstate {file_args}")
    assert collect_tuples(read_mart_rows(warehouse)) == rows_before


def test_withdrawal_affects_only_incrementally_loaded_tables(run, warehouse, capsys):
    run("arrivals --into traffic deflections --table BB beam --first-id 7000")
    assert collect_tuples(
        deflection_table(warehouse, "BB", "beam").read(), "min(objectid)"
    ) == [(7000,)]
    run("withdraw traffic_counts traffic_counts.parquet --preview")
    assert (
        "routes_emptied" in capsys.readouterr().out
        and not traffic_table(warehouse).read().isEmpty()
    )
    run("withdraw road_inventory road_inventory.parquet --reason outdated")
    assert (
        traffic_table(warehouse).read().isEmpty()
        and not Path(warehouse.path("staging")).exists()
    )


def test_worker_uses_separate_state_dir_and_reports_deliveries(
    run, warehouse, tmp_path
):
    run(f"stream traffic_worker --state {tmp_path}/state")
    run(f"deliveries traffic_worker --state {tmp_path}/state --out {tmp_path}/report")
    assert not Path(warehouse.path("checkpoints")).exists()
    assert any(pq.read_table(tmp_path / "report")["stored_rows"].to_pylist())


def test_exports_report_to_parquet(spark, tiny_dir, tmp_path):
    main(
        [
            "report",
            "station_units",
            "--data",
            tiny_dir,
            "--out",
            str(tmp_path / "units"),
        ],
        spark,
    )
    assert "sta_scale" in pq.read_table(tmp_path / "units").column_names


def test_full_rebuild_rejects_scope_filters(run):
    with pytest.raises(SystemExit):
        run("marts --full --year 2025")


def test_missing_period_prints_one_line_error(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("stage --year 2031 --semester 1")
    assert (
        capsys.readouterr().err
        == "chainage: road_inventory has no rows in period 2031/1\n"
    )
