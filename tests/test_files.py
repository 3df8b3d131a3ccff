"""Tests for data input and output: exports, CSV ingestion, databases and directory layouts."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainage.errors import MissingColumnError, MissingPeriodError, SurveyError
from chainage.jobs.ingest import CREW_COLUMNS, CSV_OPTIONS, counts_table, ingest_counts
from chainage.jobs.staging import stage_period_tables
from chainage.jobs.traffic import TrafficJob
from chainage.keys import PERIOD_KEY, Period
from chainage.plans.audits import summarise_periods
from chainage.reports.audits import station_units
from chainage.session import collect_bounded
from chainage.sources.catalog import SurveyData
from chainage.streaming.measurements import LatestRoughness
from tests.helpers import (
    MONDAY_6AM,
    make_arrow_table,
    assert_single_row,
    assert_same_rows,
    count,
    lane,
    reading,
    collect_tuples,
)


def test_period_is_inferred_from_table_name(spark, tmp_path):
    updated_at = datetime(2024, 10, 5, 16, 45, tzinfo=UTC)
    pq.write_table(
        pa.table({"LINKID": ["01"], "STA": [0.1], "UPDATE_DATE": [updated_at]}),
        tmp_path / "LWD_2_2024.parquet",
    )
    readings = SurveyData(spark, str(tmp_path)).table("deflection_readings")
    assert_single_row(
        readings,
        linkid="01",
        instrument="LWD",
        survey_year=2024,
        update_date=updated_at.replace(tzinfo=None),
    )
    assert dict(readings.dtypes)["sta"] == "decimal(12,4)"


def test_reports_and_streams_read_one_table_per_period(spark, warehouse, tmp_path):
    def write_period_file(file_name: str, *readings: dict) -> None:
        table = make_arrow_table("roughness", readings).drop_columns(
            [*PERIOD_KEY, "iri_pok"]
        )
        pq.write_table(
            table.rename_columns([column.upper() for column in table.column_names]),
            tmp_path / file_name,
        )

    write_period_file("ROUGHNESS_2_2024.parquet", reading(0, 3, to_sta=0.1))
    write_period_file("roughness_2_2024_draft.parquet", reading(50, 9))
    data = SurveyData(spark, str(tmp_path))
    job = LatestRoughness(warehouse)
    assert_single_row(
        job.catch_up(data.stream("roughness")),
        survey_year=2024,
        semester=2,
        iri=3,
        iri_pok=None,
    )
    write_period_file("roughness_1_2025.parquet", reading(0, 4))
    assert collect_tuples(
        job.catch_up(data.stream("roughness")), *PERIOD_KEY, "iri"
    ) == [(2024, 2, 3), (2025, 1, 4)]
    pq.write_table(
        make_arrow_table("pavement_condition", []), tmp_path / "pci_1_2025.parquet"
    )
    assert collect_tuples(
        station_units(spark, str(tmp_path)), *PERIOD_KEY, "sta_scale"
    ) == [(2024, 2, 100), (2025, 1, 1)]


def test_staging_requires_period_tables_with_complete_schemas(
    spark, warehouse, tmp_path
):
    data = SurveyData(spark, str(tmp_path))
    lanes = make_arrow_table("road_inventory", [lane(), lane()]).drop_columns(
        PERIOD_KEY
    )
    with pytest.raises(MissingPeriodError):
        stage_period_tables(data, warehouse)
    for name, table in {
        "rni_1_2020": lanes,
        "RNI_2_2020": lanes.slice(0, 0),
        "rni_3_2020": lanes,
    }.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert (
        stage_period_tables(data, warehouse)
        == 2
        == data.period_table("road_inventory", Period(2020, 1)).count()
    )
    with pytest.raises(MissingPeriodError, match="RNI_1_2021"):
        data.period_table("road_inventory", Period(2021, 1))
    pq.write_table(lanes.drop_columns("med_width"), tmp_path / "rni_1_2021.parquet")
    with pytest.raises(MissingColumnError, match="rni_1_2021.*med_width"):
        stage_period_tables(data, warehouse)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(SurveyError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


@pytest.mark.parametrize(
    "left_out", [[], CREW_COLUMNS], ids=["with crew", "without crew"]
)
def test_csv_round_trip_preserves_values(tables, warehouse, tmp_path, left_out):
    edge_case_ids = [
        " 007 ",
        "",
        None,
        'say "13k", twice',
        "back\\slash",
        "#7",
        "two\nlines",
    ]
    edge_case_values = {
        "survey_minute": 60,
        "num_veh2": None,
        "num_veh3": -1,
        "update_date": datetime(2025, 10, 5, 2, 30, 0, 1),
    }
    counts = tables(
        "traffic_counts",
        *(
            count(MONDAY_6AM, 0, linkid=linkid, **edge_case_values)
            for linkid in edge_case_ids
        ),
    )
    counts.drop(*left_out).write.options(**CSV_OPTIONS).csv(str(tmp_path / "delivery"))
    assert ingest_counts(warehouse, str(tmp_path / "delivery"), multiline=True) == len(
        edge_case_ids
    )
    assert_same_rows(counts_table(warehouse).read(), counts.drop(*CREW_COLUMNS))


def test_ingested_counts_give_the_same_daily_traffic(tiny, warehouse, tmp_path):
    tiny.table("traffic_counts").write.options(**CSV_OPTIONS).csv(
        str(tmp_path / "delivery")
    )
    ingest_counts(warehouse, str(tmp_path / "delivery"))
    ingested = tiny.with_tables(traffic_counts=counts_table(warehouse).read())
    assert_same_rows(TrafficJob(ingested).daily(), TrafficJob(tiny).daily())


def test_type_mismatch_fails_ingestion(warehouse, tmp_path):
    header = "LINKID,SURVEY_YEAR,SURVEY_DATE,SURVEY_HOURS,SURVEY_MINUTE,NUM_VEH1"
    Path(tmp_path, "good.csv").write_text(f"{header}\n01,2025,2025-03-03,6,0,12\n")
    Path(tmp_path, "bad.csv").write_text(f"{header}\n01,2025,2025-03-03,6,0,twelve\n")
    ingest_counts(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest_counts(warehouse, str(tmp_path / "bad.csv"))
    assert_single_row(counts_table(warehouse).read(), linkid="01", num_veh1=12)
