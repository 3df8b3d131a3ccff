"""Check each deterministic report against its reference SQL, on the sample tables and on a corrupted copy."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chainage.cli import REPORTS
from chainage.reports import (
    audits_sql,
    deflection_sql,
    exports_sql,
    marts_sql,
    messages_sql,
    network_sql,
    planning_sql,
    streams_sql,
    traffic_sql,
)
from chainage.reports.streams import stream_dead_letters
from tests.helpers import assert_same_rows

_SQL_MODULES = (
    audits_sql,
    deflection_sql,
    exports_sql,
    marts_sql,
    messages_sql,
    network_sql,
    planning_sql,
    streams_sql,
    traffic_sql,
)
SQL_BY_REPORT = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in REPORTS
    for module in _SQL_MODULES
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield futures for the selected reports, run concurrently because each is too small to use all cores."""
    selected_tests = [
        test
        for test in request.session.items
        if test.originalname == "test_report_equals_its_sql"
    ]
    report_names = dict.fromkeys(
        test.callspec.params["name"] for test in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(REPORTS[name], spark, data_dir) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_equals_its_sql(running, sql, name, capsys):
    result_df = running[name].result()
    assert_same_rows(result_df, sql.sql(SQL_BY_REPORT[name]))

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


def test_dead_letters_match_reference_sql_and_include_error_detail(
    spark, data_dir, sql
):
    dead_letters_df = stream_dead_letters(spark, data_dir)
    assert_same_rows(
        dead_letters_df.drop("detail"), sql.sql(streams_sql.DEAD_DELIVERIES_SQL)
    )
    assert dead_letters_df.filter("coalesce(detail, '') = ''").isEmpty()


def test_only_reports_without_exact_results_lack_reference_sql():
    assert set(REPORTS) - set(SQL_BY_REPORT) == {
        "stream_dead_letters",
        "homogeneous_sections",
        "iri_quantiles_approx",
        "surveyed_segments_approx",
        "day_factor_calibration",
        "traffic_profile_clusters",
        "iri_deterioration_model",
        "instability_risk_model",
        "pci_from_roughness_model",
    }
