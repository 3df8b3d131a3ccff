"""Tests for the circuit breaker and the refresh workers that use it. All failures are simulated."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from chainage.errors import (
    CoefficientError,
    MissingColumnError,
    OutageError,
    SurveyError,
)
from chainage.jobs.traffic import TrafficJob, traffic_table
from chainage.jobs.triggers import build_delivery_report
from chainage.plans import messages
from chainage.session import materialize
from chainage.sources.catalog import SurveyData
from chainage.streaming.breaker import FailureCause, CircuitBreaker, cause_of
from chainage.streaming.refresh import MartWorker, RunReport, TrafficWorker
from tests.helpers import (
    ROUTE_A,
    ROUTE_B,
    StreamSourceFolder,
    make_traffic_counts,
    make_delivery,
    lane,
    stop,
    collect_tuples,
)


class ActionCounter:
    """Factory for stub actions that succeed or raise, with a shared call count."""

    def __init__(self):
        self.count = 0

    def __call__(self, error: Exception | None = None):
        def run() -> str:
            self.count += 1
            if error:
                raise error
            return "served"

        return run


def test_failed_probe_opens_breaker_before_any_run():
    breaker = CircuitBreaker(probe=stop)
    actions = ActionCounter()
    for _ in range(3):
        with pytest.raises(OutageError, match="made up"):
            breaker.call(actions())
    assert actions.count == 0


def test_non_retryable_error_is_treated_as_outage_if_probe_then_fails():
    actions = ActionCounter()
    with pytest.raises(OutageError):
        CircuitBreaker(probe=lambda: actions.count and stop()).call(
            actions(MissingColumnError())
        )


def test_successful_control_run_attributes_failure_to_requests():
    breaker = CircuitBreaker(probe=tuple)
    actions = ActionCounter()
    with pytest.raises(EOFError):
        breaker.call(
            actions(EOFError()), lambda: [actions(SurveyError()), actions(), actions()]
        )
    with pytest.raises(SurveyError):
        breaker.call(actions(SurveyError()), controls=stop)
    assert actions.count == 4 and breaker.outage is None


@pytest.mark.parametrize("others_succeed", [False, True])
def test_failed_control_runs_open_breaker_unless_other_requests_succeeded(
    others_succeed,
):
    breaker = CircuitBreaker(probe=tuple)
    actions = ActionCounter()
    if others_succeed:
        breaker.call(actions())
    with pytest.raises(OutageError):
        breaker.call(
            actions(EOFError()), lambda: [actions(EOFError()), actions(SurveyError())]
        )
    assert (breaker.outage is None) == others_succeed


def test_breaker_opens_after_max_unexplained_failures_despite_successful_controls():
    breaker = CircuitBreaker(probe=tuple, max_unexplained=5)
    actions = ActionCounter()
    for _ in range(100):
        with pytest.raises(OSError):
            breaker.call(actions(OSError()), lambda: [actions()])
    assert actions.count == 5 + 4 and breaker.outage


def test_exception_group_is_transient_if_any_member_is_transient():
    data_errors = ExceptionGroup("", [CoefficientError(), SurveyError()])
    assert (
        cause_of(data_errors) is FailureCause.DATA
        and cause_of(ExceptionGroup("", [data_errors, OSError()])).may_pass
    )


class FailingMartWorker(MartWorker):
    """Stub mart worker that writes nothing and raises ``error`` if any request matches ``condition``."""

    def __init__(self, data, warehouse, error: Exception, condition: str = "true"):
        super().__init__(data, warehouse)
        self.error = error
        self.condition = condition
        self.runs = 0

    def refresh(self, requests, requested_scopes):
        self.runs += 1
        if not requests.filter(self.condition).isEmpty():
            raise self.error
        return RunReport(True, 1).given_to(requests)

    def outcomes(self, tables, deliveries: list[dict]) -> dict[int, str]:
        requests_df = materialize(
            messages.validate_deliveries(
                tables("refresh_messages", *deliveries).select(
                    *messages.ENVELOPE_COLUMNS
                )
            )
        )
        outcome_rows = collect_tuples(
            messages.decide_outcomes(self.handle(requests_df)), "delivery_id", "outcome"
        )
        assert len(outcome_rows) == len(deliveries)
        return dict(outcome_rows)


def make_route_deliveries(count: int, years=(2025,)) -> list[dict]:
    return [
        make_delivery(i, routes=[str(i)], year=years[i % len(years)])
        for i in range(count)
    ]


def test_outage_undetected_by_probe_marks_batch_for_retry_after_three_runs(
    tiny, tables, warehouse
):
    worker = FailingMartWorker(tiny, warehouse, OSError("the disk is full"))
    assert set(
        worker.outcomes(
            tables, make_route_deliveries(50, years=(2024, 2025, 2031))
        ).values()
    ) == {"retry"}
    assert worker.runs == 3


def test_unmounted_source_is_treated_as_outage_not_missing_table(
    spark, tables, warehouse, tmp_path
):
    worker = FailingMartWorker(
        SurveyData(spark, str(tmp_path / "unmounted")), warehouse, SurveyError()
    )
    assert (
        set(worker.outcomes(tables, make_route_deliveries(50)).values()) == {"retry"}
        and worker.runs == 0
    )


def test_only_route_with_corrupt_file_is_retried(tiny, tables, warehouse):
    worker = FailingMartWorker(
        tiny, warehouse, EOFError("a file is cut short"), "array_contains(routes, '3')"
    )
    assert worker.outcomes(tables, make_route_deliveries(8)) == dict.fromkeys(
        range(8), "done"
    ) | {3: "retry"}


def test_configuration_error_skips_per_route_failure_isolation(tiny, tables, warehouse):
    worker = FailingMartWorker(
        tiny, warehouse, MissingColumnError("no such column"), "survey_year = 2024"
    )
    assert Counter(
        worker.outcomes(tables, make_route_deliveries(50, years=(2024, 2025))).values()
    ) == {"dead": 25, "done": 25}
    assert worker.runs == 3


def test_worker_recovers_from_warehouse_outage_and_restart(
    tiny, tables, warehouse, tmp_path
):
    data = tiny.with_tables(
        road_inventory=tables(
            "road_inventory", lane(), lane(linkid=ROUTE_B), lane(survey_year=2024)
        ),
        traffic_counts=tables(
            "traffic_counts",
            *make_traffic_counts(64),
            *make_traffic_counts(64, linkid=ROUTE_B)
        ),
    )
    TrafficJob(data).refresh(warehouse, 2025, 2, ROUTE_B)
    root = Path(warehouse.root)
    backup_path = tmp_path / "elsewhere"
    now = [0.0]
    root.rename(backup_path)
    root.touch()

    def advance_clock_and_restore(seconds: float) -> None:
        now[0] += 10
        if root.is_file():
            root.unlink()
            backup_path.rename(root)

    state_warehouse = replace(warehouse, root=str(tmp_path / "state"))
    worker = TrafficWorker(
        data,
        warehouse,
        state_warehouse,
        clock=lambda: now[0],
        pause=advance_clock_and_restore,
    )
    deliveries = [
        make_delivery(1, "verified.rtc", routes=[ROUTE_A, "unknown"]),
        make_delivery(2, "verified.rtc", year=2024),
        make_delivery(3, "verified.rtc", envelope={"retry_count": 3}),
        make_delivery(4, "verified.rtc", semester=3),
    ]
    attempts_df = StreamSourceFolder(worker, tmp_path).deliver(
        deliveries, stop_once=True
    )
    assert collect_tuples(build_delivery_report(attempts_df, warehouse)) == [
        (1, 2, "done", None, 1),
        (2, 2, "dead", "traffic_calculation_failed", None),
        (3, 1, "dead", "retry_saturated", None),
        (4, 0, "dead", "invalid_payload", None),
    ]
    assert collect_tuples(
        attempts_df.filter("outcome = 'done'"), "retry_count", "body"
    ) == [(1, deliveries[0]["body"])]
    assert collect_tuples(worker.dead_letters(), "delivery_id") == [(2,), (3,), (4,)]
    assert collect_tuples(traffic_table(warehouse).read(), "linkid") == [
        (ROUTE_A,),
        (ROUTE_B,),
    ]
