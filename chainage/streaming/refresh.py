"""Workers that refresh the marts and the traffic table as surveys are verified.

All messages in a batch are merged into one scope per survey and processed in a single pass.
Only the list of periods is collected to the driver; the routes stay in a DataFrame.

If that pass fails, a circuit breaker first checks whether the failure is request-specific. If not, the
whole batch is retried later. If so, the messages are split by survey and period, then bisected, and each
subset is run separately. A message is therefore dead-lettered only if it would have failed in isolation.
"""

import logging
from abc import abstractmethod
from collections import deque
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import case_when, aliased_columns
from chainage.jobs.mart_definitions import (
    INVENTORY,
    MARTS,
    PAVEMENT,
    ROUGHNESS,
    MartOptions,
)
from chainage.jobs.marts import MartRun, RefreshReport, WriteMode, with_staged_inventory
from chainage.jobs.staging import rebuild_staging, stage_changes
from chainage.jobs.traffic import TrafficJob, store_traffic
from chainage.jobs.triggers import MARTS_BY_KEY
from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import PERIOD_KEY, ROUTE_KEY, Period, period_predicate
from chainage.operators.ranking import top_n_per_group
from chainage.operators.scope import EVERYTHING, Scope
from chainage.operators.skew import skew_join
from chainage.plans import messages
from chainage.session import collect_bounded, materialize
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import list_non_empty_periods
from chainage.streaming.breaker import (
    Action,
    FailureCause,
    CircuitBreaker,
    cause_of,
    leading_error,
)
from chainage.streaming.worker import Worker

log = logging.getLogger(__name__)

_SURVEY_BY_KEY = {
    messages.INVENTORY_VERIFIED: INVENTORY,
    messages.ROUGHNESS_VERIFIED: ROUGHNESS,
    messages.PAVEMENT_VERIFIED: PAVEMENT,
}

# Request fingerprint: messages with the same hash request the same work and succeed or fail together.
_ROUTES_OF_PERIOD = (
    f"struct({', '.join(PERIOD_KEY)}, sort_array(array_distinct(routes)))"
)
_WISH = f"xxhash64(routing_key, IF(full_refresh, NULL, {_ROUTES_OF_PERIOD}))"


class RefreshRequest(NamedTuple):
    """A merged refresh request for one period, or a full refresh if ``period`` is ``None``."""

    routing_key: str
    period: Period | None
    all_routes: bool

    @property
    def condition(self) -> str:
        """SQL predicate matching the messages merged into this request."""
        scope_predicate = (
            f"NOT full_refresh AND {self.period.condition}"
            if self.period
            else "full_refresh"
        )
        return f"routing_key = '{self.routing_key}' AND {scope_predicate}"


@dataclass(frozen=True)
class RunReport:
    """The outcome of a run, with fields matching the result columns of ``Worker.handle``."""

    run_ok: bool
    run_count: int | None = None
    run_error: str | None = None
    run_detail: str | None = None

    def given_to(self, requests_df: DataFrame) -> DataFrame:
        column_types = {
            "run_ok": "boolean",
            "run_count": "int",
            "run_error": "string",
            "run_detail": "string",
        }
        return requests_df.withColumns(
            {
                name: F.lit(getattr(self, name)).cast(data_type)
                for name, data_type in column_types.items()
            }
        )


class RefreshWorker(Worker):
    """Base worker that processes many messages in one run and isolates the ones that cause a failure.

    Results are written to ``warehouse``, as are the checkpoint, logs and retries unless ``state`` provides separate
    storage for them. With ``state`` the worker survives a full warehouse outage; without it, it stops and resumes.
    """

    # The source tables this worker reads, and the ``run_error`` code that marks a failure as non-retryable.
    reads: Collection[str]
    final_code: str | None
    # Coalesce retries, since a batch may scan entire surveys and take far longer than the retry backoff.
    gather_seconds = 300

    def __init__(
        self,
        data: SurveyData,
        warehouse: Warehouse,
        state: Warehouse | None = None,
        **retry_options,
    ):
        super().__init__(state or warehouse, **retry_options)
        self.data = data
        self.results = warehouse

    @abstractmethod
    def refresh(
        self, requests_df: DataFrame, merged_requests: list[RefreshRequest]
    ) -> DataFrame:
        """Process ``merged_requests`` in one run and return ``requests_df`` with report columns; raise on failure."""

    def prerequisites(self, requests_df: DataFrame) -> dict[str, list[Period]]:
        """Map each table required for a refresh to the requested periods that it contains."""
        return {
            INVENTORY: self.data.periods_among(
                INVENTORY, requests_df.filter("NOT full_refresh")
            )
        }

    def probe(self) -> None:
        """Raise if the source tables or the results warehouse are unreachable."""
        self.data.probe(self.reads)
        self.results.probe()

    def handle(self, requests_df: DataFrame) -> DataFrame:
        try:
            periods_by_table = CircuitBreaker(self.probe).call(
                partial(self._take_stock, requests_df)
            )
        except Exception as error:
            return self._failure(error).given_to(requests_df)

        rejected_dfs = []
        for table, periods in periods_by_table.items():
            is_available = f"(full_refresh OR {period_predicate(periods)})"
            missing_report = RunReport(
                False,
                run_error=self.final_code,
                run_detail=f"{table} lacks this period",
            )
            rejected_dfs.append(
                missing_report.given_to(requests_df.filter(f"NOT {is_available}"))
            )
            requests_df = requests_df.filter(is_available)
        breaker = CircuitBreaker(self.probe)
        processed_dfs = list(
            self._serve(requests_df, periods_by_table[INVENTORY], breaker)
        )
        if breaker.outage:
            # Periods that appeared to be missing may only have been unreachable during the outage.
            rejected_dfs = list(
                map(self._failure(breaker.outage).given_to, rejected_dfs)
            )
        reports_df = reduce(DataFrame.unionByName, [*processed_dfs, *rejected_dfs])
        return materialize(reports_df) if len(processed_dfs) > 1 else reports_df

    def _take_stock(self, requests_df: DataFrame) -> dict[str, list[Period]]:
        """Exclude withdrawn files, which may change between batches, and return the ``prerequisites``."""
        self.data = exclude_withdrawn_files(self.data, self.results)
        return self.prerequisites(requests_df)

    def _serve(
        self,
        requests_df: DataFrame,
        periods: Collection[Period],
        breaker: CircuitBreaker,
    ) -> Iterator[DataFrame]:
        """Yield subsets of ``requests_df`` with their reports. Larger subsets run first, in case the breaker opens."""
        pending = deque([requests_df])
        while pending:
            subset_df = pending.popleft()
            try:
                yield breaker.call(
                    partial(self._attempt, subset_df, periods),
                    partial(self._controls, subset_df, periods),
                )
            except Exception as error:
                failure, split_conditions = self._failure(error), _get_split_conditions(
                    subset_df, periods, cause_of(error)
                )
                pending.extend(map(subset_df.where, split_conditions))
                if not split_conditions:
                    yield failure.given_to(subset_df)

    def _attempt(
        self, requests_df: DataFrame, periods: Collection[Period]
    ) -> DataFrame:
        merged_requests = _merge_requests(requests_df, periods)
        return (
            self.refresh(requests_df, merged_requests)
            if merged_requests
            else RunReport(True).given_to(requests_df)
        )

    def _controls(
        self, requests_df: DataFrame, periods: Collection[Period]
    ) -> list[Action]:
        return [
            partial(self._attempt, requests_df.filter(condition), periods)
            for condition in _sample_probe_conditions(requests_df)
        ]

    def _failure(self, error: Exception) -> RunReport:
        log.error("a refresh failed: %s", error)
        primary_error = leading_error(error)
        error_code = "database" if cause_of(error).may_pass else self.final_code
        return RunReport(
            False,
            run_error=error_code,
            run_detail=f"{type(primary_error).__name__}: {primary_error}".splitlines()[
                0
            ],
        )


class MartWorker(RefreshWorker):
    """Refreshes staging and the marts that depend on a verified inventory, roughness or pavement survey.

    ``full_refresh`` rebuilds those marts for all periods. A yearly mart holds the latest requested
    semester, regardless of message order. A message fails if a survey that its marts depend on
    is unusable for its period; its other marts are still written.
    """

    name = "mart_worker"
    routing_keys = tuple(MARTS_BY_KEY)
    reads = (
        INVENTORY,
        ROUGHNESS,
        PAVEMENT,
        "road_network",
        "route_assignments",
        "provinces",
    )
    final_code = None

    def __init__(
        self,
        data: SurveyData,
        warehouse: Warehouse,
        options: MartOptions | None = None,
        **kwargs,
    ):
        super().__init__(data, warehouse, **kwargs)
        self.options = options

    def refresh(
        self, requests_df: DataFrame, merged_requests: list[RefreshRequest]
    ) -> DataFrame:
        report = self._build(requests_df, merged_requests).checked()
        failure_reason = case_when(
            (predicate, f"'{detail}'")
            for predicate, detail in self._shortfalls(requests_df, report).items()
        )
        mart_count = case_when(
            (f"routing_key = '{key}'", len(names))
            for key, names in MARTS_BY_KEY.items()
        )
        return requests_df.select(
            "*", *aliased_columns(run_detail=failure_reason, run_error="string(NULL)")
        ).select(
            "*",
            *aliased_columns(
                run_ok="run_detail IS NULL",
                run_count=f"nvl2(run_detail, NULL, {mart_count})",
            ),
        )

    def _build(
        self, requests_df: DataFrame, merged_requests: list[RefreshRequest]
    ) -> RefreshReport:
        if any(request.period is None for request in merged_requests):
            staging_scope = EVERYTHING
            rebuild_staging(self.data, self.results)
        else:
            staging_scope = _build_scope(requests_df, merged_requests)
            stage_changes(self.data, self.results, staging_scope)

        refresh_plan = {}
        for key, survey in _SURVEY_BY_KEY.items():
            survey_requests = [
                request
                for request in merged_requests
                if request.routing_key in (key, messages.INVENTORY_VERIFIED)
            ]
            if any(request.period is None for request in survey_requests):
                refresh_plan[survey] = (EVERYTHING, WriteMode.OVERWRITE)
            elif survey_requests:
                refresh_plan[survey] = (
                    _build_scope(requests_df, survey_requests),
                    WriteMode.MERGE_FORWARD,
                )
        marts = [mart for mart in MARTS.values() if mart.survey in refresh_plan]
        return MartRun(
            with_staged_inventory(self.data, self.results, staging_scope),
            self.results,
            self.options,
        ).build(marts, refresh_plan)

    def _shortfalls(
        self, requests_df: DataFrame, report: RefreshReport
    ) -> Mapping[str, str]:
        """Map SQL predicates for messages that depend on an unusable survey to their failure reasons."""
        survey_predicates = {
            survey: f"routing_key IN {key, messages.INVENTORY_VERIFIED} AND NOT full_refresh"
            for key, survey in _SURVEY_BY_KEY.items()
        }
        unknown_unit_predicate = f"{survey_predicates[ROUGHNESS]} AND {period_predicate(report.periods_without_unit)}"
        failure_reasons = {
            unknown_unit_predicate: "the station unit of this period cannot be told"
        }
        for survey in (ROUGHNESS, PAVEMENT):
            available_periods = self.data.periods_among(
                survey, requests_df.filter(survey_predicates[survey])
            )
            failure_reasons[
                f"{survey_predicates[survey]} AND NOT {period_predicate(available_periods)}"
            ] = f"{survey} lacks this period"
        return failure_reasons


class TrafficWorker(RefreshWorker):
    """Recalculates and replaces the traffic rows of the period and routes whose counts were verified.

    A message's ``handled`` count is the number of rows written for its own routes.
    """

    name = "traffic_worker"
    routing_keys = (messages.COUNTS_VERIFIED,)
    reads = (INVENTORY, "traffic_counts", "count_posts", "coefficients")
    final_code = "value"

    def prerequisites(self, requests_df: DataFrame) -> dict[str, list[Period]]:
        periods_by_table = super().prerequisites(requests_df)
        return periods_by_table | {
            "traffic_counts": list_non_empty_periods(
                self.data.table("traffic_counts"), periods_by_table[INVENTORY]
            )
        }

    def handle(self, requests_df: DataFrame) -> DataFrame:
        return super().handle(requests_df.withColumn("full_refresh", F.lit(False)))

    def refresh(
        self, requests_df: DataFrame, merged_requests: list[RefreshRequest]
    ) -> DataFrame:
        scope = replace(_build_scope(requests_df, merged_requests), ignore_case=True)
        traffic_df = materialize(TrafficJob(self.data).calculate_scope(scope))
        store_traffic(self.results, traffic_df, scope)

        # Count each row under its own route and under an empty array, which represents all routes.
        written_df = traffic_df.selectExpr(
            *PERIOD_KEY, "explode(array(array(upper(linkid)), array())) AS route"
        )
        succeeded_df = (
            RunReport(True)
            .given_to(requests_df)
            .drop("run_count")
            .withColumn("wish", F.expr(_WISH))
        )
        join_key = [*PERIOD_KEY, "route"]
        message_key = ["delivery_id", "wish", *PERIOD_KEY]
        requested_routes_df = messages.explode_route_requests(succeeded_df).selectExpr(
            *message_key, "array_compact(array(upper(linkid))) AS route"
        )
        counts_df = (
            skew_join(
                requested_routes_df.distinct(),
                written_df.groupBy(*join_key).count(),
                join_key,
                "left",
                spread_by=["delivery_id"],
            )
            .groupBy(*message_key)
            .agg(*aliased_columns(run_count="int(coalesce(sum(count), 0))"))
        )
        return succeeded_df.join(counts_df, message_key).drop("wish")


def _merge_requests(
    requests_df: DataFrame, periods: Collection[Period]
) -> list[RefreshRequest]:
    """Merge messages into one request per routing key and period. They must only reference ``periods``."""
    merged_df = requests_df.groupBy(
        "routing_key",
        *aliased_columns(
            period=f"IF(full_refresh, NULL, struct({', '.join(PERIOD_KEY)}))"
        ),
    ).agg(*aliased_columns(all_routes=f"max({messages.REQUESTS_ALL_ROUTES})"))
    rows = collect_bounded(
        merged_df, len(messages.ROUTING_KEYS) * (len(periods) + 1), "requests"
    )
    return [
        RefreshRequest(key, period and Period(*period), all_routes)
        for key, period, all_routes in rows
    ]


def _get_split_conditions(
    requests_df: DataFrame, periods: Collection[Period], cause: FailureCause
) -> list[str]:
    """Return predicates that split ``requests_df`` to isolate a failure, or none if splitting cannot help."""
    if cause is FailureCause.OUTAGE:
        return []
    merged_requests = _merge_requests(requests_df, periods)
    if len(merged_requests) > 1:
        return sorted(request.condition for request in merged_requests)
    if cause is FailureCause.SET_UP or not merged_requests:
        return []
    min_hash, max_hash = requests_df.selectExpr(
        f"min({_WISH})", f"max({_WISH})"
    ).first()
    return (
        [f"{_WISH} {op} {(min_hash + max_hash) // 2}L" for op in ("<=", ">")]
        if min_hash < max_hash
        else []
    )


def _sample_probe_conditions(requests_df: DataFrame) -> list[str]:
    """Return predicates for two small requests unlikely to share a fault, or none if all requests are identical.

    The requests come from different periods where possible and are resampled on each retry.
    """
    candidates_df = requests_df.groupBy(*aliased_columns(wish=_WISH)).agg(
        *aliased_columns(
            is_large=f"max(full_refresh OR {messages.REQUESTS_ALL_ROUTES})",
            period=f"min(struct({', '.join(PERIOD_KEY)}))",
            lot=f"min(xxhash64({_WISH}, retry_count))",
        )
    )
    samples = (
        top_n_per_group(candidates_df, ["period"], ["is_large", "lot"], 2, "place")
        .orderBy("is_large", "place", "lot")
        .take(2)
    )
    return [f"{_WISH} = {row.wish}L" for row in samples] if len(samples) == 2 else []


def _build_scope(
    requests_df: DataFrame, merged_requests: list[RefreshRequest]
) -> Scope:
    """Build a scope from the periods of ``merged_requests`` and the routes listed in their messages."""
    periods = {request.period for request in merged_requests}
    whole_periods = {
        request.period for request in merged_requests if request.all_routes
    }
    if whole_periods == periods:
        return Scope(periods=periods)
    matching_df = requests_df.filter(
        requests_df["routing_key"].isin(
            [request.routing_key for request in merged_requests]
        )
    )
    # Deduplicate routes: messages repeat them, and the row count determines the cost of applying the scope.
    routes_df = (
        messages.explode_route_requests(
            matching_df.filter(f"NOT {period_predicate(whole_periods)}")
        )
        .select(*ROUTE_KEY)
        .distinct()
    )
    return Scope(
        routes=materialize(routes_df), periods=periods, whole_periods=whole_periods
    )
