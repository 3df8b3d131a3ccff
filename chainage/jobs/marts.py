"""Build and refresh the condition and inventory marts."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum, auto
from functools import reduce

from pyspark.sql import DataFrame

from chainage.errors import StationUnitError, SurveyError
from chainage.functions.expressions import create_local_df, timestamp_literal
from chainage.jobs.ledgers import period_ledger
from chainage.jobs.mart_definitions import (
    INTERVALS,
    INVENTORY,
    LANES,
    MARTS,
    PAVEMENT,
    ROUGHNESS,
    SECTIONS,
    SEGMENTS,
    Mart,
    MartOptions,
    select_marts,
)
from chainage.jobs.staging import rebuild_staging, stage_changes, staging_table
from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import Period
from chainage.operators.ranking import keep_latest_semester
from chainage.operators.scope import EVERYTHING, RouteScope, Scope
from chainage.plans import inventory, pavement, roughness, stations
from chainage.session import bounded_tasks, materialize, run_concurrently, utc_now
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import require_period

log = logging.getLogger(__name__)


class WriteMode(Enum):
    """How computed rows are written to the target table."""

    OVERWRITE = auto()
    MERGE = auto()
    # Like MERGE, but first-semester rows never overwrite second-semester rows in a yearly mart.
    MERGE_FORWARD = auto()
    # Like MERGE, but existing rows in scope are deleted if they have no new result.
    REPLACE = auto()


# Maps each survey to the scope and write mode of its marts.
WritePlan = Mapping[str, tuple[Scope, WriteMode]]


@dataclass(frozen=True)
class MartStatus:
    """Build result of one mart: ``written``, ``failed``, or ``skipped`` because its parent failed."""

    status: str
    rows: int | None = None
    error: Exception | None = None


@dataclass
class RefreshReport:
    """Per-mart statuses and the roughness periods skipped because their station unit is unknown.

    ``started`` is used as the ``update_date`` of every row written by the run.
    """

    started: datetime = field(default_factory=utc_now)
    marts: dict[str, MartStatus] = field(default_factory=dict)
    periods_without_unit: list[Period] = field(default_factory=list)

    def checked(self) -> "RefreshReport":
        """Return this report if every mart was written; otherwise raise the errors of the failed marts."""
        failed = {
            name: status.error for name, status in self.marts.items() if status.error
        }
        if not failed:
            return self
        errors = list(dict.fromkeys(failed.values()))
        summary = f"could not build {', '.join(sorted(failed))}"
        if len(errors) == 1 and isinstance(errors[0], SurveyError):
            errors[0].add_note(summary)
            raise errors[0]
        raise ExceptionGroup(summary, errors)


def rebuild_marts(
    data: SurveyData,
    warehouse: Warehouse,
    select: str | Iterable[str] = "all",
    options: MartOptions | None = None,
) -> RefreshReport:
    """Rebuild staging, then the selected marts for every period, overwriting all existing rows."""
    marts = select_marts(select)
    rebuild_staging(data, warehouse)
    run = MartRun(with_staged_inventory(data, warehouse), warehouse, options)
    return run.build(
        marts, {mart.survey: (EVERYTHING, WriteMode.OVERWRITE) for mart in marts}
    ).checked()


def refresh_marts(
    data: SurveyData,
    warehouse: Warehouse,
    select: str | Iterable[str] = "all",
    year: int | None = None,
    semester: int | None = None,
    routes: RouteScope = None,
    options: MartOptions | None = None,
    through_staging: bool = False,
) -> RefreshReport:
    """Recompute the selected marts for the given periods and routes, and upsert the rows by key.

    Other rows keep their values, ids and dates. An official-length mart is computed from its stored
    parent. With ``through_staging``, staging is refreshed first and read instead of the raw inventory.
    An explicitly requested period must exist and have a known station unit. If a survey does not meet
    these requirements, its marts fail, and the error is raised after the other marts are written.
    """
    marts = select_marts(select)
    scope = Scope(year, semester, routes)
    require_period(
        exclude_withdrawn_files(data, warehouse).table(INVENTORY), scope, INVENTORY
    )
    if through_staging:
        stage_changes(data, warehouse, scope)
        data = with_staged_inventory(data, warehouse, scope)
    run = MartRun(data, warehouse, options)
    return run.build(
        marts, {mart.survey: (scope, WriteMode.MERGE) for mart in marts}
    ).checked()


def with_staged_inventory(
    data: SurveyData, warehouse: Warehouse, scope: Scope = EVERYTHING
) -> SurveyData:
    """Return ``data`` with the raw inventory replaced by the staging buckets that cover ``scope``."""
    return data.with_tables(
        road_inventory=staging_table(warehouse).read_buckets_of(scope)
    )


def read_mart_rows(
    warehouse: Warehouse, value_schema: str = "total_length double"
) -> DataFrame:
    """Union the rows of all marts: ``mart``, period, route and the ``value_schema`` columns (null if missing)."""
    empty_df = create_local_df(
        warehouse.spark,
        [],
        f"mart string, survey_year int, semester int, linkid string, {value_schema}",
    )

    def read_mart(mart: Mart) -> DataFrame:
        table = mart.table(warehouse)
        stored_df = table.read() if table.exists() else empty_df
        columns = (
            name if name in stored_df.columns else "NULL"
            for name in empty_df.columns[1:]
        )
        return stored_df.selectExpr(f"'{mart.name}'", *columns)

    return reduce(
        DataFrame.union,
        run_concurrently(warehouse.spark, read_mart, MARTS.values()),
        empty_df,
    )


class MartRun:
    """A single build of a set of marts that computes each shared join only once.

    Station ``scales`` must be provided if the roughness in ``data`` does not cover complete periods.
    """

    def __init__(
        self,
        data: SurveyData,
        warehouse: Warehouse,
        options: MartOptions | None = None,
        scales: stations.StationScales | None = None,
    ):
        self.data = exclude_withdrawn_files(data, warehouse)
        self.warehouse = warehouse
        self.options = options or MartOptions()
        self.scales = scales
        self.report = RefreshReport()

    def build(self, marts: list[Mart], write_plan: WritePlan) -> RefreshReport:
        """Write the base marts, then the marts derived from them.

        A failed mart is recorded in the report and does not block unrelated marts.
        """
        base_marts = [mart for mart in marts if not mart.is_derived]
        surveys = list(dict.fromkeys(mart.survey for mart in base_marts))

        def build_base_marts(survey: str) -> None:
            survey_marts = [mart for mart in base_marts if mart.survey == survey]
            try:
                sources = self._sources(survey, survey_marts, write_plan[survey][0])
            except Exception as error:
                self._note(
                    survey_marts,
                    [MartStatus("failed", error=error)] * len(survey_marts),
                )
            else:
                self._write_all(survey_marts, sources, write_plan)

        with bounded_tasks(self.data.spark):
            run_concurrently(self.data.spark, build_base_marts, surveys)
        self._write_all([mart for mart in marts if mart.is_derived], {}, write_plan)
        return self.report

    def _sources(
        self, survey: str, marts: list[Mart], scope: Scope
    ) -> dict[str, DataFrame]:
        """Build the intermediate DataFrames that one survey's ``marts`` are computed from.

        A DataFrame shared by several marts is materialized here, before any of them is written, so a
        failure occurs once for all of them and writers never block each other.
        """
        consumer_counts = Counter(mart.source for mart in marts)
        lanes_df = self._read(INVENTORY, scope)
        if survey == INVENTORY:
            needs_widths = MARTS["width_summary"] in marts
            merge_lanes = (
                inventory.measured_cross_sections
                if needs_widths
                else inventory.coded_segments
            )
            sources = {SECTIONS: merge_lanes(lanes_df), INVENTORY: lanes_df}
        elif survey == PAVEMENT:
            sources = {
                INTERVALS: pavement.aggregate_rated_intervals(
                    lanes_df, self._ratings(scope)
                )
            }
        else:
            indexes = sorted({mart.index for mart in marts})
            grading = self.options.iri_grading
            inputs = (
                lanes_df,
                self._read(ROUGHNESS, scope),
                indexes,
                self._station_scales(scope),
            )
            if consumer_counts[SEGMENTS] and consumer_counts[LANES]:
                return dict(
                    zip(
                        (SEGMENTS, LANES),
                        roughness.segments_and_lane_totals(*inputs, grading),
                    )
                )
            source_df = (
                roughness.lane_totals(*inputs, grading)
                if consumer_counts[LANES]
                else roughness.measured_segments(*inputs)
            )
            sources = dict.fromkeys(consumer_counts, source_df)
        return {
            name: materialize(df) if consumer_counts[name] > 1 else df
            for name, df in sources.items()
        }

    def _station_scales(self, scope: Scope) -> stations.StationScales:
        scales = self._find_scales(scope) if self.scales is None else self.scales
        if not scales:
            require_period(self.data.table(ROUGHNESS), scope, ROUGHNESS)
        periods_without_unit = sorted(
            period for period, scale in scales.items() if scale is None
        )
        if periods_without_unit:
            message = f"the station unit of roughness cannot be told in {', '.join(map(str, periods_without_unit))}"
            if scope.names_period and len(periods_without_unit) == len(scales):
                raise StationUnitError(message)
            log.warning(message)
            self.report.periods_without_unit = periods_without_unit
        return scales

    def _find_scales(self, scope: Scope) -> stations.StationScales:
        """Infer station scales from whole periods. A route-filtered run creates a ledger so later runs avoid a full scan."""
        period_scope = scope.with_all_routes()
        ledger = period_ledger(self.data, self.warehouse, ROUGHNESS)
        if scope.has_all_routes and not ledger.table.exists():
            return stations.infer_station_scales(self._read(ROUGHNESS, period_scope))
        return stations.scales_from_summaries(
            ledger.catch_up(period_scope).summaries(period_scope)
        )

    def _ratings(self, scope: Scope) -> DataFrame:
        require_period(self.data.table(PAVEMENT), scope, PAVEMENT)
        ratings_df = self._read(PAVEMENT, scope)
        return (
            stations.convert_to_decametres_by_route(ratings_df)
            if self.options.convert_pci_stations
            else ratings_df
        )

    def _read(self, survey: str, scope: Scope) -> DataFrame:
        return scope.narrow(self.data.table(survey))

    def _stored_parent(
        self, mart: Mart, scope: Scope, write_mode: WriteMode
    ) -> DataFrame:
        # A merge rescales the inventory marts for the whole year, which also picks up changes to the register.
        scope = (
            scope.with_all_routes()
            if mart.survey == INVENTORY and write_mode is not WriteMode.REPLACE
            else scope
        )
        parent_df = (
            MARTS[mart.source]
            .table(self.warehouse)
            .read_buckets_of(scope)
            .drop("objectid", "update_date")
        )
        if not mart.is_yearly:
            return scope.select(parent_df)
        # Bypass the semester filter: a yearly row is in scope regardless of its source semester.
        return scope.select(parent_df.withColumnRenamed("semester", "_semester")).toDF(
            *parent_df.columns
        )

    def _write_all(
        self, marts: list[Mart], sources: Mapping[str, DataFrame], write_plan: WritePlan
    ) -> None:
        def try_write_mart(mart: Mart) -> MartStatus:
            parent_status = self.report.marts.get(mart.source)
            if parent_status and parent_status.error:
                return MartStatus("skipped")
            scope, write_mode = write_plan[mart.survey]
            try:
                source_df = (
                    self._stored_parent(mart, scope, write_mode)
                    if mart.is_derived
                    else sources[mart.source]
                )
                mart_df = mart.compute(source_df, self.data, self.options)
                mart_df = mart_df if mart.is_derived else scope.trim(mart_df)
                return MartStatus(
                    "written", self._store(mart, mart_df, scope, write_mode)
                )
            except Exception as error:
                return MartStatus("failed", error=error)

        self._note(marts, run_concurrently(self.data.spark, try_write_mart, marts))

    def _note(self, marts: list[Mart], statuses: list[MartStatus]) -> None:
        for mart, status in zip(marts, statuses):
            self.report.marts[mart.name] = status
            if status.error:
                log.error("%s: failed: %s", mart.name, status.error)
            else:
                log.info("%s: %s, %d rows", mart.name, status.status, status.rows or 0)

    def _store(
        self, mart: Mart, df: DataFrame, scope: Scope, write_mode: WriteMode
    ) -> int:
        table = mart.table(self.warehouse)
        if mart.is_yearly and not mart.is_derived:
            df = keep_latest_semester(df)
        timestamped_df = df.selectExpr(
            f"{timestamp_literal(self.report.started)} AS update_date", "*"
        )
        output_df = table.with_new_ids(timestamped_df)
        if write_mode is WriteMode.OVERWRITE:
            return table.overwrite(output_df)
        if write_mode is WriteMode.REPLACE:
            return table.replace(output_df, scope, add_columns=True)
        forward_only = mart.is_yearly and write_mode is WriteMode.MERGE_FORWARD
        return table.upsert(
            output_df, mart.key, ["semester"] if forward_only else [], add_columns=True
        )
