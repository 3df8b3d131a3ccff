"""Incremental loaders that ingest new survey files and refresh only the affected marts, traffic and deflections."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from chainage.functions.expressions import is_in
from chainage.jobs.deflection import load_backlog, build_route_year_scope
from chainage.jobs.intake import Intake
from chainage.jobs.mart_definitions import (
    INVENTORY,
    PAVEMENT,
    ROUGHNESS,
    MartOptions,
    select_marts,
)
from chainage.jobs.marts import MartRun, RefreshReport, WriteMode, with_staged_inventory
from chainage.jobs.staging import STAGED_COLUMNS, staging_table
from chainage.jobs.traffic import TrafficJob, store_traffic
from chainage.keys import ROUTE_KEY, ROUTE_YEAR_KEY, Period, period_predicate
from chainage.operators.scope import Scope
from chainage.plans.stations import StationScales, scales_from_summaries
from chainage.plans.traffic import TrafficRules
from chainage.session import bounded_tasks, collect_bounded, materialize
from chainage.sinks.file_ledger import FileLedger
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import MAX_PERIODS, list_periods

COUNTS = "traffic_counts"
DEFLECTIONS = "deflection_readings"
SURVEYS = (INVENTORY, ROUGHNESS, PAVEMENT)

# State file with the station scale applied to each period's roughness marts, and the sentinel used during a rewrite.
_APPLIED_SCALES_FILE = "_arrival_scales.json"
_UNRESOLVED_SCALE = 0


class Arrivals(Intake[RefreshReport]):
    """Incremental loader for staging and the marts. All runs on a warehouse must ``select`` the same marts.

    A mart row is rewritten, or deleted if it no longer has a result, when its route and period appear in a new or
    removed file of a survey that the mart reads; for yearly marts, either semester triggers this. If a file changes
    a period's station unit, all roughness rows of that period are rewritten. Other rows keep their ids and dates.
    """

    surveys = SURVEYS
    purpose, pending_table, idle_report = "arrivals", "pending_routes", RefreshReport

    def __init__(
        self,
        folder: str,
        reference_data: SurveyData,
        warehouse: Warehouse,
        options: MartOptions | None = None,
        select: str | Iterable[str] = "all",
    ):
        super().__init__(folder, reference_data, warehouse)
        self.marts = select_marts(select)
        self.options = options

    def _refresh(self, pending_df: DataFrame) -> RefreshReport:
        periods = list_periods(pending_df)
        scales = scales_from_summaries(
            self.ledger(ROUGHNESS).summaries(Scope(periods=periods))
        )
        applied_scales = self._applied_scales()
        rescaled_periods = [
            period
            for period in periods
            if scales.get(period) != applied_scales.get(period)
        ]
        self._note_scales(
            applied_scales | dict.fromkeys(rescaled_periods, _UNRESOLVED_SCALE)
        )

        staging_scope = Scope(
            routes=_routes(pending_df, INVENTORY, ROUTE_KEY),
            periods=periods,
            null_is_route=True,
        )
        inventory_df = (
            self.ledger(INVENTORY).rows_in(staging_scope).select(*STAGED_COLUMNS)
        )
        staging_table(self.warehouse).replace(inventory_df, staging_scope)

        # Yearly marts hold the latest semester that has a result, so all semesters of the year must be read.
        year_periods = _expand_to_year_periods(pending_df, self.ledger(INVENTORY))
        same_scale_df = pending_df.filter(
            f"{period_predicate(rescaled_periods)} IS NOT TRUE"
        )
        scopes = {
            INVENTORY: Scope(
                routes=_routes(pending_df, INVENTORY, ROUTE_YEAR_KEY),
                periods=year_periods,
            ),
            PAVEMENT: Scope(
                routes=_routes(pending_df, PAVEMENT, ROUTE_YEAR_KEY),
                periods=year_periods,
            ),
            ROUGHNESS: Scope(
                routes=_routes(same_scale_df, ROUGHNESS, ROUTE_KEY),
                periods=periods,
                whole_periods=rescaled_periods,
            ),
        }
        survey_dfs = {
            survey: self.ledger(survey).rows_around(scopes[survey])
            for survey in (ROUGHNESS, PAVEMENT)
        }
        inventory_scope = Scope(routes=pending_df, whole_periods=rescaled_periods)
        data = with_staged_inventory(
            self.register.with_tables(**survey_dfs), self.warehouse, inventory_scope
        )
        write_plan = {
            survey: (scope, WriteMode.REPLACE) for survey, scope in scopes.items()
        }
        report = (
            MartRun(data, self.warehouse, self.options, scales)
            .build(self.marts, write_plan)
            .checked()
        )
        self._note_scales(
            applied_scales | {period: scales.get(period) for period in rescaled_periods}
        )
        return report

    def _note_strays(self, survey: str, keys_df: DataFrame) -> None:
        if survey == ROUGHNESS:
            # Invalidate the applied scales: another job may have inferred the station unit from these files.
            self._note_scales(
                self._applied_scales()
                | dict.fromkeys(list_periods(keys_df), _UNRESOLVED_SCALE)
            )
        super()._note_strays(survey, keys_df)

    def _applied_scales(self) -> StationScales:
        return {
            Period(*period): scale
            for *period, scale in self._notes.read_note(_APPLIED_SCALES_FILE) or []
        }

    def _note_scales(self, scales: StationScales) -> None:
        self._notes.write_note(
            _APPLIED_SCALES_FILE,
            [[*period, scales[period]] for period in sorted(scales)],
        )


class TrafficArrivals(Intake[int]):
    """Incremental loader for the traffic table. Each run returns the number of rows written.

    A route-year, matched case-insensitively, is recomputed when it appears in a new or removed count or inventory
    file. A count may therefore arrive in several uploads, before or after its inventory, and has an output row
    whenever both are present. ``rules`` defaults to the coefficients in ``reference_data``.
    """

    surveys = (INVENTORY, COUNTS)
    purpose, pending_table, idle_report = "traffic", "pending_traffic_routes", int

    def __init__(
        self,
        folder: str,
        reference_data: SurveyData,
        warehouse: Warehouse,
        rules: TrafficRules | None = None,
    ):
        super().__init__(folder, reference_data, warehouse)
        self.rules = rules

    def _refresh(self, pending_df: DataFrame) -> int:
        periods = _expand_to_year_periods(pending_df, self.ledger(INVENTORY))
        scope = Scope(
            routes=pending_df.select(*ROUTE_YEAR_KEY), periods=periods, ignore_case=True
        )
        counts_ledger = self.ledger(COUNTS)
        # Most routes have no traffic counts, so avoid re-reading their inventory files.
        counts_scope = Scope(
            routes=materialize(
                counts_ledger.summaries(scope).select(*ROUTE_YEAR_KEY).distinct()
            ),
            periods=periods,
        )
        # No route filter is needed here: the calculation restricts the inventory to routes that have counts.
        inventory_df = counts_scope.with_all_routes().select(
            self.ledger(INVENTORY).rows_around(counts_scope)
        )
        data = self.register.with_tables(
            road_inventory=inventory_df,
            traffic_counts=counts_ledger.rows_in(counts_scope, as_found=True),
        )
        with bounded_tasks(self.warehouse.spark):
            return store_traffic(
                self.warehouse, TrafficJob(data, self.rules).calculate(), scope
            )


class DeflectionArrivals(Intake[dict[str, int]]):
    """Incremental loader for the deflection tables. Each run returns row counts per instrument, or ``{}`` if idle.

    File changes identify candidate routes, and ``load_backlog`` compares content fingerprints to find those that
    actually changed. Redelivering, splitting or merging files therefore preserves the ids of stored rows.
    """

    surveys = (DEFLECTIONS,)
    purpose, pending_table, idle_report = (
        "deflections",
        "pending_deflection_routes",
        dict,
    )

    def __init__(
        self,
        folder: str,
        reference_data: SurveyData,
        warehouse: Warehouse,
        table_names: Mapping[str, str] | None = None,
        first_id: int = 1,
    ):
        super().__init__(folder, reference_data, warehouse)
        self.table_names = table_names
        self.first_id = first_id

    def _refresh(self, pending_df: DataFrame) -> dict[str, int]:
        scope = build_route_year_scope(pending_df)
        data = self.register.with_tables(
            deflection_readings=self.ledger(DEFLECTIONS).rows_in(scope, as_found=True)
        )
        return load_backlog(
            data, self.warehouse, self.table_names, self.first_id, within=scope
        )


def _expand_to_year_periods(
    pending_df: DataFrame, inventory_ledger: FileLedger
) -> set[Period]:
    """Return the pending periods plus every inventory period in the years that have pending rows."""
    years = collect_bounded(
        pending_df.select("survey_year").distinct(), MAX_PERIODS, "years"
    )
    summaries_df = inventory_ledger.summaries().filter(
        is_in("survey_year", [year for (year,) in years])
    )
    return {
        *list_periods(
            pending_df.filter("semester IS NOT NULL").unionByName(
                summaries_df, allowMissingColumns=True
            )
        )
    }


def _routes(pending_df: DataFrame, survey: str, key_columns: list[str]) -> DataFrame:
    """Return the distinct pending keys of ``survey`` and of the inventory, which every mart also reads."""
    survey_pending_df = pending_df.filter(
        is_in("survey_number", map(SURVEYS.index, (INVENTORY, survey)))
    )
    return materialize(survey_pending_df.select(*key_columns).distinct())
