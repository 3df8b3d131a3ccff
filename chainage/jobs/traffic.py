"""Compute daily traffic, axle loading, peak volume, capacity and volume-to-capacity ratio per route."""

import logging
import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import timestamp_literal
from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import PERIOD_KEY, Period
from chainage.operators.scope import EVERYTHING, RouteScope, Scope
from chainage.plans import traffic
from chainage.plans.traffic import TrafficRules
from chainage.session import collect_bounded, utc_now
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import (
    FIRST_INVENTORY_YEAR,
    MAX_PERIODS,
    get_latest_period,
    list_periods,
    require_period,
)
from chainage.sources.schemas import require_columns

log = logging.getLogger(__name__)


class TrafficJob:
    """Computes traffic metrics for selected periods and routes, as individual steps or a full table refresh.

    ``column_names``, ``count_column_names`` and ``post_column_names`` map the standard inventory, count
    and post columns to their source column names. ``rules`` defaults to the source's coefficients and
    the national damage factors.
    """

    def __init__(
        self,
        data: SurveyData,
        rules: TrafficRules | None = None,
        column_names: Mapping[str, str] | None = None,
        count_column_names: Mapping[str, str] | None = None,
        post_column_names: Mapping[str, str] | None = None,
    ):
        column_mappings = {
            "traffic_counts": count_column_names,
            "count_posts": post_column_names,
        }
        self.data = data.with_tables(
            **{
                name: data.table_as_found(name, mapping)
                for name, mapping in column_mappings.items()
                if mapping
            }
        )
        self.rules = rules or TrafficRules(data.coefficients())
        self.column_names = column_names
        self._sources = data
        self._renamed = column_mappings

    def daily(self, year: int | None = None, routes: RouteScope = None) -> DataFrame:
        """Return daily traffic for each vehicle class present in the counts, with ``cesa`` and ``aadt``."""
        return self._daily(Scope(year, routes=routes))

    def volume(
        self,
        year: int | None = None,
        semester: int | None = None,
        routes: RouteScope = None,
    ) -> DataFrame:
        """Return the peak hourly ``volume`` of routes with traffic counts."""
        return traffic.peak_volume(*self.inputs(Scope(year, semester, routes)))

    def capacity(
        self,
        year: int | None = None,
        semester: int | None = None,
        routes: RouteScope = None,
    ) -> DataFrame:
        """Return the length-weighted hourly ``capacity`` of routes with traffic counts."""
        return traffic.route_capacity(*self.inputs(Scope(year, semester, routes)))

    def calculate(
        self,
        year: int | None = None,
        semester: int | None = None,
        routes: RouteScope = None,
    ) -> DataFrame:
        """Compute all metrics for each inventory period, using the counts from the same year."""
        return self.calculate_scope(Scope(year, semester, routes))

    def calculate_scope(self, scope: Scope) -> DataFrame:
        """Run ``calculate`` for any scope. The inventory is restricted to counted routes, so it needs no route filter."""
        inventory_df = scope.with_all_routes().select(self.inventory())
        return scope.select(
            traffic.volume_to_capacity(self._daily(scope), inventory_df, self.rules)
        )

    def calculate_with_latest_inventory(
        self, year: int | None = None, routes: RouteScope = None
    ) -> DataFrame:
        """Compute all metrics using the latest inventory as of each count year. An explicit ``year`` must have one."""
        inventory_df = self.inventory()
        periods = self._inventory_periods()
        candidate_periods = (
            periods if year is None else [get_latest_period(periods, year)]
        )
        return traffic.volume_to_latest_capacity(
            self.daily(year, routes), inventory_df, candidate_periods, self.rules
        )

    def refresh(
        self,
        warehouse: Warehouse,
        year: int | None = None,
        semester: int | None = None,
        routes: RouteScope = None,
    ) -> int:
        """Recalculate a scope and replace it in the traffic table; return the number of rows written.

        Route ids in the table are case-insensitive, so all case variants of a route are refreshed together.
        """
        job = self._as_it_counts_for(warehouse)
        scope = Scope(year, semester, routes, ignore_case=True)
        if scope.names_period:
            require_period(job.inventory(), scope, "road_inventory")
            require_period(job.data.table("traffic_counts"), scope, "traffic_counts")
        return store_traffic(warehouse, job.calculate_scope(scope), scope)

    def refresh_on_latest_inventory(
        self, warehouse: Warehouse, year: int | None = None, routes: RouteScope = None
    ) -> int:
        """Write ``calculate_with_latest_inventory`` to ``count_year_table``; return the number of rows written.

        Counts usually arrive before that year's inventory, so their metrics are initially provisional. An
        explicit ``year`` or ``routes`` is always recalculated. Otherwise only stale count years are refreshed:
        those never written in full, or computed from an inventory that is no longer the latest for that year.
        Route matching is case-sensitive.
        """
        job = self._as_it_counts_for(warehouse)
        table = count_year_table(warehouse)
        inventory_df, periods = job.inventory(), job._inventory_periods()
        scope = Scope(year, routes=routes)
        if year is not None:
            periods = [get_latest_period(periods, year)]
        elif scope.has_all_routes:
            scope = Scope(
                periods=[
                    Period(stale_year, 1)
                    for stale_year in job._stale_years(table, periods)
                ]
            )
        results = traffic.volume_to_latest_capacity(
            job._daily(scope), inventory_df, periods, self.rules
        )
        audit_columns = {
            "whole_year": F.lit(scope.has_all_routes),
            "update_date": F.expr(timestamp_literal(utc_now())),
        }
        output_df = _normalize_route_id(results).withColumns(audit_columns)
        rows_written = table.replace(
            output_df, replace(scope, route_column="counted_linkid"), add_columns=True
        )
        log.info("wrote %d traffic rows on the latest inventories", rows_written)
        return rows_written

    def inputs(
        self, scope: Scope = EVERYTHING
    ) -> tuple[DataFrame, DataFrame, TrafficRules]:
        """Return the daily traffic, inventory and rules expected by the ``plans.traffic`` functions."""
        return self._daily(scope), scope.select(self.inventory()), self.rules

    def inventory(self) -> DataFrame:
        """Return the raw inventory, since staging lacks the terrain and shoulder columns."""
        if not self.column_names:
            return self.data.table("road_inventory")
        inventory_df = self.data.table_as_found("road_inventory", self.column_names)
        require_columns(inventory_df, traffic.INVENTORY_COLUMNS, "road_inventory")
        return inventory_df

    def _as_it_counts_for(self, warehouse: Warehouse) -> "TrafficJob":
        data = exclude_withdrawn_files(self._sources, warehouse)
        return TrafficJob(data, self.rules, self.column_names, *self._renamed.values())

    def _inventory_periods(self) -> list[Period]:
        renamed_period_columns = set(PERIOD_KEY) & set(self.column_names or ())
        return (
            list_periods(self.inventory())
            if renamed_period_columns
            else self.data.periods("road_inventory")
        )

    def _stale_years(self, table: ParquetTable, periods: list[Period]) -> list[int]:
        """Return the count years not yet written in full against their latest inventory in ``periods``, if any."""
        years_df = self.data.table("traffic_counts").select("survey_year").distinct()
        first_year = min(
            (period.year for period in periods if period.year >= FIRST_INVENTORY_YEAR),
            default=math.inf,
        )
        count_years = [
            year
            for (year,) in collect_bounded(years_df, MAX_PERIODS, "years")
            if year >= first_year
        ]
        stored_periods = []
        if table.exists():
            stored_periods_df = (
                table.read()
                .filter("whole_year")
                .select("survey_year", "inventory_year", "inventory_semester")
            )
            stored_periods = collect_bounded(
                stored_periods_df.distinct(), MAX_PERIODS, "years"
            )
        return [
            year
            for year in count_years
            if (year, *get_latest_period(periods, year)) not in stored_periods
        ]

    def _daily(self, scope: Scope) -> DataFrame:
        counts_df = scope.select(self.data.table_as_found("traffic_counts"))
        return traffic.daily_traffic(
            counts_df, self.data.table("count_posts"), self.rules
        )


def traffic_table(warehouse: Warehouse) -> ParquetTable:
    return warehouse.route_table("traffic_vcr", PERIOD_KEY)


def count_year_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of traffic by count year, which records the inventory period used for each row."""
    return warehouse.route_table("traffic_by_count_year", ["survey_year"])


def store_traffic(
    warehouse: Warehouse, results: DataFrame, scope: Scope = EVERYTHING
) -> int:
    """Replace ``scope`` in the traffic table with ``results``; return the number of rows written.

    Routes in scope with no result are deleted. Rows take the scope's year and semester where set.
    ``linkid`` is stored in upper case, and its original value is preserved in ``counted_linkid``.
    """
    period_columns = {
        name: F.lit(value)
        for name, value in zip(PERIOD_KEY, (scope.year, scope.semester))
        if value is not None
    }
    output_df = _normalize_route_id(results.withColumns(period_columns))
    rows_written = traffic_table(warehouse).replace(
        output_df, replace(scope, ignore_case=True), add_columns=True
    )
    log.info("wrote %d traffic rows", rows_written)
    return rows_written


def _normalize_route_id(results: DataFrame) -> DataFrame:
    return results.withColumns(
        {"counted_linkid": F.expr("linkid"), "linkid": F.upper("linkid")}
    )
