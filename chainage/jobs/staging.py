"""Load the inventory columns required by the marts into one staging table covering all periods."""

import logging

from pyspark.sql import DataFrame

from chainage.errors import MissingPeriodError
from chainage.functions.expressions import aliased_columns
from chainage.jobs.ledgers import route_ledger
from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import PERIOD_KEY, ROUTE_KEY, STATIONS_PER_KM
from chainage.operators.scope import RouteScope, Scope
from chainage.session import materialize
from chainage.sinks.partitioning import partition_by_station_range
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import list_periods, require_period
from chainage.sources.schemas import require_columns

log = logging.getLogger(__name__)

STAGED_COLUMNS = [
    "linkid",
    "from_sta",
    "to_sta",
    "segment_length",
    "surf_type",
    "surf_width",
    "lane_code",
    "road_type",
    "med_width",
    "lane_width",
    "update_date",
    *PERIOD_KEY,
]


def staging_table(warehouse: Warehouse) -> ParquetTable:
    """Return the staging table, partitioned by period, route and station range.

    Reloading a route rewrites only part of one bucket. Files are sorted, so reading a route scans few other rows.
    """
    return warehouse.route_table(
        "staging",
        PERIOD_KEY,
        partition_by_station_range("from_sta", near=100 * STATIONS_PER_KM),
        sort=True,
    )


def rebuild_staging(data: SurveyData, warehouse: Warehouse) -> int:
    """Overwrite staging with all inventory periods, without transforming them, and return the row count."""
    data = exclude_withdrawn_files(data, warehouse)
    source_df = _read_source_inventory(data)
    periods = data.periods("road_inventory")
    if not periods:
        raise MissingPeriodError("road_inventory has no period to stage")
    rows_written = staging_table(warehouse).overwrite(source_df)
    log.info(
        "staged %d rows of the periods %s", rows_written, ", ".join(map(str, periods))
    )
    return rows_written


def stage_period_tables(data: SurveyData, warehouse: Warehouse) -> int:
    """Run ``rebuild_staging`` from the per-period tables (e.g. ``rni_2_2025``), even if a combined inventory exists."""
    data = exclude_withdrawn_files(data, warehouse)
    return rebuild_staging(
        data.with_tables(road_inventory=_read_period_tables(data)), warehouse
    )


def refresh_staging(
    data: SurveyData,
    warehouse: Warehouse,
    year: int | None = None,
    semester: int | None = None,
    routes: RouteScope = None,
) -> DataFrame:
    """Run ``stage_changes`` for one period, which must exist. Nothing is loaded if no period is given."""
    if year is None or semester is None:
        return stage_changes(data, warehouse, Scope(periods=[]))
    return stage_changes(data, warehouse, Scope(year, semester, routes))


def stage_changes(data: SurveyData, warehouse: Warehouse, scope: Scope) -> DataFrame:
    """Incrementally load the routes in ``scope`` that are new or were updated since they were staged.

    Each period and route has its own high-water mark: its latest staged ``update_date``. An updated
    route is reloaded in full, so the result matches a full load, and a run for a subset of routes
    cannot mask updates to the others.

    Source high-water marks come from a file ledger, so change detection reads only new files, and
    the reload reads only files that contain a changed route.

    Returns one row per period and route with its ``load_action`` (added, reloaded or kept), its staged
    ``rows_before`` and ``rows_after``, and its new ``high_water`` mark.
    """
    data = exclude_withdrawn_files(data, warehouse)
    source_df = _read_source_inventory(data)
    ledger = route_ledger(data, warehouse, "road_inventory", "staging").catch_up(scope)
    require_period(
        ledger.summaries() if data.has_files("road_inventory") else source_df,
        scope,
        "road_inventory",
    )
    table = staging_table(warehouse)
    staged_df = table.read_buckets_of(scope) if table.exists() else source_df.limit(0)

    is_updated = (
        "source_mark > staged_mark OR (source_mark IS NOT NULL AND staged_mark IS NULL)"
    )
    action_expr = f"CASE WHEN rows_before IS NULL THEN 'added' WHEN {is_updated} THEN 'reloaded' ELSE 'kept' END"
    actions_df = materialize(
        ledger.summaries(scope)
        .filter("linkid IS NOT NULL")
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(source_mark="max(last_update)"))
        .join(
            _marks(scope.select(staged_df), "rows_before", "staged_mark"),
            ROUTE_KEY,
            "left",
        )
        .select(
            *ROUTE_KEY,
            *aliased_columns(
                load_action=action_expr, rows_before="coalesce(rows_before, 0)"
            ),
        )
    )

    changed_df = actions_df.filter("load_action <> 'kept'")
    reload_scope = Scope(routes=changed_df, periods=list_periods(changed_df))
    rows_written = table.replace(
        ledger.rows_in(reload_scope).select(*STAGED_COLUMNS), reload_scope
    )
    log.info("staged %d rows of new or edited routes", rows_written)
    return actions_df.join(
        _marks(scope.select(table.read_buckets_of(scope)), "rows_after", "high_water"),
        ROUTE_KEY,
    )


def _read_period_tables(data: SurveyData) -> DataFrame:
    return data.combined_periods("road_inventory", required=STAGED_COLUMNS).select(
        *STAGED_COLUMNS
    )


def _read_source_inventory(data: SurveyData) -> DataFrame:
    if data.comes_by_period("road_inventory"):
        return _read_period_tables(data)
    require_columns(
        data.table_as_found("road_inventory"), STAGED_COLUMNS, "road_inventory"
    )
    return data.table("road_inventory").select(*STAGED_COLUMNS)


def _marks(
    inventory_df: DataFrame, count_column: str, high_water_column: str
) -> DataFrame:
    by_route = inventory_df.filter("linkid IS NOT NULL").groupBy(*ROUTE_KEY)
    return by_route.agg(
        *aliased_columns(
            {count_column: "count(*)", high_water_column: "max(update_date)"}
        )
    )
