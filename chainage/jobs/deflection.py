"""Deflection job: correct each instrument's readings and write them to that instrument's table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import ROUTE_YEAR_KEY
from chainage.operators.fingerprints import find_changed_groups, compute_fingerprints
from chainage.operators.scope import EVERYTHING, RouteScope, Scope
from chainage.plans.deflection import (
    STATION_KEY,
    INSTRUMENTS,
    STANDARD_LOAD,
    correct_deflections,
    get_instrument,
    filter_by_instrument,
)
from chainage.session import materialize, run_concurrently
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData

log = logging.getLogger(__name__)

# Columns allowed in the output tables: shared columns first, then the instrument-specific ones.
_SHARED_COLUMNS = """
    source_id survey_year semester linkid prov_id sta from_sta to_sta segment_length lane_code survey_direc
    defl_lat defl_long air_temp surf_temp asphalt_temp surf_thickness
    balai_code satker_ppk_id consultant_id team_lead_id surv_tool_id
"""
_INSTRUMENT_COLUMNS = {
    "FWD": """
        drop_id force_kn stress fwd_d1 fwd_d2 fwd_d3 fwd_d4 fwd_d5 fwd_d6 fwd_d7 fwd_d8 fwd_d9
        norm_fwd_d1 norm_fwd_d2 d0_d200 corr_fwd_d1 corr_fwd_d2 corr_d0_d200
    """,
    "LWD": """
        load_kg lwd_d0 lwd_d1 lwd_d2 ev_d0 ev_d1 d0_d2
        norm_lwd_d0 norm_lwd_d1 d0_d200 corr_lwd_d0 corr_lwd_d1 corr_d0_d200
    """,
    "BB": """
        load_ton offset1 offset2 offset3 bb_d1 bb_d2 bb_d3
        bb_d0 bb_d0_d200 bb_d0_corr bb_d0_d200_corr fwd_d0 fwd_d0_d200
    """,
}
STORED_COLUMNS = {
    instrument: (_SHARED_COLUMNS + columns).split()
    for instrument, columns in _INSTRUMENT_COLUMNS.items()
}


def deflection_table(
    warehouse: Warehouse, instrument: str, name: str | None = None
) -> ParquetTable:
    """Return an instrument's output table. ``name`` defaults to ``deflection_<instrument>``."""
    default_name = f"deflection_{get_instrument(instrument).name.lower()}"
    return warehouse.route_table(name or default_name, ["survey_year"])


def calculate_deflections(
    data: SurveyData,
    instrument: str,
    year: int | None = None,
    routes: RouteScope = None,
    standard_load: float = STANDARD_LOAD,
    location_key: Sequence[str] = STATION_KEY,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the corrected readings for one instrument.

    ``location_key`` determines whether readings are located by station or by interval. ``column_names`` maps
    standard column names to source column names.
    """
    readings_df = Scope(year, routes=routes).select(
        data.table_as_found("deflection_readings", column_names)
    )
    return correct_deflections(
        readings_df, instrument, data.coefficients(), standard_load, location_key
    )


def refresh_deflections(
    data: SurveyData,
    warehouse: Warehouse,
    instrument: str,
    year: int | None = None,
    routes: RouteScope = None,
    semester: int | None = None,
    standard_load: float = STANDARD_LOAD,
    location_key: Sequence[str] = STATION_KEY,
    column_names: Mapping[str, str] | None = None,
    table_name: str | None = None,
    first_id: int = 1,
) -> int:
    """Run ``calculate_deflections`` and ``store_deflections``; return the number of rows written."""
    data = exclude_withdrawn_files(data, warehouse)
    results_df = calculate_deflections(
        data, instrument, year, routes, standard_load, location_key, column_names
    )
    return store_deflections(
        warehouse, instrument, results_df, year, routes, semester, table_name, first_id
    )


def store_deflections(
    warehouse: Warehouse,
    instrument: str,
    results_df: DataFrame,
    year: int | None = None,
    routes: RouteScope = None,
    semester: int | None = None,
    table_name: str | None = None,
    first_id: int = 1,
) -> int:
    """Replace the stored rows for ``year`` and ``routes`` across all semesters; return the number of rows written.

    Only the instrument's ``STORED_COLUMNS`` are written. Rows are assigned the ``year``, the ``semester`` and a new
    ``objectid`` of at least ``first_id``. Empty results leave an existing table unchanged, because they usually
    indicate a failed load rather than a valid result.
    """
    table = deflection_table(warehouse, instrument, table_name)
    table_exists = table.exists()
    output_df = table.with_new_ids(
        to_stored_schema(results_df, instrument, year, semester), first_id
    )
    rows_written = (
        0
        if table_exists and output_df.isEmpty()
        else table.replace(output_df, Scope(year, routes=routes), add_columns=True)
    )
    log.info("wrote %d %s deflections", rows_written, instrument)
    return rows_written


def load_backlog(
    data: SurveyData,
    warehouse: Warehouse,
    table_names: Mapping[str, str] | None = None,
    first_id: int = 1,
    within: Scope = EVERYTHING,
) -> dict[str, int]:
    """Incrementally refresh every instrument's table; return the number of rows written per instrument.

    Changes are detected per route-year, with null routes forming their own group. A route-year is recomputed from
    all its readings only if one was added, corrected or withdrawn since the last incremental run, regardless of
    row dates. Route-years with no remaining readings are deleted. Other rows are unchanged and keep their ids.
    ``table_names`` overrides the table name per instrument, and new ids are at least ``first_id``. Route-years
    outside the ``within`` scope are neither compared nor modified.
    """
    data = exclude_withdrawn_files(data, warehouse)

    def refresh_instrument(instrument: str) -> int:
        table = deflection_table(
            warehouse, instrument, (table_names or {}).get(instrument)
        )
        readings_df = data.table_as_found("deflection_readings")
        fingerprint_table = _fingerprint_table(table)
        current_fingerprints = compute_reading_fingerprints(
            within.select(readings_df), instrument
        )
        has_history = fingerprint_table.exists() and table.exists()
        previous_fingerprints = (
            within.select(fingerprint_table.read())
            if has_history
            else current_fingerprints.limit(0)
        )
        changes_df = materialize(
            find_changed_groups(
                previous_fingerprints, current_fingerprints, ROUTE_YEAR_KEY
            )
        )
        if table.exists() and changes_df.isEmpty():
            return 0
        scope = build_route_year_scope(changes_df)
        results_df = calculate_deflections(
            data.with_tables(deflection_readings=scope.select(readings_df)), instrument
        )
        updated_fingerprints = changes_df.filter("change <> 'withdrawn'").drop("change")
        return replace_route_years(
            table,
            to_stored_schema(results_df, instrument),
            updated_fingerprints,
            scope,
            first_id,
        )

    rows_written = dict(
        zip(INSTRUMENTS, run_concurrently(data.spark, refresh_instrument, INSTRUMENTS))
    )
    log.info("wrote these deflections: %s", rows_written)
    return rows_written


def compute_reading_fingerprints(readings_df: DataFrame, instrument: str) -> DataFrame:
    """Fingerprint an instrument's readings per route-year, using the columns that contribute to its table."""
    content_columns = [
        name
        for name in readings_df.columns
        if name in ("objectid", *STORED_COLUMNS[instrument])
    ]
    return compute_fingerprints(
        filter_by_instrument(readings_df, instrument), ROUTE_YEAR_KEY, content_columns
    )


def build_route_year_scope(route_years_df: DataFrame) -> Scope:
    """Build a scope matching the route-years in ``route_years_df``, including null routes."""
    return Scope(routes=route_years_df.select(*ROUTE_YEAR_KEY), null_is_route=True)


def replace_route_years(
    table: ParquetTable,
    df: DataFrame,
    fingerprints_df: DataFrame,
    scope: Scope,
    first_id: int = 1,
) -> int:
    """Replace the rows in ``scope`` with ``df``, assigning new ids, and record the processed reading fingerprints.

    Fingerprints are stored in a companion table. It is written last, so an interrupted load is retried on the next run.
    """
    rows_written = table.replace(
        table.with_new_ids(df, first_id), scope, add_columns=True
    )
    _fingerprint_table(table).replace(fingerprints_df, scope)
    return rows_written


def to_stored_schema(
    results_df: DataFrame,
    instrument: str,
    year: int | None = None,
    semester: int | None = None,
) -> DataFrame:
    """Project ``results_df`` onto the schema of the instrument's table, without assigning ids."""
    period_columns = {
        "semester": F.lit(semester).cast("int"),
        **({} if year is None else {"survey_year": F.lit(year)}),
    }
    with_period_df = results_df.withColumns(period_columns)
    return with_period_df.select(
        *(name for name in STORED_COLUMNS[instrument] if name in with_period_df.columns)
    )


def _fingerprint_table(table: ParquetTable) -> ParquetTable:
    return ParquetTable(table.spark, f"{table.path}_content_ledger", ["survey_year"])
