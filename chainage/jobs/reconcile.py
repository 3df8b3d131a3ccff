"""Reconcile stored deflections against the current readings and coefficients, and repair mismatches.

Timestamps are unreliable for change detection: readings can be corrected without a new timestamp, and coefficient
changes never update them. Instead, each *unit* (one instrument, year and route) is fingerprinted on both sides.
Only units whose fingerprints differ are joined and compared row by row.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.jobs.deflection import (
    to_stored_schema,
    compute_reading_fingerprints,
    replace_route_years,
    build_route_year_scope,
)
from chainage.keys import ROUTE_YEAR_KEY
from chainage.operators.fingerprints import find_changed_groups, compute_fingerprints
from chainage.operators.skew import skew_join
from chainage.plans.deflection import (
    STATION_KEY,
    STANDARD_LOAD,
    correct_deflections,
    get_instrument,
)
from chainage.plans.reconciliation import (
    Tolerances,
    mark_all_unchanged,
    align_to_schema,
    compare_rows,
)
from chainage.session import materialize, run_concurrently
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.coefficients import Coefficients
from chainage.sources.schemas import require_columns

log = logging.getLogger(__name__)


def findings_table(warehouse: Warehouse) -> ParquetTable:
    """Return the default table for the findings of the latest reconciliation."""
    return warehouse.route_table("deflection_findings", ["survey_year"])


def reconcile_deflections(
    tables: Mapping[str, ParquetTable],
    readings: DataFrame,
    coefficients: Coefficients,
    findings: ParquetTable,
    tolerances: Tolerances = Tolerances(),
    repair: bool = True,
    standard_load: float = STANDARD_LOAD,
    location: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Compare the per-instrument ``tables`` with recomputed results, then write and return the ``findings``.

    Each reading on either side produces a row with its ``instrument`` and the columns of ``compare_rows``. A unit
    is flagged ``needs_repair`` if any of its rows is not ``kept``. With ``repair``, flagged units are fully
    replaced with new ids, or deleted if they have no result, and their findings are marked ``repaired``. Their
    semester is preserved, and other units are left unchanged. ``old_d0`` and ``new_d0`` are the stored values
    before and after the run.

    Findings are written first, so they are available even if the repair fails. Rerunning completes the repair.
    """
    require_columns(readings, ["objectid"], "the deflection survey")

    def build_reconciler(instrument: str) -> _DeflectionReconciler:
        expected_df = correct_deflections(
            readings, instrument, coefficients, standard_load, location
        )
        return _DeflectionReconciler(
            instrument,
            tables[instrument],
            to_stored_schema(expected_df, instrument),
            tolerances,
        )

    reconcilers = run_concurrently(readings.sparkSession, build_reconciler, tables)
    findings_df = reduce(
        DataFrame.unionByName, (reconciler.findings() for reconciler in reconcilers)
    )
    findings.overwrite(
        findings_df.select("*", *aliased_columns(repaired="false", new_d0="old_d0"))
    )

    to_repair = [
        reconciler
        for reconciler in reconcilers
        if repair and not reconciler.faulty.routes.isEmpty()
    ]
    if to_repair:
        run_concurrently(
            readings.sparkSession,
            lambda reconciler: reconciler.repair(readings),
            to_repair,
        )
        repaired_columns = {"repaired": F.lit(True), "new_d0": F.col("expected_d0")}
        findings.replace_where(
            findings.read().filter("needs_repair").withColumns(repaired_columns),
            "needs_repair",
        )
    return findings.read()


class _DeflectionReconciler:
    """Compares one instrument's stored ``table`` with the recomputed rows in ``expected_df``."""

    def __init__(
        self,
        instrument: str,
        table: ParquetTable,
        expected_df: DataFrame,
        tolerances: Tolerances,
    ):
        self._kind = get_instrument(instrument)
        self._table = table
        self._results = materialize(expected_df.drop("semester"))
        self._stored = align_to_schema(
            table.read() if table.exists() else expected_df.limit(0), expected_df
        )

        sides = self._stored.drop("semester"), align_to_schema(
            self._results, self._results
        )
        fingerprints = (
            compute_fingerprints(side, ROUTE_YEAR_KEY, side.columns) for side in sides
        )
        self._suspect = build_route_year_scope(
            materialize(find_changed_groups(*fingerprints, ROUTE_YEAR_KEY))
        )
        self._compared = materialize(
            compare_rows(*map(self._suspect.select, sides), self._kind, tolerances)
        )
        mismatches_df = self._compared.filter("finding <> 'kept'")
        self.faulty = build_route_year_scope(
            materialize(mismatches_df.select(*ROUTE_YEAR_KEY).distinct())
        )

    def findings(self) -> DataFrame:
        valid_df = mark_all_unchanged(
            self._suspect.exclude(self._stored), self._kind
        ).union(self.faulty.exclude(self._compared))
        parts = [(valid_df, False), (self.faulty.select(self._compared), True)]
        flagged_dfs = (
            df.withColumn("needs_repair", F.lit(needs_repair))
            for df, needs_repair in parts
        )
        return reduce(DataFrame.union, flagged_dfs).withColumn(
            "instrument", F.lit(self._kind.name)
        )

    def repair(self, readings: DataFrame) -> None:
        unit_key = {"unit": f"struct({', '.join(ROUTE_YEAR_KEY)})"}
        semesters_df = (
            self.faulty.select(self._stored)
            .groupBy(*aliased_columns(unit_key))
            .agg(*aliased_columns(semester="max(semester)"))
        )
        expected_df = self.faulty.select(self._results).select(
            "*", *aliased_columns(unit_key)
        )
        repaired_df = skew_join(
            expected_df, semesters_df, ["unit"], "left", spread_by=["source_id"]
        ).select(*self._stored.columns)
        fingerprints_df = compute_reading_fingerprints(
            self.faulty.select(readings), self._kind.name
        )
        rows_written = replace_route_years(
            self._table, repaired_df, fingerprints_df, self.faulty
        )
        log.info(
            "repaired the %s deflections with %d rows", self._kind.name, rows_written
        )
