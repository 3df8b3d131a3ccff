"""Correcting the stored condition marts after a change of rules, with a report of what changed."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from chainage.functions.expressions import case_when, create_local_df, aliased_columns
from chainage.jobs.mart_definitions import (
    INVENTORY,
    MARTS,
    Mart,
    MartOptions,
    select_marts,
)
from chainage.jobs.marts import MartRun, WriteMode
from chainage.operators.scope import EVERYTHING
from chainage.plans.condition import BAND_LENGTH_COLUMNS
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.folder import Folder

# A value counts as changed when the absolute difference exceeds this tolerance.
TOLERANCE = 1e-6

_UNFINISHED = "_unfinished_backfill.json"
# Join key for the comparison. Yearly rows use semester 0 so that they match regardless of their source semester.
_KEY = ["mart", "survey_year", "semester", "linkid"]
_COMPARED = ["total_length", "index", "mantap_psn", *BAND_LENGTH_COLUMNS]
_REPORTED = ["total_length", "index", "poor_km", "mantap_psn"]
_VALUES = [*_COMPARED, "poor_km"]


def change_report_table(warehouse: Warehouse) -> ParquetTable:
    """Return the last backfill's report table, with each row's ``change_kind`` and main ``old_``/``new_`` metrics."""
    return warehouse.table("mart_changes", ["survey_year"], rebalance=True)


def backfill_marts(
    data: SurveyData,
    warehouse: Warehouse,
    select: str | Iterable[str],
    options: MartOptions,
) -> DataFrame:
    """Recompute all years of the selected condition marts under ``options``, and return the ``change_report``.

    A base mart and its official-length mart are always corrected together. Rows without a new result
    are deleted. A row's ``change_kind`` is ``added``, ``removed``, ``changed`` or ``kept``; its ``index`` is
    the mart's roughness or pavement index, and its ``semester`` is null in a yearly mart.

    The old values are set aside first. A run that follows a stopped one uses those, so the report still
    compares with the marts as they were before either.
    """
    marts = _select_condition_marts(select)
    mart_names = [mart.name for mart in marts]
    state_folder = Folder(warehouse.spark, warehouse.root)
    snapshot_table = warehouse.table(
        "mart_values_before_backfill", ["survey_year"], rebalance=True
    )
    if state_folder.read_note(_UNFINISHED) != mart_names:
        snapshot_table.overwrite(_read_stored_values(warehouse, marts))
        state_folder.write_note(_UNFINISHED, mart_names)

    write_plan = {mart.survey: (EVERYTHING, WriteMode.OVERWRITE) for mart in marts}
    MartRun(data, warehouse, options).build(marts, write_plan).checked()
    change_report_table(warehouse).overwrite(
        _changes(snapshot_table.read(), _read_stored_values(warehouse, marts))
    )
    state_folder.write_note(_UNFINISHED, None)
    return change_report_table(warehouse).read()


def _select_condition_marts(select: str | Iterable[str]) -> list[Mart]:
    base_marts = {
        _get_base_mart(mart)
        for mart in select_marts(select)
        if mart.survey != INVENTORY
    }
    if not base_marts:
        raise ValueError("only condition marts have rules to backfill")
    return [mart for mart in MARTS.values() if _get_base_mart(mart) in base_marts]


def _get_base_mart(mart: Mart) -> Mart:
    return MARTS.get(mart.source, mart)


def _read_stored_values(warehouse: Warehouse, marts: list[Mart]) -> DataFrame:
    schema = f"mart string, survey_year int, semester int, linkid string, {' double, '.join(_VALUES)} double"
    mart_dfs = [create_local_df(warehouse.spark, [], schema)]
    for mart in marts:
        if mart.table(warehouse).exists():
            semester_expr = "0" if mart.is_yearly else "semester"
            overrides = {
                "mart": f"'{mart.name}'",
                "semester": semester_expr,
                "index": _get_base_mart(mart).index,
            }
            mart_dfs.append(
                mart.table(warehouse)
                .read()
                .selectExpr(*(overrides.get(name, name) for name in [*_KEY, *_VALUES]))
            )
    return reduce(DataFrame.union, mart_dfs)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    values_struct = f"struct({', '.join(_VALUES)})"
    is_changed = " OR ".join(
        f"coalesce(abs(old.{name} - new.{name}) > {TOLERANCE}D, NOT old.{name} <=> new.{name})"
        for name in _COMPARED
    )
    change_kind = case_when(
        [
            ("old IS NULL", "'added'"),
            ("new IS NULL", "'removed'"),
            (is_changed, "'changed'"),
        ],
        "'kept'",
    )
    report_columns = {
        f"{side}_{name}": f"{side}.{name}"
        for name in _REPORTED
        for side in ("old", "new")
    }
    return (
        before.select(*_KEY, *aliased_columns(old=values_struct))
        .join(after.select(*_KEY, *aliased_columns(new=values_struct)), _KEY, "full")
        .select(*_KEY, *aliased_columns(change_kind=change_kind, **report_columns))
        .replace(0, None, "semester")
    )
