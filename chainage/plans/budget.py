"""Transformations for the works budget (POK), which each work unit revises several times a year."""

from pyspark.sql import DataFrame

from chainage.functions.expressions import is_finite, aliased_columns
from chainage.keys import STATIONS_PER_KM
from chainage.operators.skew import skew_join

BUDGET_COLUMNS = [
    "linkid",
    "comp_name",
    "budget_year",
    "start_ind",
    "end_ind",
    "x_startpoint",
    "y_startpoint",
    "x_endpoint",
    "y_endpoint",
]

_NULL_REVISION_RANK = 2**31


def keep_latest_revision(budget_df: DataFrame) -> DataFrame:
    """Return all lines of each work unit's highest revision, across budget years.

    A null revision number ranks highest, and lines with a null work unit are grouped as one unit.
    """
    unit_key = ["_has_unit", "_unit"]
    lines_df = budget_df.select(
        *BUDGET_COLUMNS,
        *aliased_columns(
            _has_unit="satker_code IS NOT NULL",
            _unit="coalesce(satker_code, '')",
            _revision=f"coalesce(pok_status, {_NULL_REVISION_RANK}L)",
        ),
    )
    latest_revisions_df = lines_df.groupBy(*unit_key).agg(
        *aliased_columns(_revision="max(_revision)")
    )
    salt_cols = ["linkid", "budget_year", "start_ind", "end_ind"]
    return skew_join(
        lines_df,
        latest_revisions_df,
        [*unit_key, "_revision"],
        "left_semi",
        spread_by=salt_cols,
    ).select(*BUDGET_COLUMNS)


def budgeted_stretches(lines_df: DataFrame) -> DataFrame:
    """Return the distinct station ranges referenced by budget lines, with their ``line_count``.

    Lines that overflow the station type (a million kilometres) are reported as a range with null stations.
    """
    start, end = (
        f"try_cast({name} * {STATIONS_PER_KM} AS DECIMAL(12, 4))"
        for name in ("start_ind", "end_ind")
    )
    lower_bound, upper_bound = (
        f"nvl2(_start + _end, {func}(_start, _end), NULL)"
        for func in ("least", "greatest")
    )
    return (
        lines_df.filter("linkid IS NOT NULL AND budget_year IS NOT NULL")
        .filter(f"{is_finite('start_ind')} AND {is_finite('end_ind')}")
        .select("linkid", "budget_year", *aliased_columns(_start=start, _end=end))
        .groupBy(
            "linkid",
            "budget_year",
            *aliased_columns(from_sta=lower_bound, to_sta=upper_bound),
        )
        .agg(*aliased_columns(line_count="count(*)"))
    )
