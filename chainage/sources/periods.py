"""Helpers for listing and reading survey periods."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chainage.errors import MissingPeriodError
from chainage.keys import PERIOD_KEY, Period
from chainage.operators.scope import Scope
from chainage.session import collect_bounded, run_concurrently

# Maps each periodic survey to the name prefix of its per-period tables.
SURVEY_PREFIXES = {
    "road_inventory": "RNI",
    "roughness": "ROUGHNESS",
    "pavement_condition": "PCI",
}

# There are two periods a year, so exceeding this limit means that the period columns are corrupt.
MAX_PERIODS = 10_000

FIRST_INVENTORY_YEAR = 2019


def list_periods(survey_df: DataFrame) -> list[Period]:
    """List the distinct periods in ``survey_df``, oldest first."""
    period_rows = collect_bounded(
        survey_df.select(*PERIOD_KEY).distinct(), MAX_PERIODS, "periods"
    )
    return sorted(Period(*row) for row in period_rows)


def require_period(survey_df: DataFrame, scope: Scope, description: str) -> None:
    """Raise if ``scope`` specifies a year or period for which ``survey_df`` has no rows."""
    if scope.names_period and scope.with_all_routes().select(survey_df).isEmpty():
        period_label = "/".join(
            "any" if part is None else str(part)
            for part in (scope.year, scope.semester)
        )
        raise MissingPeriodError(f"{description} has no rows in period {period_label}")


def read_period(
    survey_df: DataFrame, year: int, semester: int, description: str = "the survey"
) -> DataFrame:
    """Filter a survey to one period. Raise if that period has no rows."""
    scope = Scope(year, semester)
    require_period(survey_df, scope, description)
    return scope.select(survey_df)


def get_latest_period(periods: Iterable[Period], year: int) -> Period:
    """Return the latest inventory period from ``FIRST_INVENTORY_YEAR`` through ``year``. Raise if there is none."""
    eligible_periods = [
        period for period in periods if FIRST_INVENTORY_YEAR <= period.year <= year
    ]
    if not eligible_periods:
        raise MissingPeriodError(
            f"there is no inventory from {FIRST_INVENTORY_YEAR} to {year}"
        )
    return max(eligible_periods)


def period_table_name(survey: str, period: Period) -> str:
    """Return the name of a survey's per-period table, such as ``RNI_2_2025``."""
    return f"{SURVEY_PREFIXES[survey]}_{period.semester}_{period.year}"


def list_non_empty_periods(
    survey_df: DataFrame, periods: Iterable[Period]
) -> list[Period]:
    """Filter a short list of ``periods`` to those with rows, oldest first. Without semesters, match on year only."""
    periods = sorted(periods)
    empty_flags = run_concurrently(
        survey_df.sparkSession,
        lambda period: Scope(*period).select(survey_df).isEmpty(),
        periods,
    )
    return [period for period, is_empty in zip(periods, empty_flags) if not is_empty]
