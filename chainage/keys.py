"""Grouping and join keys for survey data."""

from collections.abc import Iterable
from typing import NamedTuple

PERIOD_KEY = ["survey_year", "semester"]
ROUTE_KEY = [*PERIOD_KEY, "linkid"]
ROUTE_YEAR_KEY = ["survey_year", "linkid"]
SEGMENT_KEY = [*ROUTE_KEY, "from_sta", "to_sta"]
SEGMENT_START_KEY = [*ROUTE_KEY, "from_sta"]
LANE_KEY = [*ROUTE_KEY, "lane_code"]
LANE_START_KEY = [*LANE_KEY, "from_sta"]

# Stations are measured in decametres.
STATIONS_PER_KM = 100


class Period(NamedTuple):
    """The half-year in which a survey was conducted."""

    year: int
    semester: int

    def __str__(self) -> str:
        return f"{self.year}/{self.semester}"

    @property
    def condition(self) -> str:
        """SQL predicate matching the rows of this period."""
        return f"(survey_year = {self.year:d} AND semester = {self.semester:d})"


def move_period_last(key: Iterable[str]) -> list[str]:
    """Move the period columns to the end of ``key`` for faster sorting: Spark only has a fast path for the first column."""
    return sorted(key, key=lambda name: name in PERIOD_KEY)


def period_predicate(periods: Iterable[Period]) -> str:
    """Return a SQL predicate matching rows in any of ``periods``."""
    return f"({' OR '.join(period.condition for period in sorted(periods)) or 'false'})"
