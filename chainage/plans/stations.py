"""Infer whether stations are in kilometres or decametres, and convert them to decametres.

The inventory is in decametres, but older roughness and pavement surveys are in kilometres, and
no column records the unit. Segments are at most about 100 m long, so a span below 1 indicates
kilometres. Without the conversion, a join to the inventory silently drops nearly all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import case_when, aliased_columns
from chainage.keys import PERIOD_KEY, ROUTE_KEY, STATIONS_PER_KM, Period
from chainage.operators.skew import skew_join
from chainage.session import collect_bounded
from chainage.sources.periods import MAX_PERIODS

StationScales = dict[Period, int | None]

_STATION_COLUMNS = ("from_sta", "to_sta")
_USABLE_SPAN = "IF(to_sta > from_sta, to_sta - from_sta, NULL)"
_MIN_SPAN = f"min({_USABLE_SPAN})"
_SCALE_SQL_TEMPLATE = (
    f"CASE WHEN {{0}} < 1 THEN {STATIONS_PER_KM} WHEN {{0}} >= 1 THEN 1 END"
)
_SCALE_SQL = _SCALE_SQL_TEMPLATE.format(_MIN_SPAN)

# Partial aggregates (per file, for example) that are sufficient to infer the unit of a whole period.
SPAN_AGGREGATES = {"min_span": _MIN_SPAN}


def station_units(survey: DataFrame) -> DataFrame:
    """Return each period's scale factor to decametres, with the supporting span statistics."""
    return (
        survey.groupBy(*PERIOD_KEY)
        .agg(
            *aliased_columns(
                min_span=f"try_cast({_MIN_SPAN} AS DECIMAL(12, 4))",
                sta_scale=_SCALE_SQL,
                short_rows=f"count_if({_USABLE_SPAN} < 1)",
                long_rows=f"count_if({_USABLE_SPAN} >= 1)",
                unusable_rows=f"count_if({_USABLE_SPAN} IS NULL)",
            )
        )
        .select("*", *aliased_columns(is_mixed="short_rows > 0 AND long_rows > 0"))
    )


def infer_station_scales(survey: DataFrame) -> StationScales:
    """Map each period to its scale factor, or to ``None`` if no row has a positive span.

    Pass complete periods: a subset of routes may give a different result.
    """
    return scales_from_summaries(
        survey.select(*PERIOD_KEY, *aliased_columns(min_span=_USABLE_SPAN))
    )


def scales_from_summaries(summaries: DataFrame) -> StationScales:
    """Compute the ``infer_station_scales`` result from partial ``SPAN_AGGREGATES`` that cover complete periods."""
    scales = summaries.groupBy(*PERIOD_KEY).agg(
        *aliased_columns(scale=_SCALE_SQL_TEMPLATE.format("min(min_span)"))
    )
    return {
        Period(year, semester): scale
        for year, semester, scale in collect_bounded(scales, MAX_PERIODS, "periods")
    }


def to_decametres_sql(station: str, scales: StationScales) -> str:
    """Build SQL that multiplies ``station`` by its period's scale, yielding null if the scale is unknown."""
    scale_cases = [
        (period.condition, scale) for period, scale in sorted(scales.items()) if scale
    ]
    return _times(station, case_when(scale_cases, "int(NULL)"))


def convert_to_decametres(
    survey: DataFrame, scales: StationScales | None = None
) -> DataFrame:
    """Convert stations to decametres per period. Stations with an unknown unit become null."""
    scales = infer_station_scales(survey) if scales is None else scales
    return survey.withColumns(
        {name: F.expr(to_decametres_sql(name, scales)) for name in _STATION_COLUMNS}
    )


def convert_to_decametres_by_route(survey: DataFrame) -> DataFrame:
    """Convert stations to decametres per route, for surveys that mix both units within a period."""
    kilometre_routes = (
        survey.groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(_scale=_SCALE_SQL))
        .filter("_scale > 1")
    )
    with_scale = skew_join(
        survey, kilometre_routes, ROUTE_KEY, "left", spread_by=["from_sta", "lane_code"]
    )
    converted_columns = {
        name: F.expr(_times(name, "coalesce(_scale, 1)")) for name in _STATION_COLUMNS
    }
    return with_scale.withColumns(converted_columns).select(*survey.columns)


def _times(station: str, scale: str) -> str:
    return f"{station} * CAST({scale} AS DECIMAL(3, 0))"
