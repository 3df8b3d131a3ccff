"""The condition report: how much of each route is in good, fair, poor and bad condition.

Column names follow the road agency's conventions. ``p_`` is paved and ``up_`` unpaved; ``mantap`` is
stable (good or fair) and ``tdk_mantap`` unstable (poor or bad); ``_km`` is a length and ``_psn``
its percentage of ``total_length``. Ungraded length is still included in the total.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainage.functions.codes import extract_province_id
from chainage.functions.exact import from_ticks, mean_from_ticks, to_ticks
from chainage.functions.expressions import aliased_columns, sum_where
from chainage.functions.grades import (
    GRADES,
    IRI_GRADING,
    STABLE_GRADES,
    UNSTABLE_GRADES,
    GradingRules,
)
from chainage.keys import PERIOD_KEY, ROUTE_KEY

LANE_RULES = ("mean", "max")

_BANDS = [f"{prefix}_{grade}" for prefix in ("p", "up") for grade in GRADES]
_GRADE_SETS = {
    **{grade: (grade,) for grade in GRADES},
    "mantap": STABLE_GRADES,
    "tdk_mantap": UNSTABLE_GRADES,
}
_SURFACE_SETS = {"p_": ("p",), "up_": ("up",), "": ("p", "up")}

# SQL for each of the report's 18 measures, as a sum over a subset of the eight base bands.
_MEASURES = {
    f"{surface_name}{grade_name}": " + ".join(
        f"{prefix}_{grade}" for prefix in prefixes for grade in grades
    )
    for surface_name, prefixes in _SURFACE_SETS.items()
    for grade_name, grades in _GRADE_SETS.items()
}

BAND_LENGTH_COLUMNS = [f"{band}_km" for band in _BANDS]
MARGINAL_LENGTH_COLUMNS = ["iri_marginal_p", "iri_marginal_up"]
LENGTH_COLUMNS = [f"{measure}_km" for measure in _MEASURES]
PERCENTAGE_COLUMNS = [
    *(f"{measure}_psn" for measure in _MEASURES),
    "up_tdk_mantap_psn_corrected",
]


@dataclass(frozen=True)
class ConditionIndex:
    """A condition index and its grading rules."""

    name: str
    grading: GradingRules


IRI = ConditionIndex("iri", IRI_GRADING)


def centreline_condition(
    segments_df: DataFrame,
    index: ConditionIndex = IRI,
    lane_rule: str = "mean",
    route_rule: str = "mean",
) -> DataFrame:
    """The report in kilometres of road, one row per period and route.

    ``segments`` have the index's count, total and maximum, as ``roughness.measured_segments`` and
    ``pavement.rated_intervals`` give them. A segment is graded on the mean or the maximum of its
    lanes (``lane_rule``); the route's own index is the mean or maximum over segments (``route_rule``).
    """
    if route_rule not in LANE_RULES:
        raise ValueError(f"the route rule is one of {LANE_RULES}, not {route_rule!r}")
    total_sql, count_sql = _segment_value_sql(index, lane_rule)
    segment_values_df = segments_df.select(
        *ROUTE_KEY,
        "surf_type",
        *aliased_columns(
            length=to_ticks("segment_length"), total=total_sql, n=count_sql
        ),
    )
    return _grade_routes(
        segment_values_df,
        ROUTE_KEY,
        index,
        f"{route_rule}({mean_from_ticks('total', 'n')})",
    )


def condition_by_lane_rule(
    segments_df: DataFrame, lane_rule: str, index: ConditionIndex = IRI
) -> DataFrame:
    """Run ``centreline_condition`` with the same rule for lanes and routes, so ``max`` reports the worst reading."""
    routes_df = centreline_condition(
        segments_df, index, lane_rule, route_rule=lane_rule
    )
    return routes_df.selectExpr(
        *ROUTE_KEY, f"'{lane_rule}' AS lane_rule", *routes_df.columns[len(ROUTE_KEY) :]
    )


def lane_condition(totals_df: DataFrame, index_name: str = "iri") -> DataFrame:
    """Build the condition report in lane-kilometres from the output of ``roughness.lane_totals``."""
    band_cols = {band: f"{index_name}_{band}" for band in _BANDS}
    mean_sql = mean_from_ticks(f"{index_name}_total", f"{index_name}_count")
    return _build_report(
        totals_df.select(
            *ROUTE_KEY, "length", *aliased_columns({index_name: mean_sql, **band_cols})
        ),
        ROUTE_KEY,
        index_name,
    )


def roll_up_condition(routes_df: DataFrame) -> DataFrame:
    """Aggregate the stable percentage and length-weighted roughness by work unit, office, province and network.

    ``routes_df`` is a roughness report with ``satker_ppk_id`` and ``balai_code``. Routes with unknown
    lengths are excluded; those with a null office or work unit form their own group.
    """
    org_levels_sql = (
        "stack(4, 'network', 'all', 'province', prov_id, 'office', string(balai_code),"
        " 'work_unit', satker_ppk_id) AS (org_level, org_unit)"
    )
    total_length_sql = from_ticks(f"sum({to_ticks('total_length')})")
    return (
        routes_df.filter("mantap_km IS NOT NULL")
        .selectExpr(*PERIOD_KEY, "total_length", "mantap_km", "iri", org_levels_sql)
        .groupBy(*PERIOD_KEY, "org_level", "org_unit")
        .agg(
            *aliased_columns(
                route_count="count(*)",
                total_length=total_length_sql,
                mantap_km="sum(mantap_km)",
                mantap_psn=f"100 * try_divide(sum(mantap_km), {total_length_sql})",
                iri=f"try_divide(sum(iri * total_length), {total_length_sql})",
            )
        )
    )


def _segment_value_sql(index: ConditionIndex, lane_rule: str) -> tuple[str, str]:
    """Return SQL for the numerator (in ticks) and denominator of a segment's index value."""
    if lane_rule == "mean":
        return f"{index.name}_total", f"{index.name}_count"
    if lane_rule == "max":
        return f"{index.name}_max", "1L"
    raise ValueError(f"the lane rule is one of {LANE_RULES}, not {lane_rule!r}")


def _grade_routes(
    segment_values_df: DataFrame,
    key: Sequence[str],
    index: ConditionIndex,
    route_value_sql: str,
) -> DataFrame:
    band_predicates, marginal_predicates = {}, {}
    for prefix, surface in index.grading.by_prefix.items():
        for grade, band in surface.by_grade.items():
            band_predicates[f"{prefix}_{grade}"] = (
                f"{surface.applies} AND {band.holds('total', 'n')}"
            )
        if surface.marginal:
            marginal_predicates[f"iri_marginal_{prefix}"] = (
                f"{surface.applies} AND {surface.marginal.holds('total', 'n')}"
            )
    length_aggs = {
        name: sum_where("length", predicate)
        for name, predicate in {**band_predicates, **marginal_predicates}.items()
    }
    totals_df = segment_values_df.groupBy(*key).agg(
        *aliased_columns(
            {index.name: route_value_sql, **length_aggs}, length=sum_where("length")
        )
    )
    return _build_report(totals_df, key, index.name, list(marginal_predicates))


def _build_report(
    totals_df: DataFrame,
    key: Sequence[str],
    index_name: str,
    marginal_cols: Sequence[str] = (),
) -> DataFrame:
    """Derive all lengths and percentages from a route's ``length`` and eight band lengths, given in ticks."""

    def percentage_sql(length_sql: str) -> str:
        return f"try_divide(100D * ({length_sql}), length)"

    columns = {
        "prov_id": extract_province_id(),
        index_name: index_name,
        "total_length": from_ticks("length"),
    }
    columns |= {
        f"{measure}_km": from_ticks(length_sql)
        for measure, length_sql in _MEASURES.items()
    }
    columns |= {name: from_ticks(name) for name in marginal_cols}
    columns |= {
        f"{measure}_psn": percentage_sql(length_sql)
        for measure, length_sql in _MEASURES.items()
    }
    # Published reports double-count unpaved "poor" here and omit "bad". Keep that figure under the original
    # column name so the time series stays comparable, and put the correct value in a separate column.
    columns["up_tdk_mantap_psn_corrected"] = columns["up_tdk_mantap_psn"]
    columns["up_tdk_mantap_psn"] = percentage_sql("2 * up_poor")
    return totals_df.select(*key, *aliased_columns(columns))
