"""Join roughness readings to inventory lanes and segments.

A *pair* is an inventory row and a reading with the same period, route, lane and start station.
A reading has two indexes, the measured ``iri`` and the budget programme's ``iri_pok``, and only forms
pairs if ``iri`` is not null. Both sides may have duplicate keys, so each is pre-aggregated to counts
and totals, which are multiplied to avoid a many-to-many join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.exact import mean_from_ticks, to_ticks
from chainage.functions.expressions import aliased_columns, sum_where
from chainage.functions.grades import IRI_GRADING, GradingRules
from chainage.keys import ROUTE_KEY, SEGMENT_KEY, SEGMENT_START_KEY, move_period_last
from chainage.operators.lanes import LANE_SET, unpivot_lanes, pivot_lanes
from chainage.plans.stations import (
    StationScales,
    to_decametres_sql,
    convert_to_decametres,
)
from chainage.session import materialize

# The join key, as columns that both surveys can be bucketed by.
ALIGNMENT_KEY = ["linkid", "aligned_station", "aligned_period", "aligned_lanes"]


class _LaneAggregates(NamedTuple):
    """Per-lane aggregate expressions for inventory rows and readings, and the post-join aggregates built on them."""

    lane: dict[str, str]
    reading: dict[str, str]
    merged: dict[str, str]


def measured_segments(
    inventory: DataFrame,
    roughness: DataFrame,
    indexes: Sequence[str] = ("iri",),
    scales: StationScales | None = None,
) -> DataFrame:
    """Return one row per inventory segment that has pairs, with their maximum ``surf_type`` and ``segment_length``.

    ``<index>_count``, ``_total`` and ``_max`` are aggregated over the pairs, with values in ticks. If
    ``roughness`` is a subset of the routes, pass station ``scales`` inferred from the complete periods.
    """
    return _join_and_merge_lanes(
        inventory, roughness, indexes, scales, SEGMENT_KEY, _segment_aggregates(indexes)
    )


def lane_totals(
    inventory: DataFrame,
    roughness: DataFrame,
    indexes: Sequence[str] = ("iri",),
    scales: StationScales | None = None,
    grading: GradingRules = IRI_GRADING,
) -> DataFrame:
    """Return the total ``length`` of pairs per period and route, in ticks, grading each pair individually.

    The length is broken down into columns such as ``iri_p_good``; ``<index>_count`` and ``_total`` give the mean.
    """
    return _join_and_merge_lanes(
        inventory,
        roughness,
        indexes,
        scales,
        ROUTE_KEY,
        _lane_aggregates(indexes, grading),
    )


def segments_and_lane_totals(
    inventory: DataFrame,
    roughness: DataFrame,
    indexes: Sequence[str],
    scales: StationScales,
    grading: GradingRules,
) -> tuple[DataFrame, DataFrame]:
    """Compute ``measured_segments`` (materialized) and ``lane_totals`` from a single join of the surveys."""
    lane_aggs = _lane_aggregates(indexes, grading)
    combined_aggs = _LaneAggregates(
        *(left | right for left, right in zip(_segment_aggregates(indexes), lane_aggs))
    )
    segments = materialize(
        _join_and_merge_lanes(
            inventory, roughness, indexes, scales, SEGMENT_KEY, combined_aggs
        )
    )
    return segments, segments.groupBy(*ROUTE_KEY).agg(
        *aliased_columns({name: f"sum({name})" for name in lane_aggs.merged})
    )


def grade_segments(
    segments: DataFrame, grading: GradingRules = IRI_GRADING, **extra_columns: str
) -> DataFrame:
    """Compute the mean ``iri``, ``grade`` and any ``extra_columns`` for each row of ``measured_segments``."""
    return segments.select(
        *SEGMENT_KEY,
        *aliased_columns(
            pair_count="iri_count", iri=mean_from_ticks("iri_total", "iri_count")
        ),
        "surf_type",
        "segment_length",
        *aliased_columns(
            grade=grading.grade("iri_total", "iri_count"), **extra_columns
        ),
    )


def segment_condition(
    inventory: DataFrame, roughness: DataFrame, grading: GradingRules = IRI_GRADING
) -> DataFrame:
    """Return every measured inventory segment with its mean roughness and grade, the base dataset for planning."""
    return grade_segments(measured_segments(inventory, roughness), grading)


def with_alignment_key(
    survey: DataFrame, scales: StationScales | None = None
) -> DataFrame:
    """Add the ``ALIGNMENT_KEY`` columns to the inventory or, given its ``scales``, to the roughness survey.

    When both surveys have these columns they are the join key, which avoids a shuffle if both are bucketed by them.
    """
    station = (
        "from_sta"
        if scales is None
        else f"try_cast({to_decametres_sql('from_sta', scales)} AS DECIMAL(12, 4))"
    )
    key_exprs = station, "shiftleft(bigint(survey_year), 32) + semester", LANE_SET
    return survey.select("*", *aliased_columns(dict(zip(ALIGNMENT_KEY[1:], key_exprs))))


def _segment_aggregates(indexes: Sequence[str]) -> _LaneAggregates:
    lane_aggs = {"surf_type": "max(surf_type)", "segment_length": "max(segment_length)"}
    reading_aggs = {f"{index}_max": f"max({index})" for index in indexes}
    return _LaneAggregates(
        lane_aggs,
        reading_aggs,
        {
            **lane_aggs,
            **_pair_aggregates(indexes),
            **{name: f"max({name})" for name in reading_aggs},
        },
    )


def _lane_aggregates(indexes: Sequence[str], grading: GradingRules) -> _LaneAggregates:
    length = to_ticks("segment_length")
    lane_aggs = {"length": f"sum({length})"}
    reading_aggs = {}
    merged_aggs = {
        "length": sum_where("length * iri_count"),
        **_pair_aggregates(indexes),
    }

    def register_cumulative_count(index: str, limit: int) -> str:
        name = f"{index}_up_to_{limit}".replace("-", "minus_")
        reading_aggs[name] = f"count_if({index} <= {limit})"
        return name

    for prefix, bands in grading.by_prefix.items():
        lane_aggs[f"{prefix}_length"] = f"sum(IF({bands.applies}, {length}, NULL))"
        for grade, band in bands.by_grade.items():
            lower_bound, upper_bound = band.tick_range
            for index in indexes:
                upper_count = (
                    f"{index}_count"
                    if upper_bound is None
                    else register_cumulative_count(index, upper_bound)
                )
                lower_count = (
                    0
                    if lower_bound is None
                    else register_cumulative_count(index, lower_bound)
                )
                merged_aggs[f"{index}_{prefix}_{grade}"] = sum_where(
                    f"{prefix}_length * greatest({upper_count} - {lower_count}, 0)"
                )
    return _LaneAggregates(lane_aggs, reading_aggs, merged_aggs)


def _join_and_merge_lanes(
    inventory: DataFrame,
    roughness: DataFrame,
    indexes: Sequence[str],
    scales: StationScales | None,
    group_by: Sequence[str],
    aggregates: _LaneAggregates,
) -> DataFrame:
    """Join the two surveys by lane and aggregate the matched lanes to the segment or route key in ``group_by``."""
    lane_aggs = {"lane_rows": "count(*)", **aggregates.lane}
    reading_aggs = {"iri_count": "count(iri)", **aggregates.reading}
    for index in indexes:
        reading_aggs |= {
            f"{index}_count": f"count({index})",
            f"{index}_total": f"sum({index})",
        }

    if set(ALIGNMENT_KEY) <= set(inventory.columns) & set(roughness.columns):
        *join_key, lane_set = ALIGNMENT_KEY
    else:
        join_key = move_period_last(SEGMENT_START_KEY)
        lane_set = LANE_SET
        roughness = convert_to_decametres(roughness, scales)
    readings = roughness.filter("iri IS NOT NULL").withColumns(
        {index: F.expr(to_ticks(index)) for index in indexes}
    )
    lanes = pivot_lanes(
        inventory, list(dict.fromkeys([*join_key, *SEGMENT_KEY])), lane_aggs, lane_set
    )
    # Force a sort-merge join: surveys compress so well that Spark's file-size estimate would broadcast millions of readings.
    joined = lanes.join(
        pivot_lanes(readings, join_key, reading_aggs, lane_set).hint("merge"),
        [*join_key, "lane_set"],
    )
    matched = unpivot_lanes(joined, SEGMENT_KEY, [*lane_aggs, *reading_aggs]).filter(
        "lane_rows > 0 AND iri_count > 0"
    )
    return matched.groupBy(*group_by).agg(*aliased_columns(aggregates.merged))


def _pair_aggregates(indexes: Sequence[str]) -> dict[str, str]:
    """Build aggregates over matched lanes, counting each reading once per matching inventory row."""
    return {
        name: f"sum({name} * lane_rows)"
        for index in indexes
        for name in (f"{index}_count", f"{index}_total")
    }
