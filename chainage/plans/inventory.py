"""Summaries of the road inventory: each route's length by width, lane layout and pavement.

Each summary has one row per period and route. Segments with a missing code or width count towards
``total_length`` but not towards any class.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chainage.functions.codes import (
    ASPHALT,
    LAYOUT_GROUPS,
    RIGID,
    UNPAVED,
    extract_lane_side,
    extract_province_id,
)
from chainage.functions.exact import from_ticks, scalar_to_ticks, to_ticks
from chainage.functions.expressions import aliased_columns, is_in, sum_where
from chainage.functions.grades import Band
from chainage.keys import ROUTE_KEY, SEGMENT_KEY, SEGMENT_START_KEY

# Upper limits of the width classes, and the minimum surface width of a standard road, in metres.
WIDTH_CLASS_LIMITS = (4.5, 6, 7, 8, 14)
STANDARD_WIDTH = 7

WIDTH_CLASSES = {
    **{
        f"width_cat_{number}": Band(low, high).holds("lane_width")
        for number, (low, high) in enumerate(
            zip((None, *WIDTH_CLASS_LIMITS), (*WIDTH_CLASS_LIMITS, None)), 1
        )
    },
    "sub_std_width": f"surf_width < {scalar_to_ticks(STANDARD_WIDTH)}",
    "std_width": f"surf_width >= {scalar_to_ticks(STANDARD_WIDTH)}",
}
LAYOUT_CLASSES = {
    f"road_type_{group}": is_in("road_type", codes)
    for group, codes in LAYOUT_GROUPS.items()
}
PAVEMENT_CLASSES = {
    "aspal": is_in("surf_type", ASPHALT),
    "rigid": is_in("surf_type", RIGID),
    "tanah": is_in("surf_type", UNPAVED),
}

_CODE_AGGREGATES = {"road_type": "max(road_type)", "surf_type": "max(surf_type)"}


def width_summary(inventory: DataFrame) -> DataFrame:
    """Return mean carriageway width, and length by width class and by standard or substandard width."""
    return length_by_width(measured_cross_sections(inventory))


def road_type_summary(inventory: DataFrame) -> DataFrame:
    """Return the length in each of the five lane layout groups."""
    return length_by_class(coded_segments(inventory), LAYOUT_CLASSES)


def pavement_summary(inventory: DataFrame) -> DataFrame:
    """Return the length of asphalt (``aspal``), rigid and unpaved (``tanah``) road."""
    return length_by_class(coded_segments(inventory), PAVEMENT_CLASSES)


def pavement_lane_summary(inventory: DataFrame) -> DataFrame:
    """Return ``pavement_summary`` in lane-kilometres, classifying each row by its own surface type."""
    return length_by_class(inventory, PAVEMENT_CLASSES)


def coded_segments(inventory: DataFrame) -> DataFrame:
    """Return each segment's lane layout and surface type, taking the highest code when lanes differ."""
    return merge_by_start_station(inventory, **_CODE_AGGREGATES)


def measured_cross_sections(inventory: DataFrame) -> DataFrame:
    """Return ``coded_segments`` with total lane width and surface width, in ticks.

    Both sides of an undivided road report the full surface width, so the two sides' surface widths
    are summed only when there is a median.
    """
    # Aggregate the left and right sides into one row to halve the shuffle. Any other side code gets its own row.
    is_right = f"{extract_lane_side()} <=> 'R'"
    sides = inventory.groupBy(
        *SEGMENT_KEY,
        *aliased_columns(sides=f"IF({is_right}, 'L', {extract_lane_side()})"),
    ).agg(
        *aliased_columns(
            lane_width=f"sum({to_ticks('lane_width')})",
            surface=to_ticks(f"max(IF({is_right}, NULL, surf_width))"),
            right_surface=to_ticks(f"max(IF({is_right}, surf_width, NULL))"),
            med_width="max(med_width)",
            segment_length="max(segment_length)",
            **_CODE_AGGREGATES,
        )
    )
    combined_width = "sum(coalesce(surface + right_surface, surface, right_surface))"
    return merge_by_start_station(
        sides,
        lane_width="sum(lane_width)",
        surf_width=f"IF(max(med_width) <> 0, {combined_width}, max(greatest(surface, right_surface)))",
        **_CODE_AGGREGATES,
    )


def merge_by_start_station(lanes: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate rows that share a start station into one segment, keeping the maximum ``segment_length``."""
    return lanes.groupBy(*SEGMENT_START_KEY).agg(
        *aliased_columns(segment_length="max(segment_length)", **aggregates)
    )


def length_by_width(cross_sections: DataFrame) -> DataFrame:
    """Compute ``width_summary`` from the output of ``measured_cross_sections``."""
    mean_width = from_ticks("try_divide(sum(double(lane_width) * length), sum(length))")
    return length_by_class(cross_sections, WIDTH_CLASSES, lane_width=mean_width)


def length_by_class(
    segments: DataFrame, classes: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Sum the length of the ``segments`` matching each class predicate, per period and route."""
    lengths = {
        name: from_ticks(sum_where("length", predicate))
        for name, predicate in classes.items()
    }
    return (
        segments.filter("linkid IS NOT NULL")
        .select("*", *aliased_columns(length=to_ticks("segment_length")))
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                prov_id=extract_province_id(),
                total_length=from_ticks(sum_where("length")),
                **aggregates,
                **lengths,
            )
        )
    )
