"""Data quality checks on the surveys: availability, completeness and changes between periods."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from chainage.errors import MissingPeriodError
from chainage.functions.exact import from_ticks, to_ticks
from chainage.functions.expressions import (
    nested_literal,
    aliased_columns,
    partition_by,
    sum_where,
)
from chainage.keys import (
    LANE_KEY,
    LANE_START_KEY,
    PERIOD_KEY,
    ROUTE_KEY,
    SEGMENT_START_KEY,
    Period,
)
from chainage.operators.lanes import unpivot_lanes, pivot_lanes
from chainage.operators.ordered import with_running_sums
from chainage.operators.skew import skew_join
from chainage.plans.inventory import merge_by_start_station
from chainage.plans.network import is_active_sql
from chainage.plans.pavement import join_contained_ratings
from chainage.plans.stations import convert_to_decametres
from chainage.session import materialize

_ORDER_BY_PERIOD = f"ORDER BY {', '.join(PERIOD_KEY)}"
_TRACKED_COLUMNS = ("surf_type", "road_type", "surf_width")


def union_surveys(surveys: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with matching columns, tagging each row with its ``survey`` name."""
    return reduce(
        DataFrame.unionByName,
        (df.selectExpr(f"'{name}' AS survey", "*") for name, df in surveys.items()),
    )


def summarise_periods(surveys: Mapping[str, DataFrame]) -> DataFrame:
    """Return each survey's periods with their sequence number, counts and last update; raise if there are none."""
    combined_df = union_surveys(
        {name: df.select(*ROUTE_KEY, "update_date") for name, df in surveys.items()}
    )
    if combined_df.select("survey").isEmpty():
        raise MissingPeriodError(f"there is no period in {', '.join(surveys)}")
    return (
        combined_df.groupBy("survey", *PERIOD_KEY)
        .agg(
            *aliased_columns(
                row_count="count(*)",
                route_count="count(DISTINCT linkid)",
                last_update="max(update_date)",
            )
        )
        .selectExpr(
            "survey",
            *PERIOD_KEY,
            f"row_number() OVER (PARTITION BY survey {_ORDER_BY_PERIOD}) AS period_no",
            "row_count",
            "route_count",
            "last_update",
            f"max(survey = 'road_inventory') OVER ({partition_by(PERIOD_KEY)}) AS has_inventory",
        )
    )


def roughness_coverage(inventory_df: DataFrame, roughness_df: DataFrame) -> DataFrame:
    """Count matched inventory rows and unmatched roughness readings per period and route.

    The condition marts only include matched rows. A drop in ``coverage`` from the route's previous
    period indicates that a survey was loaded in a different unit or on a different station grid.
    """
    # Rows with a null lane code must still be counted, so treat them like rows with a null station.
    location_cols = [
        *ROUTE_KEY,
        "coalesce(lane_code, '') AS lane_code",
        "IF(lane_code IS NULL, NULL, from_sta) AS from_sta",
    ]
    lanes_df = inventory_df.selectExpr(
        *location_cols, "1 AS lane_rows", "0 AS readings"
    )
    readings_df = convert_to_decametres(roughness_df).selectExpr(
        *location_cols, "0 AS lane_rows", "int(iri IS NOT NULL) AS readings"
    )
    count_aggs = {"lane_rows": "sum(lane_rows)", "readings": "sum(readings)"}
    pivoted_df = pivot_lanes(
        lanes_df.unionByName(readings_df).filter("linkid IS NOT NULL"),
        SEGMENT_START_KEY,
        count_aggs,
    )
    is_matched = "(lane_rows > 0 AND readings > 0 AND from_sta IS NOT NULL)"
    return (
        unpivot_lanes(pivoted_df, SEGMENT_START_KEY, count_aggs)
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                lane_rows="sum(lane_rows)",
                matched_rows=sum_where("lane_rows", is_matched),
                readings="sum(readings)",
                orphan_readings=sum_where("readings", f"NOT {is_matched}"),
            )
        )
        .select("*", *aliased_columns(coverage="try_divide(matched_rows, lane_rows)"))
        .select(
            "*", *aliased_columns(previous_coverage=_previous_period_sql("coverage"))
        )
    )


def pavement_coverage(inventory_df: DataFrame, pavement_df: DataFrame) -> DataFrame:
    """Per period and route, how many pavement ratings reach the condition marts.

    The rest straddle two segments, lie off the inventory, or are on a lane that it does not know.
    """
    ratings_df = pavement_df.filter(
        "linkid IS NOT NULL AND pci IS NOT NULL"
    ).selectExpr(*ROUTE_KEY, "1L AS ratings")
    matched_df = (
        join_contained_ratings(inventory_df, pavement_df)
        .groupBy(*LANE_START_KEY, "to_sta")
        .agg(*aliased_columns(placed_ratings="max(pci_count)"))
    )
    return (
        ratings_df.unionByName(matched_df, allowMissingColumns=True)
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                ratings="sum(ratings)", placed_ratings=sum_where("placed_ratings")
            )
        )
        .select("*", *aliased_columns(coverage="placed_ratings / ratings"))
    )


def find_gaps_and_overlaps(inventory_df: DataFrame) -> DataFrame:
    """Find the intervals of each lane covered by no inventory row or by more than one.

    Uses a sweep line: each row increments the coverage depth at its start and decrements it at its
    end. The deltas of contiguous rows cancel out, so only stations where the depth changes are sorted.
    """
    endpoints_df = inventory_df.filter(
        "linkid IS NOT NULL AND from_sta < to_sta"
    ).selectExpr(*LANE_KEY, "stack(2, from_sta, 1, to_sta, -1) AS (sta, step)")
    station_key = [*ROUTE_KEY, "sta"]
    delta_agg = {"step": "sum(step)"}
    deltas_df = unpivot_lanes(
        pivot_lanes(endpoints_df, station_key, delta_agg), station_key, delta_agg
    ).filter("step <> 0")
    depths_df = with_running_sums(
        deltas_df, LANE_KEY, ["sta"], {"depth": "step"}
    ).select(
        "*", *aliased_columns(turns="int(least(depth, 2) <> least(depth - step, 2))")
    )
    # Emit each station twice: once for the interval after it and once to close the interval before it.
    adjacent_intervals_sql = (
        "stack(2, stretch, depth, stretch - turns, depth - step) AS (stretch, depth)"
    )
    return (
        with_running_sums(
            materialize(depths_df), LANE_KEY, ["sta"], {"stretch": "turns"}
        )
        .selectExpr(*LANE_KEY, "sta", adjacent_intervals_sql)
        .filter("depth <> 1")
        .groupBy(*LANE_KEY, "stretch")
        .agg(
            *aliased_columns(
                from_sta="min(sta)",
                to_sta="max(sta)",
                finding="IF(max(depth) = 0, 'gap', 'overlap')",
                max_depth="max(depth)",
            )
        )
        .filter("from_sta < to_sta")
        .drop("stretch")
    )


def detect_inventory_changes(inventory_df: DataFrame) -> DataFrame:
    """Return the segments added, removed or changed since the route's previous inventory."""
    valid_df = inventory_df.filter("linkid IS NOT NULL AND from_sta IS NOT NULL")
    segments_df = valid_df.groupBy(*SEGMENT_START_KEY).agg(
        *aliased_columns({name: f"max({name})" for name in _TRACKED_COLUMNS})
    )

    # Each period of a route is the new side of one comparison and the old side of the next.
    previous_period_exprs = {
        "old_year": _previous_period_sql("survey_year"),
        "old_semester": _previous_period_sql("semester"),
    }
    comparison_key = ["new_year", "new_semester", "old_year", "old_semester"]
    comparison_periods_df = (
        valid_df.select(*ROUTE_KEY)
        .distinct()
        .select(
            "linkid",
            *aliased_columns(
                previous_period_exprs, new_year="survey_year", new_semester="semester"
            ),
        )
        .filter("old_year IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, true, new_year, new_semester, false, old_year, old_semester)"
            " AS (is_new, survey_year, semester)",
        )
    )

    value_aggs = {}
    for name in _TRACKED_COLUMNS:
        value_aggs |= {
            f"old_{name}": f"max(IF(is_new, NULL, {name}))",
            f"new_{name}": f"max(IF(is_new, {name}, NULL))",
        }
    is_unchanged = " AND ".join(
        f"old_{name} <=> new_{name}" for name in _TRACKED_COLUMNS
    )
    change_kind_sql = f"CASE WHEN NOT was THEN 'added' WHEN NOT stays THEN 'removed' WHEN NOT ({is_unchanged}) THEN 'changed' END"
    return (
        skew_join(
            segments_df,
            comparison_periods_df,
            ROUTE_KEY,
            spread_by=["from_sta"],
            sized_by=valid_df,
        )
        .groupBy("linkid", "from_sta", *comparison_key)
        .agg(*aliased_columns(value_aggs, was="max(NOT is_new)", stays="max(is_new)"))
        .select(
            *aliased_columns(survey_year="new_year", semester="new_semester"),
            "linkid",
            "from_sta",
            "old_year",
            "old_semester",
            *aliased_columns(change_kind=change_kind_sql),
            *value_aggs,
        )
        .filter("change_kind IS NOT NULL")
    )


def reconcile_lengths(
    inventory_df: DataFrame, network_df: DataFrame, periods: Iterable[Period]
) -> DataFrame:
    """Compare each route's surveyed length with its official length as of the end of each of ``periods``.

    Routes present in only the inventory or only the network have a null length for the other side.
    """
    surveyed_df = (
        merge_by_start_station(inventory_df.filter("linkid IS NOT NULL"))
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                surveyed_length=from_ticks(sum_where(to_ticks("segment_length")))
            )
        )
    )
    periods_literal = nested_literal(
        [dict(zip(PERIOD_KEY, period)) for period in periods],
        "array<struct<survey_year int, semester int>>",
    )
    period_end = "try_make_timestamp_ntz(survey_year + IF(semester = 1, 0, 1), IF(semester = 1, 7, 1), 1, 0, 0, 0)"
    official_df = (
        network_df.filter("linkid IS NOT NULL")
        .withColumn("_periods", periods_literal)
        .selectExpr("*", "inline(_periods)")
        .filter(is_active_sql(period_end))
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                active_versions="count(*)", official_length="double(max(sk_length))"
            )
        )
    )
    return surveyed_df.join(official_df, ROUTE_KEY, "full").selectExpr(
        *ROUTE_KEY,
        "surveyed_length",
        "coalesce(active_versions, 0) AS active_versions",
        "official_length",
        "try_divide(surveyed_length, official_length) AS length_ratio",
    )


def _previous_period_sql(column: str) -> str:
    """Return SQL for ``column`` in the route's previous period, assuming one row per period and route."""
    return f"lag({column}) OVER (PARTITION BY linkid {_ORDER_BY_PERIOD})"
