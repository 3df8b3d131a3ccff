"""Derive annual average daily traffic (AADT) from quarter-hour traffic counts.

Counts are aggregated into windows that start at 6:00 and run for 16 hours at a class C post or 40
hours at any other. A day-of-week factor expands the mean window volume to an average daily volume.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from chainage.functions.clock import (
    COUNT_EPOCH_MINUTE,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    HAS_ROUTE_AND_TIME,
    MINUTES_PER_QUARTER_HOUR,
    WEEKDAYS,
    epoch_minute_to_timestamp,
)
from chainage.functions.codes import MOTORCYCLES, SLOW_VEHICLES, get_vehicle_columns
from chainage.functions.expressions import (
    sum_columns,
    nested_literal,
    aliased_columns,
    partition_by,
)
from chainage.keys import ROUTE_YEAR_KEY
from chainage.sources.coefficients import Coefficients

SLOT_TIME_COLUMNS = ["survey_date", "survey_hours", "survey_minute"]

# Number of quarter-hour slots in a 16-hour and a 40-hour window.
SHORT_WINDOW_SLOTS = 64
LONG_WINDOW_SLOTS = 160

# Traffic growth over a pavement's design life, as a multiple of the first year's traffic.
GROWTH_FACTOR = 50.54

AADT_EXCLUDED_CLASSES = (MOTORCYCLES, SLOW_VEHICLES)

_IS_SHORT_COUNT = "post_class <=> 'C'"
_IS_WINDOW_START = "(survey_hours = 6 AND survey_minute = 0) OR (survey_hours = 5 AND survey_minute = 60)"


def summarise_route_posts(posts_df: DataFrame) -> DataFrame:
    """Return each route's number of counting posts and the class letter of its most frequent post."""
    return (
        posts_df.groupBy(
            *aliased_columns(
                linkid="concat_ws('', noprop, ruas, replace(sffx, ' ', ''))"
            ),
            "trafpost",
        )
        .agg(*aliased_columns(entries="count(*)"))
        .groupBy("linkid")
        .agg(
            *aliased_columns(
                post_count="sum(entries)",
                post_class="substr(min_by(trafpost, (-entries, trafpost))"
                " FILTER (WHERE trafpost IS NOT NULL), 1, 1)",
            )
        )
    )


def aggregate_slots(
    counts_df: DataFrame, posts_df: DataFrame, once_per_route: bool = False
) -> DataFrame:
    """Sum all directions into one row per route and quarter-hour slot as recorded, and add the post class.

    The official figures multiply a route's traffic by its number of posts. Set ``once_per_route``
    to get the actual counts instead.
    """
    vehicle_cols = get_vehicle_columns(counts_df.columns)
    multiplier = "1" if once_per_route else "coalesce(post_count, 1)"
    return (
        counts_df.filter(HAS_ROUTE_AND_TIME)
        .groupBy(*ROUTE_YEAR_KEY, *SLOT_TIME_COLUMNS)
        .agg(*aliased_columns({name: f"sum({name})" for name in vehicle_cols}))
        .join(summarise_route_posts(posts_df), "linkid", "left")
        .select(
            *ROUTE_YEAR_KEY,
            *SLOT_TIME_COLUMNS,
            "post_class",
            *aliased_columns({name: f"{name} * {multiplier}" for name in vehicle_cols}),
        )
    )


def aggregate_windows(slots_df: DataFrame, coefficients: Coefficients) -> DataFrame:
    """Return one row per window with its slot count, elapsed time, day factor and totals by vehicle class.

    Windows are sized in slots rather than time, so gaps extend their duration. ``is_used`` is true
    if a window has exactly 64 or 160 slots, regardless of the post class.

    A route and year has at most one year of quarter-hour slots whatever the raw row count, so sorting
    within that partition is safe. Evaluating a sliding frame for every slot would be wasteful, since
    few slots start a window. Instead, slots are pre-aggregated into chunks delimited by window
    starts and ends, and each window sums the few chunks it spans.
    """
    vehicle_cols = get_vehicle_columns(slots_df.columns)
    slot_window_spec = (
        f"{partition_by(ROUTE_YEAR_KEY)} ORDER BY {', '.join(SLOT_TIME_COLUMNS)}"
    )
    # Scale positions so that short and long windows span the same range.
    window_span = math.lcm(SHORT_WINDOW_SLOTS, LONG_WINDOW_SLOTS)
    position_step = f"IF({_IS_SHORT_COUNT}, {window_span // SHORT_WINDOW_SLOTS}L, {window_span // LONG_WINDOW_SLOTS}L)"
    window_end_flags = ", ".join(
        f"lag({_IS_WINDOW_START}, {size}) OVER ({slot_window_spec})"
        for size in (SHORT_WINDOW_SLOTS, LONG_WINDOW_SLOTS)
    )
    marker_cols = aliased_columns(
        minute=COUNT_EPOCH_MINUTE,
        position=f"row_number() OVER ({slot_window_spec}) * {position_step}",
        opens=f"({_IS_WINDOW_START})",
        closes=f"IF({_IS_SHORT_COUNT}, {window_end_flags})",
    )
    chunk_start_sql = f"max(IF(opens OR closes, position, NULL)) OVER ({slot_window_spec} ROWS UNBOUNDED PRECEDING)"
    chunks_df = (
        slots_df.select("*", *marker_cols)
        .select("*", *aliased_columns(piece=chunk_start_sql))
        .filter("piece IS NOT NULL")
        .groupBy(*ROUTE_YEAR_KEY, "post_class", "piece")
        .agg(
            *aliased_columns(
                {name: f"sum({name})" for name in vehicle_cols},
                survey_date="max(IF(opens, survey_date, NULL))",
                survey_hours="max(IF(opens, survey_hours, NULL))",
                first_minute="max(IF(opens, minute, NULL))",
                last_minute="max_by(minute, position)",
                slot_count="count(*)",
            )
        )
    )

    chunk_window_spec = f"{partition_by(ROUTE_YEAR_KEY)} ORDER BY piece RANGE BETWEEN CURRENT ROW AND {window_span - 1} FOLLOWING"
    windows_df = chunks_df.select(
        *ROUTE_YEAR_KEY,
        "post_class",
        "survey_date",
        "survey_hours",
        *aliased_columns(
            {
                name: f"sum({name}) OVER ({chunk_window_spec})"
                for name in ["slot_count", *vehicle_cols]
            },
            elapsed_minutes=f"last(last_minute) OVER ({chunk_window_spec}) - first_minute + {MINUTES_PER_QUARTER_HOUR}",
        ),
    ).filter("survey_date IS NOT NULL")

    factors_by_day = coefficients.keyed("day_factor", "day_of_week")
    factors_literal = nested_literal(
        [factors_by_day.get((day,)) for day in WEEKDAYS],
        "array<struct<class_1 decimal(12,4), class_2 decimal(12,4)>>",
    )
    day_factors_sql = "_factors[weekday(survey_date)]"
    return windows_df.withColumn("_factors", factors_literal).select(
        *windows_df.columns,
        *aliased_columns(
            is_used=f"slot_count IN ({SHORT_WINDOW_SLOTS}, {LONG_WINDOW_SLOTS})",
            vehicles=sum_columns(vehicle_cols),
            day_factor=f"IF({_IS_SHORT_COUNT}, {day_factors_sql}.class_1, {day_factors_sql}.class_2)",
        ),
    )


def expand_to_daily(windows_df: DataFrame) -> DataFrame:
    """Estimate daily volume by class, year and route as the mean of used windows times their largest day factor."""
    daily_aggs = {
        name: f"bigint(round(try_divide(sum({name}) * max(day_factor), count({name}))))"
        for name in get_vehicle_columns(windows_df.columns)
    }
    return (
        windows_df.filter("is_used")
        .groupBy(*ROUTE_YEAR_KEY)
        .agg(*aliased_columns(daily_aggs))
    )


def with_traffic_totals(
    daily_df: DataFrame,
    damage_factors: Mapping[str, float],
    growth_factor: float = GROWTH_FACTOR,
    excluded_classes: Collection[str] = AADT_EXCLUDED_CLASSES,
) -> DataFrame:
    """Add ``cesa`` (cumulative equivalent standard axles over the design life, in millions) and ``aadt``.

    ``aadt`` omits ``excluded_classes``. For ``cesa``, null counts and missing damage factors
    both default to 1.
    """
    vehicle_cols = get_vehicle_columns(daily_df.columns)
    daily_axles_sql = " + ".join(
        f"coalesce({name}, 1) * {float(damage_factors.get(name, 1))}D"
        for name in vehicle_cols
    )
    return daily_df.select(
        "*",
        *aliased_columns(
            cesa=f"({daily_axles_sql}) * 365 * {float(growth_factor)}D / 1000000",
            aadt=sum_columns(
                name for name in vehicle_cols if name not in excluded_classes
            ),
        ),
    )


def quarter_hour_volumes(counts_df: DataFrame) -> DataFrame:
    """Sum motor vehicles across all directions per year, route and ``minute`` (since the Unix epoch)."""
    motorised_total = sum_columns(
        name for name in get_vehicle_columns(counts_df.columns) if name != SLOW_VEHICLES
    )
    return (
        counts_df.filter(HAS_ROUTE_AND_TIME)
        .groupBy(*ROUTE_YEAR_KEY, *aliased_columns(minute=COUNT_EPOCH_MINUTE))
        .agg(*aliased_columns(volume=f"sum({motorised_total})"))
    )


def find_peak_hours(volumes_df: DataFrame) -> DataFrame:
    """Find the busiest four consecutive quarter hours and their peak hour factor, per year and route.

    The search is partitioned by day. Each partition includes a copy of the next day's first quarter
    hours so that hours spanning midnight are found.
    """
    lookahead_minutes = MINUTES_PER_HOUR - MINUTES_PER_QUARTER_HOUR
    explode_days_sql = f"explode(sequence(floor((minute - {lookahead_minutes}) / {MINUTES_PER_DAY}), floor(minute / {MINUTES_PER_DAY}))) AS day"
    hour_window_spec = (
        f"{partition_by(ROUTE_YEAR_KEY)}, day, pmod(minute, {MINUTES_PER_QUARTER_HOUR})"
        f" ORDER BY minute RANGE BETWEEN CURRENT ROW AND {lookahead_minutes} FOLLOWING"
    )
    rolling_hours_df = (
        volumes_df.selectExpr("*", explode_days_sql)
        .select(
            "*",
            *aliased_columns(
                present=f"count(*) OVER ({hour_window_spec})",
                total=f"sum(volume) OVER ({hour_window_spec})",
                highest=f"max(volume) OVER ({hour_window_spec})",
            ),
        )
        .filter(f"present = 4 AND day = floor(minute / {MINUTES_PER_DAY})")
    )
    return (
        rolling_hours_df.groupBy(*ROUTE_YEAR_KEY)
        .agg(
            *aliased_columns(
                peak="max(struct(total, -minute AS earliness, highest))",
                hour_count="count(*)",
            )
        )
        .select(
            *ROUTE_YEAR_KEY,
            *aliased_columns(
                peak_start=epoch_minute_to_timestamp("-peak.earliness"),
                peak_vehicles="peak.total",
                peak_hour_factor="try_divide(peak.total, 4D * peak.highest)",
            ),
            "hour_count",
        )
    )
