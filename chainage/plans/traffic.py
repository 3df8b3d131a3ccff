"""Compute peak volume, capacity and their ratio (VCR) from daily traffic and the road inventory.

Volume and capacity are both in passenger-car equivalents (PCE) per hour. Each inventory period is
joined to the daily traffic with the same ``survey_year``.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainage.functions.codes import (
    HEAVY_VEHICLES,
    LIGHT_VEHICLES,
    SLOW_VEHICLES,
    TERRAIN_DIGITS,
    get_traffic_group,
    extract_terrain_digit,
    get_vehicle_columns,
)
from chainage.functions.exact import (
    TICKS_PER_UNIT,
    from_ticks,
    mean_from_ticks,
    to_ticks,
)
from chainage.functions.expressions import (
    sum_columns,
    nested_literal,
    case_when,
    is_finite,
    aliased_columns,
)
from chainage.keys import (
    ROUTE_KEY,
    ROUTE_YEAR_KEY,
    SEGMENT_KEY,
    Period,
    period_predicate,
)
from chainage.operators.scope import Scope
from chainage.operators.skew import skew_join
from chainage.plans import counts as counting
from chainage.plans.inventory import merge_by_start_station
from chainage.session import materialize
from chainage.sources.coefficients import Coefficients, read_damage_factors
from chainage.sources.periods import FIRST_INVENTORY_YEAR

SHOULDER_COLUMNS = ["l_inn_shwidth", "l_out_shwidth", "r_inn_shwidth", "r_out_shwidth"]
TERRAIN_COLUMNS = ["l_terrain_type", "r_terrain_type"]
INVENTORY_COLUMNS = [
    *SEGMENT_KEY,
    "segment_length",
    "road_type",
    "lane_width",
    *TERRAIN_COLUMNS,
    *SHOULDER_COLUMNS,
]

# Maps each PCE column of a curve to its vehicle class and hourly share column.
CAR_EQUIVALENTS = {
    f"pce_{number:02d}": (name, "hda_lv" if name in LIGHT_VEHICLES else "hda_hv")
    for number, name in enumerate([*LIGHT_VEHICLES, *HEAVY_VEHICLES], 1)
}

# Motorcycles impede traffic more on a narrow carriageway and less on a wide one.
MOTORCYCLE_WIDTH_FACTOR = (
    "CASE WHEN lane_width < 6 THEN 1.33D WHEN lane_width > 8 THEN 0.67D ELSE 1D END"
)

# Capacity formula constants: the directional split factor, the range of daily slow traffic
# that causes side friction, and the baseline width above which shoulders reduce that friction.
DIRECTION_FACTOR = 0.97
SLOW_TRAFFIC_LOWER_BOUND = 200
SLOW_TRAFFIC_UPPER_BOUND = 2300
BASE_SHOULDER_WIDTH = 0.5
CAPACITY_TERMS = ["base", "w1", "w2", "w3", "f1", "f2", "f3", "f4", "f5", "f6"]

_ROAD_CLASS = "road_group || '/' || terrain"
_VCR_SQL = "try_divide(volume, capacity) AS vcr"


@dataclass(frozen=True)
class TrafficRules:
    """Lookup tables and options for the traffic formulas. The defaults reproduce the official figures.

    ``once_per_route`` counts a route's traffic once instead of once per counting post.
    ``use_exact_knots`` uses a knot's own value when the flow falls exactly on it, instead of
    interpolating between its neighbours. ``missing_as_zero`` treats a null terrain or shoulder
    as 0; otherwise the null propagates to any capacity that depends on it.
    ``aadt_omits`` lists the vehicle classes excluded from the daily total.
    """

    coefficients: Coefficients
    damage_factors: Mapping[str, float] = field(default_factory=read_damage_factors)
    growth_factor: float = counting.GROWTH_FACTOR
    once_per_route: bool = False
    use_exact_knots: bool = False
    missing_as_zero: bool = True
    aadt_omits: Collection[str] = counting.AADT_EXCLUDED_CLASSES


def daily_traffic(
    counts: DataFrame, posts: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Compute daily vehicles by class, ``cesa`` and ``aadt`` for each year and route with a complete count window."""
    slots = counting.aggregate_slots(counts, posts, rules.once_per_route)
    return _with_totals(
        counting.expand_to_daily(counting.aggregate_windows(slots, rules.coefficients)),
        rules,
    )


def audit_duplicate_posts(
    counts: DataFrame, posts: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Return counted routes with multiple entries in ``posts``, with their official and deduplicated ``aadt``.

    The official figure counts the traffic once per entry, so a duplicate entry silently doubles it.
    """
    multi_post_routes = materialize(
        counting.summarise_route_posts(posts)
        .filter("post_count > 1")
        .select("linkid", "post_count")
    )
    slots = counting.aggregate_slots(
        Scope(routes=multi_post_routes).select(counts), posts, once_per_route=True
    )
    windows = materialize(
        counting.aggregate_windows(slots, rules.coefficients).join(
            multi_post_routes, "linkid"
        )
    )
    scaled_windows = windows.withColumns(
        {
            name: F.expr(f"{name} * post_count")
            for name in get_vehicle_columns(windows.columns)
        }
    )
    official, counted = (
        _with_totals(counting.expand_to_daily(df), rules).selectExpr(
            *ROUTE_YEAR_KEY, f"aadt AS {name}"
        )
        for name, df in (("official_aadt", scaled_windows), ("counted_aadt", windows))
    )
    joined = official.join(counted, ROUTE_YEAR_KEY).join(multi_post_routes, "linkid")
    return joined.select(*ROUTE_YEAR_KEY, "post_count", "official_aadt", "counted_aadt")


def build_route_profiles(
    inventory: DataFrame, missing_as_zero: bool = True
) -> DataFrame:
    """Aggregate each route to its dominant terrain, dominant lane layout and typical width.

    Terrain is the mode over segments, with ties going to the flatter terrain. Layout is the mode over
    lanes, with ties going to the higher code. Width is the mean of the per-terrain mean widths.
    """
    lanes = inventory.filter("linkid IS NOT NULL")
    terrain = _max_terrain_sql(
        [f"max({extract_terrain_digit(column)})" for column in TERRAIN_COLUMNS],
        missing_as_zero,
    )
    terrain_stats = (
        lanes.groupBy(*SEGMENT_KEY)
        .agg(*aliased_columns(width=f"sum({to_ticks('lane_width')})", terrain=terrain))
        .groupBy(*ROUTE_KEY, "terrain")
        .agg(
            *aliased_columns(
                segments="count(terrain)",
                width=mean_from_ticks("sum(width)", "count(width)"),
            )
        )
    )
    lane_count = "sum(lane_rows)" if "lane_rows" in lanes.columns else "count(*)"
    layout_counts = (
        lanes.filter("road_type IS NOT NULL")
        .groupBy(*ROUTE_KEY, "road_type")
        .agg(*aliased_columns(lanes=lane_count))
    )
    return (
        terrain_stats.unionByName(layout_counts, allowMissingColumns=True)
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                terrain="max_by(terrain, (segments, -terrain))",
                # Round so that floating-point error cannot push a width of exactly 6 or 8 m across a threshold.
                lane_width="round(mean(width), 12)",
                road_type="max_by(road_type, (lanes, road_type))",
            )
        )
        .select("*", *aliased_columns(road_group=get_traffic_group("road_type")))
    )


def flow_band_loads(
    daily: DataFrame, inventory: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Compute hourly ``flow``, PCE factors and load (``pceh``) per period, counted route and flow band.

    A flow band gives the share of daily light and heavy traffic in a given hour. PCE factors are
    looked up at that flow on the curve for the route's layout and terrain, interpolating linearly
    between knots and clamping beyond the endpoints.
    """
    bands = nested_literal(
        rules.coefficients.entries("flow_band"),
        "array<struct<band int, hda_lv double, hda_hv double>>",
    )
    flow = f"({' + '.join(LIGHT_VEHICLES)}) * hda_lv + ({' + '.join(HEAVY_VEHICLES)}) * hda_hv"
    flows = (
        build_route_profiles(inventory, rules.missing_as_zero)
        .join(daily, ROUTE_YEAR_KEY)
        .withColumns(
            {"_bands": bands, "_curves": _car_equivalent_curves(rules.coefficients)}
        )
        .selectExpr("*", "inline_outer(_bands)")
        .select("*", *aliased_columns(flow=f"round({flow}, 10)"))
        .select(
            "*",
            *aliased_columns(_curve=f"IF(flow IS NULL, NULL, _curves[{_ROAD_CLASS}])"),
        )
    )

    or_equal = "=" if rules.use_exact_knots else ""
    with_knots = flows.select(
        "*",
        *aliased_columns(
            _below=f"try_element_at(filter(_curve, knot -> knot.flow <{or_equal} flow), -1)",
            _above=f"try_element_at(filter(_curve, knot -> knot.flow >{or_equal} flow), 1)",
            _end="CASE WHEN flow <= _curve[0].flow THEN _curve[0]"
            " WHEN flow >= element_at(_curve, -1).flow THEN element_at(_curve, -1) END",
        ),
    ).select(
        "*",
        *aliased_columns(_low="coalesce(_end, _below)", _high="coalesce(_end, _above)"),
    )

    interpolation_weight = (
        "coalesce(try_divide(flow - _low.flow, _high.flow - _low.flow), 0)"
    )
    pce_exprs = {
        name: f"(_low.{name} + (_high.{name} - _low.{name}) * {interpolation_weight})"
        for name in CAR_EQUIVALENTS
    }
    pce_exprs["pce_01"] += f" * {MOTORCYCLE_WIDTH_FACTOR}"
    load = " + ".join(
        f"{vehicle_class} * {share} * {name}"
        for name, (vehicle_class, share) in CAR_EQUIVALENTS.items()
    )
    return with_knots.select("*", *aliased_columns(pce_exprs)).select(
        *_result_key(daily), "band", "flow", *pce_exprs, *aliased_columns(pceh=load)
    )


def peak_volume(
    daily: DataFrame, inventory: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Compute ``volume``, the maximum load across flow bands, per period and counted route."""
    return (
        flow_band_loads(daily, inventory, rules)
        .groupBy(*_result_key(daily))
        .agg(*aliased_columns(volume="max(pceh)"))
    )


def segment_capacity(
    daily: DataFrame, inventory: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Return every segment of the counted routes with its cross-section and hourly ``capacity``.

    The base capacity for the layout and terrain is adjusted for carriageway width and for side
    friction, which increases with slow traffic and decreases with shoulder width.
    """
    terms_by_road_class = {
        f"{group}/{terrain}": entry
        for (group, terrain), entry in rules.coefficients.keyed(
            "capacity", "road_type", "terrain"
        ).items()
    }
    slow_traffic = f"IF({SLOW_VEHICLES} > {SLOW_TRAFFIC_UPPER_BOUND}, {SLOW_TRAFFIC_UPPER_BOUND}, {SLOW_VEHICLES})"
    width = from_ticks("_width")
    shoulder_width = from_ticks("_shoulders")
    friction = (
        f"_t.f2 * pow({_excess_sql(slow_traffic, SLOW_TRAFFIC_LOWER_BOUND)}, _t.f3)"
        f" + pow(_t.f4 * {_excess_sql(shoulder_width, BASE_SHOULDER_WIDTH)}, _t.f5) * {_excess_sql(slow_traffic, '_t.f6')}"
    )
    capacity = (
        f"_t.base * (_t.w1 + _t.w2 * {width} + _t.w3 * {width} * {width}) * {DIRECTION_FACTOR}D"
        f" * IF({is_finite('_friction')}, _t.f1 - least(_friction, 0), NULL)"
    )
    cross_sections = _aggregate_cross_sections(inventory, rules.missing_as_zero)
    return (
        skew_join(
            cross_sections,
            daily,
            ROUTE_YEAR_KEY,
            spread_by=["from_sta"],
            sized_by=inventory,
        )
        .withColumn(
            "_terms",
            nested_literal(
                terms_by_road_class,
                f"map<string, {_double_struct_ddl(CAPACITY_TERMS)}>",
            ),
        )
        .select("*", *aliased_columns(_t=f"_terms[{_ROAD_CLASS}]"))
        .select("*", *aliased_columns(_friction=friction))
        .select(
            *_result_key(daily),
            "from_sta",
            "segment_length",
            *aliased_columns(
                lane_width=_ticks_to_decimal_sql("_width"),
                shoulder_width=_ticks_to_decimal_sql("_shoulders"),
            ),
            "terrain",
            "road_group",
            *aliased_columns(capacity=capacity),
        )
    )


def route_capacity(
    daily: DataFrame, inventory: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Compute the length-weighted mean ``capacity`` per period and counted route.

    Segments with a null capacity still count towards the total length, which lowers the mean.
    """
    length = to_ticks("segment_length")
    return (
        segment_capacity(daily, inventory, rules)
        .groupBy(*_result_key(daily))
        .agg(
            *aliased_columns(
                capacity=f"try_divide(sum(capacity * {length}), sum({length}))"
            )
        )
    )


def volume_to_capacity(
    daily: DataFrame, inventory: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Return ``vcr``, ``volume``, ``capacity`` and the ``daily`` columns per period and counted route."""
    daily, inventory = prepare_traffic_inputs(daily, inventory)
    join_key = _result_key(daily)
    return (
        peak_volume(daily, inventory, rules)
        .join(route_capacity(daily, inventory, rules), join_key)
        .join(daily, [name for name in join_key if name in daily.columns])
        .selectExpr(
            *join_key,
            _VCR_SQL,
            "volume",
            "capacity",
            *(name for name in daily.columns if name not in join_key),
        )
    )


def segment_volume_to_capacity(
    daily: DataFrame, inventory: DataFrame, rules: TrafficRules
) -> DataFrame:
    """Return ``segment_capacity`` with ``vcr``, the route's volume divided by the segment's capacity."""
    daily, inventory = prepare_traffic_inputs(daily, inventory)
    segments = segment_capacity(daily, inventory, rules)
    volume = peak_volume(daily, inventory, rules)
    with_volume = skew_join(
        segments, volume, ROUTE_KEY, spread_by=["from_sta"], sized_by=inventory
    )
    return with_volume.selectExpr(*segments.columns, _VCR_SQL)


def volume_to_latest_capacity(
    daily: DataFrame,
    inventory: DataFrame,
    periods: Iterable[Period],
    rules: TrafficRules,
) -> DataFrame:
    """Compute ``volume_to_capacity``, matching each count year to the latest of ``periods`` as of that year.

    ``inventory_year`` and ``inventory_semester`` identify that period; ``in_year`` is true if it is in the count year.
    """
    latest_by_year = {
        period.year: period
        for period in sorted(periods)
        if period.year >= FIRST_INVENTORY_YEAR
    }
    inventory_year = case_when(
        ((f"count_year >= {year}", year) for year in reversed(latest_by_year)),
        "int(NULL)",
    )
    rekeyed_daily = daily.withColumnRenamed("survey_year", "count_year").select(
        "*", *aliased_columns(survey_year=inventory_year)
    )
    ratios = volume_to_capacity(
        rekeyed_daily,
        inventory.filter(period_predicate(latest_by_year.values())),
        rules,
    )
    return ratios.selectExpr(
        "count_year AS survey_year",
        "linkid",
        "survey_year AS inventory_year",
        "semester AS inventory_semester",
        "count_year = survey_year AS in_year",
        *ratios.drop(*_result_key(rekeyed_daily)).columns,
    )


def prepare_traffic_inputs(
    daily: DataFrame, inventory: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``daily`` and a pre-aggregated ``inventory`` so that each is computed only once.

    A segment's lanes with the same layout and terrain are merged into one row, with their count in ``lane_rows``.
    The many routes without traffic counts are filtered out before any shuffle.
    """
    daily = materialize(daily)
    lanes = Scope(routes=daily).select(inventory)
    width_aggs = {
        name: from_ticks(f"sum({to_ticks(name)})")
        for name in ("lane_width", *SHOULDER_COLUMNS)
    }
    grouped = lanes.groupBy(*SEGMENT_KEY, "road_type", *TERRAIN_COLUMNS)
    return daily, materialize(
        grouped.agg(
            *aliased_columns(
                width_aggs, segment_length="max(segment_length)", lane_rows="count(*)"
            )
        )
    )


def _with_totals(daily: DataFrame, rules: TrafficRules) -> DataFrame:
    return counting.with_traffic_totals(
        daily, rules.damage_factors, rules.growth_factor, rules.aadt_omits
    )


def _aggregate_cross_sections(inventory: DataFrame, missing_as_zero: bool) -> DataFrame:
    """Aggregate each segment's total lane and shoulder widths (in ticks), terrain and layout."""
    if missing_as_zero:
        terrain_digits = [
            f"max({extract_terrain_digit(column)})" for column in TERRAIN_COLUMNS
        ]
        shoulder_width = (
            f"sum({sum_columns(to_ticks(name) for name in SHOULDER_COLUMNS)})"
        )
    else:
        terrain_digits = [
            extract_terrain_digit(f"max({column})") for column in TERRAIN_COLUMNS
        ]
        shoulder_width = " + ".join(
            f"sum({to_ticks(name)})" for name in SHOULDER_COLUMNS
        )
    return merge_by_start_station(
        inventory,
        _width=f"sum({to_ticks('lane_width')})",
        _shoulders=shoulder_width,
        terrain=_max_terrain_sql(terrain_digits, missing_as_zero),
        road_group=get_traffic_group("max(road_type)"),
    )


def _car_equivalent_curves(coefficients: Coefficients) -> Column:
    """Build a map literal from road group and terrain to the PCE curve's knots, ordered by flow."""
    curves = defaultdict(list)
    for (group, terrain_code, _), knot in coefficients.keyed(
        "pce", "road_type", "terr", "flow"
    ).items():
        if terrain_code in TERRAIN_DIGITS:
            curves[f"{group}/{TERRAIN_DIGITS[terrain_code]}"].append(knot)
    return nested_literal(
        curves, f"map<string, array<{_double_struct_ddl(['flow', *CAR_EQUIVALENTS])}>>"
    )


def _result_key(daily: DataFrame) -> list[str]:
    """Return the period and route key, plus ``count_year`` when it may differ from the inventory year."""
    return [*ROUTE_KEY, "count_year"] if "count_year" in daily.columns else ROUTE_KEY


def _max_terrain_sql(terrain_digits: list[str], missing_as_zero: bool) -> str:
    """Build SQL for the greater of the left and right terrain digits."""
    operands = ", ".join(f"coalesce({digit}, -1)" for digit in terrain_digits)
    return (
        f"greatest({operands}, 0)"
        if missing_as_zero
        else f"IF(least({operands}) < 0, NULL, greatest({operands}))"
    )


def _excess_sql(value: str, limit: object) -> str:
    """Build SQL for ``max(value - limit, 0)``. Unlike ``greatest``, it yields null if either input is null."""
    return f"IF({value} < {limit}, 0D, {value} - double({limit}))"


def _ticks_to_decimal_sql(value_in_ticks: str) -> str:
    return f"try_cast({value_in_ticks} * {1 / TICKS_PER_UNIT}BD AS DECIMAL(12, 4))"


def _double_struct_ddl(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{name} double' for name in names)}>"
