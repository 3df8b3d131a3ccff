"""Plain SQL versions of the traffic reports, using sliding window frames and correlated subqueries."""

_LIGHT = [f"num_veh{suffix}" for suffix in ("1", "2", "3", "4", "5a")]
_HEAVY = [f"num_veh{suffix}" for suffix in ("5b", "6a", "6b", "7a", "7b", "7c")]
_CLASSES = [*_LIGHT, *_HEAVY, "num_veh8"]
_AXLES = dict(
    zip(_CLASSES, (1, 0, 0, 0, 0.3, 1, 0.55, 21.53, 36.9, 1, 26.13, 1), strict=True)
)
_PCE = [f"pce_{number:02d}" for number in range(1, 12)]


def _format_and_join(pattern: str, names: list[str], separator: str = ", ") -> str:
    return separator.join(pattern.format(name) for name in names)


def _second_digit_sql(column: str) -> str:
    return f"if(regexp_full_match({column}[2], '[0-9]'), ascii({column}[2]) - 48, 0)"


LIGHT_TOTAL = _format_and_join("coalesce({0}, 0)", _LIGHT, " + ")
HEAVY_TOTAL = _format_and_join("coalesce({0}, 0)", _HEAVY, " + ")

_TERRAIN = f"max(greatest({_second_digit_sql('l_terrain_type')}, {_second_digit_sql('r_terrain_type')}))"
_ROAD_GROUP = """
CASE WHEN road_type IN (1, 6, 27) THEN 1 WHEN road_type IN (2, 7) THEN 2
     WHEN road_type IN (4, 10, 12, 13, 22, 26) THEN 4 WHEN road_type IN (5, 15, 17, 19, 20, 21, 28) THEN 5
     WHEN road_type BETWEEN 1 AND 28 THEN 3 ELSE 0 END
"""

TIMED_COUNTS_SQL = """
SELECT *, survey_date::TIMESTAMP + to_hours(survey_hours) + to_minutes(survey_minute) AS counted_at
FROM traffic_counts
WHERE linkid IS NOT NULL AND survey_date IS NOT NULL AND survey_hours IS NOT NULL AND survey_minute IS NOT NULL
"""

_POSTS = "SELECT concat(noprop, ruas, replace(sffx, ' ', '')) AS linkid, trafpost FROM count_posts"

COUNT_SLOTS_SQL = f"""
WITH posts AS ({_POSTS}),
classes AS (
    SELECT DISTINCT ON (linkid) linkid, trafpost[:1] AS post_class
    FROM posts WHERE trafpost IS NOT NULL GROUP BY linkid, trafpost ORDER BY linkid, count(*) DESC, trafpost
)
SELECT survey_year, linkid, survey_date, survey_hours, survey_minute, post_class,
       {_format_and_join("sum({0})::BIGINT AS {0}", _CLASSES)}
FROM ({TIMED_COUNTS_SQL}) LEFT JOIN posts USING (linkid) LEFT JOIN classes USING (linkid)
GROUP BY ALL
"""

_WINDOWS = f"""
SELECT w.*, slot_count IN (64, 160) AS is_used, if(post_class = 'C', class_1, class_2) AS day_factor
FROM (
    SELECT survey_year, linkid, survey_date, survey_hours, post_class, count(*) OVER ahead AS slot_count,
           date_diff('minute', counted_at, last(counted_at) OVER ahead) + 15 AS elapsed_minutes,
           {_format_and_join("sum({0}) OVER ahead AS {0}", _CLASSES)}
    FROM (
        SELECT *, survey_date::TIMESTAMP + to_hours(survey_hours) + to_minutes(survey_minute) AS counted_at
        FROM ({COUNT_SLOTS_SQL})
    )
    WINDOW ahead AS (
        PARTITION BY survey_year, linkid ORDER BY survey_date, survey_hours, survey_minute
        ROWS BETWEEN CURRENT ROW AND if(post_class = 'C', 63, 159) FOLLOWING
    )
    QUALIFY (survey_hours = 6 AND survey_minute = 0) OR (survey_hours = 5 AND survey_minute = 60)
) w
LEFT JOIN coefficients ON lookup_name = 'day_factor' AND day_of_week = upper(dayname(survey_date))
"""

COUNT_WINDOWS_SQL = f"""
SELECT survey_year, linkid, survey_date, survey_hours, slot_count, is_used, elapsed_minutes,
       ({_format_and_join("coalesce({0}, 0)", _CLASSES, " + ")})::BIGINT AS vehicles, day_factor
FROM ({_WINDOWS})
"""

# Mean count times the day factor, rounded half away from zero using integer arithmetic.
_DAILY = """
(sign(sum({0}) * max(day_factor))
 * ((abs(sum({0}) * (max(day_factor) * 20000)::BIGINT) + count({0}) * 10000) // (nullif(count({0}), 0) * 20000))
)::BIGINT AS {0}
"""

TRAFFIC_AADT_SQL = f"""
SELECT *,
       ({" + ".join(f"coalesce({column}, 1) * {factor}::DOUBLE" for column, factor in _AXLES.items())})
           * 365 * 50.54 / 1e6 AS cesa,
       {_format_and_join("coalesce({0}, 0)", _CLASSES[1:-1], " + ")} AS aadt
FROM (SELECT survey_year, linkid, {_format_and_join(_DAILY, _CLASSES)} FROM ({_WINDOWS}) WHERE is_used GROUP BY ALL)
"""

COUNT_POST_AUDIT_SQL = f"""
WITH crowded AS (
    SELECT linkid, sum(n)::BIGINT AS post_count,
           first(trafpost ORDER BY trafpost IS NULL, n DESC, trafpost) AS trafpost
    FROM (SELECT *, count(*) AS n FROM ({_POSTS}) GROUP BY ALL) GROUP BY linkid HAVING sum(n) > 1
)
SELECT survey_year, linkid, post_count, official.aadt AS official_aadt, counted.aadt AS counted_aadt
FROM ({TRAFFIC_AADT_SQL}) official
JOIN (
    WITH count_posts AS (SELECT linkid AS noprop, '' AS ruas, '' AS sffx, trafpost FROM crowded)
    FROM ({TRAFFIC_AADT_SQL})
) counted USING (survey_year, linkid)
JOIN crowded USING (linkid)
"""

ROUTE_TRAFFIC_PROFILE_SQL = f"""
WITH terrains AS (
    SELECT survey_year, semester, linkid, terrain, count(*) AS n, avg(width) AS width
    FROM (
        SELECT survey_year, semester, linkid, from_sta, to_sta, sum(lane_width) AS width, {_TERRAIN} AS terrain
        FROM road_inventory WHERE linkid IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
),
layouts AS (
    SELECT survey_year, semester, linkid, first(road_type ORDER BY n DESC, road_type DESC) AS road_type
    FROM (
        SELECT survey_year, semester, linkid, road_type, count(*) AS n
        FROM road_inventory WHERE road_type IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT *, {_ROAD_GROUP} AS road_group
FROM (
    SELECT survey_year, semester, linkid, first(terrain ORDER BY n DESC, terrain) AS terrain,
           avg(width) AS lane_width
    FROM terrains GROUP BY ALL
) LEFT JOIN layouts USING (survey_year, semester, linkid)
"""


def _band_loads_sql(aadt_sql: str) -> str:
    """Build the flow band load query for ``aadt_sql``.

    Its ``count_year`` may differ from ``survey_year``, which is the inventory year.
    """
    interpolation = "low.{0} + (high.{0} - low.{0}) * coalesce((flow - low.flow) / nullif(high.flow - low.flow, 0), 0)"
    load_expr = " + ".join(
        f"{column} * {'hda_lv' if column in _LIGHT else 'hda_hv'} * {pce}"
        for column, pce in zip(_CLASSES, _PCE)
    )
    knot_lookup = "FROM knots k WHERE k.road_type = road_group AND k.terrain = f.terrain AND f.flow IS NOT NULL"
    return f"""
    WITH knots AS (
        SELECT road_type, list_position(['F', 'R', 'H'], terr) AS terrain, flow, {", ".join(_PCE)}
        FROM coefficients WHERE lookup_name = 'pce' AND flow IS NOT NULL
    ),
    flows AS (
        SELECT *, ({" + ".join(_LIGHT)}) * hda_lv + ({" + ".join(_HEAVY)}) * hda_hv AS flow
        FROM ({ROUTE_TRAFFIC_PROFILE_SQL}) JOIN ({aadt_sql}) USING (survey_year, linkid)
        JOIN (SELECT band, hda_lv, hda_hv FROM coefficients WHERE lookup_name = 'flow_band') ON true
    ),
    brackets AS (
        SELECT f.*,
               (SELECT CASE WHEN f.flow <= min(k.flow) THEN arg_min(k, k.flow)
                            WHEN f.flow >= max(k.flow) THEN arg_max(k, k.flow)
                            ELSE arg_max(k, k.flow) FILTER (k.flow < f.flow) END {knot_lookup}) AS low,
               (SELECT CASE WHEN f.flow <= min(k.flow) THEN arg_min(k, k.flow)
                            WHEN f.flow >= max(k.flow) THEN arg_max(k, k.flow)
                            ELSE arg_min(k, k.flow) FILTER (k.flow > f.flow) END {knot_lookup}) AS high
        FROM flows f
    )
    SELECT *, {load_expr} AS pceh
    FROM (
        SELECT * REPLACE (pce_01 * if(lane_width < 6, 1.33, if(lane_width > 8, 0.67, 1)) AS pce_01)
        FROM (SELECT *, {_format_and_join(interpolation + " AS {0}", _PCE)} FROM brackets)
    )
    """


def _segment_capacity_sql(aadt_sql: str) -> str:
    """Build a query for the segments of the routes in ``aadt_sql``, with route ``volume`` and segment ``capacity``."""
    shoulder_width_expr = _format_and_join(
        "coalesce({0}_shwidth, 0)", ["l_inn", "l_out", "r_inn", "r_out"], " + "
    )
    return f"""
    WITH routes AS (
        SELECT survey_year, semester, linkid, count_year, {", ".join(_CLASSES)}, cesa, aadt, max(pceh) AS volume
        FROM ({_band_loads_sql(aadt_sql)}) GROUP BY ALL
    ),
    sections AS (
        SELECT * EXCLUDE (road_type), {_ROAD_GROUP} AS road_group
        FROM (
            SELECT survey_year, semester, linkid, from_sta, max(segment_length) AS segment_length,
                   sum(lane_width) AS w, sum({shoulder_width_expr}) AS s, {_TERRAIN} AS terrain, max(road_type) AS road_type
            FROM road_inventory GROUP BY ALL
        )
    ),
    terms AS (
        SELECT road_type AS road_group, terrain, base, w1, w2, w3, f1, f2, f3, f4, f5, f6
        FROM coefficients WHERE lookup_name = 'capacity'
    )
    SELECT *, least(num_veh8, 2300) AS v,
           f2 * pow(greatest(v - 200, 0), f3) + pow(f4 * greatest(s - 0.5, 0), f5) * greatest(v - f6, 0) AS x,
           if(num_veh8 IS NOT NULL AND f6 IS NOT NULL AND isfinite(x),
              base * (w1 + w2 * w + w3 * w * w) * 0.97 * (f1 - least(x, 0)), NULL) AS capacity
    FROM routes JOIN sections USING (survey_year, semester, linkid) LEFT JOIN terms USING (road_group, terrain)
    """


def _vcr_sql(aadt_sql: str) -> str:
    return f"""
    SELECT *, volume / nullif(capacity, 0) AS vcr
    FROM (
        SELECT survey_year, semester, linkid, count_year, volume, {", ".join(_CLASSES)}, cesa, aadt,
               sum(capacity * segment_length) / nullif(sum(segment_length), 0) AS capacity
        FROM ({_segment_capacity_sql(aadt_sql)}) GROUP BY ALL
    )
    """


_SAME_YEAR = f"SELECT *, survey_year AS count_year FROM ({TRAFFIC_AADT_SQL})"
_LATEST_YEAR = f"""
SELECT a.* EXCLUDE (survey_year), a.survey_year AS count_year,
       (SELECT max(i.survey_year) FROM road_inventory i
        WHERE i.survey_year BETWEEN 2019 AND a.survey_year) AS survey_year
FROM ({TRAFFIC_AADT_SQL}) a
"""

BAND_FLOW_PCE_SQL = f"""
SELECT survey_year, semester, linkid, band, flow, {", ".join(_PCE)}, pceh FROM ({_band_loads_sql(_SAME_YEAR)})
"""

TRAFFIC_VOLUME_SQL = f"""
SELECT survey_year, semester, linkid, max(pceh) AS volume FROM ({BAND_FLOW_PCE_SQL}) GROUP BY ALL
"""

SEGMENT_CAPACITY_SQL = f"""
SELECT survey_year, semester, linkid, from_sta, segment_length, w::DECIMAL(12, 4) AS lane_width,
       s::DECIMAL(12, 4) AS shoulder_width, terrain, road_group, capacity, volume / nullif(capacity, 0) AS vcr
FROM ({_segment_capacity_sql(_SAME_YEAR)})
"""

TRAFFIC_VCR_SQL = f"""
SELECT survey_year, semester, linkid, vcr, volume, capacity, {", ".join(_CLASSES)}, cesa, aadt
FROM ({_vcr_sql(_SAME_YEAR)})
"""

TRAFFIC_CAPACITY_SQL = (
    f"SELECT survey_year, semester, linkid, capacity FROM ({TRAFFIC_VCR_SQL})"
)

TRAFFIC_VCR_LATEST_INVENTORY_SQL = f"""
SELECT count_year AS survey_year, linkid, r.survey_year AS inventory_year, semester AS inventory_semester,
       count_year = r.survey_year AS in_year, vcr, volume, capacity, aadt
FROM ({_vcr_sql(_LATEST_YEAR)}) r
WHERE semester = (SELECT max(i.semester) FROM road_inventory i WHERE i.survey_year = r.survey_year)
"""

QUARTER_VOLUMES_SQL = f"""
SELECT survey_year, linkid, counted_at, sum({LIGHT_TOTAL} + {HEAVY_TOTAL})::BIGINT AS volume
FROM ({TIMED_COUNTS_SQL}) GROUP BY ALL
"""

TRAFFIC_PEAK_HOUR_SQL = f"""
SELECT survey_year, linkid, peak_start, total AS peak_vehicles, total / nullif(4 * highest, 0) AS peak_hour_factor,
       count(*) OVER (PARTITION BY survey_year, linkid) AS hour_count
FROM (
    SELECT survey_year, linkid, counted_at - to_minutes(shift) AS peak_start, sum(volume)::BIGINT AS total,
           max(volume) AS highest
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM ({QUARTER_VOLUMES_SQL}))
    GROUP BY ALL HAVING count(*) = 4
)
QUALIFY row_number() OVER (PARTITION BY survey_year, linkid ORDER BY total DESC, peak_start) = 1
"""
