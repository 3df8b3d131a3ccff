"""DuckDB reference queries for the audit reports."""

from chainage.reports.marts_sql import ROUGHNESS_IN_DECAMETRES_SQL

_SURVEYS = " UNION ALL ".join(
    f"SELECT '{name}' AS survey, survey_year, semester, linkid, to_sta - from_sta AS span, update_date FROM {name}"
    for name in ("road_inventory", "roughness", "pavement_condition")
)

PERIOD_DISCOVERY_SQL = f"""
SELECT survey, survey_year, semester,
       (row_number() OVER (PARTITION BY survey ORDER BY survey_year, semester))::INT AS period_no,
       count(*) AS row_count, count(DISTINCT linkid) AS route_count, max(update_date) AS last_update,
       EXISTS (FROM road_inventory i
               WHERE i.survey_year = s.survey_year AND i.semester = s.semester) AS has_inventory
FROM ({_SURVEYS}) s GROUP BY survey, survey_year, semester
"""

STATION_UNITS_SQL = f"""
SELECT survey, survey_year, semester, (min(span) FILTER (span > 0))::DECIMAL(12, 4) AS min_span,
       CASE WHEN min_span < 1 THEN 100 WHEN min_span >= 1 THEN 1 END AS sta_scale,
       count(*) FILTER (span > 0 AND span < 1) AS short_rows, count(*) FILTER (span >= 1) AS long_rows,
       count(*) - short_rows - long_rows AS unusable_rows, short_rows > 0 AND long_rows > 0 AS is_mixed
FROM ({_SURVEYS}) WHERE survey <> 'road_inventory' GROUP BY survey, survey_year, semester
"""

_SAME_LANE_START = " AND ".join(
    f"i.{name} = r.{name}"
    for name in ("survey_year", "semester", "linkid", "lane_code", "from_sta")
)

ROUGHNESS_COVERAGE_AUDIT_SQL = f"""
WITH converted AS (FROM ({ROUGHNESS_IN_DECAMETRES_SQL}) WHERE iri IS NOT NULL),
items AS (
    SELECT survey_year, semester, linkid, 'lane' AS kind FROM road_inventory
    UNION ALL SELECT survey_year, semester, linkid, if(iri IS NULL, 'blank', 'reading') FROM roughness
    UNION ALL SELECT survey_year, semester, linkid, 'matched lane' FROM road_inventory i
              WHERE EXISTS (FROM converted r WHERE {_SAME_LANE_START})
    UNION ALL SELECT survey_year, semester, linkid, 'matched reading' FROM converted r
              WHERE EXISTS (FROM road_inventory i WHERE {_SAME_LANE_START})
)
SELECT *, lag(coverage) OVER (PARTITION BY linkid ORDER BY survey_year, semester) AS previous_coverage
FROM (
    SELECT survey_year, semester, linkid, count(*) FILTER (kind = 'lane') AS lane_rows,
           count(*) FILTER (kind = 'matched lane') AS matched_rows, count(*) FILTER (kind = 'reading') AS readings,
           readings - count(*) FILTER (kind = 'matched reading') AS orphan_readings,
           matched_rows / nullif(lane_rows, 0) AS coverage
    FROM items WHERE linkid IS NOT NULL GROUP BY survey_year, semester, linkid
)
"""

PAVEMENT_COVERAGE_AUDIT_SQL = """
SELECT survey_year, semester, linkid, count(*) AS ratings, count(*) FILTER (is_placed) AS placed_ratings,
       avg(is_placed::INT) AS coverage
FROM (
    SELECT *, EXISTS (
        FROM road_inventory i
        WHERE i.survey_year = p.survey_year AND i.semester = p.semester AND i.linkid = p.linkid
          AND i.lane_code = p.lane_code AND i.from_sta <= p.from_sta AND p.to_sta <= i.to_sta
          AND i.surf_type IS NOT NULL
    ) AS is_placed
    FROM pavement_condition p WHERE linkid IS NOT NULL AND pci IS NOT NULL
) GROUP BY ALL
"""

INVENTORY_GAPS_OVERLAPS_SQL = """
WITH steps AS (
    SELECT survey_year, semester, linkid, lane_code, sta, sum(step) AS step
    FROM (
        SELECT *, unnest([from_sta, to_sta]) AS sta, unnest([1, -1]) AS step FROM road_inventory
        WHERE linkid IS NOT NULL AND lane_code IS NOT NULL AND from_sta < to_sta
    ) GROUP BY ALL
),
pieces AS (
    SELECT *, lead(sta) OVER along AS next_sta, sum(step) OVER along AS depth, row_number() OVER along AS place
    FROM steps WINDOW along AS (PARTITION BY survey_year, semester, linkid, lane_code ORDER BY sta)
),
findings AS (
    SELECT *, if(depth = 0, 'gap', 'overlap') AS finding,
           place - row_number() OVER (PARTITION BY survey_year, semester, linkid, lane_code, depth = 0
                                      ORDER BY sta) AS run
    FROM pieces WHERE depth <> 1 AND next_sta IS NOT NULL
)
SELECT survey_year, semester, linkid, lane_code, min(sta) AS from_sta, max(next_sta) AS to_sta, finding,
       max(depth)::BIGINT AS max_depth
FROM findings GROUP BY survey_year, semester, linkid, lane_code, finding, run
"""

INVENTORY_CHANGES_SQL = """
WITH segments AS (
    SELECT survey_year, semester, linkid, from_sta, max(surf_type) AS surf_type, max(road_type) AS road_type,
           max(surf_width) AS surf_width
    FROM road_inventory WHERE linkid IS NOT NULL AND from_sta IS NOT NULL GROUP BY ALL
),
comparisons AS (
    SELECT *, lag(survey_year) OVER earlier AS old_year, lag(semester) OVER earlier AS old_semester
    FROM (SELECT DISTINCT survey_year, semester, linkid FROM segments)
    WINDOW earlier AS (PARTITION BY linkid ORDER BY survey_year, semester) QUALIFY old_year IS NOT NULL
),
newer AS (FROM comparisons JOIN segments USING (survey_year, semester, linkid)),
older AS (
    SELECT c.*, from_sta, surf_type, road_type, surf_width
    FROM comparisons c
    JOIN segments s ON s.linkid = c.linkid AND s.survey_year = old_year AND s.semester = old_semester
)
SELECT survey_year, semester, linkid, from_sta, old_year, old_semester,
       CASE WHEN o.linkid IS NULL THEN 'added' WHEN n.linkid IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.surf_type AS old_surf_type, n.surf_type AS new_surf_type, o.road_type AS old_road_type,
       n.road_type AS new_road_type, o.surf_width AS old_surf_width, n.surf_width AS new_surf_width
FROM newer n FULL JOIN older o USING (survey_year, semester, linkid, from_sta, old_year, old_semester)
WHERE change_kind <> 'changed' OR o.surf_type IS DISTINCT FROM n.surf_type
   OR o.road_type IS DISTINCT FROM n.road_type OR o.surf_width IS DISTINCT FROM n.surf_width
"""

OFFICIAL_LENGTH_AUDIT_SQL = """
WITH surveyed AS (
    SELECT survey_year, semester, linkid, coalesce(sum(km), 0)::DOUBLE AS surveyed_length
    FROM (SELECT survey_year, semester, linkid, from_sta, max(segment_length) AS km FROM road_inventory GROUP BY ALL)
    GROUP BY ALL
),
official AS (
    SELECT survey_year, semester, linkid, count(*) AS versions, max(sk_length)::DOUBLE AS official_length
    FROM (
        SELECT DISTINCT survey_year, semester,
               if(semester = 1, make_date(survey_year, 7, 1), make_date(survey_year + 1, 1, 1)) AS ends
        FROM road_inventory
    ) JOIN road_network ON coalesce(fromdate < ends, true) AND coalesce(todate > ends, true)
    GROUP BY ALL
)
SELECT survey_year, semester, linkid, surveyed_length, coalesce(versions, 0) AS active_versions, official_length,
       surveyed_length / nullif(official_length, 0) AS length_ratio
FROM surveyed FULL JOIN official USING (survey_year, semester, linkid) WHERE linkid IS NOT NULL
"""
