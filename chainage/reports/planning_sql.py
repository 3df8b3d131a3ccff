"""Plain SQL versions of the planning reports. Overlaps are found by comparing all rows of a route."""

from chainage.reports.deflection_sql import DEFLECTION_FWD_SQL
from chainage.reports.exports_sql import BUDGET_LATEST_EXPORT_SQL
from chainage.reports.marts_sql import (
    CONDITION_MEAN_IRI_SK_SQL,
    CONDITION_MEAN_IRI_SQL,
    IRI_GRADE,
    PAVEMENT_IN_DECAMETRES_SQL,
    ROUGHNESS_PAIRS_SQL,
    merge_lanes_sql,
)
from chainage.reports.network_sql import ROUTE_ORG_UNITS_SQL
from chainage.reports.traffic_sql import TRAFFIC_AADT_SQL

_GRADES = ("good", "fair", "poor", "bad")

SEGMENT_CONDITION_SQL = f"""
SELECT survey_year, semester, linkid, from_sta, to_sta, n AS pair_count, total / n AS iri, surf_type,
       segment_length, {IRI_GRADE} AS grade
FROM ({merge_lanes_sql(ROUGHNESS_PAIRS_SQL, "sum(iri)", "count(*)")})
"""

PCI_SEGMENT_OVERLAY_SQL = f"""
SELECT survey_year, semester, linkid, from_sta, to_sta, count(*) AS ratings, sum(shared) / 100 AS rated_km,
       sum(shared * rating) / sum(shared) AS pci, min(rating) AS min_pci
FROM (
    SELECT s.*, p.pci::DOUBLE AS rating,
           (least(s.to_sta, p.to_sta) - greatest(s.from_sta, p.from_sta))::DOUBLE AS shared
    FROM (SELECT DISTINCT survey_year, semester, linkid, from_sta, to_sta FROM road_inventory) s
    JOIN ({PAVEMENT_IN_DECAMETRES_SQL}) p USING (survey_year, semester, linkid)
    WHERE p.pci BETWEEN 0 AND 100 AND p.from_sta < s.to_sta AND s.from_sta < p.to_sta
)
WHERE shared > 0 GROUP BY ALL
"""

DEFLECTION_SEGMENT_OVERLAY_SQL = f"""
SELECT survey_year, semester, linkid, from_sta, to_sta, iri, grade, count(*) AS point_count,
       avg(corr_fwd_d1) AS mean_d0, max(corr_fwd_d1) AS max_d0, avg(corr_d0_d200) AS mean_curvature
FROM ({SEGMENT_CONDITION_SQL}) JOIN ({DEFLECTION_FWD_SQL}) USING (survey_year, linkid)
WHERE semester = 2 AND corr_fwd_d1 IS NOT NULL AND from_sta <= sta AND sta < to_sta GROUP BY ALL
"""

CONDITION_ROLLUP_SQL = f"""
SELECT survey_year, semester, org_level, org_unit, count(*) AS route_count, sum(km) AS total_length,
       sum(stable_km) AS mantap_km, 100 * sum(stable_km) / nullif(sum(km), 0) AS mantap_psn,
       sum(iri * km) / nullif(sum(km), 0) AS iri
FROM (
    SELECT survey_year, semester, iri, total_length AS km,
           p_good_km + p_fair_km + up_good_km + up_fair_km AS stable_km,
           unnest(['network', 'province', 'office', 'work_unit']) AS org_level,
           unnest(['all', prov_id, balai_code::VARCHAR, satker_ppk_id]) AS org_unit
    FROM ({CONDITION_MEAN_IRI_SK_SQL}) JOIN ({ROUTE_ORG_UNITS_SQL}) USING (linkid) WHERE p_good_km IS NOT NULL
) GROUP BY ALL
"""

CONDITION_TRANSITIONS_SQL = f"""
WITH graded AS (FROM ({SEGMENT_CONDITION_SQL}) WHERE semester = 2 AND grade IS NOT NULL)
SELECT *, segment_count / sum(segment_count) OVER (PARTITION BY survey_year, prov_id, from_grade) AS move_share
FROM (
    SELECT b.survey_year, linkid[:2] AS prov_id, a.grade AS from_grade, b.grade AS to_grade,
           count(*) AS segment_count, coalesce(sum(b.segment_length), 0)::DOUBLE AS length_km
    FROM graded a JOIN graded b USING (linkid, from_sta, to_sta)
    WHERE b.survey_year = a.survey_year + 1 GROUP BY ALL
)
"""

_CHANCES = ", ".join(
    f"sum(segment_count * (to_grade = '{dst}')::INT) FILTER (from_grade = '{src}')"
    f" / sum(segment_count) FILTER (from_grade = '{src}') AS {src}_{dst}"
    for src in _GRADES
    for dst in _GRADES
)
_NEXT_YEAR = ", ".join(
    " + ".join(
        f"{src}_km * coalesce({src}_{dst}, {int(src == dst)})" for src in _GRADES
    )
    for dst in _GRADES
)

CONDITION_FORECAST_SQL = f"""
WITH RECURSIVE chances AS MATERIALIZED (SELECT prov_id, {_CHANCES} FROM ({CONDITION_TRANSITIONS_SQL}) GROUP BY ALL),
latest AS (FROM ({CONDITION_MEAN_IRI_SQL}) QUALIFY rank() OVER (ORDER BY survey_year DESC, semester DESC) = 1),
forecast AS (
    SELECT linkid, 0 AS years_ahead, {", ".join(f"p_{grade}_km + up_{grade}_km AS {grade}_km" for grade in _GRADES)}
    FROM latest
    UNION ALL
    SELECT linkid, years_ahead + 1, {_NEXT_YEAR}
    FROM forecast LEFT JOIN chances ON prov_id = linkid[:2] WHERE years_ahead < 10
)
FROM forecast
"""

UNSTABLE_STRETCHES_SQL = f"""
WITH marked AS (
    SELECT *, from_sta > max(to_sta) OVER (PARTITION BY survey_year, semester, linkid ORDER BY from_sta, to_sta
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM ({SEGMENT_CONDITION_SQL}) WHERE grade IN ('poor', 'bad') AND from_sta < to_sta
)
SELECT survey_year, semester, linkid, min(from_sta) AS from_sta, max(to_sta) AS to_sta, count(*) AS segment_count,
       coalesce(sum(segment_length), 0)::DOUBLE AS length_km,
       coalesce(sum(segment_length) FILTER (grade = 'bad'), 0)::DOUBLE AS bad_km,
       avg(iri) AS mean_iri, max(iri) AS max_iri
FROM (
    SELECT *, count(*) FILTER (after_gap)
              OVER (PARTITION BY survey_year, semester, linkid ORDER BY from_sta, to_sta) AS stretch
    FROM marked
) GROUP BY survey_year, semester, linkid, stretch
"""

BUDGET_CONDITION_OVERLAY_SQL = f"""
WITH stretches AS (
    SELECT linkid, budget_year, (least(start_ind, end_ind) * 100)::DECIMAL(12, 4) AS from_sta,
           (greatest(start_ind, end_ind) * 100)::DECIMAL(12, 4) AS to_sta, count(*) AS line_count
    FROM ({BUDGET_LATEST_EXPORT_SQL})
    WHERE linkid IS NOT NULL AND budget_year IS NOT NULL AND isfinite(start_ind) AND isfinite(end_ind)
    GROUP BY ALL
),
shares AS (
    SELECT b.*, iri, survey_year = budget_year AS is_after,
           greatest(least(b.to_sta, s.to_sta) - greatest(b.from_sta, s.from_sta), 0)::DOUBLE AS shared
    FROM stretches b
    LEFT JOIN (FROM ({SEGMENT_CONDITION_SQL}) WHERE semester = 2 AND from_sta < to_sta) s
        ON s.linkid = b.linkid AND survey_year BETWEEN budget_year - 1 AND budget_year
)
SELECT linkid, budget_year, from_sta, to_sta, line_count,
       coalesce(sum(shared) FILTER (NOT is_after), 0) / 100 AS km_before,
       coalesce(sum(shared) FILTER (is_after), 0) / 100 AS km_after,
       sum(shared * iri) FILTER (NOT is_after) / nullif(sum(shared) FILTER (NOT is_after), 0) AS iri_before,
       sum(shared * iri) FILTER (is_after) / nullif(sum(shared) FILTER (is_after), 0) AS iri_after
FROM shares GROUP BY ALL
"""

MAINTENANCE_PRIORITY_SQL = f"""
SELECT survey_year, semester, prov_id,
       (row_number() OVER (PARTITION BY survey_year, semester, prov_id
                           ORDER BY km * aadt DESC, linkid))::INT AS priority_no,
       linkid, km::DOUBLE AS unstable_km, count_year, aadt, (km * aadt)::DOUBLE AS exposure
FROM (
    SELECT c.*, (p_poor_km + p_bad_km + up_poor_km + up_bad_km)::DECIMAL(18, 4) AS km,
           t.survey_year AS count_year, aadt
    FROM ({CONDITION_MEAN_IRI_SQL}) c
    ASOF JOIN ({TRAFFIC_AADT_SQL}) t ON c.linkid = t.linkid AND c.survey_year >= t.survey_year
)
WHERE km * aadt > 0 QUALIFY priority_no <= 5
"""
