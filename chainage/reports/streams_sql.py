"""Expected final output of each streaming job, as a batch SQL query over its full input."""

from chainage.reports.marts_sql import ALL_MARTS_BY_PERIOD_SQL, IS_STORED
from chainage.reports.messages_sql import (
    ACCEPTED_MESSAGES_SQL,
    JUDGED_MESSAGES_SQL,
    ROUTE_REQUESTS_SQL,
    TRIGGER_SCOPES_SQL,
)
from chainage.reports.traffic_sql import (
    HEAVY_TOTAL,
    LIGHT_TOTAL,
    TIMED_COUNTS_SQL,
    TRAFFIC_VCR_SQL,
)

STREAM_REFRESH_MARTS_SQL = f"""
WITH scopes AS (SELECT DISTINCT * EXCLUDE (delivery_id) FROM ({TRIGGER_SCOPES_SQL}))
FROM ({ALL_MARTS_BY_PERIOD_SQL}) m
WHERE mart IN (SELECT target FROM scopes WHERE full_refresh)
   OR EXISTS (FROM scopes s WHERE target = mart AND s.survey_year = m.survey_year AND s.semester = m.semester
                              AND (s.linkid IS NULL OR s.linkid = m.linkid))
QUALIFY {IS_STORED}
"""

STREAM_REFRESH_TRAFFIC_SQL = f"""
SELECT survey_year, semester, upper(linkid) AS linkid, vcr, volume, capacity, cesa, aadt
FROM ({TRAFFIC_VCR_SQL}) t
WHERE EXISTS (
    FROM ({ROUTE_REQUESTS_SQL}) s
    WHERE routing_key = 'verified.rtc' AND s.survey_year = t.survey_year AND s.semester = t.semester
      AND (s.linkid IS NULL OR upper(s.linkid) = upper(t.linkid))
)
"""

# Omits ``detail``, which is free-form text.
DEAD_DELIVERIES_SQL = f"""
SELECT delivery_id, job_id, routing_key, retry_count, received_at, reason, body
FROM ({JUDGED_MESSAGES_SQL}) WHERE outcome = 'dead'
"""

STREAM_TRIGGER_COALESCING_SQL = f"""
SELECT routing_key, survey_year, semester, time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start,
       count(DISTINCT delivery_id) AS deliveries, count(DISTINCT job_id) AS jobs,
       bool_or(linkid IS NULL) AS all_routes, count(DISTINCT linkid) AS route_count,
       bool_or(full_refresh) AS full_refresh
FROM ({ROUTE_REQUESTS_SQL}) GROUP BY ALL
"""

STREAM_JOB_STATUS_SQL = f"""
SELECT job_id, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       max(coalesce(retry_count, 0)) AS max_retry,
       last(j.outcome ORDER BY received_at, delivery_id) AS outcome,
       last(j.reason ORDER BY received_at, delivery_id) AS reason, bool_or(j.outcome = 'done') AS ever_done
FROM ({JUDGED_MESSAGES_SQL}) j WHERE job_id IS NOT NULL GROUP BY job_id
"""

STREAM_TRIGGER_LAG_SQL = f"""
SELECT routing_key, emitted_at::DATE AS emitted_day, count(*) AS deliveries, avg(lag) / 1e6 AS mean_lag_s,
       max(lag) / 1e6 AS max_lag_s, count(*) FILTER (lag > 3600000000) AS stale_deliveries,
       count(*) FILTER (lag < 0) AS early_deliveries
FROM (SELECT *, epoch_us(received_at) - epoch_us(emitted_at) AS lag FROM ({ACCEPTED_MESSAGES_SQL}))
GROUP BY ALL
"""

STREAM_HOURLY_TRAFFIC_SQL = f"""
SELECT linkid, date_trunc('hour', counted_at) AS hour_start, count(*) AS row_count,
       count(DISTINCT counted_at) AS quarters, sum({LIGHT_TOTAL})::BIGINT AS light_vehicles,
       sum({HEAVY_TOTAL})::BIGINT AS heavy_vehicles
FROM (SELECT DISTINCT * EXCLUDE (update_date) FROM ({TIMED_COUNTS_SQL})) GROUP BY ALL
"""

STREAM_COUNT_SESSIONS_SQL = f"""
WITH times AS (SELECT linkid, counted_at, count(*) AS n FROM ({TIMED_COUNTS_SQL}) GROUP BY ALL),
pauses AS (
    SELECT *, counted_at > lag(counted_at) OVER (PARTITION BY linkid ORDER BY counted_at) + INTERVAL 1 HOUR AS paused
    FROM times
)
SELECT linkid, min(counted_at) AS first_time, max(counted_at) AS last_time, sum(n)::BIGINT AS row_count,
       count(*) AS quarters, date_diff('minute', first_time, last_time) // 15 + 1 AS expected_quarters
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY linkid ORDER BY counted_at) AS campaign FROM pauses)
GROUP BY linkid, campaign
"""

STREAM_LATEST_ROUGHNESS_SQL = """
SELECT survey_year, semester, linkid, lane_code, from_sta, to_sta, iri, iri_pok, update_date
FROM roughness
WHERE linkid IS NOT NULL AND lane_code IS NOT NULL AND from_sta IS NOT NULL AND iri IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY survey_year, semester, linkid, lane_code, from_sta
    ORDER BY update_date DESC NULLS LAST, iri DESC, iri_pok DESC NULLS LAST, to_sta DESC NULLS LAST
) = 1
"""
