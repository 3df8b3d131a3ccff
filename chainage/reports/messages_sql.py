"""Plain SQL equivalents of the message reports."""

from chainage.reports.marts_sql import MART_BY_PERIOD_SQL

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"

CHECKED_MESSAGES_SQL = rf"""
WITH parsed AS (
    SELECT *, if(json_type(j) = 'OBJECT', j, NULL) AS doc
    FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS j FROM refresh_messages)
),
fields AS (
    SELECT *,
           if(json_type(doc, 'job_id') = 'VARCHAR', doc ->> 'job_id', NULL) AS job_id,
           if(json_type(doc, 'routing_key') = 'VARCHAR', doc ->> 'routing_key', NULL) AS body_key,
           if(json_type(doc, 'year') IN {_NUMBER} OR regexp_full_match(doc ->> 'year', '[0-9]+'),
              try_cast(doc ->> 'year' AS DOUBLE), NULL) AS year_number,
           if(json_type(doc, 'semester') IN {_NUMBER}, try_cast(doc ->> 'semester' AS DOUBLE), NULL) AS half,
           coalesce(json_type(doc, 'routes'), 'NULL') AS routes_type,
           regexp_extract(
               doc ->> 'emitted_at',
               '^(\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
               ['clock', 'sign', 'hh', 'mm']
           ) AS sent,
           try_cast(sent['clock'] AS TIMESTAMP) - to_minutes(
               if(sent['sign'] = '-', -1, 1) * (concat('0', sent['hh'])::INT * 60 + concat('0', sent['mm'])::INT)
           ) AS emitted_at
    FROM parsed
)
SELECT delivery_id, received_at, routing_key, retry_count, body, run_ok, run_count, run_error, job_id, emitted_at,
       try_cast(year_number AS INT) AS survey_year, try_cast(half AS INT) AS semester,
       if(routes_type = 'ARRAY', json_extract_string(doc, '$.routes[*]'), NULL) AS routes,
       coalesce((doc ->> 'full_refresh') = 'true', false) AS full_refresh,
       CASE WHEN NOT coalesce(
                job_id IS NOT NULL AND body_key IS NOT NULL AND emitted_at IS NOT NULL
                AND year_number = try_cast(year_number AS INT) AND half IN (1, 2)
                AND coalesce(json_type(doc, 'full_refresh'), 'BOOLEAN') = 'BOOLEAN'
                AND (routes_type = 'NULL'
                     OR routes_type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.routes[*]'))),
                false) THEN 'invalid_payload'
            WHEN routing_key NOT IN ('verified.rni', 'verified.iri', 'verified.pci', 'verified.rtc')
                THEN 'unknown_routing_key'
            WHEN routing_key <> body_key THEN 'invalid_payload' END AS reason
FROM fields
"""

ACCEPTED_MESSAGES_SQL = f"FROM ({CHECKED_MESSAGES_SQL}) WHERE reason IS NULL"

ROUTE_REQUESTS_SQL = f"""
SELECT * EXCLUDE (routes, body), unnest(if(len(routes) > 0, list_distinct(routes), [NULL])) AS linkid
FROM ({ACCEPTED_MESSAGES_SQL})
"""

TRIGGER_VALIDATION_SQL = f"""
SELECT delivery_id, c.reason, c.job_id, a.survey_year, a.semester, len(a.routes)::INT AS route_count,
       a.full_refresh, a.emitted_at
FROM ({CHECKED_MESSAGES_SQL}) c LEFT JOIN ({ACCEPTED_MESSAGES_SQL}) a USING (delivery_id)
"""

TRIGGER_SCOPES_SQL = f"""
SELECT delivery_id,
       unnest(if(routing_key = 'verified.rtc', ['traffic_vcr'], ['staging'] || [
           mart FOR mart IN {list(MART_BY_PERIOD_SQL)}
           IF routing_key = 'verified.rni' OR contains(mart, routing_key[-3:])
       ])) AS target,
       linkid, survey_year, semester, full_refresh
FROM ({ROUTE_REQUESTS_SQL})
"""

JUDGED_MESSAGES_SQL = f"""
SELECT * EXCLUDE (reason), if(verdict IN ('done', 'retry'), verdict, 'dead') AS outcome,
       if(verdict IN ('done', 'retry'), NULL, verdict) AS reason
FROM (
    SELECT *, if(retry_count > 0, retry_count, 0) AS n, routing_key = 'verified.rtc' AS is_traffic,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN is_traffic AND run_error NOT IN ('connection', 'database') THEN 'traffic_calculation_failed'
                WHEN NOT is_traffic AND run_ok AND coalesce(run_count, 0) = 0 THEN 'empty_selection'
                WHEN NOT is_traffic AND NOT run_ok AND run_error IS NULL THEN 'refresh_failed'
                WHEN run_ok AND run_error IS NULL THEN 'done'
                WHEN n >= 3 THEN 'retry_saturated' ELSE 'retry' END AS verdict
    FROM ({CHECKED_MESSAGES_SQL})
)
"""

TRIGGER_OUTCOMES_SQL = f"""
SELECT delivery_id, outcome, reason, if(outcome = 'retry', n + 1, NULL) AS next_retry,
       (1000 * 2 ** next_retry)::BIGINT AS backoff_ms, received_at + to_milliseconds(backoff_ms) AS due_at,
       if(outcome = 'done', run_count, NULL) AS handled
FROM ({JUDGED_MESSAGES_SQL})
"""

TRIGGER_ORDER_AUDIT_SQL = f"""
WITH requests AS ({ROUTE_REQUESTS_SQL})
FROM (
    SELECT delivery_id, linkid, routing_key, survey_year, semester, received_at,
           (SELECT min(i.received_at) FROM requests i
            WHERE i.routing_key = 'verified.rni' AND i.survey_year = r.survey_year AND i.semester = r.semester
              AND (i.linkid IS NULL OR i.linkid = r.linkid)) AS inventory_at
    FROM requests r WHERE routing_key IN ('verified.iri', 'verified.pci')
)
WHERE inventory_at IS NULL OR inventory_at > received_at
"""

DEAD_LETTER_REPLAY_SQL = f"""
WITH judged AS MATERIALIZED ({JUDGED_MESSAGES_SQL}),
requests AS MATERIALIZED (SELECT r.*, outcome FROM ({ROUTE_REQUESTS_SQL}) r JOIN judged USING (delivery_id)),
unmet AS (
    SELECT delivery_id, count(*) FILTER (NOT EXISTS (
        FROM requests later
        WHERE later.outcome = 'done' AND later.received_at > r.received_at AND later.routing_key = r.routing_key
          AND later.survey_year = r.survey_year AND later.semester = r.semester
          AND (later.linkid IS NULL OR later.linkid = r.linkid) AND (later.full_refresh OR NOT r.full_refresh)
    )) AS open_requests
    FROM requests r WHERE outcome = 'dead' GROUP BY delivery_id
)
SELECT delivery_id, job_id, reason, open_requests,
       CASE WHEN open_requests IS NULL THEN 'repair' WHEN open_requests = 0 THEN 'superseded'
            WHEN row_number() OVER (PARTITION BY routing_key, body ORDER BY received_at DESC, delivery_id DESC) > 1
                THEN 'duplicate'
            ELSE 'resend' END AS action
FROM judged LEFT JOIN unmet USING (delivery_id) WHERE outcome = 'dead'
"""
