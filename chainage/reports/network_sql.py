"""Plain SQL equivalents of the network reports."""

from chainage.reports import REPORT_TIME

_NOW = f"TIMESTAMP '{REPORT_TIME}'"
_ROUTES = "SELECT DISTINCT linkid, linkid[:2] AS prov_id FROM road_inventory WHERE linkid IS NOT NULL"

ACTIVE_NETWORK_SQL = f"""
SELECT linkid, sk_length, real_length, link_name
FROM road_network
WHERE coalesce(fromdate < {_NOW}, true) AND coalesce(todate > {_NOW}, true)
"""

ROUTE_PROVINCE_SQL = f"""
SELECT linkid, prov_id, coalesce(mapped, by_prefix) AS prov_name,
       CASE WHEN mapped IS NOT NULL THEN 'route' WHEN by_prefix IS NOT NULL THEN 'prefix' END AS name_source
FROM (
    SELECT r.*,
           (SELECT min(prov_name) FROM route_assignments a
            WHERE a.linkid = r.linkid AND map_name = 'province' AND end_date IS NULL) AS mapped,
           (SELECT min(prov_name) FROM provinces p WHERE p.prov_id = r.prov_id) AS by_prefix
    FROM ({_ROUTES}) r
)
"""

ROUTE_ORG_UNITS_SQL = f"""
WITH terms AS (FROM route_assignments WHERE coalesce(end_date > {_NOW}, true))
SELECT linkid, satker_ppk_id, coalesce(own, provincial) AS balai_code,
       CASE WHEN own IS NOT NULL THEN 'route' WHEN provincial IS NOT NULL THEN 'province' END AS office_source
FROM (
    SELECT r.linkid,
           (SELECT min(satker_ppk_id) FROM terms t
            WHERE t.linkid = r.linkid AND map_name = 'work_unit') AS satker_ppk_id,
           (SELECT min(balai_code) FROM terms t WHERE t.linkid = r.linkid AND map_name = 'office') AS own,
           (SELECT min(balai_code) FROM provinces p
            WHERE p.prov_id = r.prov_id AND coalesce(end_date > {_NOW}, true)) AS provincial
    FROM ({_ROUTES}) r
)
"""
