"""Plain SQL equivalents of the marts, using row-level joins and decimal threshold comparisons."""

from chainage.reports.network_sql import ACTIVE_NETWORK_SQL, ROUTE_ORG_UNITS_SQL

_GRADES = ("good", "fair", "poor", "bad")
_SURFACES = {"p": "surf_type BETWEEN 3 AND 21", "up": "surf_type BETWEEN 1 AND 2"}
_BANDS = [f"{surface}_{grade}_km" for surface in _SURFACES for grade in _GRADES]
_BANDS_AND_MARGINAL = [*_BANDS, "iri_marginal_p", "iri_marginal_up"]


def _length(predicate: str = "true") -> str:
    return f"coalesce(sum(segment_length) FILTER ({predicate}), 0)::DOUBLE"


INVENTORY_STAGING_FULL_SQL = """
SELECT linkid, from_sta, to_sta, segment_length, surf_type, surf_width, lane_code, road_type, med_width,
       lane_width, update_date, survey_year, semester
FROM road_inventory
"""

INVENTORY_UNION_SQL = " UNION ALL ".join(f"""
    SELECT linkid, from_sta, to_sta, segment_length, surf_type, surf_width, lane_code, road_type, med_width,
           lane_width, update_date, {year} AS survey_year, {semester} AS semester
    FROM rni_{semester}_{year}
    """ for year, semester in ((2020, 1), (2020, 2), (2021, 1)))

ROUGHNESS_IN_DECAMETRES_SQL = """
SELECT r.* REPLACE (r.from_sta * scale AS from_sta)
FROM roughness r
JOIN (
    SELECT survey_year, semester, if(min(to_sta - from_sta) < 1, 100, 1) AS scale
    FROM roughness WHERE to_sta > from_sta GROUP BY ALL
) USING (survey_year, semester)
"""

ROUGHNESS_PAIRS_SQL = f"""
SELECT survey_year, semester, linkid, i.from_sta, i.to_sta, lane_code, surf_type, segment_length, iri, iri_pok
FROM road_inventory i
JOIN ({ROUGHNESS_IN_DECAMETRES_SQL}) r USING (survey_year, semester, linkid, lane_code, from_sta)
WHERE iri IS NOT NULL
"""

PAVEMENT_IN_DECAMETRES_SQL = """
SELECT * EXCLUDE (scale) REPLACE (from_sta * scale AS from_sta, to_sta * scale AS to_sta)
FROM (
    SELECT *, if(min(to_sta - from_sta) FILTER (to_sta > from_sta)
                 OVER (PARTITION BY survey_year, semester, linkid) < 1, 100, 1) AS scale
    FROM pavement_condition
)
"""

# Condition grade for a row whose IRI is total / n.
IRI_GRADE = f"""
CASE WHEN total IS NULL THEN NULL
     WHEN {_SURFACES["p"]} THEN
         CASE WHEN total <= 4 * n THEN 'good' WHEN total <= 8 * n THEN 'fair'
              WHEN total <= 12 * n THEN 'poor' ELSE 'bad' END
     WHEN {_SURFACES["up"]} THEN
         CASE WHEN total <= 10 * n THEN 'good' WHEN total <= 12 * n THEN 'fair'
              WHEN total <= 16 * n THEN 'poor' ELSE 'bad' END
END
"""

_MARGINAL = f"""
{_length(f"{_SURFACES['p']} AND total BETWEEN 6 * n AND 8 * n")} AS iri_marginal_p,
{_length(f"{_SURFACES['up']} AND total BETWEEN 11 * n AND 12 * n")} AS iri_marginal_up,
"""


def merge_lanes_sql(lanes_sql: str, total: str, n: str) -> str:
    """Return SQL that aggregates ``lanes_sql`` to one row per segment, with the index given by ``total`` / ``n``."""
    return f"""
    SELECT survey_year, semester, linkid, from_sta, to_sta, {total} AS total, {n} AS n,
           max(surf_type) AS surf_type, max(segment_length) AS segment_length
    FROM ({lanes_sql}) GROUP BY survey_year, semester, linkid, from_sta, to_sta
    """


def _report_sql(
    source_sql: str, index: str, grade: str, route_rule: str = "avg", extra: str = ""
) -> str:
    band_lengths = ", ".join(
        f"{_length(f'{predicate} AND grade = {name!r}')} AS {surface}_{name}_km"
        for surface, predicate in _SURFACES.items()
        for name in _GRADES
    )
    stable_length = _length("surf_type BETWEEN 1 AND 21 AND grade IN ('good', 'fair')")
    return f"""
    SELECT survey_year, semester, linkid, linkid[:2] AS prov_id, {route_rule}(total / n) AS {index},
           {_length()} AS total_length, {band_lengths}, {extra} 100 * {stable_length} / nullif({_length()}, 0) AS mantap_psn
    FROM (SELECT *, {grade} AS grade FROM ({source_sql})) GROUP BY survey_year, semester, linkid
    """


def _lane_report_sql(index: str) -> str:
    return _report_sql(
        f"SELECT *, {index} AS total, 1 AS n FROM ({ROUGHNESS_PAIRS_SQL})",
        index,
        IRI_GRADE,
    )


def _mean_report_sql(index: str) -> str:
    segments_sql = merge_lanes_sql(
        ROUGHNESS_PAIRS_SQL, f"sum({index})", f"count({index})"
    )
    return _report_sql(segments_sql, index, IRI_GRADE, extra=_MARGINAL)


def _pci_report_sql(
    route_rule: str, ratings: str = "FROM pavement_condition", poor_label: str = "NULL"
) -> str:
    lanes_sql = f"""
    SELECT survey_year, semester, linkid, p.from_sta, p.to_sta, p.segment_length, pci, surf_type
    FROM ({ratings}) p JOIN road_inventory i USING (survey_year, semester, linkid, lane_code)
    WHERE pci IS NOT NULL AND surf_type IS NOT NULL AND p.from_sta >= i.from_sta AND p.to_sta <= i.to_sta
    """
    grade = f"""
    CASE WHEN total > 70 * n THEN 'good' WHEN total > 55 * n THEN 'fair' WHEN total > 40 * n THEN {poor_label}
         ELSE 'bad' END
    """
    return _report_sql(
        merge_lanes_sql(lanes_sql, "sum(pci)", "count(*)"), "pci", grade, route_rule
    )


def _summary_sql(source_sql: str, classes: dict[str, str], extra: str = "") -> str:
    class_lengths = ", ".join(
        f"{_length(predicate)} AS {name}" for name, predicate in classes.items()
    )
    return f"""
    SELECT survey_year, semester, linkid, linkid[:2] AS prov_id, {_length()} AS total_length, {extra} {class_lengths}
    FROM ({source_sql}) WHERE linkid IS NOT NULL GROUP BY survey_year, semester, linkid
    """


def _official(source_sql: str, length_columns: list[str]) -> str:
    scaled_lengths = ", ".join(
        f"{name} * sk / nullif(m.total_length, 0) AS {name}" for name in length_columns
    )
    return f"""
    SELECT m.* REPLACE (sk AS total_length, {scaled_lengths})
    FROM ({source_sql}) m
    LEFT JOIN (SELECT linkid, max(sk_length)::DOUBLE AS sk FROM ({ACTIVE_NETWORK_SQL}) GROUP BY ALL) USING (linkid)
    """


def _latest_semester_sql(source_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (semester) FROM ({source_sql})
    QUALIFY semester = max(semester) OVER (PARTITION BY survey_year, linkid)
    """


_WIDTH_SEGMENTS = """
SELECT survey_year, semester, linkid, from_sta, sum(lanes) AS lanes, max(segment_length) AS segment_length,
       if(coalesce(max(median), 0) = 0, max(surface), sum(surface)) AS surface
FROM (
    SELECT survey_year, semester, linkid, from_sta, to_sta, lane_code[:1] AS side, sum(lane_width) AS lanes,
           max(surf_width) AS surface, max(med_width) AS median, max(segment_length) AS segment_length
    FROM road_inventory GROUP BY ALL
) GROUP BY ALL
"""
_CODED_SEGMENTS = """
SELECT survey_year, semester, linkid, from_sta, max(road_type) AS road_type, max(surf_type) AS surf_type,
       max(segment_length) AS segment_length
FROM road_inventory GROUP BY ALL
"""
_WIDTHS = {
    "width_cat_1": "lanes <= 4.5",
    "width_cat_2": "lanes > 4.5 AND lanes <= 6",
    "width_cat_3": "lanes > 6 AND lanes <= 7",
    "width_cat_4": "lanes > 7 AND lanes <= 8",
    "width_cat_5": "lanes > 8 AND lanes <= 14",
    "width_cat_6": "lanes > 14",
    "sub_std_width": "surface < 7",
    "std_width": "surface >= 7",
}
_LAYOUTS = {
    "road_type_1": "road_type IN (1, 6)",
    "road_type_2": "road_type IN (2, 7)",
    "road_type_3": "road_type IN (3, 8, 9, 11, 14, 16, 18, 23, 24, 25)",
    "road_type_4": "road_type IN (4, 10, 12, 13, 22, 26)",
    "road_type_5": "road_type IN (5, 15, 17, 19, 20, 21)",
}
_PAVEMENTS = {
    "aspal": "surf_type BETWEEN 3 AND 20",
    "rigid": "surf_type = 21",
    "tanah": "surf_type IN (1, 2)",
}

_MEAN_WIDTH = (
    "sum(lanes * segment_length) / nullif(sum(segment_length), 0) AS lane_width,"
)
_WIDTH = _summary_sql(_WIDTH_SEGMENTS, _WIDTHS, _MEAN_WIDTH)
_LAYOUT = _summary_sql(_CODED_SEGMENTS, _LAYOUTS)
_PAVEMENT = _summary_sql(_CODED_SEGMENTS, _PAVEMENTS)
_WORST_LANE = _report_sql(
    merge_lanes_sql(ROUGHNESS_PAIRS_SQL, "max(iri)", "1"),
    "iri",
    IRI_GRADE,
    "max",
    _MARGINAL,
)

CONDITION_LANE_IRI_SQL = _lane_report_sql("iri")
CONDITION_LANE_IRI_POK_SQL = f"""
SELECT survey_year, semester, linkid, prov_id, satker_ppk_id, balai_code,
       m.* EXCLUDE (survey_year, semester, linkid, prov_id)
FROM ({_lane_report_sql("iri_pok")}) m LEFT JOIN ({ROUTE_ORG_UNITS_SQL}) USING (linkid)
"""
CONDITION_MEAN_IRI_SQL = _mean_report_sql("iri")
CONDITION_MEAN_IRI_POK_SQL = _mean_report_sql("iri_pok")
CONDITION_MAX_IRI_SQL = " UNION ALL ".join(
    f"SELECT survey_year, semester, linkid, '{rule}' AS lane_rule, * EXCLUDE (survey_year, semester, linkid)"
    f" FROM ({routes_sql})"
    for rule, routes_sql in (("mean", CONDITION_MEAN_IRI_SQL), ("max", _WORST_LANE))
)
CONDITION_MEAN_IRI_SK_SQL = _official(CONDITION_MEAN_IRI_SQL, _BANDS_AND_MARGINAL)
CONDITION_MEAN_IRI_POK_SK_SQL = _official(
    CONDITION_MEAN_IRI_POK_SQL, _BANDS_AND_MARGINAL
)
CONDITION_MAX_IRI_SK_SQL = _official(CONDITION_MAX_IRI_SQL, _BANDS_AND_MARGINAL)

# Per-period query for each stored mart, before any latest-semester filter.
MART_BY_PERIOD_SQL = {
    "condition_lane_iri": CONDITION_LANE_IRI_SQL,
    "condition_lane_iri_pok": CONDITION_LANE_IRI_POK_SQL,
    "condition_mean_iri": CONDITION_MEAN_IRI_SQL,
    "condition_mean_iri_pok": CONDITION_MEAN_IRI_POK_SQL,
    "condition_max_iri": CONDITION_MEAN_IRI_SQL,
    "condition_mean_iri_sk": CONDITION_MEAN_IRI_SK_SQL,
    "condition_mean_iri_pok_sk": CONDITION_MEAN_IRI_POK_SK_SQL,
    "condition_max_iri_sk": CONDITION_MEAN_IRI_SK_SQL,
    "condition_mean_pci": _pci_report_sql("avg"),
    "condition_max_pci": _pci_report_sql("max"),
    "condition_mean_pci_sk": _official(_pci_report_sql("avg"), _BANDS),
    "condition_max_pci_sk": _official(_pci_report_sql("max"), _BANDS),
    "width_summary": _WIDTH,
    "width_summary_sk": _official(_WIDTH, list(_WIDTHS)),
    "road_type_summary": _LAYOUT,
    "road_type_summary_sk": _official(_LAYOUT, list(_LAYOUTS)),
    "pavement_summary": _PAVEMENT,
    "pavement_summary_lane": _summary_sql("FROM road_inventory", _PAVEMENTS),
    "pavement_summary_sk": _official(_PAVEMENT, list(_PAVEMENTS)),
}

CONDITION_MEAN_PCI_SQL = _latest_semester_sql(MART_BY_PERIOD_SQL["condition_mean_pci"])
CONDITION_MAX_PCI_SQL = _latest_semester_sql(MART_BY_PERIOD_SQL["condition_max_pci"])
CONDITION_MEAN_PCI_SK_SQL = _latest_semester_sql(
    MART_BY_PERIOD_SQL["condition_mean_pci_sk"]
)
CONDITION_MAX_PCI_SK_SQL = _latest_semester_sql(
    MART_BY_PERIOD_SQL["condition_max_pci_sk"]
)
CONDITION_PCI_CORRECTED_SQL = _latest_semester_sql(
    _pci_report_sql("avg", PAVEMENT_IN_DECAMETRES_SQL, "'poor'")
)
WIDTH_SUMMARY_SQL = _latest_semester_sql(_WIDTH)
WIDTH_SUMMARY_SK_SQL = _latest_semester_sql(MART_BY_PERIOD_SQL["width_summary_sk"])
ROAD_TYPE_SUMMARY_SQL = _latest_semester_sql(_LAYOUT)
ROAD_TYPE_SUMMARY_SK_SQL = _latest_semester_sql(
    MART_BY_PERIOD_SQL["road_type_summary_sk"]
)
PAVEMENT_SUMMARY_SQL = _latest_semester_sql(_PAVEMENT)
PAVEMENT_SUMMARY_LANE_SQL = _latest_semester_sql(
    MART_BY_PERIOD_SQL["pavement_summary_lane"]
)
PAVEMENT_SUMMARY_SK_SQL = _latest_semester_sql(
    MART_BY_PERIOD_SQL["pavement_summary_sk"]
)

ALL_MARTS_BY_PERIOD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, survey_year, semester, linkid, total_length FROM ({sql})"
    for name, sql in MART_BY_PERIOD_SQL.items()
)

# Filter for stored rows: IRI marts keep every period, the others only the latest semester per route and year.
IS_STORED = "mart LIKE '%iri%' OR semester = max(semester) OVER (PARTITION BY mart, survey_year, linkid)"

MARTS_FULL_REFRESH_SQL = f"""
SELECT mart, survey_year, count(*) AS row_count, count(DISTINCT linkid) AS route_count,
       sum(total_length) AS total_length
FROM (FROM ({ALL_MARTS_BY_PERIOD_SQL}) QUALIFY {IS_STORED}) GROUP BY ALL
"""

_GRADE_SETS = {
    **{grade: [grade] for grade in _GRADES},
    "mantap": _GRADES[:2],
    "tdk_mantap": _GRADES[2:],
}
_SHARES = {
    f"{prefix}{name}": " + ".join(
        f"{surface}_{grade}_km" for surface in surfaces for grade in grades
    )
    for prefix, surfaces in (("p_", ["p"]), ("up_", ["up"]), ("", ["p", "up"]))
    for name, grades in _GRADE_SETS.items()
}
_PERCENTAGES = {f"{name}_psn": length for name, length in _SHARES.items()} | {
    "up_tdk_mantap_psn": "2 * up_poor_km",
    "up_tdk_mantap_psn_corrected": _SHARES["up_tdk_mantap"],
}

CONDITION_SHARES_SQL = f"""
SELECT survey_year, semester, linkid, total_length,
       {", ".join(f"{length} AS {name}_km" for name, length in _SHARES.items())},
       {", ".join(f"100 * ({length}) / nullif(total_length, 0) AS {name}" for name, length in _PERCENTAGES.items())}
FROM ({CONDITION_MEAN_IRI_SQL})
"""


def _backfill_diff_sql(mart: str, old: str, new: str) -> str:
    is_changed = " OR ".join(
        f"abs(o.{name} - n.{name}) > 0.000001 OR (o.{name} IS NULL) <> (n.{name} IS NULL)"
        for name in ["total_length", "pci", "mantap_psn", *_BANDS]
    )
    return f"""
    SELECT '{mart}' AS mart, survey_year, linkid,
           CASE WHEN o.linkid IS NULL THEN 'added' WHEN n.linkid IS NULL THEN 'removed'
                WHEN {is_changed} THEN 'changed' ELSE 'kept' END AS change_kind,
           o.total_length AS old_total_length, n.total_length AS new_total_length, o.pci AS old_pci, n.pci AS new_pci,
           o.p_poor_km + o.up_poor_km AS old_poor_km, n.p_poor_km + n.up_poor_km AS new_poor_km,
           o.mantap_psn AS old_mantap_psn, n.mantap_psn AS new_mantap_psn
    FROM ({_latest_semester_sql(old)}) o FULL JOIN ({_latest_semester_sql(new)}) n USING (survey_year, linkid)
    """


_PUBLISHED_AND_CORRECTED = {
    mart: (
        _pci_report_sql(rule),
        _pci_report_sql(rule, PAVEMENT_IN_DECAMETRES_SQL, "'poor'"),
    )
    for mart, rule in (("condition_mean_pci", "avg"), ("condition_max_pci", "max"))
}
MARTS_RULE_BACKFILL_SQL = " UNION ALL ".join(
    f"{_backfill_diff_sql(mart, old, new)} UNION ALL {_backfill_diff_sql(f'{mart}_sk', _official(old, _BANDS), _official(new, _BANDS))}"
    for mart, (old, new) in _PUBLISHED_AND_CORRECTED.items()
)
