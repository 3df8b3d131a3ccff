"""Plain SQL equivalents of the deflection reports."""

_MEASURED = "asphalt_temp surf_thickness force_kn fwd_d1 fwd_d2 load_kg lwd_d0 lwd_d1 bb_d1 bb_d2 bb_d3".split()

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _MEASURED
)
_READINGS = f"SELECT * REPLACE ({_WITHOUT_NAN}) FROM deflection_readings"

_PLACED = f"""
SELECT *, coalesce(least(round_even(41 / nullif(abs(asphalt_temp), 0) * 10, 0), 18), 18) AS tenths,
       list_min([(abs(mm - coalesce(surf_thickness, 0)), mm) FOR mm IN [30, 50, 100, 150, 200, 300]])[2] AS nearest
FROM ({_READINGS})
"""

_HEAD = "objectid AS source_id, survey_year, linkid, sta, survey_direc"


def _cell(lookup_name: str) -> str:
    return f"""
    (SELECT CASE r.nearest WHEN 30 THEN th30 WHEN 50 THEN th50 WHEN 100 THEN th100 WHEN 150 THEN th150
                           WHEN 200 THEN th200 ELSE th300 END
     FROM coefficients WHERE lookup_name = '{lookup_name}' AND round(ampt_tlap * 10) = r.tenths)
    """


def _conversion_factor_sql(table: str) -> str:
    return f"""
    (SELECT factor FROM coefficients c WHERE lookup_name = '{table}' AND c.surf_thickness IS NOT NULL
     ORDER BY abs(c.surf_thickness - r.surf_thickness), c.surf_thickness LIMIT 1)
    """


def _normalised_readings_sql(readings: str, load: str, centre: str, offset: str) -> str:
    return f"""
    SELECT {_HEAD}, 40 / nullif({load}, 0) * {centre} / 1000 AS norm_{centre},
           40 / nullif({load}, 0) * {offset} / 1000 AS norm_{offset}, norm_{centre} - norm_{offset} AS d0_d200,
           norm_{centre} * centre_factor AS corr_{centre}, norm_{offset} * offset_factor AS corr_{offset},
           corr_{centre} - corr_{offset} AS corr_d0_d200
    FROM (SELECT *, {_cell("d0_temp")} AS centre_factor, {_cell("d200_temp")} AS offset_factor FROM ({readings}) r)
    """


def _closest_drop_sql(readings: str, *location: str) -> str:
    key_columns = ["survey_year", "linkid", "survey_direc", *location]
    return f"""
    FROM ({readings})
    WHERE instrument = 'FWD' AND NOT isnan(force_kn) AND {" AND ".join(f"{name} IS NOT NULL" for name in key_columns)}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(key_columns)} ORDER BY abs(force_kn - 40), objectid) = 1
    """


DEFLECTION_FWD_SQL = _normalised_readings_sql(
    _closest_drop_sql(_PLACED, "sta"), "force_kn", "fwd_d1", "fwd_d2"
)

DEFLECTION_LWD_SQL = _normalised_readings_sql(
    f"FROM ({_PLACED}) WHERE instrument = 'LWD'", "load_kg", "lwd_d0", "lwd_d1"
)

DEFLECTION_BB_SQL = f"""
SELECT {_HEAD}, bb_d3 - bb_d1 AS bb_d0, bb_d2 - bb_d1 AS bb_d0_d200,
       bb_d0 * centre_factor AS bb_d0_corr, bb_d0_d200 * curve_factor AS bb_d0_d200_corr,
       bb_d0_corr * centre_conversion AS fwd_d0, bb_d0_d200_corr * curve_conversion AS fwd_d0_d200
FROM (
    SELECT *, {_cell("bb_d0_temp")} AS centre_factor, {_cell("bb_d0_d200_temp")} AS curve_factor,
           {_conversion_factor_sql("bb_d0_fwd")} AS centre_conversion, {_conversion_factor_sql("bb_d0_d200_fwd")} AS curve_conversion
    FROM ({_PLACED}) r WHERE instrument = 'BB'
)
"""

FWD_CLOSEST_DROP_SQL = f"""
SELECT survey_year, linkid, survey_direc, from_sta, to_sta, objectid, sta, force_kn, fwd_d1, fwd_d2,
       survey_date, update_date
FROM ({_closest_drop_sql("FROM deflection_readings", "from_sta", "to_sta")})
"""

DEFLECTION_DEDUP_SQL = f"""
SELECT min(objectid) AS objectid, instrument, survey_year, linkid, sta, count(*) AS copies,
       max(update_date) AS last_update
FROM ({_READINGS})
GROUP BY instrument, survey_year, linkid, sta, survey_direc, drop_id, {", ".join(_MEASURED)}
"""

DEFLECTION_ROUTE_DESIGN_SQL = f"""
SELECT survey_year, linkid, count(*) AS point_count, avg(corr_fwd_d1) AS mean_d0,
       stddev_samp(corr_fwd_d1) / nullif(mean_d0, 0) AS variation,
       mean_d0 + 2 * stddev_samp(corr_fwd_d1) AS design_d0, avg(corr_d0_d200) AS mean_curvature
FROM ({DEFLECTION_FWD_SQL}) WHERE corr_fwd_d1 IS NOT NULL GROUP BY survey_year, linkid
"""
