"""Plain SQL equivalents of the export reports."""

SURVEY_EXPORT_SQL = """
SELECT table_name, lower(table_name) || '.parquet' AS file_name, count(*) AS row_count
FROM (
    SELECT concat_ws('_', 'RNI', semester, survey_year) AS table_name FROM road_inventory
    UNION ALL SELECT concat_ws('_', 'ROUGHNESS', semester, survey_year) FROM roughness
    UNION ALL SELECT concat_ws('_', 'PCI', semester, survey_year) FROM pavement_condition
) GROUP BY ALL
"""

BUDGET_LATEST_EXPORT_SQL = """
SELECT linkid, comp_name, budget_year, start_ind, end_ind, x_startpoint, y_startpoint, x_endpoint, y_endpoint
FROM budget_lines
QUALIFY rank() OVER (PARTITION BY satker_code ORDER BY pok_status DESC NULLS FIRST) = 1
"""

EXPORT_NORMALIZE_SQL = """
SELECT linkid, survey_year, semester, from_sta, to_sta, lane_code, pci,
       if(shape IS NULL, NULL, concat(
           '{"numpts":', coalesce(shape.numpts::VARCHAR, 'null'),
           ',"points":', coalesce(lower(replace(shape.points::VARCHAR, ' ', '')), 'null'),
           ',"srid":', coalesce(shape.srid::VARCHAR, 'null'), '}'
       )) AS shape,
       update_date
FROM pavement_condition
"""
