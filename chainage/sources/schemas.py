"""Schema definitions for the twelve source tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from chainage.errors import MissingColumnError
from chainage.functions.clock import to_utc_ntz
from chainage.functions.codes import ALL_VEHICLES
from chainage.functions.expressions import quoted

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(12, 4)
TIMESTAMP = TimestampNTZType()


def _columns(*groups: tuple[str, DataType]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in groups
            for name in names.split()
        ]
    )


_LANE_INTERVAL_COLUMNS = (
    ("linkid", TEXT),
    ("survey_year semester", INT),
    ("from_sta to_sta", DECIMAL),
    ("lane_code", TEXT),
)

SCHEMAS = {
    "road_inventory": _columns(
        *_LANE_INTERVAL_COLUMNS,
        ("segment_length", DECIMAL),
        ("surf_type road_type", INT),
        ("lane_width surf_width med_width", DECIMAL),
        ("l_terrain_type r_terrain_type", TEXT),
        ("l_inn_shwidth l_out_shwidth r_inn_shwidth r_out_shwidth", DECIMAL),
        ("to_sta_long to_sta_lat", DOUBLE),
        ("update_date", TIMESTAMP),
    ),
    "roughness": _columns(
        *_LANE_INTERVAL_COLUMNS, ("iri iri_pok", DECIMAL), ("update_date", TIMESTAMP)
    ),
    "pavement_condition": _columns(
        *_LANE_INTERVAL_COLUMNS,
        ("segment_length pci", DECIMAL),
        ("shape", _columns(("srid numpts", INT), ("points", ArrayType(INT)))),
        ("update_date", TIMESTAMP),
    ),
    "traffic_counts": _columns(
        ("linkid", TEXT),
        ("survey_year", INT),
        ("survey_date", DateType()),
        ("survey_hours survey_minute", INT),
        ("survey_direc", TEXT),
        (" ".join(ALL_VEHICLES), LONG),
        ("surv_tool_id consultant_id team_lead_id", TEXT),
        ("update_date", TIMESTAMP),
    ),
    "deflection_readings": _columns(
        ("objectid", LONG),
        ("instrument", TEXT),
        ("survey_year", INT),
        ("linkid", TEXT),
        ("sta from_sta to_sta", DECIMAL),
        ("survey_direc", TEXT),
        ("drop_id", INT),
        ("asphalt_temp surf_thickness", DOUBLE),
        ("force_kn fwd_d1 fwd_d2 load_kg lwd_d0 lwd_d1 bb_d1 bb_d2 bb_d3", DOUBLE),
        ("remarks", TEXT),
        ("survey_date update_date", TIMESTAMP),
    ),
    "road_network": _columns(
        ("linkid link_name", TEXT),
        ("sk_length real_length", DECIMAL),
        ("fromdate todate", TIMESTAMP),
    ),
    "route_assignments": _columns(
        ("linkid map_name prov_name satker_ppk_id", TEXT),
        ("balai_code", LONG),
        ("end_date", TIMESTAMP),
    ),
    "count_posts": _columns(("noprop ruas sffx trafpost", TEXT)),
    "budget_lines": _columns(
        ("satker_code", TEXT),
        ("pok_status budget_year", INT),
        ("linkid comp_name", TEXT),
        ("start_ind end_ind x_startpoint y_startpoint x_endpoint y_endpoint", DOUBLE),
    ),
    "refresh_messages": _columns(
        ("delivery_id", LONG),
        ("received_at", TIMESTAMP),
        ("routing_key", TEXT),
        ("retry_count", INT),
        ("body", TEXT),
        ("run_ok", BooleanType()),
        ("run_count", INT),
        ("run_error", TEXT),
    ),
    "provinces": _columns(
        ("prov_id prov_name", TEXT), ("balai_code", LONG), ("end_date", TIMESTAMP)
    ),
    # Only the key columns are declared, because the value columns vary between lookup sets.
    "coefficients": _columns(
        ("lookup_name day_of_week terr", TEXT),
        ("band road_type terrain", INT),
        ("flow ampt_tlap surf_thickness", DOUBLE),
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnError`` if any of ``columns`` is missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(f"{label} lacks the columns {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase the column names of ``df`` and cast to the schema of ``table``, keeping any extra columns.

    ``column_mapping`` maps a schema column name to the corresponding column name in ``df``.
    """
    declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
    source_to_target = {
        source.lower(): target for target, source in (column_mapping or {}).items()
    }
    missing = sorted(set(source_to_target) - {name.lower() for name in df.columns})
    if missing:
        raise MissingColumnError(f"{table} lacks the columns {', '.join(missing)}")
    select_exprs = []
    for field in df.schema:
        name = source_to_target.get(field.name.lower(), field.name.lower())
        if (
            name in source_to_target.values()
            and field.name.lower() not in source_to_target
        ):
            continue
        target_type = declared_types.get(name, field.dataType)
        select_exprs.append(f"{_cast_expr(field, target_type)} AS {quoted(name)}")
    return df.selectExpr(*select_exprs)


def _cast_expr(field: StructField, target_type: DataType) -> str:
    if field.dataType == target_type or isinstance(target_type, StructType):
        return quoted(field.name)
    if field.dataType == TimestampType() and target_type == TIMESTAMP:
        return to_utc_ntz(quoted(field.name))
    return f"CAST({quoted(field.name)} AS {target_type.simpleString()})"
