"""Generate a copy of the sample tables with synthetic data quality issues for testing.

On top of any issues already in the sample, this injects nulls and NaNs throughout, many duplicate rows,
reversed intervals, and key skew: one route holds about a third of each survey's rows.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from chainage.sources.schemas import SCHEMAS

SKEWED_ROUTE = "070000001"

_NON_NULL_COLUMNS = {
    *("survey_year", "semester", "instrument", "objectid", "map_name"),
    *("delivery_id", "received_at", "routing_key", "body"),
}
_UNIQUE_ROW_TABLES = {"deflection_readings", "refresh_messages", "coefficients"}
_SURVEY_TABLES = {
    "road_inventory",
    "roughness",
    "pavement_condition",
    "traffic_counts",
    "deflection_readings",
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name in [
        *SCHEMAS,
        *sorted(file.stem for file in source_dir.glob("rni_*.parquet")),
    ]:
        pq.write_table(
            _inject_dirty_data(
                name, pq.read_table(source_dir / f"{name}.parquet"), rng
            ),
            target_dir / f"{name}.parquet",
        )


def _inject_dirty_data(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    def random_mask(fraction: float) -> pa.Array:
        return pa.array(rng.random(table.num_rows) < fraction)

    columns = dict(zip(table.column_names, table.columns))
    if table_name in _SURVEY_TABLES:
        skew_mask = pc.fill_null(
            pc.match_substring_regex(columns["linkid"], "^.{8}[047]"), False
        )
        columns["linkid"] = pc.if_else(skew_mask, SKEWED_ROUTE, columns["linkid"])
    if "from_sta" in columns:
        swap_mask = random_mask(0.01)
        start = columns["from_sta"]
        end = columns["to_sta"]
        columns["from_sta"], columns["to_sta"] = pc.if_else(
            swap_mask, end, start
        ), pc.if_else(swap_mask, start, end)

    protected_columns = (
        SCHEMAS["coefficients"].names
        if table_name == "coefficients"
        else _NON_NULL_COLUMNS
    )
    for column, values in columns.items():
        if column not in protected_columns:
            if pa.types.is_floating(values.type) and table_name in (
                "deflection_readings",
                "budget_lines",
            ):
                values = pc.if_else(random_mask(0.02), float("nan"), values)
            columns[column] = pc.if_else(
                random_mask(0.01), pa.scalar(None, values.type), values
            )

    dirty_table = pa.table(columns)
    return (
        dirty_table
        if table_name in _UNIQUE_ROW_TABLES
        else pa.concat_tables([dirty_table, dirty_table.filter(random_mask(0.05))])
    )
