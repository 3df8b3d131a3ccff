"""Pivot a segment's lanes into one row to reduce shuffle size.

Each lane has only a few numeric values, so the long, repeated key dominates the cost of shuffling and
sorting lane rows. With the standard lanes pivoted into columns, a join shuffles and matches fewer than
half as many rows. Non-standard lanes each keep their own row, so no lane is dropped or merged.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from chainage.functions.expressions import aliased_columns

STANDARD_LANES = ("L1", "R1", "L2", "R2")

_SLOTS = range(1, len(STANDARD_LANES) + 1)
_LANE_POSITION = f"find_in_set(lane_code, '{','.join(STANDARD_LANES)}')"

# SQL for the grouping key that identifies a lane's pivoted row. All standard lanes share one value.
LANE_SET = f"IF({_LANE_POSITION} > 0, '{STANDARD_LANES[0]}', lane_code)"


def pivot_lanes(
    df: DataFrame,
    key: Sequence[str | Column],
    aggregates: Mapping[str, str],
    lane_set: str = LANE_SET,
) -> DataFrame:
    """Compute ``aggregates``, each a single function call, per ``key`` and ``lane_code``, and pivot lanes into columns.

    Two results joined on ``lane_set`` have the same lane in the same slot. Rows with a null lane code
    are dropped. ``lane_set`` may name a column that already holds ``LANE_SET``.
    """
    pivot_exprs = {
        f"{name}_{slot}": f"{aggregate} FILTER (WHERE _slot = {slot})"
        for slot in _SLOTS
        for name, aggregate in aggregates.items()
    }
    return (
        df.filter("lane_code IS NOT NULL")
        .select(
            "*",
            *aliased_columns(lane_set=lane_set, _slot=f"greatest({_LANE_POSITION}, 1)"),
        )
        .groupBy(*key, "lane_set")
        .agg(*aliased_columns(pivot_exprs))
    )


def unpivot_lanes(
    df: DataFrame, id_cols: Sequence[str], aggregates: Iterable[str]
) -> DataFrame:
    """Unpivot the output of ``pivot_lanes`` to one row per lane. Unused slots yield aggregates over zero rows."""
    value_cols = list(aggregates)
    lane_codes = ["lane_set", *(f"'{code}'" for code in STANDARD_LANES[1:])]
    stack_rows = [
        ", ".join([code, *(f"{name}_{slot}" for name in value_cols)])
        for slot, code in zip(_SLOTS, lane_codes)
    ]
    return df.selectExpr(
        *id_cols,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (lane_code, {', '.join(value_cols)})",
    )
