"""Binned range joins for intervals and points along the same route."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from chainage.functions.expressions import case_when
from chainage.keys import move_period_last

# One kilometre in station units, so a cell holds about ten segments per lane.
CELL_SIZE = 100

# Intervals spanning more cells than this are treated as long. A coarse cell covers 2**step fine cells.
MAX_CELLS = 64
_COARSE_STEPS = (8, 12, 16, 24, 62)


def interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    condition: str,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Inner join on the keys ``on`` and on ``condition``, which must imply that the intervals overlap or touch.

    A plain join would compare all pairs within a route in one task. Instead, the axis is binned into
    cells that become part of the join key, so a long route is spread across the cluster and only nearby
    rows are compared. Each pair is emitted only in its first shared cell, which avoids duplicates.

    Bounds may be given in either order, or as the same column for a point. Rows with a null bound
    never match. Apart from ``on``, the two sides must have distinct column names. Both are read
    more than once, so pass scans, aggregates of scans or materialized DataFrames.
    """
    left_df = _with_cell_range(left_df, left_bounds, cell_size)
    right_df = _with_cell_range(right_df, right_bounds, cell_size)
    return (
        _explode_to_cells(left_df, right_df, on, "_left_starts")
        .join(
            _explode_to_cells(right_df, left_df, on, "_right_starts").hint("merge"),
            move_period_last([*on, "_cell"]),
        )
        .filter(f"(_left_starts OR _right_starts) AND ({condition})")
        .drop("_cell", "_left_starts", "_right_starts")
    )


def _with_cell_range(
    df: DataFrame, bounds: tuple[str, str], cell_size: int
) -> DataFrame:
    first_cell, last_cell = (
        f"floor(double({func}({', '.join(bounds)})) / {cell_size})"
        for func in ("least", "greatest")
    )
    extra_cells = "0L" if bounds[0] == bounds[1] else f"{last_cell} - {first_cell}"
    return df.filter(f"{bounds[0]} IS NOT NULL AND {bounds[1]} IS NOT NULL").selectExpr(
        "*", f"{first_cell} AS _first", f"{extra_cells} AS _further"
    )


def _explode_to_cells(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], start_flag_col: str
) -> DataFrame:
    """Explode each row to every ``_cell`` where it may match, flagging its first cell in ``start_flag_col``.

    The first cell that two rows share is always the start cell of one of them. A long interval, such as one
    with a mistyped station, is therefore exploded only to its own start cell and to those of ``other_df``,
    which are looked up through coarse cells. Its cost depends on the data it overlaps, not on its length.
    """
    is_long = f"_further >= {MAX_CELLS}"
    long_df = df.filter(is_long)
    exploded_dfs = [
        df.selectExpr(
            "*",
            f"explode(sequence(_first, _first + IF({is_long}, 0, _further))) AS _cell",
        )
    ]
    if not long_df.isEmpty():
        exploded_dfs.append(_explode_to_occupied_cells(long_df, other_df, on))
    columns = [
        *df.drop("_first", "_further").columns,
        "_cell",
        f"_cell = _first AS {start_flag_col}",
    ]
    return reduce(
        DataFrame.union,
        (exploded_df.selectExpr(*columns) for exploded_df in exploded_dfs),
    )


def _explode_to_occupied_cells(
    long_df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Explode each long interval to every covered ``_cell``, after its first, in which a row of ``other_df`` starts."""
    step_sql = case_when(
        (f"shiftright(_further, {step}) = 0", step) for step in _COARSE_STEPS
    )
    coarse_cells = (
        "sequence(shiftright(_first, _step), shiftright(_first + _further, _step))"
    )
    start_cells_df = (
        other_df.selectExpr(*on, "_first AS _cell")
        .distinct()
        .selectExpr("*", f"explode(array{_COARSE_STEPS}) AS _step")
        .selectExpr("*", "shiftright(_cell, _step) AS _coarse")
    )
    return (
        long_df.selectExpr("*", f"{step_sql} AS _step")
        .selectExpr("*", f"explode({coarse_cells}) AS _coarse")
        .join(start_cells_df.hint("merge"), [*on, "_step", "_coarse"])
        .filter("_cell > _first AND _cell <= _first + _further")
    )
