"""Skew-resistant window calculations ordered along a route or a timeline.

A window partitioned by route would process the longest route on a single core. These operators split
the axis into blocks and apply the window within each block. Only one summary row per block goes through
a window over the whole key, which computes the state carried over from preceding blocks.

The input is read twice, so pass a scan, a shuffled aggregate or a materialized DataFrame.
Keys and positions must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chainage.functions.expressions import aliased_columns, partition_by

# 100 km in station units, or about a week in minutes.
BLOCK_SIZE = 10_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_sums(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a column per entry in ``value_exprs`` with its cumulative sum per ``key``, including the current row.

    The first item of ``order_by`` is the numeric position used to assign blocks; the rest are tie-breakers.
    """
    block_key = [*key, "_block"]
    prior_blocks_window = f"{partition_by(key)} ORDER BY _block {_PRECEDING_FRAME}"
    block_window = (
        f"{partition_by(block_key)} ORDER BY {', '.join(order_by)} {_CUMULATIVE_FRAME}"
    )
    blocked_df = _with_block(df, order_by[0], block_size)
    block_offsets_df = (
        blocked_df.groupBy(*block_key)
        .agg(
            *aliased_columns(
                {name: f"sum({expr})" for name, expr in value_exprs.items()}
            )
        )
        .select(
            *block_key,
            *aliased_columns(
                {
                    f"_carried_{name}": f"sum({name}) OVER ({prior_blocks_window})"
                    for name in value_exprs
                }
            ),
        )
    )
    running_sums = {
        name: f"coalesce(_carried_{name}, 0) + coalesce(sum({expr}) OVER ({block_window}), 0)"
        for name, expr in value_exprs.items()
    }
    return blocked_df.join(block_offsets_df, block_key).select(
        *df.columns, *aliased_columns(running_sums)
    )


def label_islands(
    df: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``island``, the start position of the row's contiguous run of intervals (gaps and islands).

    Intervals at most ``max_gap`` apart belong to the same island, directly or transitively. No interval
    may end before it starts.
    """
    block_key = [*key, "_block"]
    prior_blocks_window = f"{partition_by(key)} ORDER BY _block {_PRECEDING_FRAME}"
    block_window = f"{partition_by(block_key)} ORDER BY {start_col}, {end_col}"
    local_islands_df = (
        _with_block(df, start_col, block_size)
        .select(
            "*",
            *aliased_columns(
                _joins=f"{start_col} <= max({end_col}) OVER ({block_window} {_PRECEDING_FRAME}) + {max_gap}"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                _local=f"max(IF(_joins, NULL, {start_col})) OVER ({block_window})"
            ),
        )
    )
    # If a block's last local island starts within max_gap of the furthest end in earlier blocks, the whole block
    # merges into the earlier island. Otherwise it starts a new island, which later blocks may extend.
    block_state_df = (
        local_islands_df.groupBy(*block_key)
        .agg(*aliased_columns(_last="max(_local)", _end=f"max({end_col})"))
        .select(
            "*",
            *aliased_columns(
                _reach=f"max(_end) OVER ({prior_blocks_window}) + {max_gap}"
            ),
        )
        .select(
            *block_key,
            "_reach",
            *aliased_columns(
                _open=f"max(IF(_last <= _reach, NULL, _last)) OVER ({prior_blocks_window})"
            ),
        )
    )
    return local_islands_df.join(block_state_df, block_key).select(
        *df.columns, *aliased_columns(island="IF(_local <= _reach, _open, _local)")
    )


def _with_block(df: DataFrame, position_col: str, block_size: int) -> DataFrame:
    return df.selectExpr(
        "*", f"coalesce(floor(double({position_col}) / {block_size}), 0) AS _block"
    )
