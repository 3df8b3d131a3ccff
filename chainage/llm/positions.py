"""Assign ordered row numbers without shuffling a whole group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.runtime import store


def with_positions(
    df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, sorted by ``order_by``, and the ``group_size``.

    Rows are range-partitioned and sorted, so the window functions only run over per-partition row counts. ``df``
    must be materialised and have no nulls in the ``group_by`` columns. Ties are broken by row order in ``df``, so
    tied rows can also be split across partitions.
    """
    sort_keys = [*group_by, *order_by, "_place"]
    sorted_df = store(
        df.withColumn("_place", F.monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            *aliased_columns(
                _range="spark_partition_id()", _serial="monotonically_increasing_id()"
            ),
        ),
        "ranges",
    )
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    offset_cols = aliased_columns(
        _shift=f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _rows - _first",
        group_size=f"sum(_rows) OVER ({partition_clause})",
    )
    join_keys = [*group_by, "_range"]
    offsets_df = (
        sorted_df.groupBy(*join_keys)
        .agg(*aliased_columns(_rows="count(*)", _first="min(_serial)"))
        .select(*join_keys, *offset_cols)
    )
    joined_df = sorted_df.join(store(offsets_df, "runs"), join_keys)
    return joined_df.select(
        *df.columns, *aliased_columns(position="_serial + _shift"), "group_size"
    )
