"""Top-N-per-group selection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainage.functions.expressions import partition_by
from chainage.keys import ROUTE_YEAR_KEY


def top_n_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with their row number in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups are safe.
    """
    row_number_sql = (
        f"row_number() OVER ({partition_by(key)} ORDER BY {', '.join(order_by)})"
    )
    return df.selectExpr("*", f"{row_number_sql} AS {rank_col}").filter(
        f"{rank_col} <= {n:d}"
    )


def first_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``."""
    return top_n_per_group(df, key, order_by, 1, "_place").drop("_place")


def keep_latest_semester(routes_df: DataFrame) -> DataFrame:
    """Deduplicate from one row per period and route to one per year and route, keeping the latest semester."""
    return first_per_group(routes_df, ROUTE_YEAR_KEY, ["semester DESC"])
