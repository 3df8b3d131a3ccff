"""Helpers for reading the documents table and joining operator decisions back to its rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, such as ``documents``, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, row_key_expr: str, how: str
) -> DataFrame:
    """Join ``docs`` to their ``decisions``, nesting the document columns in a ``doc`` struct.

    ``decisions`` must have ``doc_id`` and ``row_key``, the row's value of the hash expression ``row_key_expr``.
    The hash distinguishes rows with duplicate or null ids and keeps them from skewing the join.
    """
    keyed_docs = docs.select(
        *aliased_columns(doc="struct(*)", own_id="bigint(doc_id)", own_key=row_key_expr)
    )
    return keyed_docs.join(
        decisions, F.expr("own_key = row_key AND own_id <=> doc_id"), how
    )


def select_with_updated_text(
    df: DataFrame, columns: Mapping[str, str], changed: str
) -> DataFrame:
    """Select ``columns`` (name to SQL), recomputing any integer ``n_chars`` column where ``changed`` is true."""
    select_exprs = dict(columns)
    n_chars_type = dict(df.select(*aliased_columns(columns)).dtypes).get("n_chars")
    if n_chars_type in ("int", "bigint"):
        select_exprs["n_chars"] = (
            f"IF({changed}, {n_chars_type}(length({columns['text']})), {columns['n_chars']})"
        )
    return df.select(*aliased_columns(select_exprs))
