"""Small helpers for writing column expressions."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainage.keys import move_period_last


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Convert ``name=sql`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def partition_by(key_cols: Iterable[str]) -> str:
    """Build the ``PARTITION BY`` clause of a window specification."""
    return f"PARTITION BY {', '.join(move_period_last(key_cols))}"


def is_in(value: str, codes: Iterable[int]) -> str:
    """Build a predicate that checks whether ``value`` is one of the integer ``codes``."""
    return f"{value} IN ({', '.join(f'{code:d}' for code in codes) or 'NULL'})"


def case_when(cases: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else str(otherwise)


def sum_where(value: str, condition: str = "true") -> str:
    """Build an aggregate that sums ``value`` over the rows matching ``condition``, or 0 if none match."""
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0)"


def sum_columns(columns: Iterable[str]) -> str:
    """Sum ``columns`` row-wise, treating nulls as 0."""
    return f"({' + '.join(f'coalesce({column}, 0L)' for column in columns) or '0L'})"


def is_finite(value: str) -> str:
    """Build a predicate that checks a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Instruments record NaN for a failed reading."""
    return f"nanvl({value}, NULL)"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a UTC ``TIMESTAMP_NTZ`` literal, as stored in the tables. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as a lookup map, that Catalyst constant-folds into the plan."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_local_df(
    spark: SparkSession, records: list[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records``. Unlike ``createDataFrame``, reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
