"""Row-level reconciliation of stored deflections against recomputed values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import (
    case_when,
    aliased_columns,
    nan_to_null,
    quoted,
)
from chainage.keys import ROUTE_YEAR_KEY
from chainage.plans.deflection import Instrument

_RECORD_KEY = ["source_id", *ROUTE_YEAR_KEY]
_BEAM_CORRECTIONS = ("bb_d0_corr", "bb_d0_d200_corr", "fwd_d0", "fwd_d0_d200")


@dataclass(frozen=True)
class Tolerances:
    """Absolute tolerances for calculated values and for corrected or converted beam values. Measurements must match exactly."""

    calculated: float = 1e-6
    beam_corrected: float = 2e-4

    def of(self, column: str) -> float:
        return self.beam_corrected if column in _BEAM_CORRECTIONS else self.calculated


def align_to_schema(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Project ``df`` onto the columns of ``reference_df``, using null for missing columns and NaN values."""
    padded_df = reference_df.limit(0).unionByName(df, allowMissingColumns=True)
    column_exprs = {
        name: nan_to_null(quoted(name)) if dtype == "double" else quoted(name)
        for name, dtype in reference_df.dtypes
    }
    return padded_df.select(*aliased_columns(column_exprs))


def compare_rows(
    stored_df: DataFrame,
    expected_df: DataFrame,
    instrument: Instrument,
    tolerances: Tolerances,
) -> DataFrame:
    """Diff two tables, setting each reading's ``finding`` to ``added``, ``removed``, ``changed`` or ``kept``.

    Both inputs must be aligned with ``align_to_schema``. ``differences`` lists the columns that differ in a
    changed row. A reading that moved to another route or year is reported as removed under the old key and
    added under the new one. Extra duplicates of a stored row are reported as removed.
    """
    value_columns = [name for name in expected_df.columns if name not in _RECORD_KEY]

    def with_join_key(df: DataFrame, side: str) -> DataFrame:
        struct_exprs = {
            "identity": f"struct({', '.join(_RECORD_KEY)})",
            side: f"struct({', '.join(value_columns)})",
        }
        row_number_sql = f"row_number() OVER (PARTITION BY identity ORDER BY {side})"
        return df.select(*aliased_columns(struct_exprs)).withColumn(
            "copy", F.expr(row_number_sql)
        )

    def column_diff_sql(name: str) -> str:
        match_condition = f"old.{name} <=> new.{name}"
        if name in instrument.calculated:
            match_condition += (
                f" OR abs(old.{name} - new.{name}) <= {float(tolerances.of(name))}D"
            )
        return f"IF({match_condition} OR old IS NULL OR new IS NULL, NULL, '{name}')"

    cases = [
        ("old IS NULL", "'added'"),
        ("new IS NULL", "'removed'"),
        ("size(differences) > 0", "'changed'"),
    ]
    result_columns = aliased_columns(
        finding=case_when(cases, "'kept'"),
        old_d0=f"old.{instrument.d0}",
        expected_d0=f"new.{instrument.d0}",
    )
    return (
        with_join_key(stored_df, "old")
        .join(with_join_key(expected_df, "new"), ["identity", "copy"], "full")
        .select(
            "*",
            *aliased_columns(
                differences=f"array_compact(array({', '.join(map(column_diff_sql, value_columns))}))"
            ),
        )
        .select("identity.*", *result_columns, "differences")
    )


def mark_all_unchanged(stored_df: DataFrame, instrument: Instrument) -> DataFrame:
    """Return the ``compare_rows`` output for rows already known to match their recomputed values."""
    empty_array = "CAST(array() AS array<string>)"
    return stored_df.select(
        *_RECORD_KEY,
        *aliased_columns(
            finding="'kept'",
            old_d0=instrument.d0,
            expected_d0=instrument.d0,
            differences=empty_array,
        ),
    )
