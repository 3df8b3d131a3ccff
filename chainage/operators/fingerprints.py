"""Hash-based change detection: find the groups that differ between two tables without shuffling or joining their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainage.functions.expressions import case_when, aliased_columns, quoted


def compute_fingerprints(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` of the values in ``columns`` for each ``key``.

    Row hashes are summed, so the result ignores row order but reflects duplicates, and large groups are
    partially aggregated before the shuffle. Moving a value into a previously null column counts as a change.
    """
    hash_args = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, sorted(columns))
    )
    hash_sum = f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(19, 0)))"
    return df.groupBy(*key).agg(
        *aliased_columns(fingerprint=f"xxhash64(count(*), {hash_sum})")
    )


def find_changed_groups(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between two ``compute_fingerprints`` results, with their new ``fingerprint``.

    The ``change`` column is ``added``, ``changed`` or ``withdrawn``. Key comparison is null-safe.
    """
    change_type = case_when(
        [("former IS NULL", "'added'"), ("fingerprint IS NULL", "'withdrawn'")],
        "'changed'",
    )
    return (
        before_df.withColumnRenamed("fingerprint", "former")
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*aliased_columns(former="max(former)", fingerprint="max(fingerprint)"))
        .filter("former IS DISTINCT FROM fingerprint")
        .select(*key, "fingerprint", *aliased_columns(change=change_type))
    )
