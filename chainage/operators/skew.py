"""A salted many-to-one join for data skewed towards a few hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 5_000
MAX_SALT_BUCKETS = 20_000
MAX_HOT_KEYS = 10_000


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sized_by: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)`` with salting, for a ``lookup_df`` with few rows per key.

    Per-route tables grow with the network, so they cannot simply be broadcast. Instead, the rows of
    each hot key are assigned to salt buckets by a hash of ``spread_by``, and only the lookup rows
    for those keys are replicated to every bucket. Only the list of the ``MAX_HOT_KEYS`` most frequent
    keys is broadcast; any other key has too small a share of the rows to cause skew and joins as usual.

    ``how`` must be an inner join or any kind of left join. Key frequencies are counted on
    ``sized_by`` if given, which avoids computing an expensive ``df`` twice.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"a {how!r} join would repeat unmatched lookup rows")
    key_hash = f"xxhash64({', '.join(on)})"
    hot_keys_df = F.broadcast(
        (df if sized_by is None else sized_by)
        .groupBy(F.expr(f"{key_hash} AS _hot_key"))
        .agg(
            F.expr(
                f"least(ceil(count(*) / {rows_per_bucket}), {MAX_SALT_BUCKETS}) AS _slices"
            )
        )
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            input_df.join(hot_keys_df, F.expr(f"{key_hash} = _hot_key"), "left")
            .selectExpr("*", f"{salt_sql} AS _slice")
            .drop("_hot_key", "_slices")
        )

    # Hashing the partition ID spreads even exact duplicates, and the ID is stable across task retries.
    salted_df = add_salt(
        df,
        f"pmod(xxhash64({', '.join(spread_by)}, spark_partition_id()), coalesce(_slices, 1))",
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*on, "_slice"], how).drop("_slice")
