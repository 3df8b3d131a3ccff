"""Sequential row ids for stored results."""

from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chainage.errors import SurveyError
from chainage.functions.expressions import nested_literal, aliased_columns
from chainage.session import materialize

# approx_top_k() keeps one counter per value up to this many distinct values, so its counts are exact.
MAX_TASKS = 1_000_000

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}L"


def with_object_ids(df: DataFrame, after: int = 0) -> tuple[DataFrame, int]:
    """Prepend a consecutive ``objectid`` column starting at ``after + 1``; return the DataFrame and the last id.

    No shuffle is needed: each partition's ids are offset by the row count of the preceding partitions.
    The rows are materialized first, so their ids stay stable if an executor is lost.
    """
    indexed_df, partition_sizes = _index_partition_rows(df)
    offsets = list(accumulate(partition_sizes, initial=after))
    offsets_col = nested_literal(offsets, "array<bigint>")
    partition_id = indexed_df["_task"]
    object_id = offsets_col[partition_id] + indexed_df["_row"] + 1
    collision_error = F.raise_error(
        "two attempts of a task gave different rows, whose ids would clash"
    )
    validated_id = F.when(
        object_id <= offsets_col[partition_id + 1], object_id
    ).otherwise(collision_error)
    return (
        indexed_df.select(validated_id.alias("objectid"), "*").drop("_task", "_row"),
        offsets[-1],
    )


def _index_partition_rows(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` with partition id ``_task`` and row index ``_row``, counting partition sizes in the same pass."""
    observation = Observation()
    metric_cols = aliased_columns(
        sizes=f"approx_top_k(_task, {MAX_TASKS}, {MAX_TASKS})",
        tasks="coalesce(max(_task) + 1, 0)",
    )
    indexed_df = df.selectExpr(
        "*", "spark_partition_id() AS _task", f"{_ROW_INDEX_IN_PARTITION} AS _row"
    )
    materialized_df = materialize(indexed_df.observe(observation, *metric_cols))
    metrics = observation.get
    if metrics["tasks"] > MAX_TASKS:
        raise SurveyError(f"found more than {MAX_TASKS:,} tasks")
    partition_sizes = dict(metrics["sizes"])
    return materialized_df, [
        partition_sizes.get(partition_id, 0) for partition_id in range(metrics["tasks"])
    ]
