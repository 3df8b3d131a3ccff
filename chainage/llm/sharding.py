"""Shard a corpus by clustering its metadata on a Hilbert curve.

Each dimension is quantised by rank, giving equal-frequency bins regardless of data type or skew.
The curve preserves locality in every dimension, so a contiguous range of it has a small bounding
box. Readers that filter on any of the dimensions can then skip most files using min/max statistics.
Everything runs as SQL expressions, and only the metadata is sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns, quoted
from chainage.llm.documents import join_decisions
from chainage.llm.hilbert import hilbert_index
from chainage.llm.runtime import store
from chainage.operators.skew import skew_join

_WEIGHTS = {"rows": "1L", "bytes": "size"}


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for splitting a Hilbert curve over ``dimensions``, each quantised to ``bits`` bits, into ``shards`` ranges.

    ``law`` is the balancing strategy. With ``rows``, shard row counts differ by at most one. With ``bytes``,
    each shard is within one document of an equal share of the text.
    """

    shards: int = 16
    dimensions: tuple[str, ...] = ("lang", "source", "n_chars")
    bits: int = 8
    law: str = "rows"

    def __post_init__(self):
        if self.shards < 1 or self.law not in _WEIGHTS or not 1 <= self.bits <= 12:
            raise ValueError(
                f"sharding needs a shard, 1 to 12 bits and one of the laws {', '.join(_WEIGHTS)}"
            )

    @property
    def row_key(self) -> str:
        """SQL expression that hashes the columns determining a row's shard and slot, excluding its id."""
        return f"xxhash64(text, {', '.join(map(quoted, self.dimensions))})"


def assign_shards(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard``, gapless ``slot`` in the shard, and ``curve_index``.

    ``size`` is the UTF-8 byte length of the text, however long, plus one for a separator; null text counts as
    empty. Nulls in a dimension sort first. Rows in the same grid cell are ordered by id (nulls first) and then by
    content hash, so a cell may span shards. Duplicate rows get adjacent slots. With fewer rows than shards, some
    shards are empty. Empty input gives empty output, and other columns are ignored.
    """
    return _compute_shard_slots(docs, config).drop("row_key")


def write_shards(
    docs: DataFrame, path: str, config: ShardingConfig = ShardingConfig()
) -> None:
    """Write all rows and columns of ``docs`` to the new folder ``path`` as Parquet, partitioned by ``shard``.

    Each file also covers a contiguous curve range, so a large shard is written by many tasks and can be partly pruned.
    An existing ``shard`` column is replaced. Duplicate rows take the shard and slot of their first occurrence.
    """
    assignments = (
        _compute_shard_slots(docs, config)
        .groupBy("doc_id", "row_key")
        .agg(*aliased_columns(place="min(struct(shard, slot))"))
    )
    (
        join_decisions(docs, assignments, config.row_key, "inner")
        .select("doc", "place.*")
        .orderBy("shard", "slot")
        .select(
            *(
                f"doc.{quoted(name)}"
                for name in docs.columns
                if name.lower() != "shard"
            ),
            "shard",
        )
        .write.partitionBy("shard")
        .parquet(path)
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the ``min_`` and ``max_`` of each dimension for every written ``shard``."""
    bounds = {
        f"{agg}_{name}": f"{agg}({quoted(name)})"
        for name in dimensions
        for agg in ("min", "max")
    }
    return sharded_df.groupBy("shard").agg(
        *aliased_columns({"n_rows": "count(*)", **bounds})
    )


def _compute_shard_slots(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    dimension_cols = {
        f"value_{axis}": quoted(name) for axis, name in enumerate(config.dimensions)
    }
    curve_index = hilbert_index(
        [f"{col_name}_cell" for col_name in dimension_cols], config.bits
    )
    base_cols = dict(
        doc_id="bigint(doc_id)",
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(binary(coalesce(text, '')))",
        row_key=config.row_key,
    )
    # Wrap each dimension in a struct to make grouping and joins null-safe.
    metadata = store(
        docs.select(*aliased_columns(base_cols | dimension_cols)), "shard-metadata"
    ).withColumns({col_name: F.struct(col_name) for col_name in dimension_cols})
    binned_df = metadata
    for col_name in dimension_cols:
        bins = _quantile_bins(metadata, col_name, config.bits)
        binned_df = skew_join(
            binned_df,
            bins,
            [col_name],
            spread_by=["doc_id", "row_key"],
            sized_by=metadata,
        )
    indexed_df = store(
        binned_df.select(*base_cols, *aliased_columns(curve_index=curve_index)), "curve"
    )

    ranked_df = _with_running_totals(
        indexed_df, ["curve_index", "doc_id", "row_key"], _WEIGHTS[config.law]
    )
    sharded_df = store(
        ranked_df.withColumn("shard", F.expr(_weighted_bucket_sql(config.shards))),
        "shards",
    )
    shard_offsets = F.broadcast(
        sharded_df.groupBy("shard").agg(
            *aliased_columns(first_position="min(position)")
        )
    )
    return sharded_df.join(shard_offsets, "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "position - first_position AS slot",
        "curve_index",
        "row_key",
    )


def _quantile_bins(metadata: DataFrame, value: str, bits: int) -> DataFrame:
    """Map each distinct value of the column ``value`` to a quantile bin, using its exact mid-rank among all rows."""
    ranked_df = _with_running_totals(metadata.groupBy(value).count(), [value], "count")
    return ranked_df.select(
        value, F.expr(_weighted_bucket_sql(1 << bits)).alias(f"{value}_cell")
    )


def _weighted_bucket_sql(num_buckets: int) -> str:
    """Build SQL that assigns a row to one of ``num_buckets`` equal-weight buckets by its cumulative weight midpoint."""
    return (
        f"int(CAST(2 * before + weight AS decimal(26)) * {num_buckets} div (2 * total))"
    )


def _with_running_totals(
    rows: DataFrame, order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add each row's zero-based ``position`` in sort order, its ``weight``, the weight ``before`` it, and the ``total``.

    The rows are range-partitioned and materialised to fix the partition boundaries. Only one summary row per
    partition goes through a single task and is broadcast, so at most as many as there are shuffle partitions.
    """
    repartitioned_df = rows.repartitionByRange(*order_by)
    materialised_df = store(
        repartitioned_df.select(
            "*", *aliased_columns(weight=weight, part="spark_partition_id()")
        ),
        "ranges",
    )
    partition_offsets = (
        materialised_df.groupBy("part")
        .agg(*aliased_columns(n="count(*)", amount="sum(weight)"))
        .selectExpr(
            "part",
            "sum(n) OVER (ORDER BY part) - n AS rows_earlier",
            "sum(amount) OVER (ORDER BY part) - amount AS weight_earlier",
            "sum(amount) OVER () AS total",
        )
    )
    running_window = f"OVER (PARTITION BY part ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return materialised_df.join(F.broadcast(partition_offsets), "part").select(
        *rows.columns,
        "weight",
        "total",
        *aliased_columns(position=f"rows_earlier + count(*) {running_window} - 1"),
        *aliased_columns(
            before=f"weight_earlier + sum(weight) {running_window} - weight"
        ),
    )
