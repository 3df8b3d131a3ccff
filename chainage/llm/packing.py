"""Pack documents into training sequences using best-fit decreasing bin packing with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., ICML 2024). Pieces are assigned, longest
first, to the fullest bin that has enough space and no conflict. A bin holds at most one piece per duplicate
cluster, since a model would learn to copy the second one, and a limited number of pieces per source.

Pieces are hash-partitioned into groups of bounded size, which are packed independently. This spreads each source,
cluster and set of duplicate rows across all groups, at the cost of about one extra bin per thousand in each group.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from chainage.functions.expressions import aliased_columns, quoted
from chainage.llm.runtime import store, ship_package
from chainage.llm.token_counts import count_tokens
from chainage.llm.vocabulary import Vocabulary

_BIN_BITS = 32
_COPIES_PER_RUN = 100_000
_PIECE_SCHEMA = "doc_id long, piece long, token_start long, n_tokens long, source string, cluster string"


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: ``capacity`` tokens and ``per_source`` same-source pieces per bin, about ``group_pieces`` per group."""

    capacity: int = 2048
    per_source: int = 2
    group_pieces: int = 4096

    def __post_init__(self):
        if min(self.capacity, self.per_source, self.group_pieces) < 1:
            raise ValueError("capacity, per_source and group_pieces must be at least 1")


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    cluster_col: str | None = None,
) -> DataFrame:
    """Count the tokens in ``docs``, which needs a ``source`` column, and pack them with ``pack_documents``.

    ``cluster_col`` names a column of duplicate cluster ids, such as those from the Jaccard join. If it is omitted,
    identical texts form a cluster.
    """
    cluster_expr = quoted(cluster_col) if cluster_col else "hex(xxhash64(text))"
    clustered_docs = docs.selectExpr(
        "doc_id", "source", f"{cluster_expr} AS cluster", "text"
    )
    return pack_documents(
        count_tokens(clustered_docs, vocabulary, keep=["doc_id", "source", "cluster"]),
        config,
    )


def pack_documents(
    items: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack ``items`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins and return one row per piece.

    The result has ``doc_id``, a 0-based ``piece`` index, the piece's ``token_start`` and ``n_tokens`` in the document,
    ``source``, ``cluster``, a unique but non-consecutive ``bin_id``, and the ``bin_offset`` in tokens.

    Documents are never truncated. A zero, null or negative token count produces one row with 0 tokens and a
    null bin. A null source or cluster never conflicts, and null ids are passed through. Duplicate rows are each
    packed. Pieces of equal length are ordered by id, and ties between equally full bins go to the one that
    reached that fill level first. Empty input gives an empty result, and other columns are ignored.
    """
    ship_package(items.sparkSession)
    columns = dict(
        doc_id="bigint(doc_id)",
        total="greatest(bigint(n_tokens), 0)",
        source="string(source)",
        cluster="string(cluster)",
    )
    capacity = config.capacity
    pieces = (
        _with_copy_numbers(items.select(*aliased_columns(columns)))
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(total - 1, 0) div {capacity})) AS piece",
        )
        .select(
            "doc_id",
            "piece",
            *aliased_columns(
                token_start=f"piece * {capacity}",
                n_tokens=f"least(total - piece * {capacity}, {capacity})",
            ),
            "source",
            "cluster",
            "copy",
        )
    )
    num_groups = pieces.count() // config.group_pieces + 1
    return (
        pieces.selectExpr(
            "* EXCEPT (copy)", f"pmod(xxhash64(*), {num_groups}) AS packing_group"
        )
        .groupBy("packing_group")
        .applyInArrow(
            lambda group: _pack_group(group, config),
            f"{_PIECE_SCHEMA}, bin_id long, bin_offset long",
        )
    )


def _with_copy_numbers(items: DataFrame) -> DataFrame:
    """Add a ``copy`` index to duplicate rows by counting them, then re-expanding the counts across tasks to avoid skew."""
    counts = items.groupBy(*items.columns).count()
    runs = counts.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_COPIES_PER_RUN}L)) AS first_copy"
    )
    copy_expr = f"explode(sequence(first_copy, least(first_copy + {_COPIES_PER_RUN}, count) - 1)) AS copy"
    return store(runs.repartition(*runs.columns), "packing-items").selectExpr(
        *items.columns, copy_expr
    )


@dataclass(slots=True)
class _Bin:
    number: int
    full_sources: int = 0
    clusters: int = 0
    sources: list[int] = field(default_factory=list)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    config: PackingConfig,
) -> list[tuple[int, int]]:
    """Assign each piece, in order, to the fullest conflict-free bin it fits in. Return ``(bin, offset)`` pairs.

    Bins are bucketed by free space, and a bitmap of the non-empty buckets gives fast lookup of the next one that
    is large enough. Each bin keeps one bitmap of the sources that have reached their limit and one of its clusters.
    """
    bins_by_free_space: dict[int, list[_Bin]] = defaultdict(list)
    bucket_bitmap, num_bins, placements = 0, 0, []

    def pop_best_fit_bin(
        size: int, source_bit: int, cluster_bit: int
    ) -> tuple[int, _Bin | None]:
        free_space = size
        while remaining_bits := bucket_bitmap >> free_space:
            free_space += (remaining_bits & -remaining_bits).bit_length() - 1
            for index, candidate in enumerate(bins_by_free_space[free_space]):
                if not (
                    candidate.full_sources & source_bit
                    or candidate.clusters & cluster_bit
                ):
                    return free_space, bins_by_free_space[free_space].pop(index)
            free_space += 1
        return config.capacity, None

    for size, source_bit, cluster_bit in zip(
        sizes, _assign_conflict_bits(sources), _assign_conflict_bits(clusters)
    ):
        free_space, target_bin = pop_best_fit_bin(size, source_bit, cluster_bit)
        if target_bin is None:
            target_bin = _Bin(num_bins)
            num_bins = num_bins + 1
        elif not bins_by_free_space[free_space]:
            bucket_bitmap ^= 1 << free_space
        placements.append((target_bin.number, config.capacity - free_space))
        target_bin.clusters |= cluster_bit
        target_bin.sources.append(source_bit)
        if target_bin.sources.count(source_bit) == config.per_source:
            target_bin.full_sources |= source_bit
        bins_by_free_space[free_space - size].append(target_bin)
        bucket_bitmap |= 1 << free_space - size
    return placements


def _assign_conflict_bits(values: Sequence[Hashable]) -> list[int]:
    """Map each repeated value to its own bit. ``None`` and unique values cannot conflict, so they map to 0."""
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    bit_by_value = {value: 1 << index for index, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]


def _pack_group(group: pa.Table, config: PackingConfig) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    pieces = group.sort_by([("n_tokens", "descending"), *tie_breakers])
    sizes = [size for size in pieces["n_tokens"].to_pylist() if size]
    placements = pack_best_fit(
        sizes, pieces["source"].to_pylist(), pieces["cluster"].to_pylist(), config
    )
    base_bin_id = pieces["packing_group"][0].as_py() << _BIN_BITS
    null_padding = [None] * (len(pieces) - len(placements))
    return (
        pieces.drop_columns("packing_group")
        .append_column(
            "bin_id",
            pa.array(
                [base_bin_id + bin_index for bin_index, _ in placements] + null_padding,
                pa.int64(),
            ),
        )
        .append_column(
            "bin_offset",
            pa.array([offset for _, offset in placements] + null_padding, pa.int64()),
        )
    )
