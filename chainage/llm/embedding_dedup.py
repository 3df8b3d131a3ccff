"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Two near-duplicate vectors are close in at least one block of their rotated coordinates (see ``subspaces``).
Each block is therefore range-joined independently, as an equi-join on grid cells, and candidate pairs are
verified against the original vectors. A pair is counted only in the first block that finds it, which
deduplicates the union.

Pairs are never shuffled. Identical vectors are deduplicated first, and dense cells are split into *tiles* that
are joined pairwise. For each vector, a task emits only its neighbour count and one vector it is connected to.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainage.functions.expressions import is_finite, aliased_columns, quoted
from chainage.llm.components import connected_components
from chainage.llm.runtime import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    scratch_folder,
    store,
    ship_package,
)
from chainage.llm.subspaces import NeighbourCounter, Subspaces
from chainage.operators.skew import skew_join

# Sentinel block id for single-cell grids: vectors are shuffled once, and all blocks are joined in the same task.
_ALL_BLOCKS = -1
_PLACED = "code binary, places array<struct<block: long, cell: long, at_home: boolean>>"
_CELL = ("space", "block", "cell")
_PLACES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for near-duplicate detection.

    Vectors are linked if their cosine similarity is at least ``cosine`` and they have the same value in the
    ``within`` column. Set ``within`` to ``None`` to compare all vectors.

    The other settings do not affect the result. Wider blocks produce fewer false candidates, but their
    grids separate fewer vectors. Each task holds two tiles of about ``tile_values`` numbers.
    """

    cosine: float = 0.93
    within: str | None = "label"
    block_width: int = 8
    tile_values: int = 1 << 21

    def __post_init__(self):
        if not 0 < self.cosine <= 1 or self.block_width < 1 or self.tile_values < 1:
            raise ValueError(
                "closeness needs a cosine above 0 and up to 1, and blocks and tiles that hold something"
            )

    @property
    def tile_rows(self) -> str:
        """SQL for the number of vectors per tile, given ``dimension``. Per-row overhead counts as 32 numbers."""
        return f"greatest({self.tile_values:d} div (dimension + 32), 1)"

    def subspaces(self, dimension: int) -> Subspaces:
        return Subspaces(dimension, self.block_width, self.cosine)


def cluster_embeddings(
    vectors: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Cluster the near-duplicate rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts the other rows
    whose cosine similarity to this one, in double precision, is at or above the threshold; identical vectors
    always link. ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true
    if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Neither do rows
    with a null label or id. Vectors are never truncated and are compared only with others of the same length.
    Duplicate rows are each counted and returned. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_clusters(vectors, config).drop("digest")


def deduplicate_embeddings(
    vectors: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return the rows of ``vectors`` that ``cluster_embeddings`` marks as ``kept``, with all their columns."""
    join_keys = ["vec_id", "digest"]
    duplicates = (
        _assign_clusters(vectors, config)
        .filter("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    rows = _keyed(vectors, config, row="struct(*)").select(*join_keys, "row")
    return skew_join(
        rows, duplicates, join_keys, "left_anti", spread_by=join_keys
    ).select("row.*")


def _assign_clusters(vectors: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    ship_package(vectors.sparkSession)
    rows = _keyed(vectors, config)
    members = store(rows.drop("vector"), "members")
    with scratch_folder(vectors.sparkSession) as scratch_dir:
        points = store(
            _index_distinct_vectors(rows, members, config), "points", scratch_dir
        )
        nodes = _compute_components(
            points, store(_range_join_tiles(points, config), "tallies", scratch_dir)
        )
    min_ids = nodes.groupBy("component").agg(
        *aliased_columns(lowest_id="min(first_id)")
    )
    clusters = store(
        skew_join(nodes, min_ids, ["component"], spread_by=["digest"]), "classes"
    )
    return (
        skew_join(members, clusters, ["digest"], "left", spread_by=["vec_id"])
        .select(
            "vec_id",
            "digest",
            *aliased_columns(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(lowest_id, vec_id)",
            ),
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _keyed(
    vectors: DataFrame, config: EmbeddingDedupConfig, **extra_columns: str
) -> DataFrame:
    """Add each row's comparison group (``space``) and 128-bit ``digest``. Both are null for invalid rows."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector_expr = "embedding" if is_float32 else "CAST(embedding AS array<double>)"
    label_expr = quoted(config.within) if config.within else "0"
    is_valid = f"forall(vector, x -> {is_finite('x')}) AND exists(vector, x -> x != 0)"
    space_expr = f"IF(vec_id IS NOT NULL AND label IS NOT NULL AND {is_valid}, to_json(struct(label, size(vector))), NULL)"
    return (
        vectors.select(
            *aliased_columns(
                extra_columns,
                vec_id="bigint(vec_id)",
                vector=vector_expr,
                label=label_expr,
            )
        )
        .select(*extra_columns, "vec_id", "vector", *aliased_columns(space=space_expr))
        .withColumn(
            "digest",
            F.expr(
                "nvl2(space, array(xxhash64(space, vector), xxhash64(1, space, vector)), NULL)"
            ),
        )
    )


def _index_distinct_vectors(
    rows: DataFrame, members: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Return the distinct vectors, each with a ``node`` id, rotated ``code`` and grid cell assignments (``places``)."""
    is_valid = "space IS NOT NULL"
    space_sizes = store(
        members.filter(is_valid)
        .groupBy("space")
        .agg(*aliased_columns(size="approx_count_distinct(digest)")),
        "spaces",
    )
    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy("space", "digest", "vector")
        .agg(
            *aliased_columns(
                first_id="min(vec_id)", copies="count(*)", dimension="size(vector)"
            )
        )
    )
    with_grid_depth = skew_join(
        distinct_vectors, space_sizes, ["space"], spread_by=["digest"], sized_by=members
    ).select(
        *distinct_vectors.columns,
        *aliased_columns(
            halvings=f"greatest(ceil(log2(size / {config.tile_rows})), 0)"
        ),
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, halvings in np.unique(
                np.stack([batch["dimension"], batch["halvings"]]), axis=1
            ).T.tolist():
                group = batch.filter(
                    (pc.field("dimension") == dimension)
                    & (pc.field("halvings") == halvings)
                )
                chunk_size = max((_PLACES_AT_ONCE >> halvings) // dimension, 1)
                for start in range(0, len(group), chunk_size):
                    yield _assign_grid_cells(
                        group.slice(start, chunk_size),
                        config.subspaces(dimension),
                        halvings,
                    )

    indexed = with_grid_depth.mapInArrow(
        index_batches,
        StructType([*with_grid_depth.schema, *StructType.fromDDL(_PLACED)]),
    )
    return indexed.withColumn("node", F.monotonically_increasing_id())


def _assign_grid_cells(
    batch: pa.RecordBatch, space: Subspaces, halvings: int
) -> pa.RecordBatch:
    codes = space.encode(_to_matrix(batch["vector"]))
    grids = {
        block_id: space.cells(codes, space.blocks[block_id], halvings)
        for block_id in (range(len(space.blocks)) if halvings else [_ALL_BLOCKS])
    }
    row_indices, cells, is_primary = map(np.concatenate, zip(*grids.values()))
    block_ids = np.repeat(list(grids), [len(grid[0]) for grid in grids.values()])
    assignments = pa.StructArray.from_arrays(
        [block_ids, cells, is_primary], ["block", "cell", "at_home"]
    )
    by_row = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices)),
        assignments.take(np.argsort(row_indices, kind="stable")),
    )
    encoded = batch.append_column(
        "code",
        to_binary_array(codes.ravel(), np.arange(len(batch) + 1) * space.dimension),
    )
    return encoded.append_column("places", by_row)


def _assign_tile_pairs(points: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Assign each ``node`` a ``tile`` per cell, and emit one row per tile pair (``low``, ``high``) that contains it.

    A cell's first tiles hold its primary (``at_home``) vectors and are paired with every tile. The remaining
    tiles hold vectors replicated from neighbouring cells, which need not be compared with each other.
    """
    assignments = points.selectExpr("node", "space", "dimension", "inline(places)")
    tile_counts = {
        name: f"ceil(count_if({condition}) / max({config.tile_rows}))"
        for name, condition in (
            ("home_tiles", "at_home"),
            ("guest_tiles", "NOT at_home"),
        )
    }
    cells = store(
        assignments.groupBy(*_CELL)
        .agg(*aliased_columns(tile_counts))
        .filter("home_tiles > 0"),
        "cells",
    )
    tile_expr = "IF(at_home, pmod(xxhash64(node), home_tiles), home_tiles + pmod(xxhash64(node), guest_tiles))"
    other_tile_expr = (
        "explode(sequence(0L, home_tiles + IF(at_home, guest_tiles, 0) - 1))"
    )
    return (
        skew_join(assignments, cells, _CELL, spread_by=["node"])
        .select("node", *_CELL, *aliased_columns(tile=tile_expr, other=other_tile_expr))
        .select(
            "node",
            *_CELL,
            "tile",
            *aliased_columns(low="least(tile, other)", high="greatest(tile, other)"),
        )
    )


def _range_join_tiles(points: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """For each tile pair, return every matched ``node`` with its ``links`` count and a connected ``anchor`` node."""

    def join_tile_pair(key, tiles):
        _, block, _, low, high = (part.as_py() for part in key)
        tiles = tiles.sort_by("node").combine_chunks()
        nodes = tiles["node"].to_numpy()
        tile_ids = tiles["tile"].to_numpy()
        vectors = _to_matrix(tiles["vector"].chunk(0))
        codes = (
            flatten_binary_array(tiles["code"].chunk(0))[0]
            .view(np.int16)
            .reshape(vectors.shape)
        )
        space = config.subspaces(vectors.shape[1])
        counter = NeighbourCounter(space, codes, vectors, tiles["copies"].to_numpy())
        left = np.flatnonzero(tile_ids == low)
        right = np.flatnonzero(tile_ids == high)
        if len(left) and len(right):
            for block_id in (
                range(len(space.blocks)) if block == _ALL_BLOCKS else [block]
            ):
                counter.join(block_id, left, None if low == high else right)
        return pa.table(
            {"node": nodes, "links": counter.links, "anchor": nodes[counter.anchors]}
        ).filter(counter.links > 0)

    tiled_vectors = _assign_tile_pairs(points, config).join(
        points.select("node", "copies", "code", "vector"), "node"
    )
    return tiled_vectors.groupBy(*_CELL, "low", "high").applyInArrow(
        join_tile_pair, "node long, links long, anchor long"
    )


def _compute_components(points: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return ``n_links`` and the connected ``component`` for each distinct vector with an exact or near duplicate."""
    nodes = (
        points.join(
            link_counts.groupBy("node").agg(*aliased_columns(links="sum(links)")),
            "node",
            "left",
        )
        .join(connected_components(link_counts, "node", "anchor"), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies - 1 + nvl(links, 0) AS n_links",
            "nvl(component, node) AS component",
        )
    )
    return store(nodes.filter("n_links > 0"), "nodes")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
