"""Geometry for the pigeonhole similarity join: vector rotation, coordinate blocks, grids and task-local range joins.

Unit vectors with cosine similarity at least c have a squared distance of at most 2 - 2c. If that budget is
split across coordinate blocks in proportion to their width, a matching pair is within budget in at least
one block. Rotating the vectors first balances the variance, so all blocks are equally selective.

Rotated coordinates are quantised to integers, and the budget is increased to cover the rounding error.
Distances within a block are then exact, so all tasks agree on the first block that matches a pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from chainage.llm.words import mix64

# Norm of a quantised vector. Dot products are integers that float32 represents exactly.
_SCALE = 2000
_ROTATION_ROUNDS = 3
_LEAF_SIZE = 128


class CoordinateBlock(NamedTuple):
    """A slice of coordinates and the maximum squared distance of a candidate pair within it."""

    coordinates: slice
    budget: int


@dataclass(frozen=True)
class Subspaces:
    """Splits vectors of size ``dimension`` into blocks of ``width`` coordinates for search at a ``cosine`` threshold."""

    dimension: int
    width: int
    cosine: float

    @cached_property
    def blocks(self) -> list[CoordinateBlock]:
        """The coordinate blocks; the last may be narrower. Budgets allow a rounding error of one per coordinate difference."""
        total_budget = (
            _SCALE * math.sqrt(2 - 2 * self.cosine) + math.sqrt(self.dimension) + 1
        ) ** 2
        spans = [
            (start, min(start + self.width, self.dimension))
            for start in range(0, self.dimension, self.width)
        ]
        return [
            CoordinateBlock(
                slice(start, stop), int(total_budget * (stop - start) / self.dimension)
            )
            for start, stop in spans
        ]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise ``vectors``. The rotation applies rounds of fixed sign flips and Hartley transforms."""
        rotated = _rescale_vectors(vectors)
        rotated /= np.linalg.norm(rotated, axis=1, keepdims=True)
        hashes = mix64(
            np.arange(1, _ROTATION_ROUNDS * self.dimension + 1, dtype=np.uint64)
        )
        for sign_flips in (hashes & 1).astype(bool).reshape(_ROTATION_ROUNDS, -1):
            spectrum = np.fft.fft(np.where(sign_flips, -rotated, rotated), norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return np.rint(_SCALE * rotated).astype(np.int16)

    def cells(
        self, codes: np.ndarray, block: CoordinateBlock, grid_bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign ``codes`` to a block's grid of ``2 ** grid_bits`` cells, returning row indices, cell ids and home-cell flags.

        Each vector has one home cell and is replicated to every higher-numbered cell within the block's budget. A pair
        within budget therefore shares exactly one cell that is home to either vector: the higher of their home cells.
        """
        points = codes[:, block.coordinates].astype(np.int64)
        rows = np.arange(len(points))
        home_cells, cells, sq_distances = (
            np.zeros(len(points), np.int64) for _ in range(3)
        )
        for axis, values in enumerate(points.T[:grid_bits]):
            num_bins = 1 << len(range(axis, grid_bits, points.shape[1]))
            distribution = NormalDist(0, _SCALE / math.sqrt(self.dimension))
            bin_edges = [
                round(distribution.inv_cdf(i / num_bins)) for i in range(1, num_bins)
            ]
            nearest = np.clip(
                values[:, None], [-2 * _SCALE, *bin_edges], [*bin_edges, 2 * _SCALE]
            )
            bin_sq_distances = (
                sq_distances[:, None] + ((values[:, None] - nearest) ** 2)[rows]
            )
            in_range, bin_ids = np.nonzero(bin_sq_distances <= block.budget)
            rows = rows[in_range]
            cells = cells[in_range] * num_bins + bin_ids
            sq_distances = bin_sq_distances[in_range, bin_ids]
            home_cells = home_cells * num_bins + np.searchsorted(
                bin_edges, values, "right"
            )
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]


class NeighbourCounter:
    """Accumulates range join results for a set of vectors, counting matches without collecting the pairs.

    ``links`` holds each vector's neighbour count, weighted by ``copies``. ``anchors`` holds the union-find root
    of each vector's connected component. ``candidates`` counts the pairs that passed a block filter.
    """

    def __init__(
        self,
        space: Subspaces,
        codes: np.ndarray,
        vectors: np.ndarray,
        copies: np.ndarray,
    ):
        self._space = space
        self._codes = codes.astype(np.float32)
        self._copies = copies
        self._vectors = _rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self.links = np.zeros(len(codes), np.int64)
        self.anchors = np.arange(len(codes))
        self.candidates = 0

    def join(
        self, block_index: int, left: np.ndarray, right: np.ndarray | None
    ) -> None:
        """Join rows ``left`` to ``right`` (self-join if ``None``) and record the matches that no earlier block finds."""
        *earlier_blocks, block = self._space.blocks[: block_index + 1]
        for rows, columns, matches in self._range_join(block, left, right):
            self.candidates += np.count_nonzero(matches)
            rows, columns, matches = _drop_empty_rows_and_columns(
                rows, columns, matches
            )
            dot_products = self._vectors[rows] @ self._vectors[columns].T
            matches &= (
                dot_products / np.outer(self._norms[rows], self._norms[columns])
                >= self._space.cosine
            )
            for earlier_block in earlier_blocks:
                if not matches.any():
                    break
                rows, columns, matches = _drop_empty_rows_and_columns(
                    rows, columns, matches & ~self._within(earlier_block, rows, columns)
                )
            if matches.any():
                self._take_in(rows, columns, matches)

    def _range_join(
        self, block: CoordinateBlock, left: np.ndarray, right: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each k-d tree leaf of ``left``, yield its rows, the rows near its bounding box, and a mask of in-range pairs."""
        points = self._codes[:, block.coordinates]
        leaves = _kd_tree_leaves(points, left)
        right_rows = np.concatenate(leaves) if right is None else right
        right_points = points[right_rows]
        for leaf in leaves:
            box_offsets = right_points - np.clip(
                right_points, points[leaf].min(axis=0), points[leaf].max(axis=0)
            )
            nearby_rows = right_rows[_squared_norms(box_offsets) <= block.budget]
            in_range = self._within(block, leaf, nearby_rows)
            if right is None:
                in_range[:, : len(leaf)] &= ~np.tri(len(leaf), dtype=bool)
                right_rows = right_rows[len(leaf) :]
                right_points = right_points[len(leaf) :]
            yield leaf, nearby_rows, in_range

    def _within(
        self, block: CoordinateBlock, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        left = self._codes[rows, block.coordinates]
        right = self._codes[columns, block.coordinates]
        return (
            2 * left @ right.T - _squared_norms(right)
            >= (_squared_norms(left) - block.budget)[:, None]
        )

    def _take_in(
        self, rows: np.ndarray, columns: np.ndarray, matches: np.ndarray
    ) -> None:
        self.links[rows] += matches @ self._copies[columns]
        self.links[columns] += self._copies[rows] @ matches
        row_idx, column_idx = np.nonzero(
            matches & (self.anchors[rows, None] != self.anchors[columns])
        )
        edge_roots = self.anchors[np.stack([rows[row_idx], columns[column_idx]])]
        while edge_roots.size:
            np.minimum.at(self.anchors, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(
                grandparents := self.anchors[self.anchors], self.anchors
            ):
                self.anchors = grandparents
            edge_roots = self.anchors[edge_roots]
            edge_roots = edge_roots[:, edge_roots[0] != edge_roots[1]]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row exactly by a power of two, to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop the all-false rows and columns of ``pair_mask``, along with their indices."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return rows[row_mask], columns[column_mask], pair_mask[row_mask][:, column_mask]


def _kd_tree_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partition ``rows`` into k-d tree leaves by recursively splitting at the median of the widest coordinate."""
    if len(rows) <= _LEAF_SIZE:
        return [rows]
    node_points, mid = points[rows], len(rows) // 2
    partitioned = rows[
        np.argpartition(node_points[:, np.ptp(node_points, axis=0).argmax()], mid)
    ]
    return _kd_tree_leaves(points, partitioned[:mid]) + _kd_tree_leaves(
        points, partitioned[mid:]
    )
