"""Exact nearest-neighbour search by inner product, implemented as a block matrix join on 8-bit codes.

Each pair of a query block and a candidate block forms a tile, whose inner products are estimated by multiplying
the code matrices. The quantisation errors bound the error of each estimate, so a pair can safely be pruned if
its upper bound is below the query's current k-th best score. The few remaining pairs are rescored from the
original vectors, and the per-tile results are merged with a bounded heap per query, first within each task and
then across tasks. Because the bounds always hold, the result is exact.

Each vector is quantised once and stored in a block. A task reads several blocks from each side and computes all
of their tiles, so vectors are never broadcast or shuffled per tile. Candidates are searched in a few rounds over
random subsets, each several times larger than all previous ones combined. A query's results so far set its score
threshold for the next round, so a round emits only O(k) pairs per query, regardless of the number of tasks.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chainage.functions.expressions import is_finite, aliased_columns
from chainage.llm.runtime import (
    to_binary_array,
    flatten_binary_array,
    scratch_folder,
    store,
    ship_package,
)

# Approximate number of values per block. Each vector's id and norms count as 32 values.
BLOCK_CELLS = 1 << 16

_FIRST_PORTION_BLOCKS, _PORTION_GROWTH = 64, 8
_MAX_QUANTISED_VALUE = 127
# Maximum number of code products that can be summed exactly in float32, which has the fast matmul kernels.
_MAX_EXACT_TERMS = 1024
_CELLS_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 10_000
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return up to ``k`` candidates with the largest inner product for each query.

    Both inputs need ``vec_id`` and an ``embedding`` array. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and a double-precision ``score``. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or
    non-finite component. The remaining rows are deduplicated by id, keeping the vector that sorts first.
    Only vectors of the same length are compared. The result is empty if either input is. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    with scratch_folder(queries.sparkSession) as scratch_dir:
        (queries, _), (candidates, num_blocks) = (
            _quantise_vectors(df, block_cells, scratch_dir)
            for df in (queries, candidates)
        )
        top_k = queries.selectExpr(
            "vec_id AS query_id", "array(0L) AS ids", "array(0D) AS scores"
        ).filter("false")
        start, end = 0, _FIRST_PORTION_BLOCKS
        while start < num_blocks:
            candidate_blocks = _group_into_blocks(
                candidates.filter(f"block >= {start} AND block < {end}"),
                "candidates",
                "record",
                scratch_dir,
            )
            full_top_k = top_k.filter(f"size(ids) = {k}").withColumnRenamed(
                "query_id", "vec_id"
            )
            queries_with_top_k = queries.join(full_top_k, "vec_id", "left")
            query_blocks = _group_into_blocks(
                queries_with_top_k,
                "queries",
                f"struct(record, scores[{k - 1}] AS bar, ids[{k - 1}] AS id)",
                scratch_dir,
            )
            tiles = query_blocks.join(
                candidate_blocks.drop("block").hint("shuffle_replicate_nl"), "length"
            )
            partial_top_k = tiles.mapInArrow(
                partial(_search_tiles, k=k), _TOP_K_SCHEMA
            ).union(top_k)
            by_query = partial_top_k.repartition("query_id").sortWithinPartitions(
                "query_id"
            )
            top_k = store(
                by_query.mapInArrow(partial(_merge_top_k, k=k), _TOP_K_SCHEMA), "best"
            )
            start, end = end, end * _PORTION_GROWTH
    ranked = top_k.selectExpr(
        "query_id", "scores", "posexplode(ids) AS (place, vec_id)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
    )


@dataclass(frozen=True)
class Quantised:
    """A batch of vectors and their int8 codes, where ``vector = scale * (codes + residual)`` for a small residual."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    code_norms: np.ndarray
    residual_norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        """Quantise non-zero ``vectors`` using a per-vector scale."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_VALUE
        codes = np.rint(scaled)
        # The epsilon term covers floating-point rounding, both here and in the exact inner products.
        residual_norms = np.linalg.norm(scaled - codes, axis=1) + 1e-6 * np.sqrt(
            vectors.shape[1]
        )
        code_norms = np.linalg.norm(codes, axis=1)
        return cls(
            ids,
            vectors,
            codes.astype(np.int8),
            max_abs / _MAX_QUANTISED_VALUE,
            code_norms,
            residual_norms,
        )

    @classmethod
    def from_records(cls, records: pa.Array, length: int) -> "Quantised":
        """Deserialise the output of ``records`` for vectors of the given ``length``."""
        data, offsets = flatten_binary_array(records)
        dtypes = (
            _record_dtype(length, precision) for precision in (np.float32, np.float64)
        )
        table = data.view(
            next(dtype for dtype in dtypes if dtype.itemsize == offsets[1])
        )
        return cls(*(table[field.name] for field in fields(cls)))

    def records(self, precision: np.dtype) -> pa.Array:
        """Serialise each vector, in its original ``precision``, into a binary record with its id, codes, scale and norms."""
        table = np.empty(len(self.ids), _record_dtype(self.codes.shape[1], precision))
        for field in fields(self):
            table[field.name] = getattr(self, field.name)
        return to_binary_array(table, np.arange(len(table) + 1))

    def __getitem__(self, rows: slice) -> "Quantised":
        return Quantised(*(getattr(self, field.name)[rows] for field in fields(self)))

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bound matrices for the pairwise inner products with ``other``."""
        products = np.zeros((len(self.ids), len(other.ids)))
        for start in range(0, self.codes.shape[1], _MAX_EXACT_TERMS):
            left, right = (
                side.codes[:, start : start + _MAX_EXACT_TERMS].astype(np.float32)
                for side in (self, other)
            )
            products += left @ right.T
        # For codes c and residuals r, the error is c.r' + r.(c' + r'), bounded here by Cauchy-Schwarz.
        errors = np.column_stack([self.code_norms, self.residual_norms]) @ np.vstack(
            [other.residual_norms, other.code_norms + other.residual_norms]
        )
        scales = np.outer(self.scales, other.scales)
        return (products - errors) * scales, (products + errors) * scales


class _TopKHeap:
    """A bounded min-heap of the top ``k`` candidates seen so far for one query."""

    def __init__(self, k: int):
        self._k = k
        self._heap: list[tuple[float, int]] = []

    def offer(self, ids: Iterable[int], scores: Iterable[float]) -> None:
        """Add candidates to the heap. They must be sorted best first."""
        for entry in zip(scores, (-vec_id for vec_id in ids)):
            if len(self._heap) < self._k:
                heapq.heappush(self._heap, entry)
            elif heapq.heappushpop(self._heap, entry) is entry:
                break

    def bar(self) -> tuple[float, int] | None:
        """Return the threshold ``(score, id)`` that a new candidate must beat, or ``None`` if the heap is not full."""
        return (
            (self._heap[0][0], -self._heap[0][1])
            if len(self._heap) == self._k
            else None
        )

    def ranked(self) -> tuple[list[int], list[float]]:
        """Return the ids and scores, sorted best first."""
        entries = sorted(self._heap, reverse=True)
        return [-negated_id for _, negated_id in entries], [
            score for score, _ in entries
        ]


def prune_candidate_pairs(
    queries: Quantised,
    candidates: Quantised,
    k: int,
    thresholds: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that could reach their query's threshold and rank in its top ``k`` for this tile."""
    lower, upper = queries.product_bounds(candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match] = -np.inf
    kth_index = max(len(candidates.ids) - k, 0)
    cutoffs = np.maximum(
        np.partition(lower, kth_index, axis=1)[:, kth_index], thresholds
    )
    return np.nonzero(~(is_self_match | (upper < cutoffs[:, None])))


def _exact_inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    chunk_size = max(_CELLS_PER_BATCH // left.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        # Use cumsum to fix the summation order, so identical vectors get identical scores regardless of position.
        scores[chunk] = np.cumsum(
            left[rows[chunk]].astype(np.float64) * right[columns[chunk]], axis=1
        )[:, -1]
    return scores


def _record_dtype(length: int, precision: np.dtype) -> np.dtype:
    scalar_fields = [
        (name, np.float64) for name in ("scales", "code_norms", "residual_norms")
    ]
    return np.dtype(
        [
            ("ids", np.int64),
            *scalar_fields,
            ("vectors", precision, (length,)),
            ("codes", np.int8, (length,)),
        ]
    )


def _quantise_vectors(
    rows: DataFrame, block_cells: int, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Quantise one valid vector per ``vec_id``. Return its ``record``, ``length`` and ``block``, plus the block count."""
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector_expr = "embedding" if is_float32 else "CAST(embedding AS array<double>)"
    deduplicated = (
        rows.select(*aliased_columns(vec_id="bigint(vec_id)", vector=vector_expr))
        .filter(
            f"vec_id IS NOT NULL AND forall(vector, x -> {is_finite('x')}) AND exists(vector, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(*aliased_columns(vector="min(vector)"))
    )
    records = deduplicated.mapInArrow(
        _encode_records, "vec_id long, length long, record binary"
    )
    records = store(records, f"vectors-{uuid4().hex}", scratch_dir)
    num_blocks = (
        records.selectExpr("coalesce(sum(length + 32), 0)").first()[0] // block_cells
        + 1
    )
    return (
        records.selectExpr("*", f"pmod(xxhash64(vec_id), {num_blocks}) AS block"),
        num_blocks,
    )


def _encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in pc.unique(lengths).to_pylist():
            group, chunk_size = batch.filter(pc.equal(lengths, length)), max(
                _CELLS_PER_BATCH // length, 1
            )
            for chunk in (
                group.slice(start, chunk_size)
                for start in range(0, len(group), chunk_size)
            ):
                ids = chunk["vec_id"].to_numpy()
                vectors = chunk["vector"].flatten().to_numpy().reshape(-1, length)
                records = Quantised.of(ids, vectors.astype(np.float64)).records(
                    vectors.dtype
                )
                yield pa.record_batch(
                    {
                        "vec_id": ids,
                        "length": np.full(len(ids), length),
                        "record": records,
                    }
                )


def _group_into_blocks(
    rows: DataFrame, name: str, element_expr: str, scratch_dir: str
) -> DataFrame:
    """Group by vector length and block, collecting ``element_expr`` into an array column called ``name``."""
    blocks = rows.groupBy("length", "block").agg(
        *aliased_columns({name: f"collect_list({element_expr})"})
    )
    return store(blocks, f"{name}-{uuid4().hex}", scratch_dir)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches that meet its threshold, per run of consecutive tiles sharing a query block."""
    columns = ("length", "block", "queries", "candidates")
    tiles = (
        tile for batch in batches for tile in zip(*(batch[name] for name in columns))
    )
    for (length, _), block_tiles in groupby(
        tiles, lambda tile: (tile[0].as_py(), tile[1].as_py())
    ):
        heaps, queries = defaultdict(partial(_TopKHeap, k)), None
        for *_, query_block, candidate_block in block_tiles:
            if queries is None:
                query_records, thresholds, threshold_ids = query_block.values.flatten()
                queries = Quantised.from_records(query_records, length)
                thresholds = np.array(thresholds.fill_null(-np.inf))
                threshold_ids = np.array(
                    threshold_ids.fill_null(np.iinfo(np.int64).max)
                )
            candidates = Quantised.from_records(candidate_block.values, length)
            rows, cols = prune_candidate_pairs(queries, candidates, k, thresholds)
            scores = _exact_inner_products(
                queries.vectors, rows, candidates.vectors, cols
            )
            ids = candidates.ids[cols]
            hits = np.flatnonzero(
                (scores > thresholds[rows])
                | (scores == thresholds[rows]) & (ids <= threshold_ids[rows])
            )
            hits = hits[np.lexsort((ids[hits], -scores[hits], rows[hits]))]
            for query_hits in filter(
                len, np.split(hits, np.flatnonzero(np.diff(rows[hits])) + 1)
            ):
                row = rows[query_hits[0]]
                heaps[row].offer(
                    ids[query_hits[:k]].tolist(), scores[query_hits[:k]].tolist()
                )
                thresholds[row], threshold_ids[row] = heaps[row].bar() or (
                    thresholds[row],
                    threshold_ids[row],
                )
        yield from _to_record_batches(
            (queries.ids[row], *heap.ranked()) for row, heap in heaps.items()
        )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def merge_by_query() -> Iterator[tuple]:
        partial_results = (row for batch in batches for row in batch.to_pylist())
        for query_id, results in groupby(partial_results, itemgetter("query_id")):
            heap = _TopKHeap(k)
            for result in results:
                heap.offer(result["ids"], result["scores"])
            yield query_id, *heap.ranked()

    return _to_record_batches(merge_by_query())


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays(list(zip(*chunk)), schema=_TOP_K_ARROW_SCHEMA)
