"""Change-point segmentation of ordered series into sections with a near-constant mean.

A segmentation is *stable* if no further split reduces the squared error by more than a threshold,
and every existing split reduces it by at least that threshold. Adding high-gain splits and merging
low-gain ones always lowers the penalised cost (error plus threshold per section), so alternating
the two steps converges to a stable segmentation.

Each series is divided into fixed-size chunks, which are segmented in parallel. The same two steps,
implemented with joins and running sums, then reconcile the sections across chunk boundaries, so
neither a series nor a section has to fit in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.operators.intervals import interval_join
from chainage.operators.ordered import with_running_sums
from chainage.session import materialize

# Tolerance that stops rounding error from endlessly adding and removing a split right at the threshold.
_MARGIN = 1e-4


@dataclass(frozen=True)
class SplitCriteria:
    """Minimum rows per section (``min_size``) and minimum squared-error reduction per split (``min_gain``)."""

    min_size: int
    min_gain: float


def split_into_sections(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    criteria: SplitCriteria,
    chunk_size: int,
) -> DataFrame:
    """Add ``section_no``, starting at 1 within each ``key``, and the ``section_mean`` of ``value_col``.

    The first item of ``order_by`` is a numeric position. No task holds more than ``chunk_size`` rows at a time.
    A series with fewer than ``criteria.min_size`` rows forms one section. Keys and values must not be null.
    """
    key = list(key)
    indexed_df = materialize(
        with_running_sums(df, key, order_by, {"_place": "1L", "_sum": value_col})
    )
    sections_df = materialize(
        _split_chunks(indexed_df, key, value_col, criteria, chunk_size)
    )
    for iteration in count():
        sections_df = materialize(
            _merge_weak_splits(sections_df, key, criteria, iteration)
        )
        if sections_df.where("NOT checked").isEmpty():
            break
        sections_df = materialize(
            _split_unchecked(sections_df, indexed_df, key, criteria)
        )

    numbered_df = with_running_sums(
        sections_df, key, ["start"], {"_number": "1"}
    ).select(
        *key,
        "start",
        "stop",
        *aliased_columns(
            section_no="int(_number)",
            section_mean="(stop_sum - start_sum) / (stop - start)",
        ),
    )
    joined_df = _join_rows_to_sections(
        indexed_df, numbered_df, key, "start < _place AND _place <= stop"
    )
    return joined_df.select(*df.columns, "section_no", "section_mean")


def _split_chunks(
    indexed_df: DataFrame,
    key: list[str],
    value_col: str,
    criteria: SplitCriteria,
    chunk_size: int,
) -> DataFrame:
    """Compute a stable segmentation of each chunk independently.

    A section covers the row positions in ``(start, stop]``. These bounds and their running sums
    are all the section state needed to evaluate a split.
    """
    section_sql = (
        "struct(_before + low AS start, _before + high AS stop, _rows[low]._sum - _rows[low].value AS start_sum,"
        " _rows[high - 1]._sum AS stop_sum, true AS checked)"
    )
    lower_bounds, upper_bounds = (
        f"slice(_edges, {start_index}, size(_edges) - 1)" for start_index in (1, 2)
    )
    return (
        indexed_df.groupBy(
            *key,
            *aliased_columns(
                _before=f"(_place - 1) div {chunk_size:d} * {chunk_size:d}"
            ),
        )
        .agg(
            *aliased_columns(
                _rows=f"sort_array(collect_list(struct(_place, _sum, {value_col} AS value)))"
            )
        )
        .withColumn("_edges", _make_split_udf(criteria)("_rows.value"))
        .selectExpr(
            *key,
            f"inline(zip_with({lower_bounds}, {upper_bounds}, (low, high) -> {section_sql}))",
        )
    )


def _make_split_udf(criteria: SplitCriteria) -> Callable[[str], Column]:
    """Build a UDF that maps a chunk's values to its section boundaries, from 0 to the chunk length.

    The functions are nested so they are serialised with the task and executors do not need this package.
    """
    min_size = criteria.min_size
    split_threshold = criteria.min_gain + _MARGIN
    merge_threshold = criteria.min_gain - _MARGIN

    def find_boundaries(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0.0], np.cumsum(values)])

        def compute_gain(start, split, stop):
            left_size = split - start
            right_size = stop - split
            mean_diff = (prefix_sums[split] - prefix_sums[start]) / left_size - (
                prefix_sums[stop] - prefix_sums[split]
            ) / right_size
            return (
                mean_diff
                * mean_diff
                * left_size
                * right_size
                / (left_size + right_size)
            )

        # Split while the gain exceeds the threshold, remove the weakest split if it now falls below it, and repeat.
        boundaries = np.array([0, len(values)])
        unchecked = [(0, len(values))]
        while unchecked:
            splits = []
            while unchecked:
                start, stop = unchecked.pop()
                candidates = np.arange(start + min_size, stop - min_size + 1)
                gains = compute_gain(start, candidates, stop)
                if len(candidates) and gains.max() > split_threshold:
                    splits.append(candidates[gains.argmax()])
                    unchecked += [(start, splits[-1]), (splits[-1], stop)]
            boundaries = np.union1d(boundaries, splits) if splits else boundaries
            gains = compute_gain(boundaries[:-2], boundaries[1:-1], boundaries[2:])
            if len(gains) and gains.min() < merge_threshold:
                weakest_index = gains.argmin() + 1
                unchecked.append(
                    (boundaries[weakest_index - 1], boundaries[weakest_index + 1])
                )
                boundaries = np.delete(boundaries, weakest_index)
        return boundaries.astype(np.int32)

    @F.pandas_udf("array<int>")
    def find_boundaries_udf(chunks: pd.Series) -> pd.Series:
        return pd.Series([find_boundaries(values) for values in chunks])

    # Mark as nondeterministic so Catalyst does not duplicate the call in filters inferred from its result.
    return find_boundaries_udf.asNondeterministic()


def _merge_weak_splits(
    sections_df: DataFrame, key: list[str], criteria: SplitCriteria, seed: int
) -> DataFrame:
    """Remove splits that have too little gain or leave an undersized section, at most one per section."""
    left_df = sections_df.selectExpr(
        *key, "start", "start_sum", "stop AS _place", "stop_sum AS _sum"
    )
    right_df = sections_df.selectExpr(*key, "start AS _place", "stop", "stop_sum")
    weak_splits_df = left_df.join(right_df, [*key, "_place"]).where(
        f"{_split_gain_sql()} < {criteria.min_gain - _MARGIN}D OR least(_place - start, stop - _place) < {criteria.min_size}"
    )
    # Each section picks one of its weak splits by seeded hash. A split is removed only if both adjacent sections pick it.
    removed_splits_df = (
        weak_splits_df.selectExpr(
            *key, "_place", "start AS _joins", "explode(array(start, _place)) AS _voter"
        )
        .groupBy(*key, "_voter")
        .agg(
            *aliased_columns(
                _drawn=f"min_by(struct(_place, _joins), xxhash64(_place, {seed}))"
            )
        )
        .groupBy(*key, *aliased_columns(start="_drawn._place", _joins="_drawn._joins"))
        .count()
        .where("count = 2")
    )
    return (
        sections_df.join(removed_splits_df, [*key, "start"], "left")
        .groupBy(*key, *aliased_columns(_start="coalesce(_joins, start)"))
        .agg(
            *aliased_columns(
                stop="max(stop)",
                start_sum="min_by(start_sum, start)",
                stop_sum="max_by(stop_sum, stop)",
                checked="count(*) = 1 AND min(checked)",
            )
        )
        .withColumnRenamed("_start", "start")
    )


def _split_unchecked(
    sections_df: DataFrame,
    indexed_df: DataFrame,
    key: list[str],
    criteria: SplitCriteria,
) -> DataFrame:
    """Split each unchecked section at its highest-gain position if the gain exceeds the threshold."""
    meets_min_size = f"least(_place - start, stop - _place) >= {criteria.min_size}"
    candidates_df = _join_rows_to_sections(
        indexed_df.select(*key, "_place", "_sum"),
        sections_df.where("NOT checked"),
        key,
        meets_min_size,
    )
    best_splits_df = (
        candidates_df.groupBy(*key, "start")
        .agg(
            *aliased_columns(
                _best=f"max(struct({_split_gain_sql()} AS gain, _place, _sum))"
            )
        )
        .where(f"_best.gain > {criteria.min_gain + _MARGIN}D")
    )
    unsplit_sql = "struct(start, stop, start_sum, stop_sum, true AS checked)"
    left_sql = "struct(start, _best._place AS stop, start_sum, _best._sum AS stop_sum, false AS checked)"
    right_sql = "struct(_best._place AS start, stop, _best._sum AS start_sum, stop_sum, false AS checked)"
    return sections_df.join(best_splits_df, [*key, "start"], "left").selectExpr(
        *key,
        f"inline(IF(_best IS NULL, array({unsplit_sql}), array({left_sql}, {right_sql})))",
    )


def _join_rows_to_sections(
    indexed_df: DataFrame, sections_df: DataFrame, key: list[str], condition: str
) -> DataFrame:
    return interval_join(
        indexed_df, sections_df, key, ("_place", "_place"), ("start", "stop"), condition
    )


def _split_gain_sql() -> str:
    """Return SQL for the squared-error reduction from splitting ``(start, stop]`` at ``_place``."""
    mean_diff = "(try_divide(_sum - start_sum, _place - start) - try_divide(stop_sum - _sum, stop - _place))"
    return f"{mean_diff} * {mean_diff} * (_place - start) * (stop - _place) / (stop - start)"
