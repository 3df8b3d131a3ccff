"""Test the quantised nearest-neighbour search against brute-force inner products."""

import numpy as np
import pytest

from chainage.llm.neighbours import (
    Quantised,
    find_nearest_neighbours,
    prune_candidate_pairs,
)
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("length", [1, 3, 64, 2500])
def test_exact_inner_products_are_within_bounds(length):
    rng = np.random.default_rng(length)
    vectors = rng.standard_cauchy((60, length)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    vectors[:5] = np.sign(vectors[:5])
    block = Quantised.of(np.arange(60), vectors)
    lower, upper = block.product_bounds(block)
    assert block.codes.dtype == np.int8
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


def test_bounds_prune_most_candidate_pairs():
    block = Quantised.of(
        np.arange(4000), np.random.default_rng(0).normal(size=(4000, 64))
    )
    query_indices, _ = prune_candidate_pairs(block[:100], block, k=10)
    assert 10 * 100 <= len(query_indices) < 30 * 100
    thresholds = np.sort(block.vectors[:100] @ block.vectors[100:3600].T)[:, -10]
    assert (
        len(prune_candidate_pairs(block[:100], block[3600:], 10, thresholds)[0])
        < 3 * 100
    )


def test_vectors_are_not_collected_to_driver(spark, tables, monkeypatch):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(200, 4)).astype(np.float32).tolist()
        )
    )
    vectors_df = tables.other("vec_id long, embedding array<float>", vectors.items())
    collected_dtypes = []
    original_collect = type(vectors_df).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(vectors_df),
            "collect",
            lambda df: collected_dtypes.extend(df.dtypes) or original_collect(df),
        )
        patch.delattr(type(vectors_df), "toArrow")
        patch.delattr(type(spark.sparkContext), "broadcast")
        result_df = find_nearest_neighbours(
            vectors_df.filter("vec_id < 5"), vectors_df, 3, block_cells=10
        )
    assert {dtype for _, dtype in collected_dtypes} == {"bigint"}
    assert collect_tuples(result_df) == brute_force.nearest(
        {vec_id: vectors[vec_id] for vec_id in range(5)}, vectors, 3
    )


@pytest.mark.parametrize("sizes", [{"block_cells": 300}, {}], ids=str)
def test_search_is_exact_with_ties_and_differences_below_quantisation_step(
    tables, sizes
):
    rng = np.random.default_rng(1)
    base_vector = rng.normal(size=16) * 3
    embeddings = np.vstack(
        [
            rng.normal(size=(300, 16)),
            [base_vector] * 100,
            base_vector + rng.normal(size=(100, 16)) * 1e-5,
        ]
    )
    vectors = dict(
        zip(rng.permutation(np.arange(-250, 250)).tolist(), embeddings.tolist())
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0}
    result_df = find_nearest_neighbours(
        tables.other(SCHEMA, queries.items()),
        tables.other(SCHEMA, vectors.items()),
        70,
        **sizes
    )
    assert collect_tuples(result_df) == brute_force.nearest(queries, vectors, 70)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(tables):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [-1.0, 0.0],
        3: [0.5, 0.5],
        4: [1.0, 1.0, 1.0],
        5: [2.0, 0.0, 0.0],
        6: [9.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(tables.other(SCHEMA, rows))
    assert collect_tuples(
        find_nearest_neighbours(vectors_df, vectors_df, 20)
    ) == brute_force.nearest(valid_vectors, valid_vectors, 20)


def test_duplicate_ids_use_first_vector_in_sort_order(tables):
    unique_vectors = {1: [1.0, 2.0], 2: [3.0, 1.0], 3: [0.5, 0.5]}
    vectors_df = tables.other(
        SCHEMA,
        [
            *((1, [2.0, float(n)]) for n in range(500)),
            (1, None),
            *unique_vectors.items(),
        ],
    )
    assert collect_tuples(
        find_nearest_neighbours(vectors_df, vectors_df, 2)
    ) == brute_force.nearest(unique_vectors, unique_vectors, 2)


def test_empty_input_and_invalid_k(tables):
    vectors_df = tables.other(SCHEMA, [(1, [1.0])])
    empty_df = tables.other(SCHEMA, [])
    assert (
        find_nearest_neighbours(vectors_df, empty_df, 3).isEmpty()
        and find_nearest_neighbours(empty_df, vectors_df, 3).isEmpty()
    )
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(vectors_df, vectors_df, 0)
