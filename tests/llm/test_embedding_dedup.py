"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from chainage.llm import embedding_dedup
from chainage.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    deduplicate_embeddings,
    cluster_embeddings,
)
from chainage.llm.subspaces import NeighbourCounter, Subspaces
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, dimension: int, seed: int = 0) -> np.ndarray:
    """Generate vectors of varying norm, most with a similarity to an earlier vector that is near the threshold."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, dimension))
    for i in range(10, count):
        parent = vectors[rng.integers(i)]
        vectors[i] = parent / np.linalg.norm(parent) + vectors[i] * 0.4 / np.sqrt(
            dimension
        )
    return vectors * rng.lognormal(0, 3, (count, 1))


def build_link_tally(
    vectors: np.ndarray, width: int = 8, cosine: float = 0.93
) -> NeighbourCounter:
    subspaces = Subspaces(vectors.shape[1], width, cosine)
    counter = NeighbourCounter(
        subspaces, subspaces.encode(vectors), vectors, np.ones(len(vectors), np.int64)
    )
    for block_index in range(len(subspaces.blocks)):
        counter.join(block_index, np.arange(len(vectors)), None)
    return counter


@pytest.fixture
def stored(monkeypatch) -> dict[str, list]:
    """Capture the rows of each intermediate table the join stores, keyed by table name."""
    rows_by_table = {}
    original_store = embedding_dedup.store

    def recording_store(rows, name, *args):
        stored_df = original_store(rows, name, *args)
        rows_by_table[name] = stored_df.collect()
        return stored_df

    monkeypatch.setattr(embedding_dedup, "store", recording_store)
    return rows_by_table


@pytest.mark.parametrize(
    ("dimension", "width", "cosine"),
    [(64, 8, 0.93), (21, 4, 0.9), (3, 8, 0.999), (1, 1, 1)],
)
def test_finds_each_link_exactly_once_across_blocks(dimension, width, cosine):
    vectors = make_clustered_vectors(700, dimension)
    counter = build_link_tally(vectors, width, cosine)
    expected = brute_force.embedding_classes(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)], cosine
    )
    assert (
        list(zip(counter.links, counter.anchors)) == [row[1:3] for row in expected]
        and counter.links.any()
    )


def test_rotation_preserves_distances_and_keeps_all_blocks_selective():
    # Without a rotation, the all-zero blocks would make every pair a candidate.
    vectors = np.hstack(
        [np.random.default_rng(1).normal(size=(2000, 32)), np.zeros((2000, 32))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = Subspaces(64, 8, 0.93).encode(vectors) / 2000
    np.testing.assert_allclose(
        codes @ codes.T, unit_vectors @ unit_vectors.T, atol=0.002
    )
    assert build_link_tally(vectors).candidates < 0.01 * 2000 * 1999 / 2


@pytest.mark.parametrize("halvings", [1, 4, 9])
def test_in_range_pair_is_compared_in_exactly_one_cell(halvings):
    subspaces = Subspaces(16, 4, 0.93)
    codes = subspaces.encode(make_clustered_vectors(400, 16))
    block = subspaces.blocks[1]
    rows, cells, is_home_cell = subspaces.cells(codes, block, halvings)
    pair_counts = np.zeros((400, 400), int)
    left, right = np.nonzero(
        (cells[:, None] == cells) & (is_home_cell[:, None] | is_home_cell)
    )
    np.add.at(pair_counts, (rows[left], rows[right]), 1)
    points = codes[:, block.coordinates].astype(int)
    in_range = ((points[:, None] - points) ** 2).sum(axis=2) <= block.budget
    assert (
        pair_counts.max() == 1
        and pair_counts[in_range].all()
        and pair_counts.mean() < 0.9**halvings
    )


@pytest.mark.parametrize("tile_values", [1200, 1 << 21])
def test_result_is_independent_of_grid_and_tile_size(tables, tile_values):
    vectors = make_clustered_vectors(500, 16)
    vectors[400:] = vectors[np.arange(100) % 7]
    ids = np.random.default_rng(2).permutation(500) - 100
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    result_df = cluster_embeddings(
        tables.other(SCHEMA, rows),
        EmbeddingDedupConfig(block_width=4, tile_values=tile_values),
    )
    expected = brute_force.embedding_classes(rows)
    assert (
        collect_tuples(result_df) == expected
        and 50 < sum(is_kept for *_, is_kept in expected) < 400
    )


def test_large_duplicate_groups_are_tiled_without_materialising_pairs(tables, stored):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    vectors = np.vstack(
        [rng.normal(centre, 0.001, (2000, 16)), np.tile(centre, (2000, 1))]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    result_df = cluster_embeddings(
        tables.other(SCHEMA, rows), EmbeddingDedupConfig(tile_values=48 * 500)
    )
    assert set(collect_tuples(result_df, "n_links", "component_id")) == {(3999, 0)}
    assert (
        len(stored["points"]) == 2001
        and max(cell.home_tiles for cell in stored["cells"]) >= 4
    )
    assert len(stored["tallies"]) <= 5 * 2001


def test_handles_invalid_and_edge_case_vectors(tables):
    nan = float("nan")
    inf = float("inf")
    long_vector = [1.0, -2.0] * 20_000
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (31, [1.0, 0.0], 0),
        (31, [1.0, 0.0], 0),
        (30, [1e300, -0.0], 0),
        (32, [5e-324, 0.0], 0),
    ]
    rows += [
        (32, [0.0, 1.0], 0),
        (None, [1.0, 0.0], 0),
        (40, long_vector, 0),
        (41, [*long_vector[:-1], 5.0], 0),
    ]
    vectors_df = with_conflicting_columns(tables.other(SCHEMA, rows))
    assert collect_tuples(cluster_embeddings(vectors_df)) == [
        *singletons,
        *[
            (30, 3, 30, True),
            (31, 3, 30, False),
            (31, 3, 30, False),
            (32, 0, 32, True),
            (32, 3, 30, False),
        ],
        *[(40, 1, 40, True), (41, 1, 40, False), (None, 0, None, True)],
    ]
    deduped_df = deduplicate_embeddings(vectors_df)
    assert deduped_df.dtypes == vectors_df.dtypes
    assert [vec_id for (vec_id,) in collect_tuples(deduped_df, "vec_id")] == [
        *(row[0] for row in singletons),
        30,
        32,
        40,
        None,
    ]


def test_threshold_is_inclusive_and_labels_can_be_ignored(tables):
    rows = [(1, [1, 0], "a"), (2, [3, 4], "b"), (3, [3_000_000, -4_000_001], "a")]
    vectors_df = tables.other("vec_id int, embedding array<int>, label string", rows)
    assert collect_tuples(
        cluster_embeddings(vectors_df, EmbeddingDedupConfig(0.6, within=None)),
        "component_id",
    ) == [(1,), (1,), (3,)]


def test_empty_input(tables):
    assert cluster_embeddings(tables.other(SCHEMA, [])).isEmpty()


def test_rejects_non_positive_cosine_threshold():
    with pytest.raises(ValueError, match="cosine"):
        EmbeddingDedupConfig(cosine=0)
