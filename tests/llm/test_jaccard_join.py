"""Test the Jaccard join and its connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from chainage.llm import jaccard_join as join
from chainage.llm.components import connected_components
from chainage.llm.jaccard_join import JaccardConfig, drop_near_duplicates, jaccard_join
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import prose, with_conflicting_columns

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture
def stored(monkeypatch) -> dict[str, int]:
    """Count the rows the join writes to intermediate tables, keyed by table name."""
    row_counts, original_store = {}, join.store

    def counting_store(rows, name, *args):
        stored_df = original_store(rows, name, *args)
        row_counts[name] = row_counts.get(name, 0) + stored_df.count()
        return stored_df

    monkeypatch.setattr(join, "store", counting_store)
    return row_counts


def test_clusters_of_edited_texts_match_brute_force(documents):
    rng = random.Random(1)
    texts = [prose(seed, 40 + 30 * seed) for seed in range(5)]
    for _ in range(250):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 7)))
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df, links_df = jaccard_join(documents(texts), block_bytes=5000)
    assert collect_tuples(
        clusters_df, *RESULT_COLUMNS
    ) == brute_force.cluster_near_duplicates(texts)
    for left, right, jaccard in collect_tuples(links_df):
        left = brute_force.shingles(texts[left])
        right = brute_force.shingles(texts[right])
        assert jaccard == len(left & right) / len(left | right) >= 0.75


@pytest.mark.parametrize(
    "similarity",
    [JaccardConfig(1, 60, orders=2), JaccardConfig(1, 70, orders=5)],
    ids=str,
)
def test_matches_brute_force_when_all_tokens_are_frequent(documents, similarity):
    rng = random.Random(similarity.percent)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 12)))
        for doc_id in range(150)
    }
    expected = brute_force.cluster_near_duplicates(texts, 1, similarity.percent)
    assert 10 < len({component for _, _, component in expected}) < 145
    assert (
        collect_tuples(
            jaccard_join(documents(texts), similarity).classes, *RESULT_COLUMNS
        )
        == expected
    )


def test_handles_threshold_boundary_short_texts_casing_and_nulls(documents):
    long_text = prose(9, 120_000)
    texts = {
        **{
            1: "a b c d e f g",
            2: "a b c d e f g h",
            3: "i j k l m n",
            4: "i j k l m n o",
        },
        **{5: "Two  Words", 6: "two\nwords", 7: "two words more", 8: "É", 9: "é"},
        **{
            10: None,
            11: None,
            12: "",
            13: " \t",
            14: long_text,
            15: f"{long_text} {prose(8, 30_000)}",
        },
    }
    actual = collect_tuples(jaccard_join(documents(texts)).classes, *RESULT_COLUMNS)
    assert actual == brute_force.cluster_near_duplicates(texts)
    assert [doc_id for doc_id, _, component in actual if component != doc_id] == [
        2,
        6,
        15,
    ]


def test_large_duplicate_groups_are_not_expanded_into_pairs(documents, stored):
    base_text = prose(1, 150)
    texts = {
        doc_id: f"{base_text} own{doc_id}" if doc_id % 2 else base_text
        for doc_id in range(2000)
    }
    clusters_df = jaccard_join(documents(texts)).classes
    assert collect_tuples(
        clusters_df,
        "count(*)",
        "max(component_id)",
        "count(DISTINCT representative_id)",
    ) == [(2000, 0, 1001)]
    assert stored["candidates"] == 1000


def test_cost_is_linear_for_two_clusters_just_below_threshold(documents, stored):
    # One article on two sites. Other pages make the footers so frequent that both clusters share the article's posting lists.
    body = prose(1, 170)
    footers = [prose(2, 30), prose(3, 30)]
    costs = []
    for size in (100, 400):
        texts = [
            f"own{n}{site} {body} {footer}"
            for site, footer in zip("ab", footers)
            for n in range(size)
        ]
        endings = [f"{' '.join(body.split()[-4:])} {footer}" for footer in footers]
        texts += [
            f"{prose(10 + i, 60)} {ending}"
            for i, ending in enumerate(endings * 3 * size)
        ]
        stored.clear()
        clusters_df, links_df = jaccard_join(documents(dict(enumerate(texts))))
        expected = [
            (doc_id, doc_id - doc_id % size if doc_id < 2 * size else doc_id)
            for doc_id in range(len(texts))
        ]
        assert collect_tuples(clusters_df, "doc_id", "component_id") == expected
        costs.append(
            np.array([stored["candidates"], stored["compared"], links_df.count()])
        )
    assert (costs[0] <= 6 * 100).all() and (costs[1] <= 4.2 * costs[0]).all()


def test_merges_clusters_on_single_link_and_finds_all_small_clusters(documents):
    # Every word but the last is frequent, and there are too many of them for any posting list to separate the groups.
    common_words = " ".join(f"w{i}" for i in range(24))
    rng = random.Random(4)
    group_markers = [" ".join(f"g{group}-{i}" for i in range(5)) for group in range(12)]
    texts = [
        f"{common_words} {group_markers[min(i // 30, 2 + i % 10)]} own{i}"
        for i in range(100)
    ]
    texts += [
        f"{common_words} {group_markers[0]} g1-0 g1-1",
        *(f"{marker} {prose(rng.random(), 9)}" for marker in group_markers * 110),
    ]
    texts = dict(zip(rng.sample(range(5000), len(texts)), texts))
    actual = collect_tuples(
        jaccard_join(documents(texts), JaccardConfig(shingle_words=1)).classes,
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.cluster_near_duplicates(texts, 1)


def test_prunes_large_cluster_when_shingle_union_has_too_little_overlap_with_pivot(
    tables,
):
    # Sets of size 7 need 6 shared shingles to match. The cluster's union is 1 to 9, but its core has only 1 to 7.
    shingle_sets = {
        0: [1, 2, 3, 4, 5, 6, 7],
        1: [1, 2, 3, 4, 5, 6, 8],
        2: [1, 2, 3, 4, 5, 8, 9],
    }
    shingle_sets |= {
        10: [1, 2, 3, 4, 5, 6],
        11: [1, 2, 3, 4, 8, 9, 20],
        12: [1, 2, 3, 4, 9, 20, 21],
        13: [1, 2],
    }
    shingles_df = tables.other("row long, shared array<long>", shingle_sets.items())
    postings_df = tables.other(
        "row long, class long", [(0, 0), (1, 0), (2, 0), (12, 12)]
    )
    schema = (
        "left_row long, right_class long, members long, left_size long, right_size long"
    )
    candidates_df = tables.other(
        schema, [*((row, 0, 99, 7, 7) for row in range(10, 14)), (13, 12, 1, 7, 7)]
    )
    result_df = join._prune_by_overlap_bound(
        candidates_df, postings_df, shingles_df, JaccardConfig()
    )
    assert collect_tuples(result_df, "left_row", "right_class") == [
        (10, 0),
        (11, 0),
        (13, 12),
    ]


def test_prunes_templated_pages_without_generating_pairs(documents, stored):
    template = prose(1, 44)
    texts = {
        page: f"{template} {' '.join(f'own{page}-{word}' for word in range(10))}"
        for page in range(1000)
    }
    texts[1000] = " ".join(template.split()[:30])
    clusters_df = jaccard_join(documents(texts)).classes
    assert clusters_df.filter("component_id = doc_id").count() == len(texts)
    assert stored["classed-postings"] >= 999 and stored["strays"] == 0


def test_duplicate_rows_do_not_multiply_pairs(documents, stored):
    text = prose(1, 60)
    clusters_df, links_df = jaccard_join(
        documents([(1, text), (2, f"{text} more")] * 300), block_bytes=20_000
    )
    assert collect_tuples(clusters_df.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 300),
        (2, 1, 300),
    ]
    assert stored["compared"] == links_df.count() == 1


def test_texts_with_same_id_form_one_node_with_all_links(documents):
    # The first text is the most representative of its posting list, but only the other text with ID 1 matches document 2.
    rows = [
        (1, "a b c d e f g i j"),
        (1, "a b c d e f g y"),
        (2, "a b c d e f g x"),
        *[(3, "i j")] * 8,
    ]
    rows += [(10, "k l"), (11, "m n"), (12, "k l"), (12, "m n")]
    clusters_df = jaccard_join(documents(rows), JaccardConfig(shingle_words=1)).classes
    assert set(collect_tuples(clusters_df, "doc_id", "component_id")) == {
        (1, 1),
        (2, 1),
        (3, 3),
        (10, 10),
        (11, 10),
        (12, 10),
    }


def test_additional_orderings_prune_prefix_filter_false_positives(documents, stored):
    # Two documents share only one passage. It has their rarest shingles, so it sorts first in both prefixes.
    rare_passage = prose(0, 12)
    text_a = prose(1, 200)
    text_b = prose(2, 200)
    texts = {
        1: f"{text_a} {rare_passage}",
        2: f"{text_b} {rare_passage}",
        3: text_a,
        4: text_a,
        5: text_b,
        6: text_b,
    }
    assert collect_tuples(
        jaccard_join(documents(texts)).classes, *RESULT_COLUMNS
    ) == brute_force.cluster_near_duplicates(texts)
    assert (stored["candidates"], stored["compared"]) == (3, 2)


def test_shingle_orderings_are_global_and_distinct():
    rng = np.random.default_rng(0)
    shingles = np.sort(rng.integers(0, 2**64, 300, np.uint64))
    frequency_bins = rng.integers(0, 40, 300).astype(np.uint8)
    mask = rng.random(300) < 0.5
    orderings = [
        join._argsort_shingles(shingles, frequency_bins, order) for order in range(5)
    ]
    for order, indices in enumerate(orderings):
        sorted_subset = shingles[mask][
            join._argsort_shingles(shingles[mask], frequency_bins[mask], order)
        ]
        assert list(sorted_subset) == list(shingles[indices[mask[indices]]])
    assert (
        len({tuple(indices) for indices in orderings}) == 5
        and (np.diff(frequency_bins[orderings[0]].astype(int)) >= 0).all()
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(documents):
    text, other_text = prose(1, 60), prose(2, 60)
    rows = [
        (4, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (5, other_text),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(rows))
    clusters = collect_tuples(jaccard_join(docs).classes, "doc_id", "component_id")
    assert clusters == [(3, 3), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7), (None, None)]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_tuples(deduped_df) == collect_tuples(
        docs.filter("doc_id IS DISTINCT FROM 4").distinct()
    )


def test_empty_input(documents):
    assert drop_near_duplicates(documents({})).isEmpty()


def test_config_requires_at_least_two_orderings():
    with pytest.raises(ValueError, match="two orders"):
        JaccardConfig(orders=1)


def test_connected_components_of_chain_star_and_random_graphs(tables):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(70)] + [
        (150, n) for n in range(100, 200) if n != 150
    ]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(120)] + edges[:5]
    components_df = connected_components(
        tables.other("a long, b long", edges), "a", "b"
    )
    assert dict(collect_tuples(components_df)) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
