"""The Merkle manifest against a tree that is kept whole. All alterations are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from chainage.llm.manifest import (
    Manifest,
    MerkleTreeLayout,
    amend_manifest,
    build_manifest,
    verify_documents,
)
from chainage.llm.positions import with_positions
from chainage.llm.runtime import store
from chainage.llm.witnesses import IncrementalMerkleTree
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def get_witness_steps(tree: IncrementalMerkleTree) -> list[list[tuple]]:
    return [
        [tuple(step.values()) for step in witness]
        for witness in tree.witnesses().to_pylist()
    ]


def assert_matches_brute_force(manifest: Manifest, rows: list[tuple]) -> None:
    actual = [
        (*entry[:-1], list(map(tuple, entry.witness)))
        for entry in manifest.entries.drop("group").collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force.manifest(rows), key=repr)
    assert {entry[3] for entry in actual} == {manifest.root}
    assert set(collect_tuples(manifest.entries, "doc_id", "`group`")) == {
        (row[0], row[2]) for row in rows
    }


@pytest.mark.parametrize("size", [*range(1, 19), 255, 256, 257])
def test_incremental_witnesses_match_full_tree(size):
    leaves = [brute_force.sha256(str(i)) for i in range(size)]
    tree = IncrementalMerkleTree(size, (size - 1).bit_length())
    for leaf in leaves:
        tree.append(leaf)
    assert (tree.close(), get_witness_steps(tree)) == brute_force.build_merkle_tree(
        leaves
    )


def test_witness_grows_when_sibling_subtree_completes():
    tree = IncrementalMerkleTree(8, 3)
    step_counts = []
    for leaf in "abcdefgh":
        tree.append(leaf)
        step_counts.append(
            sum(step != (None, None) for step in get_witness_steps(tree)[0])
        )
    assert step_counts == [0, 1, 1, 2, 2, 2, 2, 3]


@pytest.mark.parametrize("block_levels", [2, 12])
def test_digests_are_independent_of_block_layout(tables, block_levels):
    group_sizes = {
        None: 3,
        "": 1,
        "Z": 4,
        "de": 5,
        "en": 81,
        "fr": 16,
        "é": 17,
        "￿": 2,
        "😀": 1,
    }
    ids = iter(random.Random(0).sample(range(-500, 500), sum(group_sizes.values())))
    rows = [
        (next(ids), prose(seed, 5), lang, "web", 7)
        for lang, size in group_sizes.items()
        for seed in range(size)
    ]
    assert_matches_brute_force(
        build_manifest(
            tables.other(SCHEMA, rows), MerkleTreeLayout(block_levels=block_levels)
        ),
        rows,
    )


def test_edge_case_rows_are_listed_and_verified(tables):
    rows = [
        (None,) * 5,
        (1, None, "en", "", 0),
        (2, "", "en", None, None),
        (3, "-", "en", "é😀", -4),
    ]
    rows += [
        (4, prose(4, 300_000), "en", "web", 1),
        (5, "one", "en", "web", 3),
        *[(5, "other", "en", "web", 5)] * 40,
    ]
    docs = with_conflicting_columns(tables.other(SCHEMA, rows))
    layout = MerkleTreeLayout(block_levels=4)
    manifest = build_manifest(docs, layout)
    assert_matches_brute_force(manifest, rows)
    entries_df, unlisted_df = verify_documents(docs, manifest, layout)
    assert (
        collect_tuples(entries_df, "verified") == [(True,)] * len(rows)
        and unlisted_df.isEmpty()
    )


def test_detects_modified_missing_added_and_tampered_rows(tables):
    rows = [
        (doc_id, prose(doc_id, 9), "en" if doc_id < 6 else "de", "web", 1)
        for doc_id in range(9)
    ]
    manifest = build_manifest(tables.other(SCHEMA, rows))
    modified_row = (0, "other words", "en", "web", 1)
    added_row = (20, "new", "en", "web", 1)
    tampered_df = manifest.entries.withColumn(
        "witness", F.expr("IF(doc_id = 2, reverse(witness), witness)")
    )
    current_df = tables.other(SCHEMA, [modified_row, *rows[2:], added_row])
    entries_df, unlisted_df = verify_documents(
        current_df, manifest._replace(entries=tampered_df)
    )

    failed_roots = dict(
        collect_tuples(entries_df.filter("NOT verified"), "doc_id", "folded_root")
    )
    assert list(failed_roots) == [0, 1, 2] and entries_df.count() == len(rows)
    assert (failed_roots[0], failed_roots[1]) == (
        brute_force.manifest([modified_row, *rows[1:]])[0][3],
        None,
    )
    assert collect_tuples(unlisted_df) == [
        (row[0], brute_force.hash_merkle_leaf(*row))
        for row in (modified_row, added_row)
    ]


def test_amended_manifest_matches_full_rebuild(spark, tables, tmp_path):
    rows = [
        (doc_id, prose(doc_id, 9), [None, "", "en", "é"][doc_id % 4], "web", 1)
        for doc_id in range(0, 90, 3)
    ]
    rows_to_remove = [
        (None, "no id", "en", "web", 1),
        (7, "the only one", "fr", "web", 1),
        *[(8, "twice", "en", "web", 1)] * 2,
    ]
    rows_to_add = [
        (8, "corrected", "en", "web", 1),
        (-1, None, None, None, None),
        (40, "", "de", "web", 0),
        rows[2],
    ]
    layout = MerkleTreeLayout(block_levels=3)
    manifest = build_manifest(tables.other(SCHEMA, rows + rows_to_remove), layout)
    manifest.entries.write.parquet(str(tmp_path / "entries"))

    published = Manifest(manifest.root, spark.read.parquet(str(tmp_path / "entries")))
    removed_ids_df = with_conflicting_columns(
        tables.other("doc_id int", [(None,), (7,), (8,), (8,), (1000,)])
    )
    amended = amend_manifest(
        published,
        with_conflicting_columns(tables.other(SCHEMA, rows_to_add)),
        removed_ids_df,
        layout,
    )
    assert_matches_brute_force(amended, rows + rows_to_add)


def test_amend_rejects_tampered_or_incomplete_entries_but_allows_removing_all_rows(
    documents,
):
    docs = documents({doc_id: prose(doc_id, 5) for doc_id in range(5)})
    root, entries_df = manifest = build_manifest(docs)
    tampered_df = entries_df.withColumn(
        "leaf", F.expr("IF(doc_id = 2, sha2('other', 256), leaf)")
    )
    for invalid_df in (tampered_df, entries_df.filter("doc_id < 4")):
        with pytest.raises(ValueError, match=root):
            amend_manifest(Manifest(root, invalid_df), documents({9: "new"}))
    empty_manifest = amend_manifest(manifest, removed=docs)
    assert empty_manifest.root is None and empty_manifest.entries.isEmpty()


def test_single_row_root_equals_leaf_hash(tables):
    row = (1, "abc", "en", "web", 3)
    manifest = build_manifest(tables.other(SCHEMA, [row]))
    assert manifest.root == brute_force.sha256("1:13:web2:en1:33:abc")
    assert collect_tuples(manifest.entries, "subroot", "witness") == [
        (manifest.root, [])
    ]


def test_empty_input(documents):
    manifest = build_manifest(documents({}))
    entries_df, unlisted_df = verify_documents(documents({1: "new"}), manifest)
    assert manifest.root is None and entries_df.isEmpty() and unlisted_df.count() == 1


def test_positions_are_contiguous_across_range_partitions_with_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = store(
        session.range(3000).selectExpr(
            "least(id % 10, 2) AS part", "least(id, 1000) AS value"
        ),
        "rows",
    )
    result_df = with_positions(df, ["value"], ["part"])
    for part, size in enumerate((300, 300, 2400)):
        positions, values, sizes = zip(
            *collect_tuples(
                result_df.filter(f"part = {part}"), "position", "value", "group_size"
            )
        )
        assert (
            list(positions) == list(range(size))
            and list(values) == sorted(values)
            and set(sizes) == {size}
        )
    ranges_df = session.read.parquet(
        *(file for file in result_df.inputFiles() if "/ranges/" in file)
    )
    assert max(collect_tuples(ranges_df.groupBy("_range").count(), "count")) < (750,)
