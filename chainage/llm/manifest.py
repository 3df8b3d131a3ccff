"""A Merkle manifest: a single digest that commits to a corpus, with an inclusion proof (*witness*) for every row.

Each group of rows, such as a language, has its own tree, whose root is the group's *subroot*. The subroots
are the leaves of a top-level tree, which produces the *root*. A node is the SHA-256 of its children's hex
digests; the last node of a level may have only one child.

Tree construction is distributed. Leaves are partitioned into aligned power-of-two blocks, so every block is a
subtree that one task builds with an ``IncrementalMerkleTree``. The block roots are combined in the same way, one
tier at a time. The witness of a block's root is then appended to the witnesses of all leaves below it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainage.functions.expressions import aliased_columns, quoted
from chainage.llm.positions import with_positions
from chainage.llm.runtime import store, ship_package
from chainage.llm.witnesses import MERKLE_PROOF_TYPE, IncrementalMerkleTree
from chainage.operators.skew import skew_join


@dataclass(frozen=True)
class MerkleTreeLayout:
    """The ``fields`` hashed into each leaf, and the ``grouped_by`` column that partitions rows into trees.

    Each task processes ``2 ** block_levels`` nodes at a time; this setting does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    grouped_by: str = "lang"
    block_levels: int = 12

    def __post_init__(self):
        if not self.fields or not 1 <= self.block_levels <= 18:
            raise ValueError("a tree needs a field, and blocks of 1 to 18 levels")

    @property
    def leaf(self) -> str:
        """SQL for a row's leaf hash. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
        field_exprs = [f"string({quoted(name)})" for name in self.fields]
        encoded = ", ".join(
            f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
            for expr in field_exprs
        )
        return f"sha2(concat({encoded}), 256)"


class Manifest(NamedTuple):
    """The ``root`` to publish, and ``entries``: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``witness``, ``group``."""

    root: str | None
    entries: DataFrame


class VerificationResult(NamedTuple):
    """The ``entries`` with ``folded_root`` and ``verified`` added, and the ``doc_id`` and ``leaf`` of ``unlisted`` rows."""

    entries: DataFrame
    unlisted: DataFrame


def build_manifest(
    docs: DataFrame, layout: MerkleTreeLayout = MerkleTreeLayout()
) -> Manifest:
    """Build a manifest of all rows in ``docs``. Leaves are sorted by id within a group, and groups in byte order.

    A ``witness`` lists the steps from the leaf through its subroot to the root. Each step holds a ``left``
    sibling, a ``right`` sibling, or neither. The root of a single-leaf tree is that leaf.

    Null and empty text hash differently, and long texts are never truncated. A null group or id sorts first.
    Rows that share an id are sorted by leaf hash, and duplicate rows each get a leaf and an entry.
    Empty input gives no entries and no root. Columns not named in the ``layout`` are ignored.
    """
    return _MerkleForest(_build_leaves(docs, layout), layout.block_levels).manifest()


def amend_manifest(
    manifest: Manifest,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
    layout: MerkleTreeLayout = MerkleTreeLayout(),
) -> Manifest:
    """Return the manifest after deleting all rows whose ``doc_id`` is in ``removed`` and inserting the ``added`` rows.

    The result equals ``build_manifest`` on the updated corpus, but only the added texts are read; the other leaves
    come from the entries. To update a row, remove its id and add it again. Adding an existing id without removing it
    creates an extra leaf. Null ids can be removed like any other, and unknown or repeated removals are no-ops.

    Raises ``ValueError`` unless the entries' leaves exactly reproduce the ``manifest``'s root, so that a new root
    never commits to a tampered leaf or hides a missing one.
    """
    leaves = manifest.entries.select(
        *aliased_columns(tree=_tree_key("group"), doc_id="doc_id", digest="leaf")
    )
    if _MerkleForest(leaves, layout.block_levels).root != manifest.root:
        raise ValueError(f"the entries are not those of the root {manifest.root}")
    if removed is not None:
        removed_ids = store(
            removed.selectExpr("array(bigint(doc_id)) AS id").distinct(), "removed"
        )
        keyed_leaves = leaves.withColumn("id", F.array("doc_id"))
        leaves = skew_join(
            keyed_leaves, removed_ids, ["id"], "left_anti", spread_by=["digest"]
        ).select(*leaves.columns)
    if added is not None:
        leaves = leaves.union(_build_leaves(added, layout))
    return _MerkleForest(leaves, layout.block_levels).manifest()


def verify_documents(
    docs: DataFrame, manifest: Manifest, layout: MerkleTreeLayout = MerkleTreeLayout()
) -> VerificationResult:
    """Recompute the root from each row of ``docs`` and its witness, and compare it with the ``manifest``'s root.

    An entry whose row was modified uses the new leaf with the same id, or the smallest if there are several.
    An entry whose row was deleted has a null ``folded_root``. Neither is ``verified``, nor is one with a tampered
    witness. Modified and added rows are returned in ``unlisted``. Counts of duplicate rows are not checked.
    """
    expected_leaves = manifest.entries.selectExpr(
        "array(doc_id) AS id", "leaf", "true AS is_listed"
    )
    actual_leaves = docs.select(
        *aliased_columns(
            id="array(bigint(doc_id))", leaf=layout.leaf, is_listed="false"
        )
    )
    presence_aggs = aliased_columns(
        always_listed="every(is_listed)", ever_listed="any(is_listed)"
    )
    differences = (
        expected_leaves.union(actual_leaves)
        .groupBy("id", "leaf")
        .agg(*presence_aggs)
        .filter("always_listed = ever_listed")
    )
    differences = store(differences, "differences")
    missing = differences.filter("ever_listed")
    unlisted = differences.filter("NOT ever_listed")

    replacements = unlisted.groupBy("id").agg(*aliased_columns(successor="min(leaf)"))
    leaf_changes = skew_join(missing, replacements, ["id"], "left", spread_by=["leaf"])
    leaf_changes = store(
        leaf_changes.selectExpr("leaf", "successor", "true AS is_lost"), "lost-leaves"
    )
    recomputed = skew_join(
        manifest.entries, leaf_changes, ["leaf"], "left", spread_by=["witness"]
    ).select(
        *manifest.entries.columns,
        *aliased_columns(
            folded_root=compute_root_from_witness(
                "IF(is_lost, successor, leaf)", "witness"
            )
        ),
    )
    is_verified = F.coalesce(
        recomputed["folded_root"] == F.lit(manifest.root), F.lit(False)
    )
    return VerificationResult(
        recomputed.withColumn("verified", is_verified),
        unlisted.selectExpr("id[0] AS doc_id", "leaf"),
    )


def compute_root_from_witness(leaf: str, witness: str) -> str:
    """Return SQL that recomputes the root from a ``leaf`` and its ``witness``, or null if the leaf is null."""
    parent_hash = (
        "sha2(concat(coalesce(step.left, ''), node, coalesce(step.right, '')), 256)"
    )
    return f"aggregate({witness}, {leaf}, (node, step) -> {parent_hash})"


def witness_digest(witness: str) -> str:
    """Return SQL for the SHA-256 of all sibling hashes in a ``witness``, concatenated from leaf to root."""
    return f"sha2(array_join(transform({witness}, step -> coalesce(step.left, step.right)), ''), 256)"


class _MerkleForest:
    """Builds the per-group trees over ``leaves`` and the top-level tree over their subroots to compute the ``root``."""

    def __init__(self, leaves: DataFrame, block_levels: int):
        ship_package(leaves.sparkSession)
        ordered_leaves = with_positions(
            store(leaves, "leaves"), ["doc_id", "digest"], ["tree"]
        )
        self._tiers, subroots = _build_tiers(ordered_leaves, block_levels)
        top_leaves = subroots.selectExpr(
            "binary('') AS tree", "tree AS subtree", "digest"
        )
        self._top_tiers, self._roots = _build_tiers(
            with_positions(top_leaves, ["subtree"], ["tree"]), block_levels
        )
        self.root = self._roots.selectExpr("max(digest)").first()[0]

    def manifest(self) -> Manifest:
        """Build the manifest by propagating witnesses from the root down to every leaf."""
        root_witnesses = self._roots.selectExpr(
            "tree", "position", f"CAST(array() AS {MERKLE_PROOF_TYPE}) AS witness"
        )
        top_leaves = _propagate_witnesses(self._top_tiers, root_witnesses)
        subroot_witnesses = top_leaves.selectExpr(
            "subtree AS tree", "0L AS position", "witness", "digest AS subroot"
        )
        entries = _propagate_witnesses(self._tiers, subroot_witnesses).withColumn(
            "root", F.lit(self.root).cast("string")
        )
        group_expr = "IF(length(tree) > 0, string(substr(tree, 2)), NULL) AS `group`"
        columns = "doc_id", "digest AS leaf", "subroot", "root", "witness", group_expr
        return Manifest(self.root, entries.selectExpr(*columns))


def _build_leaves(docs: DataFrame, layout: MerkleTreeLayout) -> DataFrame:
    return docs.select(
        *aliased_columns(
            tree=_tree_key(layout.grouped_by),
            doc_id="bigint(doc_id)",
            digest=layout.leaf,
        )
    )


def _tree_key(group_col: str) -> str:
    """Return SQL for a non-null binary key that sorts ``group_col`` in byte order, nulls first."""
    return f"binary(coalesce(concat('+', string({quoted(group_col)})), ''))"


def _build_tiers(
    nodes: DataFrame, block_levels: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``nodes``, which must have positions. Return their tiers, lowest first, and each tree's root."""
    max_group_size = nodes.selectExpr("coalesce(max(group_size), 0)").first()[0]
    tiers = []
    while not tiers or max_group_size > 1 << (block_levels * len(tiers)):
        tiers.append(store(_build_block_subtrees(nodes, block_levels), "tier"))
        block_count_expr = (
            f"shiftright(group_size - 1, {block_levels}) + 1 AS group_size"
        )
        nodes = (
            tiers[-1]
            .filter("top IS NOT NULL")
            .selectExpr("tree", "top AS digest", "block AS position", block_count_expr)
        )
    return tiers, nodes


def _build_block_subtrees(nodes: DataFrame, block_levels: int) -> DataFrame:
    """Add each node's ``block`` and its ``witness`` up to the block root, which is stored as ``top`` on the first node."""

    def build_subtree(block):
        block = block.sort_by("position")
        tree = IncrementalMerkleTree(
            len(block),
            min((block["group_size"][0].as_py() - 1).bit_length(), block_levels),
        )
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root_column = pa.array([tree.close(), *[None] * (len(block) - 1)], pa.string())
        return block.append_column("top", root_column).append_column(
            "witness", tree.witnesses()
        )

    blocks = nodes.withColumn("block", F.shiftright("position", block_levels))
    schema = StructType(
        [
            *blocks.schema,
            *StructType.fromDDL(f"top string, witness {MERKLE_PROOF_TYPE}"),
        ]
    )
    return blocks.groupBy("tree", "block").applyInArrow(build_subtree, schema)


def _propagate_witnesses(tiers: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Return the lowest tier with the witnesses of all higher tiers appended, plus any extra columns from ``roots``."""
    passthrough_columns = [
        name for name in roots.columns if name not in ("position", "witness")
    ]
    nodes = roots
    for tier in reversed(tiers):
        parent_witnesses = store(
            nodes.selectExpr(
                *passthrough_columns, "position AS block", "witness AS onward"
            ),
            "upper-witnesses",
        )
        nodes = tier.join(parent_witnesses, ["tree", "block"]).withColumn(
            "witness", F.concat("witness", "onward")
        )
    return nodes
