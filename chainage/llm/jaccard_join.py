"""An exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under a global ordering of shingles, two sufficiently similar sets must share a shingle among the first
few of each, their *prefixes*. This holds for any ordering, so the filters of several orderings can be
intersected without losing a pair (Rong et al., TKDE 2013). The first ordering puts rare shingles first
and is used to build an inverted index. Its candidate pairs must pass the filter of every other ordering
before the full sets are fetched and compared.

Duplicate groups are not expanded into all pairs. Identical sets are collapsed to one representative. Each
posting is then compared only with the most typical document in its posting list, the *pivot*, which connects
most of any near-duplicate group. Lists that still span several clusters get new pivots, more in each round,
and these are compared only with postings from other clusters. A pivot skips a large cluster entirely if it
overlaps too little with the union of that cluster's sets. Every cross-cluster pair is eventually resolved,
so the clusters are exactly those of the full join.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.census import DocumentBlock, BlockedCorpus
from chainage.llm.components import connected_components
from chainage.llm.documents import join_decisions
from chainage.llm.runtime import TEXT_SQL, lengths_to_offsets, scratch_folder, store
from chainage.llm.words import WordIndex, mix64
from chainage.operators.skew import skew_join

_ROW_KEY = "xxhash64(text)"
_NO_SHINGLES = np.empty(0, np.uint64)
_BANDS_PER_DOUBLING = 16
_FIRST_PIVOTS, _PIVOT_GROWTH = 3, 8
_LARGE_CLASS = 16
_POSTED = ("id", "row", "size", "reach")
_PAIR = ("left_id", "right_id", "left_row", "right_row")


@dataclass(frozen=True)
class JaccardConfig:
    """Documents are linked if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``orders`` is the number of global orderings used to filter candidates; it does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "a similarity needs a word per shingle, a percentage above 0 and two orders"
            )

    def reached_by(self, overlap: str) -> str:
        """Return a SQL predicate for whether ``overlap`` meets the threshold for sets of ``left_size`` and ``right_size``."""
        return f"{100 + self.percent}L * ({overlap}) >= {self.percent} * (left_size + right_size)"

    def largest_partner(self, size: str, overlap: str) -> str:
        """Return SQL for the largest set size that can match a set of ``size`` given ``overlap`` shared shingles."""
        return f"({100 + self.percent}L * {overlap}) div {self.percent} - {size}"

    def suffix(self, size: str) -> str:
        """Return SQL for the number of shingles after the prefix in a set of ``size``."""
        return f"(({self.percent} * {size} - 1) div 100)"

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees a shared shingle with every matching set."""
        return size - (self.percent * size - 1) // 100


class NearDuplicates(NamedTuple):
    """``classes`` has each document's cluster assignment. ``links`` has the verified pairs that connect distinct sets."""

    classes: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    block_bytes: int | None = None,
) -> NearDuplicates:
    """Cluster documents into the connected components of pairs that meet the similarity threshold.

    ``classes`` has ``doc_id``, ``n_shingles``, ``representative_id`` (the smallest id with the same set)
    and ``component_id`` (the smallest id in the cluster). ``links`` has ``left_id``, ``right_id`` and
    ``jaccard`` for pairs of representatives. Shingles are compared as 64-bit hashes after ASCII lowercasing.

    A text shorter than a shingle is treated as one shingle. A null or blank text has no shingles and matches
    nothing, and long texts are never truncated. A row with a null id is excluded from matching and gets a null
    cluster. Rows that share an id each get an output row, but form a single graph node. Empty input gives
    empty output, and other columns are ignored.
    """
    clusters, links = _run_similarity_join(docs, config, block_bytes)
    return NearDuplicates(clusters.drop("row_key"), links)


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` cluster, with all its columns.

    Rows with a null id are kept. Rows with the same id and text are deduplicated to one.
    """
    affected_keys = store(
        _run_similarity_join(docs, config, block_bytes)
        .classes.groupBy("doc_id", "row_key")
        .agg(
            *aliased_columns(
                copies="count(*)", one_stays="bool_or(doc_id <=> component_id)"
            )
        )
        .filter("copies > 1 OR NOT one_stays"),
        "affected-rows",
    )
    unaffected_docs = join_decisions(docs, affected_keys, _ROW_KEY, "left_anti")
    duplicate_keys = affected_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs.select("doc.*")
    deduplicated_docs = (
        join_decisions(docs, duplicate_keys, _ROW_KEY, "left_semi")
        .selectExpr(
            "doc",
            "row_number() OVER (PARTITION BY own_key, own_id ORDER BY own_id) AS copy",
        )
        .filter("copy = 1")
    )
    return unaffected_docs.select("doc.*").union(deduplicated_docs.select("doc.*"))


def _run_similarity_join(
    docs: DataFrame, config: JaccardConfig, block_bytes: int
) -> NearDuplicates:
    profiler = _ShingleProfiler(config)
    corpus = BlockedCorpus(
        docs.select(
            *aliased_columns(doc_id="bigint(doc_id)", text=TEXT_SQL, row_key=_ROW_KEY)
        ),
        block_bytes,
    )
    frequencies = corpus.frequencies(profiler.count_shingles)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        profiles = corpus.visit(profiler.profiles, profiler.schema, frequencies)
        profiles = store(
            profiles.withColumn("row", F.monotonically_increasing_id()),
            "profiles",
            scratch_dir,
        )
        links, components = _compute_links_and_components(
            profiles.filter("n_shared > 0 AND doc_id IS NOT NULL"), config
        )
        return NearDuplicates(
            store(_assign_clusters(profiles, components), "classes"), links
        )


def _compute_links_and_components(
    profiles: DataFrame, config: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return enough verified links to connect every cluster, and their connected components."""
    postings = store(_build_inverted_index(profiles), "postings")
    shared_id_edges = _build_shared_id_edges(profiles)
    links = _verify_candidates(
        _generate_pivot_candidates(postings, config), profiles, config
    )
    components = connected_components(
        shared_id_edges.union(links.select(*shared_id_edges.columns)),
        *shared_id_edges.columns,
    )
    pending_postings = postings.filter("row != pivot.row")
    pivot_quota = _FIRST_PIVOTS
    while True:
        multi_cluster_postings = _filter_multi_cluster_postings(
            pending_postings, components, config
        )
        minority_postings = store(
            multi_cluster_postings.filter("class != largest"), "strays"
        )
        if minority_postings.isEmpty():
            return links, components
        pivots = store(_sample_pivots(minority_postings, pivot_quota), "pivots")
        flagged_postings = multi_cluster_postings.join(
            pivots.selectExpr("shingle", "row", "true AS is_pivot"),
            ["shingle", "row"],
            "left",
        )
        new_links = _verify_candidates(
            _generate_cross_cluster_candidates(
                pivots, flagged_postings, profiles, config
            ),
            profiles,
            config,
        )
        if not new_links.isEmpty():
            links = links.unionByName(new_links)
            components = connected_components(
                components.union(new_links.select(*shared_id_edges.columns)),
                *components.columns,
            )
        if pivots.count() == minority_postings.count():
            return links, components
        pending_postings = flagged_postings.filter("is_pivot IS NULL")
        pivot_quota = pivot_quota * _PIVOT_GROWTH


def _build_shared_id_edges(profiles: DataFrame) -> DataFrame:
    """Build edges between each id that has several distinct shingle sets and the representatives of those sets."""
    ambiguous_ids = profiles.groupBy("doc_id").agg(
        *aliased_columns(several="min(xxhash64(digest)) < max(xxhash64(digest))")
    )
    ambiguous_ids = ambiguous_ids.filter("several")
    if ambiguous_ids.isEmpty():
        return profiles.selectExpr("doc_id AS left_id", "doc_id AS right_id").filter(
            "false"
        )
    id_digests = (
        profiles.select("doc_id", "digest")
        .distinct()
        .join(ambiguous_ids, "doc_id", "left_semi")
    )
    representatives = profiles.groupBy("digest").agg(
        *aliased_columns(left_id="min(doc_id)")
    )
    edges = skew_join(id_digests, representatives, ["digest"], spread_by=["doc_id"])
    return store(edges.selectExpr("left_id", "doc_id AS right_id"), "ties")


@dataclass(frozen=True)
class _ShingleProfiler:
    """Reduces each text to what the join needs: its prefixes and the shingles it shares with other documents.

    A shingle unique to one document cannot be in any intersection, so it is counted but not stored.
    Most documents have only unique shingles in their first prefix, so no shingles are stored for them.
    """

    similarity: JaccardConfig

    @property
    def schema(self) -> str:
        array_fields = ", ".join(f"{name} array<long>" for name in self._lists)
        return f"doc_id long, row_key long, size long, digest binary, n_shared long, {array_fields}"

    @property
    def _lists(self) -> list[str]:
        return [
            "shared",
            *(f"prefix_{order}" for order in range(self.similarity.orders)),
        ]

    def count_shingles(self, block: DocumentBlock) -> pa.Table:
        return block.ask_frequency(
            *np.unique(np.concatenate(self._sets(block)), return_counts=True)
        )

    def profiles(self, block: DocumentBlock) -> pa.Table:
        shingle_sets = self._sets(block)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, key_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        frequency_levels = np.split(
            block.answers()[key_indices], lengths_to_offsets(sizes)[1:-1]
        )
        array_columns = dict(
            zip(self._lists, zip(*map(self._profile, shingle_sets, frequency_levels)))
        )
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "row_key": block.docs["row_key"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "n_shared": [len(shared) for shared in array_columns["shared"]],
                **{
                    name: _to_list_array(arrays)
                    for name, arrays in array_columns.items()
                },
            }
        )

    def _sets(self, block: DocumentBlock) -> list[np.ndarray]:
        """Return each document's distinct shingle hashes, sorted."""
        shingle_length = self.similarity.shingle_words
        words = WordIndex(pc.ascii_lower(block.docs["text"].combine_chunks()))
        window_hashes = words.window_hashes(shingle_length)
        shingle_sets = []
        for start, stop in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
            if stop - start >= shingle_length:
                shingles = np.sort(window_hashes[start : stop - shingle_length + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            elif stop > start:
                full_text = b" ".join(
                    words.data[words.starts[i] : words.stops[i]]
                    for i in range(start, stop)
                )
                shingle_sets.append(
                    np.array([xxhash.xxh3_64_intdigest(full_text)], np.uint64)
                )
            else:
                shingle_sets.append(_NO_SHINGLES)
        return shingle_sets

    def _profile(
        self, shingles: np.ndarray, frequency_levels: np.ndarray
    ) -> list[np.ndarray]:
        prefix_length = self.similarity.prefix_length(len(shingles))
        is_shared = frequency_levels > 0
        if len(shingles) - np.count_nonzero(is_shared) >= prefix_length:
            return [_NO_SHINGLES] * (1 + self.similarity.orders)
        prefixes = [
            _argsort_shingles(shingles, frequency_levels, order)[:prefix_length]
            for order in range(self.similarity.orders)
        ]
        return [
            shingles[is_shared],
            *(shingles[prefix[is_shared[prefix]]] for prefix in prefixes),
        ]


def _argsort_shingles(
    shingles: np.ndarray, frequency_levels: np.ndarray, order: int
) -> np.ndarray:
    """Return the indices that sort ``shingles`` under the given global ordering.

    Ordering 0 sorts by frequency. Each later one uses frequency levels eight times coarser and breaks ties
    with its own hash, so the orderings differ and their filters reject different pairs.
    """
    coarse_levels = frequency_levels.astype(np.uint64) >> min(3 * order, 8)
    return np.argsort(
        coarse_levels << 56 | mix64(shingles + np.uint64(order)) >> 8, kind="stable"
    )


def _to_list_array(arrays: tuple[np.ndarray, ...]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays]))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.concatenate(arrays).view(np.int64)
    )


def _build_inverted_index(profiles: DataFrame) -> DataFrame:
    """Index the first prefix of each distinct set, tagging every posting with the ``pivot`` of its posting list.

    ``reach`` counts a set's shingles from the indexed one onward, an upper bound on any overlap starting there.
    ``row`` identifies a single profile to fetch the set from, so duplicate ids do not multiply its pairs.
    A shared passage produces many posting lists with the same documents; only the earliest is kept.
    """
    postings = (
        profiles.groupBy("digest", "size", "n_shared")
        .agg(
            *aliased_columns(id="min(doc_id)", row="min(row)", prefix="first(prefix_0)")
        )
        .selectExpr("*", "posexplode(prefix) AS (position, shingle)")
        .selectExpr(
            "shingle",
            "id",
            "row",
            "size",
            "n_shared - position AS reach",
            "xxhash64(digest) AS member",
        )
    )
    list_pivots = (
        postings.groupBy("shingle")
        .agg(
            *aliased_columns(
                length="count(*)",
                members="bit_xor(member)",
                lowest="min(id)",
                reaches="sum(reach)",
            ),
            *aliased_columns(
                pivot="min(struct(1 - reach / size AS oddness, id, size, reach, row))"
            ),
        )
        .filter("length > 1")
        .groupBy("length", "members", "lowest")
        .agg(*aliased_columns(earliest="max(struct(reaches, shingle, pivot))"))
        .select("earliest.shingle", "earliest.pivot")
    )
    return skew_join(
        postings.drop("member"), list_pivots, ["shingle"], spread_by=["id"]
    )


def _generate_pivot_candidates(postings: DataFrame, config: JaccardConfig) -> DataFrame:
    pivot_columns = {f"left_{name}": f"pivot.{name}" for name in _POSTED}
    return _candidates(
        postings.select(
            *aliased_columns(pivot_columns), *_prefix_columns("right", *_POSTED)
        ),
        config,
    )


def _sample_pivots(postings: DataFrame, quota: int) -> DataFrame:
    """Sample about ``quota`` postings from each of about ``quota`` clusters per posting list, or all of a short list.

    Every list is sampled with the same hashes, so lists with the same documents generate the same pairs.
    """
    cluster_sizes = postings.groupBy("shingle", "class").agg(
        *aliased_columns(members="count(*)")
    )
    list_sizes = cluster_sizes.groupBy("shingle").agg(
        *aliased_columns(total="sum(members)")
    )
    sizes = skew_join(
        cluster_sizes, list_sizes, ["shingle"], spread_by=["class"], sized_by=postings
    )
    sample_bucket = f"array(pmod(xxhash64(class), {quota}), IF(members > 1, pmod(xxhash64(id), {quota}), 0))"
    return (
        skew_join(postings, sizes, ["shingle", "class"], spread_by=["id"])
        .groupBy(
            "shingle",
            F.expr(f"IF(total > {quota * _PIVOT_GROWTH}, {sample_bucket}, array(row))"),
        )
        .agg(
            *aliased_columns(
                pivot=f"min(struct(xxhash64(class), xxhash64(id), class, {', '.join(_POSTED)}))"
            )
        )
        .select("shingle", *(f"pivot.{name}" for name in ("class", *_POSTED)))
    )


def _generate_cross_cluster_candidates(
    pivots: DataFrame, postings: DataFrame, profiles: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Generate candidate pairs between ``pivots`` and the ``postings`` of other clusters in the same posting list."""
    join_keys = ["shingle", "right_class"]
    cluster_stats = postings.groupBy("shingle", *_prefix_columns("right", "class")).agg(
        *aliased_columns(
            members="count(*)", right_size="min(size)", right_reach="max(reach)"
        )
    )
    left_pivots = pivots.select("shingle", *_prefix_columns("left", *_POSTED, "class"))
    pivot_cluster_pairs = skew_join(
        cluster_stats,
        left_pivots,
        ["shingle"],
        spread_by=["right_class"],
        sized_by=postings,
    ).filter(
        f"left_class != right_class AND {config.reached_by('least(left_reach, right_reach)')}"
    )
    viable_pairs = _prune_by_overlap_bound(
        store(pivot_cluster_pairs, "meetings"), postings, profiles, config
    )
    right_postings = postings.select(
        "shingle", "is_pivot", *_prefix_columns("right", *_POSTED, "class")
    )
    pairs = skew_join(
        right_postings,
        viable_pairs.select(*join_keys, *left_pivots.columns[1:]),
        join_keys,
        spread_by=["right_id"],
    )
    return _candidates(
        pairs.filter("is_pivot IS NULL OR left_class < right_class"), config
    )


def _prune_by_overlap_bound(
    pivot_cluster_pairs: DataFrame,
    postings: DataFrame,
    profiles: DataFrame,
    config: JaccardConfig,
) -> DataFrame:
    """Drop pivot-cluster pairs where the cluster is large and the upper bound on their overlap misses the threshold.

    No member overlaps the pivot more than the union of all members does, so two large near-duplicate groups
    just below the threshold are separated in time linear in their sizes. One member's set serves as the
    cluster's ``core``, and only the few shingles outside the core are unioned and looked up.
    """
    large_cluster_pairs = pivot_cluster_pairs.filter(f"members >= {_LARGE_CLASS}")
    pair_keys = ["left_row", "right_class"]
    if large_cluster_pairs.isEmpty():
        return pivot_cluster_pairs
    cluster_members = postings.select(
        "row", *_prefix_columns("right", "class")
    ).distinct()
    core_members = cluster_members.groupBy("right_class").agg(
        *aliased_columns(row="min(row)")
    )
    core_members = core_members.join(
        large_cluster_pairs.select("right_class").distinct(), "right_class"
    ).join(profiles, "row")
    cores = store(core_members.selectExpr("right_class", "shared AS core"), "cores")

    def explode_non_core_shingles(df: DataFrame, row_col: str) -> DataFrame:
        with_core = skew_join(df, cores, ["right_class"], spread_by=[row_col])
        shingle_sets = profiles.selectExpr(f"row AS {row_col}", "shared")
        return (
            skew_join(
                with_core,
                shingle_sets,
                [row_col],
                spread_by=["right_class"],
                sized_by=df,
            )
            .selectExpr(
                *df.columns,
                "size(shared) AS n_shared",
                "array_except(shared, core) AS extras",
            )
            .selectExpr(
                *df.columns,
                "n_shared - size(extras) AS in_core",
                "explode_outer(extras) AS extra",
            )
        )

    cluster_extras = (
        explode_non_core_shingles(cluster_members, "row")
        .selectExpr("right_class", "extra", "true AS is_pooled")
        .distinct()
    )
    pivot_extras = store(
        explode_non_core_shingles(
            large_cluster_pairs.select(*pair_keys).distinct(), "left_row"
        ),
        "pivot-extras",
    )
    overlap_bounds = (
        skew_join(
            pivot_extras,
            store(cluster_extras, "pooled-extras"),
            ["right_class", "extra"],
            "left",
            spread_by=["left_row"],
        )
        .groupBy(*pair_keys)
        .agg(*aliased_columns(overlap="max(in_core) + count(is_pooled)"))
    )
    viable_pairs = (
        large_cluster_pairs.join(overlap_bounds, pair_keys)
        .filter(config.reached_by("overlap"))
        .drop("overlap")
    )
    return store(
        pivot_cluster_pairs.filter(f"members < {_LARGE_CLASS}").unionByName(
            viable_pairs
        ),
        "meetings",
    )


def _filter_multi_cluster_postings(
    postings: DataFrame, components: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return postings from multi-cluster lists, with their cluster (``class``) and the list's ``largest`` cluster.

    A length filter drops postings whose list has no set of a compatible size.
    Pages that are mostly one template share its posting lists, even if each has too much unique content to match.
    They are pruned per posting rather than per pair, using a summary of their list: the smallest set and
    the largest possible match in each size band, of which there are at most a few hundred.
    """
    clustered_postings = store(
        postings.join(components, F.expr("id = node"), "left").selectExpr(
            "shingle", *_POSTED, "coalesce(component, id) AS class"
        ),
        "classed-postings",
    )
    with_size_bound = clustered_postings.withColumn(
        "room", F.expr(config.largest_partner("size", "reach"))
    )
    multi_cluster_lists = (
        clustered_postings.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(
            *aliased_columns(
                largest="max(struct(count, class)).class", classes="count(*)"
            )
        )
        .filter("classes > 1")
    )
    size_bands = (
        with_size_bound.groupBy(
            "shingle",
            *aliased_columns(band=f"floor({_BANDS_PER_DOUBLING} * log2(size))"),
        )
        .agg(*aliased_columns(smallest="min(size)", room="max(room)"))
        .groupBy("shingle")
        .agg(*aliased_columns(bands="collect_list(struct(smallest, room))"))
    )
    size_compatible = skew_join(
        with_size_bound,
        multi_cluster_lists.join(size_bands, "shingle"),
        ["shingle"],
        spread_by=["id"],
    ).filter("exists(bands, band -> band.smallest <= room AND size <= band.room)")
    return store(
        size_compatible.select(*clustered_postings.columns, "largest"), "mixed-lists"
    )


def _candidates(pairs: DataFrame, config: JaccardConfig) -> DataFrame:
    """Apply the first ordering's positional filter: both sets need enough shingles from the shared one onward."""
    positional_filter = (
        f"left_id != right_id AND {config.reached_by('least(left_reach, right_reach)')}"
    )
    return store(
        pairs.filter(positional_filter).select(*_PAIR).distinct(), "candidates"
    )


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the candidates that pass the remaining prefix filters and whose exact similarity meets the threshold.

    Under any ordering, a shared shingle is either in both prefixes or in the suffix of the set whose prefix ends
    first. So the prefixes must share at least one shingle, and enough to cover what the longer suffix cannot.
    """
    if candidates.isEmpty():
        return candidates.selectExpr("left_id", "right_id", "double(NULL) AS jaccard")

    def join_profiles(pairs: DataFrame, *columns: str) -> DataFrame:
        for side, other_side in (("right", "left"), ("left", "right")):
            side_profiles = profiles.select(
                *_prefix_columns(side, "row", "size", *columns)
            )
            pairs = skew_join(
                pairs,
                side_profiles,
                [f"{side}_row"],
                spread_by=[f"{other_side}_row"],
                sized_by=candidates,
            )
        return pairs

    prefix_columns = [f"prefix_{order}" for order in range(1, config.orders)]
    suffix_length = config.suffix("greatest(left_size, right_size)")
    overlap_bounds = [
        f"size(array_intersect(left_{name}, right_{name})) + {suffix_length}"
        for name in prefix_columns
    ]
    prefix_filter = " AND ".join(map(config.reached_by, overlap_bounds))
    filtered_pairs = (
        join_profiles(candidates, *prefix_columns).filter(prefix_filter).select(*_PAIR)
    )
    overlaps = join_profiles(filtered_pairs, "shared").selectExpr(
        "left_id",
        "right_id",
        "left_size",
        "right_size",
        "size(array_intersect(left_shared, right_shared)) AS overlap",
    )
    return (
        store(overlaps, "compared")
        .filter(config.reached_by("overlap"))
        .selectExpr(
            "left_id",
            "right_id",
            "overlap / (left_size + right_size - overlap) AS jaccard",
        )
    )


def _assign_clusters(profiles: DataFrame, components: DataFrame) -> DataFrame:
    representatives = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(*aliased_columns(node="min(doc_id)"))
        .join(components, "node", "left")
    )
    members = profiles.select("doc_id", "row_key", "size", "digest")
    return skew_join(
        members, representatives, ["digest"], "left", spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl2(doc_id, coalesce(component, node, doc_id), NULL) AS component_id",
        "nvl2(doc_id, coalesce(node, doc_id), NULL) AS representative_id",
        "row_key",
    )


def _prefix_columns(side: str, *columns: str) -> list:
    return aliased_columns({f"{side}_{name}": name for name in columns})
