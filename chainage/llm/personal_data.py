"""Detect and mask personal data (PII) using bootstrapped contextual extraction.

The seeds are identifiers with a known format and values explicitly labelled in the text, such as passwords. The
words around each identifier-like string are its patterns, and patterns and strings (*instances*) form a bipartite
graph over the corpus. Each iteration proposes patterns whose distinct instances are known to be of one kind,
evaluates them on all texts, and trusts those that rarely precede ordinary words. An unknown instance that matches a
trusted pattern is learned with slightly lower confidence and becomes evidence for further patterns. This repeats
until convergence (Agichtein and Gravano, DL 2000). Finally, every value that matches a trusted pattern is flagged
regardless of its format, and every learned instance is flagged regardless of its context.

Longer patterns are trusted first, and the occurrences they match are excluded from the evidence for other patterns,
so ``token = _`` adds no support to ``= _``. Intermediate tables store instances only as hashes.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns, quoted
from chainage.llm.contexts import PatternMatcher, TokenizedText
from chainage.llm.documents import join_decisions, select_with_updated_text
from chainage.llm.identifiers import LABEL_PATTERNS, NON_PII, SEED_KINDS, find_mentions
from chainage.llm.runtime import map_texts, store
from chainage.operators.skew import skew_join

# The ``kind`` assigned to learned spans. Their ``origin`` records the seed kind they were derived from.
LEARNED = "identifier"

# Approximate number of patterns (up to four short words each) matched per corpus scan. Larger sets need more scans.
PATTERNS_AT_ONCE = 200_000

_ROW_KEY = "xxhash64(text)"
_PLACE = ("doc_id", "row_key", "start", "end")
_IS_SEED = f"kind IN {SEED_KINDS}"
_CUE_WORDS = "IF(endswith(pattern, '_'), size(split(pattern, ' ')) - 1, 0)"
_SLOT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "patterns": pa.list_(pa.utf8())}
)
_MENTION_FIELDS = (
    "start int, end int, kind string, value string, patterns array<string>"
)
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.utf8(),
        "value": pa.utf8(),
        "patterns": pa.list_(pa.utf8()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and instances during bootstrapping.

    A pattern's confidence is the summed confidence of its instances of one kind, divided by the sum of its total
    instance count, its uses before ordinary words, and ``doubt``, a smoothing term that discounts chance matches.
    A pattern is trusted once it reaches ``min_confidence``. An instance gets ``decay`` times the confidence of its
    best pattern.

    In a large corpus, any common string, such as ``sha256``, matches a trusted pattern somewhere. An instance is
    therefore learned only if at least ``min_trusted_share`` of its distinct contexts match a trusted pattern.
    Otherwise it is flagged only where it matches one, and is not used as evidence.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    decay: float = 0.95
    min_trusted_share: float = 0.1


class PersonalDataResult(NamedTuple):
    """Per-document ``spans``, and the trusted ``patterns`` with their ``kind``, ``confidence`` and ``instances``."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> PersonalDataResult:
    """Find e-mail and IP addresses, card and telephone numbers, labelled values, and other values in the same contexts.

    ``seeds`` can supply additional known identifiers, such as employee numbers, as ``value`` and ``kind``. The
    result has ``doc_id`` and ``spans`` for each input row. Each span has ``kind``, ``start``, ``end`` (code point
    offsets, end exclusive), ``origin`` and ``confidence``. Spans are sorted by start, then in ``SEED_KINDS`` order.
    They may overlap, but a learned span is never contained in another span.

    Null or empty texts have no spans, and texts are never truncated. Duplicate rows each get their spans but count
    only once as evidence. Ties between kinds go to the name that sorts last. Null ids are passed through, empty
    input gives an empty result, and other columns are ignored.
    """
    row_keys, spans, patterns = _extract_personal_data(docs, config, seeds)
    doc_spans = join_decisions(row_keys, spans, "row_key", "left").selectExpr(
        "doc.doc_id", "coalesce(spans, array()) AS spans"
    )
    return PersonalDataResult(doc_spans, patterns)


def mask_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each personal data span in ``docs`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    _, spans, _ = _extract_personal_data(docs, config, seeds)
    masked_text = F.arrow_udf(_mask_texts, "string")(
        F.expr("nvl2(spans, make_valid_utf8(string(doc.text)), NULL)"), "spans"
    )
    masked_docs = join_decisions(docs, spans, _ROW_KEY, "left").withColumn(
        "masked", masked_text
    )
    columns = {name: f"doc.{quoted(name)}" for name in docs.columns} | {
        "text": "coalesce(masked, doc.text)"
    }
    return select_with_updated_text(masked_docs, columns, changed="masked IS NOT NULL")


def _extract_personal_data(
    docs: DataFrame, config: BootstrapConfig, seeds: DataFrame | None
) -> tuple[DataFrame, ...]:
    """Return the keys of all rows, the spans of each distinct row that has any, and the trusted patterns."""
    keyed_docs = docs.select(
        "text", *aliased_columns(doc_id="bigint(doc_id)", row_key=_ROW_KEY)
    )
    scanned = map_texts(
        keyed_docs,
        _scan,
        f"mentions array<struct<{_MENTION_FIELDS}>>",
        keep=["doc_id", "row_key"],
    )
    exploded = store(
        scanned.selectExpr(
            "doc_id", "row_key", "posexplode_outer(mentions) AS (number, mention)"
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "number",
            "mention.*",
            f"{_instance_key('mention.value')} AS instance",
        )
        .drop("value"),
        "mentions",
    )
    mentions = exploded.filter("number IS NOT NULL")
    learned_instances, patterns = _bootstrap(keyed_docs, mentions, config, seeds)

    seed_spans = mentions.filter(_IS_SEED).selectExpr(
        *_PLACE, "kind", "kind AS origin", "1D AS confidence"
    )
    learned_spans = _find_learned_spans(
        keyed_docs,
        mentions.filter("kind IS NULL"),
        learned_instances,
        patterns,
        config.decay,
    )
    window_spec = (
        f"PARTITION BY doc_id, row_key ORDER BY start, end DESC, {_IS_SEED} DESC"
    )
    is_contained = f"end <= max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    span_expr = "struct(kind, start, end, origin, confidence) AS span"
    sorted_spans_expr = f"sort_array(collect_list(struct(start, array_position(array{*SEED_KINDS, LEARNED}, kind), {span_expr})))"
    spans = (
        seed_spans.distinct()
        .union(learned_spans)
        .withColumn("is_within", F.expr(is_contained))
        .filter(f"{_IS_SEED} OR is_within IS NOT TRUE")
        .groupBy("doc_id", "row_key")
        .agg(*aliased_columns(spans=f"{sorted_spans_expr}.span"))
    )
    return (
        exploded.filter("coalesce(number, 0) = 0").select("doc_id", "row_key"),
        spans,
        patterns,
    )


def _find_learned_spans(
    texts: DataFrame,
    unclassified_mentions: DataFrame,
    learned_instances: DataFrame,
    patterns: DataFrame,
    decay: float,
) -> DataFrame:
    """Return spans for unclassified mentions of ``learned_instances`` and for all matches of the trusted ``patterns``."""

    def join_lookup(
        df: DataFrame, join_key: str, value: str, lookup_df: DataFrame
    ) -> DataFrame:
        keyed = df.select(*_PLACE, *aliased_columns({join_key: value}))
        return skew_join(
            keyed, lookup_df, [join_key], spread_by=["doc_id", "start"]
        ).select(*_PLACE, "kind", "confidence")

    slots = unclassified_mentions.select(*_PLACE, "patterns")
    learned_patterns = patterns.filter(~F.col("pattern").isin(list(LABEL_PATTERNS)))
    schema = "slots array<struct<start int, end int, patterns array<string>>>"
    for matches in _run_pattern_searches(
        texts,
        learned_patterns,
        _extract_slot_values,
        schema,
        keep=["doc_id", "row_key"],
    ):
        slots = slots.union(
            store(matches.selectExpr("doc_id", "row_key", "inline(slots)"), "slots")
        )
    decayed_patterns = patterns.withColumn("confidence", F.col("confidence") * decay)
    return (
        join_lookup(unclassified_mentions, "instance", "instance", learned_instances)
        .union(join_lookup(slots, "pattern", "explode(patterns)", decayed_patterns))
        .groupBy(*_PLACE)
        .agg(*aliased_columns(best="max(struct(confidence, kind))"))
        .selectExpr(
            *_PLACE, f"'{LEARNED}' AS kind", "best.kind AS origin", "best.confidence"
        )
    )


def _bootstrap(
    texts: DataFrame,
    present: DataFrame,
    config: BootstrapConfig,
    seeds: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence and return the known instances and trusted patterns, each with ``kind`` and ``confidence``.

    ``present`` holds the detected mentions. An *occurrence* is a distinct (instance, context) pair.
    """
    occurrences = present.selectExpr(
        "instance", "xxhash64(instance, patterns) AS occurrence", "patterns"
    ).distinct()
    edges = store(
        occurrences.selectExpr(
            "instance", "occurrence", "explode(patterns) AS pattern"
        ),
        "pattern-instances",
    )
    seed_instances = present.filter("kind IS NOT NULL").select("instance", "kind")
    if seeds is not None:
        valid_seeds = seeds.dropna(subset=["value", "kind"])
        seed_instances = seed_instances.union(
            valid_seeds.selectExpr(_instance_key("string(value)"), "kind")
        )
    known_instances = store(
        seed_instances.groupBy("instance").agg(
            *aliased_columns(kind="max(kind)", confidence="1D")
        ),
        "instances",
    )
    trusted = store(_get_seed_patterns(edges), "patterns")
    evaluated = edges.selectExpr("pattern", "0L AS uses").filter("false")
    while True:
        matched_occurrences = store(
            _match_trusted_patterns(edges, trusted), "explained-occurrences"
        )
        known_instances = known_instances.union(
            store(
                _find_new_instances(
                    edges, matched_occurrences, known_instances, config
                ),
                "instances",
            )
        )
        identifiers = known_instances.filter(f"kind != '{NON_PII}'")
        unmatched_edges = edges.join(matched_occurrences, "occurrence", "left_anti")
        candidates = store(
            _propose_patterns(unmatched_edges, identifiers, config), "proposed-patterns"
        )
        unevaluated = candidates.join(evaluated, "pattern", "left_anti").selectExpr(
            "pattern", "0L AS uses"
        )
        for use_counts in _run_pattern_searches(
            texts,
            unevaluated,
            _count_non_pii_uses,
            "pattern string, uses long",
            keep=[],
        ):
            totals = (
                reduce(DataFrame.union, [evaluated, unevaluated, use_counts])
                .groupBy("pattern")
                .agg(*aliased_columns(uses="sum(uses)"))
            )
            evaluated = store(totals, "tried-patterns")
        confidence = F.col("evidence") / (
            F.col("instances") + F.col("uses") + config.doubt
        )
        eligible = candidates.join(evaluated, "pattern").filter(
            confidence >= config.min_confidence
        )
        max_cue_words = eligible.selectExpr(f"max({_CUE_WORDS})").first()[0]
        if max_cue_words is None:
            return identifiers, trusted
        accepted = eligible.filter(f"{_CUE_WORDS} = {max_cue_words}").withColumn(
            "confidence", confidence
        )
        trusted = store(trusted.union(accepted.select(*trusted.columns)), "patterns")


def _get_seed_patterns(edges: DataFrame) -> DataFrame:
    """Return the label patterns found in ``edges``, which form the initial trusted set."""
    kind_by_pattern = F.create_map(
        *(F.lit(item) for entry in LABEL_PATTERNS.items() for item in entry)
    )
    labelled = edges.withColumn("kind", kind_by_pattern[F.col("pattern")]).filter(
        "kind IS NOT NULL"
    )
    return labelled.groupBy("pattern", "kind").agg(
        *aliased_columns(confidence="1D", instances="count(DISTINCT instance)")
    )


def _match_trusted_patterns(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the occurrences that match a ``trusted`` pattern, with the confidence and kind of the ``best`` match."""
    matches = skew_join(edges, trusted, ["pattern"], spread_by=["occurrence"])
    return matches.groupBy("instance", "occurrence").agg(
        *aliased_columns(best="max(struct(confidence, kind))")
    )


def _find_new_instances(
    edges: DataFrame,
    matched_occurrences: DataFrame,
    known_instances: DataFrame,
    config: BootstrapConfig,
) -> DataFrame:
    """Return unknown instances for which at least ``min_trusted_share`` of the occurrences match a trusted pattern."""
    return (
        matched_occurrences.groupBy("instance")
        .agg(*aliased_columns(best="max(best)", trusted="count(*)"))
        .join(known_instances, "instance", "left_anti")
        .join(
            edges.groupBy("instance").agg(
                *aliased_columns(occurrences="count(DISTINCT occurrence)")
            ),
            "instance",
        )
        .filter(f"trusted >= {config.min_trusted_share}D * occurrences")
        .selectExpr(
            "instance", "best.kind", f"best.confidence * {config.decay}D AS confidence"
        )
    )


def _propose_patterns(
    edges: DataFrame, identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return candidate patterns with enough ``evidence`` from ``identifiers`` of one kind, before counting non-PII uses."""
    distinct_edges = edges.select("instance", "pattern").distinct()
    return (
        skew_join(
            distinct_edges, identifiers, ["instance"], "left", spread_by=["pattern"]
        )
        .groupBy("pattern", "kind")
        .agg(
            *aliased_columns(
                evidence="coalesce(sum(decimal(confidence * 1e6)) / 1e6, 0)",
                instances="count(*)",
            )
        )
        .groupBy("pattern")
        .agg(
            *aliased_columns(
                best="max(struct(evidence, kind))", instances="sum(instances)"
            )
        )
        .select("pattern", "best.*", "instances")
        .filter(
            F.col("evidence") / (F.col("instances") + config.doubt)
            >= config.min_confidence
        )
    )


def _run_pattern_searches(
    texts: DataFrame,
    patterns: DataFrame,
    func: Callable[..., list],
    schema: str,
    keep: Sequence[str],
) -> list[DataFrame]:
    """Apply ``func`` to all ``texts`` once per shard of ``patterns``. Return an empty list if there are no patterns."""
    num_shards = -(-patterns.count() // PATTERNS_AT_ONCE)

    def build_matcher(shard: int) -> PatternMatcher:
        shard_patterns = patterns.filter(
            f"pmod(xxhash64(pattern), {num_shards}) = {shard}"
        )
        return PatternMatcher(
            shard_patterns.select("pattern").toArrow()["pattern"].to_pylist()
        )

    return [
        map_texts(texts, partial(func, search=build_matcher(shard)), schema, keep)
        for shard in range(num_shards)
    ]


def _instance_key(value: str) -> str:
    return f"xxhash64(lower({value}))"


def _scan(texts: pa.Array) -> list[pa.Array]:
    def extract_mentions(text: str) -> list[tuple]:
        mentions = find_mentions(text)
        tokens = TokenizedText(text) if mentions else None
        return [
            (
                *m[:3],
                text[m.start : m.end],
                [m.label] if m.label else tokens.contexts(m),
            )
            for m in mentions
        ]

    return [
        pa.array(
            [extract_mentions(text.decode()) for text in texts.to_pylist()],
            pa.list_(_MENTION_TYPE),
        )
    ]


def _count_non_pii_uses(texts: pa.Array, search: PatternMatcher) -> list[pa.Array]:
    use_counts = Counter(
        pattern
        for text in texts.to_pylist()
        for pattern in search.ordinary_uses(text.decode())
    )
    return [
        pa.array(use_counts.keys(), pa.utf8()),
        pa.array(use_counts.values(), pa.int64()),
    ]


def _extract_slot_values(texts: pa.Array, search: PatternMatcher) -> list[pa.Array]:
    return [
        pa.array(
            [list(search.values(text.decode())) for text in texts.to_pylist()],
            pa.list_(_SLOT_TYPE),
        )
    ]


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            mask_text(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.string(),
    )
