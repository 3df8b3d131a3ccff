"""Select the subset of a corpus that resembles a target, using importance resampling (Xie et al., NeurIPS 2023).

The corpus and the target are each modelled as a distribution of word n-grams over a fixed number of hash
buckets. A bucket's *gain* is the log ratio of its target probability to its corpus probability, and a
document's *weight* is the sum of the gains of its n-grams. Adding Gumbel noise to the weights and taking
the top k samples without replacement, in proportion to each document's likelihood ratio.

Logarithms are stored as fixed-point integers (thousandths) and the noise is a hash of the id, so the sample
is independent of row order and task retries. No text is shuffled. Tokenization dominates the cost, so it runs
once, and the bucket indices are materialized until the gains are known (two bytes per feature by default).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.documents import join_decisions
from chainage.llm.hashed_ngrams import EncodedWords, Ngrams
from chainage.llm.positions import with_positions
from chainage.llm.runtime import TEXT_SQL, map_texts, scratch_folder, store

# Bounds memory use: each bucket needs one count on the driver and one gain in every task.
MAX_BUCKETS = 1 << 20

_ROW_KEY = "xxhash64(text)"
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class FeatureConfig:
    """Hashed n-gram features of ``shortest`` to ``longest`` words, bucketed by CRC-32 modulo ``buckets``."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if (
            not 1 <= self.shortest <= self.longest
            or not 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"features need runs of a word or more, and 1 to {MAX_BUCKETS:,} buckets"
            )

    def of(self, words: EncodedWords) -> list[Ngrams]:
        return list(words.ngrams(self.shortest, self.longest))


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down. ``seed`` seeds the noise."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("a draw takes 0 to 100 percent")

    @property
    def noise(self) -> str:
        """SQL for a document's Gumbel noise, derived from 32 bits of the SHA-256 of the seed and its id."""
        digest = f"sha2(concat('{self.seed:d}:', coalesce(string(doc_id), '')), 256)"
        uniform = f"(double(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
        return f"floor(-{_FIXED_POINT_SCALE}D * ln(-ln({uniform})))"


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Log probability ratios (``gains``) for each hash bucket of ``features``."""

    features: FeatureConfig
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: FeatureConfig = FeatureConfig(),
    ) -> "ImportanceModel":
        """Fit the model on all texts in ``docs`` and ``target``."""
        return cls.from_counts(
            bucket_counts(docs, features), bucket_counts(target, features), features
        )

    @classmethod
    def from_counts(
        cls,
        corpus_counts: np.ndarray,
        target_counts: np.ndarray,
        features: FeatureConfig,
    ) -> "ImportanceModel":
        """Build a model from ``bucket_counts`` results, which may be summed across the shards of a corpus.

        Add-one smoothing is applied, so an empty table gives a uniform distribution.
        """
        smoothed_corpus = 1.0 + corpus_counts
        smoothed_target = 1.0 + target_counts
        ratios = (smoothed_target * smoothed_corpus.sum()) / (
            smoothed_corpus * smoothed_target.sum()
        )
        return cls(
            features,
            np.array(
                [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
                np.int64,
            ),
        )

    def weigh(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns of ``docs`` with each text's ``n_words``, ``n_features`` and ``weight``."""
        return map_texts(
            docs, self._weights, "n_words long, n_features long, weight long", keep
        )

    def _weights(self, texts: pa.Array) -> list[np.ndarray]:
        words = EncodedWords(texts)
        ngram_groups = self.features.of(words)
        return [
            words.per_text,
            sum(ngrams.per_text for ngrams in ngram_groups),
            sum(ngrams.sums(self.gains) for ngrams in ngram_groups),
        ]


def bucket_counts(
    docs: DataFrame, features: FeatureConfig = FeatureConfig()
) -> np.ndarray:
    """Count the features in each hash bucket across all texts in ``docs``."""
    return _count_buckets(
        docs, TEXT_SQL, lambda texts: features.of(EncodedWords(texts)), features.buckets
    )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and a 1-based ``rank`` (null unless sampled) per row.

    ``target`` only needs a ``text`` column. A null or empty text has no features and a weight of 0, and long
    texts are never truncated. Ties go to the smaller id; a null id sorts first and is hashed as an empty string.
    Duplicate rows are counted separately, share a score and get consecutive ranks. Empty input gives empty
    output, an empty target is treated as the uniform distribution, and other columns are ignored.
    """
    return _score_and_rank(docs, target, features, draw).drop("row_key")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_keys = (
        _score_and_rank(docs, target, features, draw)
        .filter("rank IS NOT NULL")
        .select("doc_id", "row_key")
        .distinct()
    )
    return join_decisions(docs, sampled_keys, _ROW_KEY, "left_semi").select("doc.*")


def _score_and_rank(
    docs: DataFrame, target: DataFrame, features: FeatureConfig, draw: SamplingConfig
) -> DataFrame:
    keyed_docs = docs.select(
        "text", *aliased_columns(doc_id="bigint(doc_id)", row_key=_ROW_KEY)
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        weighted = _compute_importance_weights(
            store(_hash_features(keyed_docs, features), "buckets", scratch_dir),
            target,
            features,
        )
        scored = store(
            weighted.withColumn("score", F.expr(f"weight + {draw.noise}")), "scores"
        )
    is_eligible = F.col("n_words") >= draw.min_words
    ranked = with_positions(
        scored.filter(is_eligible), [F.desc("score"), "doc_id", "row_key"]
    )
    rank_expr = f"IF(position < group_size * {draw.percent:d} div 100, position + 1, NULL) AS rank"
    all_rows = ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    return all_rows.selectExpr(
        "doc_id", "n_features", "weight", "score", rank_expr, "row_key"
    )


def _hash_features(keyed_docs: DataFrame, features: FeatureConfig) -> DataFrame:
    """Replace each row's ``text`` with ``n_words`` and the packed bucket indices of its features (``buckets``)."""

    def pack_features(texts: pa.Array) -> list:
        words = EncodedWords(texts)
        packed = (ngrams.packed(features.buckets) for ngrams in features.of(words))
        return [words.per_text, pc.binary_join_element_wise(*packed, b"")]

    return map_texts(
        keyed_docs,
        pack_features,
        "n_words long, buckets binary",
        keyed_docs.drop("text").columns,
    )


def _compute_importance_weights(
    hashed_docs: DataFrame, target: DataFrame, features: FeatureConfig
) -> DataFrame:
    """Replace each row's ``buckets`` with ``n_features`` and ``weight``."""
    num_buckets = features.buckets
    corpus_counts = _count_buckets(
        hashed_docs,
        "buckets",
        lambda packed: [Ngrams.unpacked(packed, num_buckets)],
        num_buckets,
    )
    gains = ImportanceModel.from_counts(
        corpus_counts, bucket_counts(target, features), features
    ).gains

    def compute_weights(packed: pa.Array) -> list[np.ndarray]:
        ngrams = Ngrams.unpacked(packed, num_buckets)
        return [ngrams.per_text, ngrams.sums(gains)]

    return map_texts(
        hashed_docs,
        compute_weights,
        "n_features long, weight long",
        hashed_docs.drop("buckets").columns,
        "buckets",
    )


def _count_buckets(
    df: DataFrame,
    source: str,
    extract_ngrams: Callable[[pa.Array], list[Ngrams]],
    num_buckets: int,
) -> np.ndarray:
    def count_batch(values: pa.Array) -> list[np.ndarray]:
        counts = sum(
            ngrams.bucket_counts(num_buckets) for ngrams in extract_ngrams(values)
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_texts(
        df, count_batch, "bucket long, n long", keep=(), source=source
    )
    totals = (
        partial_counts.groupBy("bucket").agg(*aliased_columns(n="sum(n)")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
