"""A text quality classifier based on two Zstandard dictionaries, trained on good and bad text respectively.

A text compresses better with the dictionary trained on similar text. Its *margin* is the difference between
the two compressed sizes per input byte. Platt scaling (Platt, 1999), fitted on the out-of-fold margins of
labelled texts, converts the margin to a probability.

Texts are compressed in short chunks. On longer input the compressor would soon match against the text's own
history instead of the dictionary, so only the beginning would affect the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.runtime import TEXT_SQL, map_texts, store
from chainage.session import collect_bounded

STRETCH_BYTES = 256

_LEVEL = 3
_FOLDS = 4
# Zstandard's dictionary trainer fails on very small inputs.
_MIN_TRAINING_BYTES = 16 * STRETCH_BYTES


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training data, independent of corpus size.

    Up to ``sample_documents`` labelled documents are sampled by id hash and used to calibrate the score.
    Up to ``sample_stretches`` distinct chunks per label are used to train a dictionary of ``dictionary_bytes``.
    """

    sample_documents: int = 10_000
    sample_stretches: int = 16_384
    dictionary_bytes: int = 112_640


@dataclass(frozen=True)
class LabelDictionaries:
    """Compression dictionaries for label 0 (``bad``) and label 1 (``good``). Empty bytes mean no dictionary."""

    bad: bytes
    good: bytes

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, as a fraction of each text's size."""
        compress_bad, compress_good = (
            _build_compressor(dict_bytes).compress
            for dict_bytes in (self.bad, self.good)
        )
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts.to_pylist()):
            chunks = _split_into_chunks(text)
            bytes_saved = sum(map(len, map(compress_bad, chunks))) - sum(
                map(len, map(compress_good, chunks))
            )
            margins[i] = bytes_saved / max(len(text), 1)
        return margins


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores a text as ``1 / (1 + exp(-(slope * margin + intercept)))``."""

    dictionaries: LabelDictionaries
    slope: float
    intercept: float

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, ``score`` (the probability of label 1) and ``margin`` for each row.

        The score uses the full text and ignores other columns. Null or empty text has a margin of 0. Rows are
        scored independently, so identical texts get identical scores. Empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            margins = self.dictionaries.margins(texts)
            return [_sigmoid(self.slope * margins + self.intercept), margins]

        return map_texts(docs, score_batch, "score double, margin double", keep)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionClassifier:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null ids, null or invalid labels, and ids with conflicting labels are ignored. Duplicate ids count once.
    With no labels every score is 0.5; with a single class, scores are biased towards that class.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(label="int(min(label))", agreed="min(label) = max(label)")
        )
        .filter("agreed")
    )
    sampled_labels = store(
        _sample_by_hash(valid_labels, "doc_id", config.sample_documents),
        "chosen-labels",
    )
    sample = store(
        docs.select("doc_id", *aliased_columns(text=TEXT_SQL))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*aliased_columns(text="max(text)"))
        .selectExpr("label", "text", f"pmod(xxhash64(text), {_FOLDS}) AS fold"),
        "labelled-sample",
    )
    bad_chunks, good_chunks = (
        _sample_chunks(sample.filter(F.col("label") == label), config.sample_stretches)
        for label in (0, 1)
    )

    def train_dictionaries(held_out_fold: int | None) -> LabelDictionaries:
        training_sets = (
            [chunk for chunk, fold in chunks if fold != held_out_fold]
            for chunks in (bad_chunks, good_chunks)
        )
        return LabelDictionaries(
            *(
                _dictionary(training_set, config.dictionary_bytes)
                for training_set in training_sets
            )
        )

    held_out = []
    for fold in range(_FOLDS):
        uncalibrated = CompressionClassifier(
            train_dictionaries(fold), slope=0.0, intercept=0.0
        )
        margins = uncalibrated.score(
            sample.filter(F.col("fold") == fold), keep=["label"]
        ).select("margin", "label")
        held_out += collect_bounded(
            margins, config.sample_documents, "sampled documents"
        )
    return CompressionClassifier(
        train_dictionaries(None),
        *fit_logistic(*np.array(sorted(held_out)).reshape(-1, 2).T),
    )


def fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the maximum-likelihood slope and intercept. Label smoothing keeps both finite on separable data."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    while True:
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(best_weights) > loss(weights) - 1e-9:
            return float(weights[0]), float(weights[1])
        weights = best_weights


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + STRETCH_BYTES]
        for start in range(0, len(text), STRETCH_BYTES)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of the unique ``key``, sorting only about twice that many."""
    fraction = (2 * size + 100) / max(rows.count(), 1)
    normalized_hash = F.expr(f"xxhash64({key}) / pow(2, 64) + 0.5")
    return (
        rows.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def _sample_chunks(sample: DataFrame, limit: int) -> list[tuple[bytes, int]]:
    """Sample up to ``limit`` distinct chunks from anywhere in the texts, each with the lowest fold containing it."""

    def split_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(_split_into_chunks, texts.to_pylist()), pa.list_(pa.binary()))
        ]

    distinct_chunks = (
        map_texts(sample, split_batch, "stretches array<binary>", keep=["fold"])
        .selectExpr("explode(stretches) AS stretch", "fold")
        .groupBy("stretch")
        .agg(*aliased_columns(fold="min(fold)"))
    )
    return [
        (bytes(row.stretch), row.fold)
        for row in _sample_by_hash(distinct_chunks, "stretch", limit).collect()
    ]


def _dictionary(stretches: list[bytes], size: int) -> bytes:
    """Train a dictionary on the given chunks, or concatenate them if there is too little data to train on."""
    if sum(map(len, stretches)) < _MIN_TRAINING_BYTES:
        return b"".join(stretches)[:size]
    return zstandard.train_dictionary(
        size, stretches, k=STRETCH_BYTES, d=8, split_point=1.0, level=_LEVEL
    ).as_bytes()


def _build_compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
    dict_kwargs = (
        {"dict_data": zstandard.ZstdCompressionDict(dict_bytes)} if dict_bytes else {}
    )
    return zstandard.ZstdCompressor(
        level=_LEVEL, write_content_size=False, write_dict_id=False, **dict_kwargs
    )
