"""Tests for the compression classifier, evaluated on held-out documents."""

import numpy as np
import pytest
import zstandard

from chainage.llm import compression_classifier as classifier
from chainage.llm.compression_classifier import (
    STRETCH_BYTES,
    TrainingConfig,
    fit_logistic,
    train_classifier,
)
from tests.helpers import collect_tuples
from tests.llm.helpers import prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, label int"


def spam(seed: int, length: int) -> str:
    """Generate synthetic low-quality text."""
    return prose(seed, length).upper().replace(" ", "!! ")


@pytest.fixture
def labelled(documents, tables):
    docs = documents(
        {doc_id: (prose if doc_id % 2 else spam)(doc_id, 120) for doc_id in range(200)}
    )
    return docs, tables.other(
        LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(120)]
    )


def test_classifies_held_out_documents_using_full_text(labelled, documents):
    docs, labels = labelled
    model = train_classifier(docs, labels)
    assert all(
        (score > 0.7) == doc_id % 2
        for doc_id, score in collect_tuples(
            model.score(docs).filter("doc_id >= 120"), "doc_id", "score"
        )
    )

    spam_with_clean_prefix = f"{prose(900, 3000)} {spam(901, 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, spam_with_clean_prefix),
        (4, prose(902, 99)),
        (4, prose(902, 99)),
        (None, prose(902, 99)),
    ]
    null_row, empty_row, long_row, *duplicate_rows = collect_tuples(
        model.score(with_conflicting_columns(documents(rows)))
    )
    assert null_row[1:] == empty_row[1:] and empty_row[2] == 0 and 0 < empty_row[1] < 1
    assert (
        long_row[1] < 0.3
        and len({row[1:] for row in duplicate_rows}) == 1
        and duplicate_rows[0][1] > 0.7
    )


def test_scores_match_reference_implementation(labelled):
    model = train_classifier(*labelled)

    def compressed_size(text: str, dictionary: bytes) -> int:
        chunks = (
            text[start : start + STRETCH_BYTES].encode()
            for start in range(0, len(text), STRETCH_BYTES)
        )
        compressor = zstandard.ZstdCompressor(
            classifier._LEVEL, zstandard.ZstdCompressionDict(dictionary)
        )
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    for text, score in collect_tuples(
        model.score(labelled[0], keep=["text"]), "text", "score"
    ):
        margin = (
            compressed_size(text, model.dictionaries.bad)
            - compressed_size(text, model.dictionaries.good)
        ) / len(text)
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.slope * margin - model.intercept))
        )


def test_training_caps_sample_size_and_ignores_order_duplicates_and_invalid_labels(
    labelled, tables, monkeypatch
):
    docs, labels = labelled
    fit_sizes = []
    chunk_counts = []
    original_dictionary = classifier._dictionary
    monkeypatch.setattr(
        classifier,
        "fit_logistic",
        lambda *args: fit_sizes.append(len(args[0])) or fit_logistic(*args),
    )
    monkeypatch.setattr(
        classifier,
        "_dictionary",
        lambda chunks, size: chunk_counts.append(len(chunks))
        or original_dictionary(chunks, size),
    )
    config = TrainingConfig(sample_documents=60, sample_stretches=50)
    dirty_labels = tables.other(
        LABELS_SCHEMA, [(None, 1), (150, None), (151, 7), (152, 0), (152, 1), (0, 0)]
    )
    dirty_inputs = with_conflicting_columns(docs.union(docs)).repartition(
        3
    ), labels.union(dirty_labels).repartition(5)
    assert train_classifier(*dirty_inputs, config) == train_classifier(
        docs, labels, config
    )
    assert fit_sizes == [60, 60] and max(chunk_counts) == 50


def test_handles_insufficient_training_data(documents, tables):
    docs = documents({1: "a few words", 2: None})
    assert collect_tuples(
        train_classifier(docs, tables.other(LABELS_SCHEMA, [])).score(docs), "score"
    ) == [(0.5,), (0.5,)]
    positive_only_model = train_classifier(
        docs, tables.other(LABELS_SCHEMA, [(1, 1), (2, 1), (3, 0)])
    )
    assert [
        score for (score,) in collect_tuples(positive_only_model.score(docs), "score")
    ] == pytest.approx([0.75, 0.75], abs=0.01)
    assert (
        train_classifier(documents({}), tables.other(LABELS_SCHEMA, [(1, 1)]))
        .score(documents({}))
        .isEmpty()
    )


def test_fit_logistic_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 20_000)
    labels = (rng.random(len(margins)) < 1 / (1 + np.exp(1 - 30 * margins))).astype(
        float
    )
    assert fit_logistic(margins, labels) == pytest.approx((30, -1), rel=0.05)
