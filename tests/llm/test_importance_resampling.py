"""Test n-gram hashing and importance resampling against a reference that enumerates every n-gram."""

from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainage.llm.hashed_ngrams import EncodedWords, Ngrams
from chainage.llm.importance_resampling import (
    SamplingConfig,
    FeatureConfig,
    ImportanceModel,
    bucket_counts,
    rank_by_importance,
    resample,
)
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import prose, with_conflicting_columns

TEXTS = st.lists(
    st.text(st.sampled_from("aAbzZ09É\xa0😀  \n\x00/:@[`{\x7f"), max_size=30),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, max_examples=400)
@given(TEXTS, st.integers(1, 3), st.integers(0, 2))
def test_hashing_kernels_match_brute_force(texts, min_n, extra_n):
    gains = np.random.default_rng(0).integers(-(10**9), 10**9, 97)
    expected = [
        brute_force.hash_ngram_features(text, min_n, min_n + extra_n, 97)
        for text in texts
    ]
    sliced = pa.array(["left out", *texts], pa.binary())[1:]
    ngrams_by_length = list(EncodedWords(sliced).ngrams(min_n, min_n + extra_n))
    assert list(sum(ngrams.per_text for ngrams in ngrams_by_length)) == list(
        map(len, expected)
    )
    assert list(sum(ngrams.sums(gains) for ngrams in ngrams_by_length)) == [
        gains[buckets].sum() for buckets in expected
    ]
    counts = Counter(bucket for buckets in expected for bucket in buckets)
    assert list(sum(ngrams.bucket_counts(97) for ngrams in ngrams_by_length)) == [
        counts[bucket] for bucket in range(97)
    ]


@settings(deadline=None, max_examples=200)
@given(
    TEXTS, st.integers(1, 3), st.sampled_from([1, 256, 257, 65_536, 65_537, 200_000])
)
def test_packing_round_trips_buckets_at_any_width(texts, length, num_buckets):
    expected = [
        brute_force.hash_ngram_features(text, length, length, num_buckets)
        for text in texts
    ]
    (ngrams,) = EncodedWords(pa.array(["all left out", *texts], pa.binary())).ngrams(
        length, length
    )
    unpacked = Ngrams.unpacked(ngrams.packed(num_buckets)[1:], num_buckets)
    assert list(unpacked.per_text) == list(map(len, expected)) and list(
        unpacked.codes
    ) == sum(expected, [])


def test_model_from_partial_counts_matches_ranking_weights(documents):
    docs = documents({doc_id: prose(doc_id, doc_id) for doc_id in range(40)})
    target = documents({0: prose(30, 200)})
    features = FeatureConfig(1, 2, 70_000)
    merged_counts = sum(
        bucket_counts(docs.filter(f"doc_id % 2 = {parity}"), features)
        for parity in (0, 1)
    )
    model = ImportanceModel.from_counts(
        merged_counts, bucket_counts(target, features), features
    )
    assert np.array_equal(
        model.gains, ImportanceModel.fit(docs, target, features).gains
    )
    columns = "doc_id", "n_features", "weight"
    assert collect_tuples(model.weigh(docs), *columns) == collect_tuples(
        rank_by_importance(docs, target, features), *columns
    )


@pytest.mark.parametrize(
    "features", [FeatureConfig(), FeatureConfig(1, 3, 501)], ids=str
)
def test_ranking_matches_brute_force_on_edge_case_rows(documents, features):
    docs = [(doc_id, prose(doc_id, 15 + doc_id % 30)) for doc_id in range(-20, 150)]
    docs += [
        (200, None),
        (201, ""),
        (202, "?!"),
        (203, prose(203, 200_000)),
        (None, prose(1, 40)),
    ]
    docs += [(204, prose(300, 50))] * 30
    target = [prose(300, 50).upper(), None, "", prose(301, 500)]
    ranked_df = rank_by_importance(
        with_conflicting_columns(documents(docs)),
        documents(enumerate(target)),
        features,
    )
    expected = brute_force.importance_resample(
        docs, target, astuple(features), percent=10, min_words=20
    )
    assert Counter(collect_tuples(ranked_df)) == Counter(expected) and {
        dtype for _, dtype in ranked_df.dtypes
    } == {"bigint"}


def test_ties_break_by_smaller_id_and_empty_target_is_uniform(documents):
    docs = [(doc_id, "same") for doc_id in range(3000)]
    actual = collect_tuples(
        rank_by_importance(
            documents(docs), documents({}), draw=SamplingConfig(percent=50, min_words=1)
        )
    )
    assert actual == brute_force.importance_resample(
        docs, [], astuple(FeatureConfig()), percent=50, min_words=1
    )
    assert len({score for *_, score, rank in actual if rank}) < 1400


def test_samples_documents_in_proportion_to_importance(documents):
    # The two words are equally frequent in the corpus, but have a 3:1 ratio in the target.
    docs = with_conflicting_columns(
        documents({doc_id: "sea" if doc_id % 2 else "sky" for doc_id in range(40_000)})
    )
    sampled_df = resample(
        docs,
        documents({0: "sea sea sea sky " * 10_000}),
        draw=SamplingConfig(percent=3, min_words=1),
    )
    counts = dict(collect_tuples(sampled_df.groupBy("text").count()))
    assert sampled_df.dtypes == docs.dtypes and sum(counts.values()) == 1200
    assert counts["sea"] / 1200 == pytest.approx(0.75, abs=0.04)


def test_empty_input(documents):
    assert rank_by_importance(documents({}), documents({0: "a target"})).isEmpty()


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError, match="buckets"):
        FeatureConfig(buckets=2**31)
