"""Test token encoding, decoding and counting against tiktoken and Hugging Face tokenizers."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainage.llm import transducer as transducers
from chainage.llm.byte_pairs import (
    TOKEN_ID_DTYPE,
    Utf8StreamDecoder,
    decode,
    encode,
    encode_texts,
    round_trip,
)
from chainage.llm.pieces import mark_piece_ends
from chainage.llm.runtime import flatten_binary_array
from chainage.llm.token_counts import count_batch_tokens, count_tokens, prefix_scan
from chainage.llm.transducer import BroadcastVocabulary, Transducer
from chainage.llm.vocabulary import Vocabulary, load_vocabulary
from tests.helpers import collect_tuples
from tests.llm.brute_force import SPLIT_PATTERN
from tests.llm.helpers import prose, with_conflicting_columns

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *" \n\t\xa0\x1c'.=1é場😀²",
    "  ",
    "s",
    "t",
    "re",
    "ve",
    "ll",
    "d",
    "m",
    "S",
    "the",
    "tion",
    "aaaa",
    SPECIAL_TOKEN,
    "<|end",
]
EDGE_CASE_TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.text()
    ),
    min_size=1,
    max_size=24,
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (None, f"it's{SPECIAL_TOKEN} 場"),
    (4, prose(1, 300_000)),
]
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def by_ranks(ranked_vocabulary):
    """Return the transducer and the reference tiktoken encode function for the rank file."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranked_vocabulary.ids,
        special_tokens={},
    )
    return Transducer(ranked_vocabulary), encoding.encode_ordinary


@pytest.fixture(scope="module")
def by_merges(listed_vocabulary):
    """Return the transducer and a reference Hugging Face token-count function for the JSON file."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    return Transducer(listed_vocabulary), lambda text: len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def encode_to_ids(transducer: Transducer, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in encode_texts(transducer, pa.array(texts))[1].to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_pretokenization_matches_split_pattern(texts):
    data, offsets = flatten_binary_array(pa.array(texts))
    pieces = np.split(data, np.flatnonzero(mark_piece_ends(data, offsets)) + 1)[:-1]
    assert [piece.tobytes().decode() for piece in pieces] == [
        m for text in texts for m in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(deadline=None)
@given(EDGE_CASE_TEXTS)
def test_token_ids_match_tiktoken(by_ranks, texts):
    transducer, reference_encode = by_ranks
    assert encode_to_ids(transducer, texts) == [
        reference_encode(text) for text in texts
    ]


@settings(deadline=None)
@given(EDGE_CASE_TEXTS, st.sampled_from([1, 2, 3, 7, 160]))
def test_token_counts_match_hugging_face_for_any_chunk_size(
    by_merges, texts, chunk_bytes
):
    transducer, reference_count = by_merges
    sizes, counts = count_batch_tokens(
        transducer, pa.array(texts), [SPECIAL_TOKEN.encode()], chunk_bytes
    )
    assert list(zip(sizes, counts)) == [
        (len(text.encode()), reference_count(text)) for text in texts
    ]


@settings(deadline=None)
@given(st.randoms(), st.lists(st.text("ab", max_size=60), min_size=1))
def test_transducer_matches_bpe_for_any_merge_list(rng, texts):
    ids = dict(BYTE_VOCAB)
    merges = {}
    tokens = [b"a", b"b"]
    for _ in range(12):
        left = rng.choice(tokens)
        right = rng.choice(tokens[:8])
        merges.setdefault((left, right), len(merges))
        ids.setdefault(left + right, len(ids))
        tokens.append(left + right)
    vocabulary = Vocabulary(ids, merges)
    assert encode_to_ids(Transducer(vocabulary), texts) == [
        [ids[t] for t in vocabulary.merged(text.encode())] for text in texts
    ]


def test_lookahead_and_transition_table_stay_bounded_on_long_pieces(
    ranked_vocabulary, by_ranks, by_merges
):
    transducer = Transducer(ranked_vocabulary)
    texts = [unit * 20_000 for unit in ("a", "=", " ", "tion", "1", "場")]
    assert transducer.transitions == 0
    assert encode_to_ids(transducer, texts) == [by_ranks[1](text) for text in texts]
    assert (
        transducer.lookahead <= 2 * max(map(len, ranked_vocabulary.ids))
        and transducer.transitions < 200
    )
    assert list(count_batch_tokens(by_merges[0], pa.array(texts))[1]) == [
        by_merges[1](text) for text in texts
    ]


def test_transition_table_resets_when_full(spark, ranked_vocabulary, monkeypatch):
    broadcast_vocab = BroadcastVocabulary(spark, ranked_vocabulary)
    cached_transducer = broadcast_vocab.transducer()
    ids = encode_to_ids(cached_transducer, ["some words"])
    assert broadcast_vocab.transducer() is cached_transducer
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 3)
    assert (
        broadcast_vocab.transducer().transitions == 0
        and encode_to_ids(broadcast_vocab.transducer(), ["some words"]) == ids
    )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 64, 1000])
def test_prefix_scan_preserves_order_and_takes_logarithmic_steps(length):
    steps = []
    items = np.array([f"{i}," for i in range(length)], object)
    scanned = prefix_scan(items, lambda left, right: steps.append(1) or left + right)
    assert (
        list(scanned) == list(np.cumsum(items))
        and len(steps) <= 2 * length.bit_length()
    )


@given(
    st.lists(
        st.one_of(
            st.binary(max_size=4),
            st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe5\xa0", b"\xc3"]),
        )
    )
)
def test_stream_decoder_output_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_each_character_once_complete():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_round_trips_edge_case_rows(documents, ranked_vocabulary, by_ranks):
    docs_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    texts = [
        (doc_id, text or "")
        for doc_id, text in collect_tuples(docs_df, "doc_id", "text")
    ]
    ids_per_doc = [np.array(by_ranks[1](text), TOKEN_ID_DTYPE) for _, text in texts]
    expected = [
        (doc_id, len(token_ids), token_ids.tobytes(), text)
        for (doc_id, text), token_ids in zip(texts, ids_per_doc)
    ]
    assert collect_tuples(round_trip(docs_df, ranked_vocabulary)) == expected
    assert (
        collect_tuples(
            decode(
                encode(docs_df, ranked_vocabulary, keep=docs_df.columns),
                ranked_vocabulary,
            )
        )
        == texts
    )


def test_counts_tokens_in_edge_case_rows(documents, listed_vocabulary, by_merges):
    docs_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    texts = [
        (doc_id, text or "")
        for doc_id, text in collect_tuples(docs_df, "doc_id", "text")
    ]
    assert collect_tuples(count_tokens(docs_df, listed_vocabulary)) == [
        (doc_id, len(text.encode()), by_merges[1](text)) for doc_id, text in texts
    ]


def test_malformed_input_decodes_to_replacement_characters(
    spark, tables, ranked_vocabulary
):
    # The bytes and token IDs below are deliberately corrupted.
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert collect_tuples(round_trip(malformed_df, ranked_vocabulary), "text") == [
        ("a�",)
    ]
    a_id = ranked_vocabulary.ids[b"a"]
    lead_byte_id = ranked_vocabulary.ids[b"\xc3"]
    rows = [
        (1, None),
        (2, np.array([a_id, 2**32 - 1], TOKEN_ID_DTYPE).tobytes()),
        (3, np.array([a_id, lead_byte_id], TOKEN_ID_DTYPE).tobytes() + b"\0"),
    ]
    assert collect_tuples(
        decode(tables.other("doc_id long, ids binary", rows), ranked_vocabulary)
    ) == [(1, ""), (2, "a�"), (3, "a�")]


def test_empty_input(documents, ranked_vocabulary):
    assert round_trip(documents({}), ranked_vocabulary).isEmpty()
    assert count_tokens(documents({}), ranked_vocabulary).isEmpty()


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="no order of merges"):
        encode_to_ids(Transducer(Vocabulary(BYTE_VOCAB | {b"abc": 256})), ["abc"])
