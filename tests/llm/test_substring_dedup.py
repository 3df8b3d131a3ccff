"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainage.llm import census
from chainage.llm.census import BlockedCorpus
from chainage.llm.substring_dedup import (
    dedup_substrings,
    level_lengths,
    remove_duplicate_passages,
)
from chainage.llm.words import WordIndex
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import prose, with_conflicting_columns


def assert_matches_brute_force(docs_df, texts, window=20, **options):
    rows = dedup_substrings(docs_df, window, **options).collect()
    expected = brute_force.deduplicate_substrings(texts, window)
    assert {
        row.doc_id: brute_force.words(row.kept_text) for row in rows
    } == expected and len(rows) == len(expected)
    for row in rows:
        assert (
            row.n_words
            == len(brute_force.words(texts[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \t\r\x0b\x1c\x00\xa0ab", "x" * 7, "é" * 24])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    index = WordIndex(pa.array(texts))
    expected = [word for text in texts for word in brute_force.words(text)]
    assert [
        index.data[start:stop].tobytes().decode()
        for start, stop in zip(index.starts, index.stops)
    ] == expected
    assert (
        len(set(zip(expected, index.hashes())))
        == len(set(expected))
        == len(set(index.hashes()))
    )


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (1, 5, 20, 50)] == [
        [1],
        [5],
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    ]
    with pytest.raises(ValueError, match="word"):
        level_lengths(0)


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(3, 1 << 20), (11, 300), (20, 300)]
)
def test_matches_brute_force_on_two_word_vocabulary(documents, window, block_bytes):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("aab", k=rng.randrange(90)))
        for doc_id in rng.sample(range(-99, 99), 80)
    }
    assert_matches_brute_force(
        documents(texts).repartition(5), texts, window, block_bytes=block_bytes
    )


def test_removes_duplicates_of_at_least_twenty_words_and_preserves_whitespace(
    documents,
):
    twenty_words = prose(1, 20)
    nineteen_words = prose(2, 19)
    texts = {
        7: f"{twenty_words} {nineteen_words}",
        8: f" A\n\nB\t{twenty_words}\nC  D\n",
        9: f"E {nineteen_words}",
        10: f"{twenty_words.upper()} F",
    }
    rows = collect_tuples(
        dedup_substrings(documents(texts)), "doc_id", "n_removed", "kept_text"
    )
    assert rows == [
        (7, 0, texts[7]),
        (8, 20, " A\n\nB\tC  D\n"),
        (9, 0, texts[9]),
        (10, 0, texts[10]),
    ]


def test_only_repeated_windows_reach_the_next_level(documents, monkeypatch):
    responses = []
    for name in ("frequencies", "precedences"):
        original = getattr(BlockedCorpus, name)
        monkeypatch.setattr(
            BlockedCorpus,
            name,
            lambda *args, original=original: responses.append(original(*args))
            or responses[-1],
        )
    shared_passage = prose(0, 12)
    dedup_substrings(
        documents(
            {1: f"{prose(1, 100)} {shared_passage} {prose(2, 100)} {shared_passage}"}
        )
    )
    key_counts = [
        collect_tuples(
            response_df.filter("bucket >= 0"), "coalesce(sum(length(answers)), 0)"
        )
        for response_df in responses
    ]
    assert key_counts == [[(220 - 8,)], [(3,)], [(0,)]]


def test_relay_stages_do_not_change_results(documents, monkeypatch):
    monkeypatch.setattr(census, "FAN_OUT", 3)
    rng = random.Random(5)
    texts = {
        doc_id: " ".join(rng.choices("aab", k=rng.randrange(60)))
        for doc_id in range(80)
    }
    assert_matches_brute_force(documents(texts), texts, window=10, block_bytes=300)


def test_packet_count_scales_linearly_with_block_count(documents, monkeypatch):
    monkeypatch.setattr(census, "FAN_OUT", 8)
    packet_dfs, original = [], census._answered
    monkeypatch.setattr(
        census,
        "_answered",
        lambda packets_df, *args: packet_dfs.append(packets_df)
        or original(packets_df, *args),
    )

    def request_word_frequencies(block):
        return block.ask_frequency(
            *np.unique(
                WordIndex(block.docs["text"].combine_chunks()).hashes(),
                return_counts=True,
            )
        )

    for num_blocks in (100, 400):
        packet_dfs.clear()
        BlockedCorpus(
            documents({doc_id: prose(doc_id, 60) for doc_id in range(4 * num_blocks)}),
            1550,
        ).frequencies(request_word_frequencies)
        assert (
            len(packet_dfs) == 3
            and num_blocks
            < sum(packets_df.count() for packets_df in packet_dfs)
            < 3 * 9 * num_blocks
        )


def test_order_of_texts_with_same_id_is_independent_of_block_size(documents):
    docs_df = documents([(i // 9, f"{prose(i // 9, 3)} own{i}") for i in range(90)])
    assert collect_tuples(
        dedup_substrings(docs_df, 3, block_bytes=100)
    ) == collect_tuples(dedup_substrings(docs_df, 3))


def test_handles_very_long_blank_and_null_texts(documents):
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "so " * 300_000,
        5: prose(5, 200_000),
        6: prose(5, 150_000),
        7: "x" * 2_000_000,
    }
    assert_matches_brute_force(documents(texts), texts)


def test_duplicate_rows_keep_one_text_and_null_ids_sort_last(documents):
    text_a, text_b = prose(1, 30), prose(2, 25)
    result_df = dedup_substrings(
        documents([(None, text_b), (5, text_a), (5, text_a), (9, text_b)])
    )
    assert collect_tuples(result_df, "doc_id", "n_removed") == [
        (5, 0),
        (5, 30),
        (9, 0),
        (None, 25),
    ]


def test_heavily_duplicated_row_does_not_skew_blocks(documents):
    docs_df = documents(
        [(None, prose(0, 30))] * 600
        + [(doc_id, prose(doc_id, 30)) for doc_id in range(1, 201)]
    )
    block_sizes_df = BlockedCorpus(docs_df, block_bytes=10_000).visit(
        lambda block: pa.table({"n": [len(block.docs)]}), "n long", None
    )
    [(total_rows, max_block_rows)] = collect_tuples(block_sizes_df, "sum(n)", "max(n)")
    assert total_rows == 800 and max_block_rows < 100
    result_df = dedup_substrings(docs_df, block_bytes=10_000)
    assert collect_tuples(result_df.groupBy("n_removed").count()) == [
        (0, 201),
        (30, 599),
    ]


def test_preserves_all_rows_and_columns(documents):
    text = prose(1, 30)
    docs_df = with_conflicting_columns(
        documents({1: text, 2: f"{text} énd", 3: text, 4: None})
    )
    docs_df = docs_df.selectExpr(
        "*",
        "map('k', array(doc_id)) AS nested",
        "TIMESTAMP '2025-10-05 02:30:00Z' AS seen",
    )
    deduped_df = remove_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text", "n_chars") == [
        (1, text, len(text)),
        (2, "énd", 3),
        (3, "", 0),
        (4, None, None),
    ]
    assert collect_tuples(deduped_df.drop("text", "n_chars")) == collect_tuples(
        docs_df.drop("text", "n_chars")
    )


def test_empty_input(documents):
    assert (
        dedup_substrings(documents({})).isEmpty()
        and remove_duplicate_passages(documents({})).isEmpty()
    )
