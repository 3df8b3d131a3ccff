"""Seeds, bootstrapping and masking. All addresses and numbers are made up for the tests."""

import random
import time
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainage.llm import personal_data
from chainage.llm.contexts import PatternMatcher, TokenizedText
from chainage.llm.documents import read_table
from chainage.llm.identifiers import (
    Mention,
    find_labelled_mentions,
    find_mentions,
    find_seed_mentions,
)
from chainage.llm.personal_data import find_personal_data, mask_personal_data
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import prose, with_conflicting_columns

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a_@.-+ ()1é",
    "255",
    "256",
    "0007",
    "x@y.z",
    "1.2.3.4",
    CARD_NUMBER,
    "+1 555 0100",
    "000000",
]


def collect_spans(result, texts) -> dict[int, list[tuple]]:
    """Return each span's (kind, origin, text), keyed by document ID. Documents without spans are omitted."""
    rows = [row for row in result.spans.collect() if row.spans]
    return {
        row.doc_id: [
            (s.kind, s.origin, texts[row.doc_id][s.start : s.end]) for s in row.spans
        ]
        for row in rows
    }


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_seed_mentions_match_reference_patterns(text):
    actual = sorted(
        ((kind, start, end) for start, end, kind, _ in find_seed_mentions(text)),
        key=lambda span: span[1],
    )
    assert actual == brute_force.find_formatted_identifiers(text)


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a.", "+1", "1 ", "a@", "(1", "0"):
        find_mentions(fragment * 200_000 + "@ 1.1.1." + "0" * 5000)
    for fragment in ("token=", 'token="', "token: '\\", "a=", "a= 1 "):
        list(PatternMatcher(["a = _"]).values(fragment * 40_000))
        find_mentions(fragment * 40_000)
    assert time.process_time() - start_time < 20


def test_contexts_stop_at_line_breaks_and_normalise_case_and_numbers():
    text = "Not this\nRoom 12, Tel: 5550100 (Day)"
    assert TokenizedText(text).contexts(Mention(23, 30, None)) == [
        "0 tel : _",
        "tel : _",
        ": _",
        ": _ day",
    ]


def test_learned_patterns_find_unseen_identifiers_over_two_iterations(documents):
    staff_ids = [f"ext-{4000 + i}x" for i in range(12)]
    lines = [
        f"please ring {value}"
        for value in (*(f"+1 555 010 {2000 + n}" for n in range(70)), *staff_ids)
    ]
    lines += [f"desk {value}" for value in (*staff_ids, "ZZ-9917")]
    lines += [
        "we lost zz-9917 again",
        "please ring 2024-05-17",
        "order AB-123456 is late",
        "call +1 555 010 9999 or 77-AB-12",
    ]
    texts = dict(enumerate(lines))
    result = find_personal_data(documents(texts))
    spans = collect_spans(result, texts)
    assert spans[70] == [("identifier", "phone", staff_ids[0])]
    assert [spans.get(doc_id) for doc_id in range(94, 99)] == [
        [("identifier", "phone", "ZZ-9917")],
        [("identifier", "phone", "zz-9917")],
        None,
        None,
        [("phone", "phone", "+1 555 010 9999")],
    ]
    confidence = dict(collect_tuples(result.patterns, "pattern", "confidence"))
    assert (
        set(confidence) == {"please ring _", "desk _"}
        and confidence["desk _"] < confidence["please ring _"]
    )


def test_bootstrap_matches_brute_force(documents, monkeypatch):
    monkeypatch.setattr(personal_data, "PATTERNS_AT_ONCE", 3)
    rng = random.Random(0)
    phones = [f"+1555010{2000 + i}" for i in range(90)]
    staff_ids = [f"ext-{4000 + i}x" for i in range(14)]
    guest_ids = [f"guest-{i}" for i in range(3)]
    values_by_prefix = {
        "do ring": phones + staff_ids,
        "bells ring": ["loud", "out"],
        "he": [*phones[:4], *["said"] * 9],
    }
    lines = [
        (prefix, value)
        for prefix, values in values_by_prefix.items()
        for value in values
    ]
    lines += [
        (f"{prose(rng.random(), 1)}x desk", value)
        for value in [*staff_ids, guest_ids[0], "nobody"]
    ]
    lines += [("we met", value) for value in guest_ids]
    texts = {
        doc_id: f"{prefix} {value}" for doc_id, (prefix, value) in enumerate(lines)
    }
    result = find_personal_data(documents(texts))
    expected_patterns, expected_doc_ids = brute_force.bootstrap_patterns(
        lines, phones, [*staff_ids, *guest_ids]
    )
    assert dict(
        collect_tuples(result.patterns, "pattern", "confidence")
    ) == pytest.approx(expected_patterns, abs=1e-5)
    assert set(collect_spans(result, texts)) == expected_doc_ids and set(
        expected_patterns
    ) == {"do ring _", "desk _"}


LABELLED_REDACTION_CASES = {
    "password: correcthorsebattery": "password: [IDENTIFIER]",
    "password: 12345": "password: [IDENTIFIER]",
    "password: a1b2!c3d4#e5f6": "password: [IDENTIFIER]",
    "password: Tr0ub4dor&3xyz! is mine": "password: [IDENTIFIER] is mine",
    "Password:\tp@ss.word!x, or so": "Password:\t[EMAIL], or so",
    "DB_PASSWORD=hunter2hunter2": "DB_PASSWORD=[IDENTIFIER]",
    "iban: DE89 3704 0044 0532 0130 00 by May": "iban: [IDENTIFIER] by May",
    "IBAN: GB00 MADE 6016 1331 9268 10.": "IBAN: [IDENTIFIER].",
    '{"accessToken": "two \\" words", "api-key":k}': '{"accessToken": "[IDENTIFIER]", "api-key":[IDENTIFIER]',
}


def test_fully_masks_labelled_values_and_preserves_ordinary_numbers_in_corpus(
    spark, documents, sample_dir
):
    non_pii_texts = [
        "population = 1250000 people",
        "rate = 44100Hz",
        "about 1250000 trees",
        "he 20250001x und 77-AB-12",
    ]
    expected = LABELLED_REDACTION_CASES | dict(zip(non_pii_texts, non_pii_texts))
    injected_df = documents({-i: text for i, text in enumerate(expected, 1)})
    corpus_df = read_table(
        spark, str(Path(sample_dir).with_name("sf0.1")), "documents"
    ).unionByName(injected_df)
    masked_df = mask_personal_data(corpus_df).filter("doc_id < 0")
    assert [text for _, text in collect_tuples(masked_df, "-doc_id", "text")] == list(
        expected.values()
    )


def test_ignores_text_that_only_resembles_a_label():
    assert not list(
        find_labelled_mentions(
            "assn: 12, tokens: 3, token == 4, password:\nnext line, secret: ''"
        )
    )


def test_multi_token_pattern_matches_plain_words_and_its_last_token_is_not_learned(
    documents,
):
    lines = [f"contact = u{i}@example.com today" for i in range(12)]
    texts = dict(
        enumerate(
            [
                *lines,
                "Contact = 'Jo Doe'",
                "contact = jodoe, today",
                "size = 1250000 today",
            ]
        )
    )
    result = find_personal_data(documents(texts))
    assert collect_tuples(result.patterns, "pattern") == [("contact = _",)]
    learned_spans = [
        collect_spans(result, texts).get(doc_id) for doc_id in (12, 13, 14)
    ]
    assert learned_spans == [
        [("identifier", "email", "Jo Doe")],
        [("identifier", "email", "jodoe")],
        None,
    ]


def test_learns_no_patterns_from_ambiguous_contexts_or_duplicate_mentions(documents):
    lines = [
        f"see u{n}@example.com\nsee 10.0.0.{n}\nsee model-{n}00" for n in range(20)
    ]
    lines += ["mail one@example.com"] * 50 + ["mail part-77120"]
    result = find_personal_data(documents(dict(enumerate(lines))))
    assert (
        result.patterns.isEmpty()
        and result.spans.filter("array_contains(spans.kind, 'identifier')").isEmpty()
    )


def test_labelled_values_seed_new_patterns_but_frequent_values_are_flagged_only_where_labelled(
    documents,
):
    keys = [f"k{i}-made-up" for i in range(10)]
    lines = [
        *(f'Token = "{key}"\nlogin with {key}' for key in keys),
        "login with zq81-unseen",
        "token = sha256",
    ]
    texts = dict(enumerate(lines + [f"{prose(seed, 3)} sha256" for seed in range(30)]))
    spans = collect_spans(find_personal_data(documents(texts)), texts)
    expected = {
        doc_id: [("identifier", "credential", key)] * 2
        for doc_id, key in enumerate(keys)
    }
    assert spans == expected | {
        10: [("identifier", "credential", "zq81-unseen")],
        11: [("identifier", "credential", "sha256")],
    }


def test_custom_seeds_define_new_identifier_kind(documents, tables):
    texts = {doc_id: f"Badge no. B{7000 + doc_id}Q" for doc_id in range(10)}
    seeds_df = tables.other(
        "value string, kind string",
        [*((f"b{7000 + n}q", "staff") for n in range(8)), (None, "staff")],
    )
    spans = collect_spans(find_personal_data(documents(texts), seeds=seeds_df), texts)
    assert spans == {
        doc_id: [("identifier", "staff", f"B{7000 + doc_id}Q")] for doc_id in texts
    }


def test_edge_case_rows_get_spans_with_code_point_offsets(documents):
    long_text = prose(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 a@b.c"),
        (3, "😀 a@b.c"),
        (None, "1.2.3.4@b.c"),
        (4, f"{long_text} {CARD_NUMBER}"),
    ]
    spans_df = find_personal_data(with_conflicting_columns(documents(rows))).spans
    assert collect_tuples(
        spans_df,
        "doc_id",
        "transform(spans, s -> concat_ws(':', s.kind, s.start, s.end))",
    ) == [
        (1, []),
        (2, []),
        *[(3, ["email:2:7"])] * 2,
        (4, [f"card:{len(long_text) + 1}:{len(long_text) + 20}"]),
        (None, ["email:0:11", "ip:0:7"]),
    ]


def test_masking_replaces_only_detected_spans(documents):
    rows = [
        (1, None),
        (2, "é a@b.c,\n1.2.3.4"),
        (2, "é a@b.c,\n1.2.3.4"),
        (2, "v1.2.3 999.1.1.1"),
        (None, "1.2.3.4@b.c!"),
    ]
    docs = with_conflicting_columns(documents(rows))
    masked_df = mask_personal_data(docs)
    assert masked_df.dtypes == docs.dtypes
    assert collect_tuples(masked_df.drop("text", "n_chars")) == collect_tuples(
        docs.drop("text", "n_chars")
    )
    assert collect_tuples(masked_df, "doc_id", "text", "n_chars") == [
        (1, None, None),
        (2, "v1.2.3 999.1.1.1", 16),
        *[(2, "é [EMAIL],\n[IP]", 15)] * 2,
        (None, "[EMAIL]!", 8),
    ]


def test_empty_input(documents):
    assert (
        find_personal_data(documents({})).spans.isEmpty()
        and mask_personal_data(documents({})).isEmpty()
    )
