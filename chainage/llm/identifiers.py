"""Detect PII in a single text: identifiers with known formats, labelled values and other candidates."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")

# Labels that introduce identifiers with no fixed format, and the context patterns derived from them.
_LABELS_BY_KIND = {
    "credential": ("password", "passwd", "secret", "token", "api key", "apikey"),
    "official": (
        "ssn",
        "social security number",
        "passport",
        "passport no",
        "passport number",
        "tax id",
    ),
    "account": ("iban", "account no", "account number"),
}
LABEL_PATTERNS = {
    f"{label} {separator} _": kind
    for kind, labels in _LABELS_BY_KIND.items()
    for label in labels
    for separator in ":="
}

# A label may be the suffix of a longer name, as in DB_PASSWORD or accessToken, and may be quoted or abbreviated.
_ANY_LABEL = "|".join(
    label.replace(" ", "[ _-]")
    for labels in _LABELS_BY_KIND.values()
    for label in labels
)
_LABEL_PREFIX = re.compile(
    rf"""(?:(?<![^\W_])|(?<=[a-z])(?=[A-Z]))((?ai:{_ANY_LABEL}))[."']?[ \t]*+([:=])(?![:=])"""
)

# A value is either quoted or runs to the next whitespace. If it contains a digit, more space-separated groups may follow.
_QUOTED_VALUE = re.compile(r"""[ \t]*+(["'])((?:\\.|(?!\1).)*+)\1""")
_BARE_VALUE = re.compile(
    r"[ \t]*+([^\s0-9]*+(?:[0-9]\S*+(?: (?:[A-Z]{4} )?[A-Z]*+[0-9][0-9A-Z-]*+(?!\w))*+)?)"
)

_EMAIL_START = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_EMAIL_START}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A token that starts with groups of digits, or contains a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![\w@+.%/-])(?:\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)++|(?:[^\W0-9]|[+.%/-])*+[0-9@])[\w@+.%/-]*+"
)
# Dates, year ranges, decimals and versions appear in the same contexts as PII, and are negative evidence for those contexts.
_NON_PII_PATTERN = re.compile(
    r"\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{2,4}|[12]\d{3}-[12]\d{3}|v?\d+(\.\d+){1,2}"
)
_MIN_CANDIDATE_LENGTH = 6

# Every known format, label and candidate contains at least one of these characters.
_PREFILTER = re.compile("[0-9@:=]")
_DIGITS = re.compile(r"\d+")


class Mention(NamedTuple):
    """A span of text from code point ``start`` (inclusive) to ``end`` (exclusive).

    ``kind`` is one of ``SEED_KINDS``, ``NON_PII`` or ``None``. ``label`` is a key of ``LABEL_PATTERNS`` or ``None``.
    """

    start: int
    end: int
    kind: str | None
    label: str | None = None


NON_PII = "ordinary"


class SpanCoverage:
    """An index of mention spans that supports overlap checks."""

    def __init__(self, found: Iterable[Mention]):
        spans = sorted(mention[:2] for mention in found)
        self.is_empty = not spans
        self._starts = [start for start, _ in spans]
        self._reached = [0, *accumulate((end for _, end in spans), max)]

    def touches(self, start: int, end: int) -> bool:
        return self._reached[bisect_left(self._starts, end)] > start


def find_seed_mentions(text: str) -> list[Mention]:
    """Find identifiers by format, returning the leftmost matches of each kind that pass its validation."""
    matches = {
        "email": (
            _find_leftmost_matches(_EMAIL, _EMAIL_START, text) if "@" in text else ()
        ),
        "ip": (
            match
            for match in _find_leftmost_matches(_IP, "[0-9]", text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _passes_luhn_check(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Mention(*match.span(), kind) for kind in SEED_KINDS for match in matches[kind]
    ]


def find_labelled_mentions(text: str) -> Iterator[Mention]:
    """Yield the full value after each label, regardless of its length or format."""
    end = 0
    while match := _LABEL_PREFIX.search(text, end):
        start, end = find_value_span(text, match.end())
        if start < end:
            yield Mention(
                start,
                end,
                None,
                f"{re.sub('[_-]', ' ', match[1].lower())} {match[2]} _",
            )


def find_mentions(text: str) -> list[Mention]:
    """Return seed mentions, labelled values, and any identifier-like candidates that overlap neither.

    These are the strings whose contexts are analysed, and that can be recognised outside a trusted context.
    """
    if not _PREFILTER.search(text):
        return []
    mentions = [*find_seed_mentions(text), *find_labelled_mentions(text)]
    coverage = SpanCoverage(mentions)
    for candidate in _CANDIDATE.finditer(text):
        value = candidate[0].rstrip("+.%/-")
        start = candidate.start()
        end = candidate.start() + len(value)
        if len(value) >= _MIN_CANDIDATE_LENGTH and not coverage.touches(start, end):
            mentions.append(Mention(start, end, NON_PII if is_non_pii(value) else None))
    return mentions


def find_value_span(text: str, position: int) -> tuple[int, int]:
    """Return the possibly empty span of the value at ``position`` in its line, without quotes or trailing punctuation."""
    if quoted_match := _QUOTED_VALUE.match(text, position):
        return quoted_match.span(2)
    bare_match = _BARE_VALUE.match(text, position)
    return bare_match.start(1), bare_match.start(1) + len(bare_match[1].rstrip(".,;"))


def is_non_pii(value: str) -> bool:
    return bool(_NON_PII_PATTERN.fullmatch(value))


def _find_leftmost_matches(
    pattern: str, leading_chars: str, text: str
) -> Iterator[re.Match]:
    """Yield, in linear time, the matches of a pattern that starts with a run of ``leading_chars``.

    A pattern that fails at the start of a run also fails inside it, so a match can only start mid-run
    where the previous match ended.
    """
    regex = re.compile(pattern)
    run_start_regex = re.compile(f"(?<!{leading_chars}){pattern}")
    position = 0
    while match := regex.match(text, position) or run_start_regex.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _passes_luhn_check(digits: str) -> bool:
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
