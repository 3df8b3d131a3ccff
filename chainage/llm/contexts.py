"""Extract lexical context patterns, such as ``write to _``, and the values that fill their slots."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from functools import cached_property
from hashlib import sha256
from operator import itemgetter

from chainage.llm.identifiers import (
    SpanCoverage,
    Mention,
    is_non_pii,
    find_mentions,
    find_value_span,
)

_TOKEN = re.compile(r"[^\W_]++|[:=#\n]")
_SYMBOLS = frozenset(":=#\n")
_DIGITS = re.compile(r"\d+")
_CUE_TOKENS = 3
_MAX_TOKEN_LENGTH = 64


class TokenizedText:
    """Word and symbol tokens of a text, with case and digits normalized. Very long tokens are hashed."""

    def __init__(self, text: str):
        self.text = text
        self.words = _DIGITS.sub("0", " ".join(_TOKEN.findall(text)).lower()).split(" ")
        if max(map(len, self.words)) > _MAX_TOKEN_LENGTH:
            self.words = [
                sha256(w.encode()).hexdigest() if len(w) > _MAX_TOKEN_LENGTH else w
                for w in self.words
            ]

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        return [match.span() for match in _TOKEN.finditer(self.text)]

    def contexts(self, mention: Mention) -> list[str]:
        """Return the context patterns around ``mention``."""
        start = bisect_right(self.spans, mention.start, key=itemgetter(1))
        return self.patterns_around(
            start, bisect_left(self.spans, mention.end, key=itemgetter(0))
        )

    def patterns_around(self, start: int, stop: int) -> list[str]:
        """Return same-line patterns for a token range: the preceding three, two and one tokens, and one on each side."""
        left_context = (
            " ".join(self.words[max(start - _CUE_TOKENS, 0) : start])
            .rpartition("\n")[2]
            .split()
        )
        prefix_patterns = [
            f"{' '.join(left_context[offset:])} _"
            for offset in range(len(left_context))
        ]
        two_sided_patterns = [
            f"{left_context[-1]} _ {word}"
            for word in self.words[stop : stop + 1]
            if left_context and word != "\n"
        ]
        return prefix_patterns + two_sided_patterns


class PatternMatcher:
    """Matches ``patterns`` around every word of a text, regardless of the word's own format."""

    def __init__(self, patterns: Collection[str]):
        self._patterns = frozenset(patterns)
        self._last_cues = frozenset(
            pattern.partition(" _")[0].rpartition(" ")[2] for pattern in patterns
        )

    def ordinary_uses(self, text: str) -> Iterator[str]:
        """Yield a pattern each time its slot holds a word that does not overlap a mention."""
        tokens = TokenizedText(text)
        mention_coverage = None
        for index, patterns in self._slots(tokens):
            mention_coverage = mention_coverage or SpanCoverage(find_mentions(text))
            if mention_coverage.is_empty or not mention_coverage.touches(
                *tokens.spans[index]
            ):
                yield from patterns

    def values(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield the start and end offsets of the full value in each slot, with its matching patterns.

        Values already recognizable by their format, such as seed identifiers and dates, are skipped.
        """
        tokens = TokenizedText(text)
        known_spans = None
        end = 0
        for index, patterns in self._slots(tokens):
            known_spans = known_spans or SpanCoverage(
                [
                    mention
                    for mention in find_mentions(text)
                    if mention.kind or mention.label
                ]
            )
            (_, cue_end), (word_start, word_end) = tokens.spans[index - 1 : index + 1]
            if word_start >= end and not known_spans.touches(word_start, word_end):
                start, end = find_value_span(
                    text, max(cue_end, end, text.rfind(" ", cue_end, word_start) + 1)
                )
                if start < end and not is_non_pii(text[start:end]):
                    yield start, end, patterns

    def _slots(self, tokens: TokenizedText) -> Iterator[tuple[int, list[str]]]:
        if self._last_cues.isdisjoint(tokens.words):
            return
        for index in [
            index
            for index, word in enumerate(tokens.words[:-1], 1)
            if word in self._last_cues
        ]:
            patterns = [
                pattern
                for pattern in tokens.patterns_around(index, index + 1)
                if pattern in self._patterns
            ]
            if patterns and tokens.words[index] not in _SYMBOLS:
                yield index, patterns
