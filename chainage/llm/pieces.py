r"""BPE pre-tokenisation: split texts into pieces whose boundaries merges cannot cross.

The pieces are the matches of the standard byte-level BPE regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a piece starts at a character depends on at most four preceding characters and one following character.
The splitter is therefore a finite-state machine whose state is that window, and it can be vectorised over all
positions.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainage.llm.runtime import to_binary_array

_OTHER, _LETTER, _NUMBER, _BLANK, _WHITE, _EDGE = np.arange(6, dtype=np.uint8)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Code points with the Unicode White_Space property, excluding the ASCII space (U+0020).
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def mark_piece_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the last byte of each piece, for the UTF-8 texts delimited by ``offsets`` in ``data``."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_char_start = np.append(_is_lead_byte(data), True)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[is_char_start] = _mark_piece_starts(
        code_points, begins_text=is_boundary[is_char_start]
    )
    return is_boundary[1:]


def _mark_piece_starts(code_points: np.ndarray, begins_text: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a piece. Like ``begins_text``, it has one extra element for the end."""
    char_classes = _build_char_class_table()[code_points]
    prev_classes = np.where(begins_text[:-1], _EDGE, np.roll(char_classes, 1))
    next_classes = np.where(begins_text[1:], _EDGE, np.roll(char_classes, -1))
    # The last whitespace character before a word is split from its run, and prefixes the word if it is a space.
    is_whitespace_start = (char_classes >= _BLANK) & (
        (prev_classes < _BLANK) | (next_classes < _BLANK)
    )
    is_word_start = (
        (char_classes < _BLANK)
        & (char_classes != prev_classes)
        & (prev_classes != _BLANK)
    )
    is_piece_start = np.append(is_whitespace_start | is_word_start, True) | begins_text

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~begins_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return is_piece_start


def _is_lead_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(_is_lead_byte(data)), len(data))
    ).cast(pa.string())
    char_classes = np.full(len(code_points), _OTHER)
    char_classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = _LETTER
    char_classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        _NUMBER
    )
    char_classes[_WHITE_SPACE] = _WHITE
    char_classes[ord(" ")] = _BLANK
    return char_classes
