"""Word splitting on ASCII whitespace, and hashing of sliding word windows (n-grams)."""

import numpy as np
import pyarrow as pa
import xxhash

from chainage.llm.runtime import flatten_binary_array

_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The SplitMix64 increment and multipliers, all odd numbers.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def split_words_sql(text_expr: str) -> str:
    """Return a SQL expression that splits ``text_expr`` into an array of words."""
    return rf"array_remove(split({text_expr}, r'[\x20\x09-\x0D]+'), '')"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


class WordIndex:
    """An index of the words in a batch of texts, numbered consecutively across the batch.

    ``starts`` and ``stops`` are each word's byte offsets in ``data``. The words of text ``i`` have indices
    from ``firsts[i]`` (inclusive) to ``firsts[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_binary_array(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self._latest: dict[tuple[int, int], np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts[1:], np.diff(self.firsts)) - np.arange(len(self))

    def window_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-word window at each word; undefined if it overruns its text.

        Each hash combines the hashes of the window's two halves, which may overlap. The latest result is cached,
        so doubling the length takes a single step.
        """
        if length == 1:
            return self.hashes(seed)
        half_length = (length + 1) // 2
        half_hashes = self._latest.get((half_length, seed))
        if half_hashes is None:
            half_hashes = self.window_hashes(half_length, seed)
        self._latest = {
            (length, seed): mix64(
                half_hashes * _STEP + np.roll(half_hashes, half_length - length)
            )
        }
        return self._latest[length, seed]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words and consuming eight bytes per step."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = (lengths + (seed << 32)).astype(np.uint64) * _STEP
        hashes = mix64(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.stops[i]], seed
            )
        return hashes
