"""Vectorized feature hashing of word n-grams using Arrow kernels.

N-gram strings are never materialized. Words are dictionary-encoded, and each n-gram is a pair of codes: one
for its (n-1)-gram prefix and one for its last word. Only distinct pairs are hashed, by incrementally updating
the CRC of the prefix.
"""

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainage.llm.runtime import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: ``crcs`` of the distinct values, ``codes`` in text order, and counts ``per_text``."""

    crcs: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def unpacked(cls, packed: pa.Array, num_buckets: int) -> "Ngrams":
        """Deserialize the output of ``packed``, treating all n-grams in a bucket as one value."""
        (data, offsets), dtype = flatten_binary_array(packed), _bucket_dtype(
            num_buckets
        )
        return cls(
            np.arange(num_buckets),
            data.view(dtype).astype(np.int32),
            np.diff(offsets) // dtype.itemsize,
        )

    def packed(self, num_buckets: int) -> pa.Array:
        """Serialize each text's n-gram bucket ids using the smallest integer type that fits."""
        bucket_ids = (self.crcs % num_buckets).astype(_bucket_dtype(num_buckets))
        return to_binary_array(
            bucket_ids[self.codes], lengths_to_offsets(self.per_text)
        )

    def bucket_counts(self, num_buckets: int) -> np.ndarray:
        """Count the n-grams in each bucket."""
        counts = np.zeros(num_buckets, np.int64)
        np.add.at(
            counts,
            self.crcs % num_buckets,
            np.bincount(self.codes, minlength=len(self.crcs)),
        )
        return counts

    def sums(self, bucket_weights: np.ndarray) -> np.ndarray:
        """Sum ``bucket_weights`` over the n-grams of each text."""
        weights = pc.take(
            pc.take(bucket_weights, self.crcs % len(bucket_weights)), self.codes
        ).to_numpy()
        sums = np.zeros(len(self.per_text), np.int64)
        has_ngrams = self.per_text > 0
        sums[has_ngrams] = np.add.reduceat(
            weights, lengths_to_offsets(self.per_text)[:-1][has_ngrams]
        )
        return sums


class EncodedWords:
    """Dictionary-encoded words of non-null texts.

    A word is a run of letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array):
        # ascii_lower corrupts a sliced array that has been cast, so pass it a copy that starts at offset zero.
        lowercased = pc.ascii_lower(
            to_binary_array(*flatten_binary_array(texts)).view(pa.string())
        )
        token_lists = pc.split_pattern_regex(lowercased.view(pa.binary()), _SEPARATORS)
        tokens = pc.list_flatten(token_lists)
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = pc.dictionary_encode(tokens.filter(is_word))
        self.per_text = np.diff(
            lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
                token_lists.offsets.to_numpy()
            ]
        )
        self._spellings = encoded.dictionary.to_pylist()
        self._codes = encoded.indices.to_numpy()

    def ngrams(self, min_n: int, max_n: int) -> Iterator[Ngrams]:
        """Yield the n-grams for each n from ``min_n`` to ``max_n``, hashed as if their words were joined by spaces."""
        ngrams = Ngrams(
            np.fromiter(map(crc32, self._spellings), np.int64),
            self._codes,
            self.per_text,
        )
        for n in range(1, max_n + 1):
            if n > 1:
                ngrams = self._extended(ngrams, n)
            if n >= min_n:
                yield ngrams

    def _extended(self, prefixes: Ngrams, n: int) -> Ngrams:
        """Build n-grams by pairing each text's ``prefixes``, except the last, with its words after the first ``n - 1``."""
        last_indices = (
            lengths_to_offsets(prefixes.per_text)[1:][prefixes.per_text > 0] - 1
        )
        positions = np.arange(len(self._codes)) - np.repeat(
            lengths_to_offsets(self.per_text)[:-1], self.per_text
        )
        prefix_codes = np.delete(prefixes.codes, last_indices).astype(np.int64)
        word_codes = self._codes[positions >= n - 1]
        pairs = pc.dictionary_encode(pa.array(prefix_codes << 32 | word_codes))
        distinct_pairs = pairs.dictionary.to_numpy()
        crc_inputs = zip(
            prefixes.crcs[distinct_pairs >> 32].tolist(),
            (distinct_pairs & 0xFFFFFFFF).tolist(),
        )
        crcs = np.fromiter(
            (
                crc32(b" " + self._spellings[word_code], crc)
                for crc, word_code in crc_inputs
            ),
            np.int64,
        )
        return Ngrams(
            crcs, pairs.indices.to_numpy(), np.maximum(prefixes.per_text - 1, 0)
        )


def _bucket_dtype(num_buckets: int) -> np.dtype:
    return np.min_scalar_type(num_buckets - 1).newbyteorder("<")
