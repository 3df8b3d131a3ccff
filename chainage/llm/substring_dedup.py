"""Corpus-wide substring deduplication using prefix doubling.

A window can only be a duplicate if both of its halves are. Short windows are therefore counted first, and
a window of twice the length becomes a candidate only where two duplicated windows are adjacent:
5 words, then 10, then 20. A span of text is pruned at the first level where it has no remaining
candidates. Longer duplicates are covered by overlapping full-length windows and need no extra level.

The shorter levels use short hash keys, since a collision only keeps a candidate for one more level. The
few windows that reach full length are compared by fingerprints of more than 96 bits.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainage.functions.expressions import aliased_columns, quoted
from chainage.llm.census import DocumentBlock, BlockedCorpus
from chainage.llm.documents import select_with_updated_text
from chainage.llm.runtime import TEXT_SQL, lengths_to_offsets
from chainage.llm.words import WordIndex

WINDOW_WORDS = 20
MIN_LEVEL_LENGTH = 5


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` per row.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either in a
    document with a smaller id or in the same document. Windows are matched against the original input. Each
    removed run of words is dropped with its trailing whitespace; all other text is unchanged.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last.
    Rows with the same id are ordered by a hash of id and text, and only one row in a set of duplicates keeps
    its passages. Empty input gives empty output, and other columns are ignored.
    """
    return _dedup_rows(
        docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT_SQL)),
        window,
        block_bytes,
    )


def remove_duplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Apply ``dedup_substrings`` to the text of ``docs``, preserving all rows and columns.

    A fully duplicated document is kept with empty text, and null text stays null.
    """
    passthrough_aliases = {
        name: f"carried_{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    input_df = docs.select(
        *aliased_columns(
            doc_id="bigint(doc_id)", text=TEXT_SQL, has_text="text IS NOT NULL"
        ),
        *(
            F.col(quoted(name)).alias(alias)
            for name, alias in passthrough_aliases.items()
        ),
    )
    output_exprs = {
        name: passthrough_aliases.get(name, "IF(has_text, kept_text, NULL)")
        for name in docs.columns
    }
    return select_with_updated_text(
        _dedup_rows(input_df, window, block_bytes),
        output_exprs,
        changed="n_removed > 0",
    )


def level_lengths(window: int) -> list[int]:
    """Return the window length per level. Each doubles the previous one, minus one if needed to reach ``window``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    return (
        [window]
        if window <= MIN_LEVEL_LENGTH
        else [*level_lengths((window + 1) // 2), window]
    )


def _dedup_rows(df: DataFrame, window: int, block_bytes: int) -> DataFrame:
    lengths = level_lengths(window)
    *short_levels, last_level = map(_WindowLevel, lengths, [None, *lengths])
    corpus = BlockedCorpus(df, block_bytes)
    responses = None
    for level in short_levels:
        responses = corpus.frequencies(level.count_candidates, responses)
    responses = corpus.precedences(last_level.claim_candidates, responses)
    result_schema = StructType.fromDDL("n_words long, n_removed long, kept_text string")
    schema = StructType([*df.drop("text").schema.fields, *result_schema.fields])
    return corpus.visit(
        partial(_dedup_block, window=window, layout=to_arrow_schema(schema)),
        schema,
        responses,
    )


@dataclass(frozen=True)
class _WindowLevel:
    """One doubling level: windows of ``length`` words, built from duplicated windows of ``half`` words."""

    length: int
    half: int | None

    def count_candidates(self, block: DocumentBlock) -> pa.Table:
        """Build the frequency requests that determine which of this level's candidates are duplicated."""
        words = _words(block)
        candidates = self._candidates(block, words)
        keys, counts = np.unique(
            _hash_candidates(words, candidates, self.length), return_counts=True
        )
        return block.ask_frequency(keys, counts, memo=np.packbits(candidates).tobytes())

    def claim_candidates(self, block: DocumentBlock) -> pa.Table:
        """Build requests to check whether another block precedes this block's first occurrence of each candidate."""
        words = _words(block)
        candidates = self._candidates(block, words)
        starts, keys, check_hashes = _first_occurrences(words, candidates, self.length)
        doc_indices = np.searchsorted(words.firsts, starts, "right") - 1
        return block.ask_precedence(
            keys, check_hashes, doc_indices, memo=np.packbits(candidates).tobytes()
        )

    def _candidates(self, block: DocumentBlock, words: WordIndex) -> np.ndarray:
        in_bounds = words.remaining() >= self.length
        if self.half is None:
            return in_bounds
        is_duplicate = _load_candidate_mask(block, words)
        _, key_indices = np.unique(
            _hash_candidates(words, is_duplicate, self.half), return_inverse=True
        )
        is_duplicate[np.flatnonzero(is_duplicate)] = block.answers()[key_indices] > 0
        return in_bounds & is_duplicate & np.roll(is_duplicate, self.half - self.length)


def _words(block: DocumentBlock) -> WordIndex:
    return WordIndex(block.docs["text"].combine_chunks())


def _load_candidate_mask(block: DocumentBlock, words: WordIndex) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(block.memo(), np.uint8), count=len(words)
    ).astype(bool)


def _hash_candidates(
    words: WordIndex, candidates: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    return (
        words.window_hashes(length, seed)[candidates]
        if candidates.any()
        else np.empty(0, np.uint64)
    )


def _first_occurrences(
    words: WordIndex, candidates: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each distinct candidate's first position and both fingerprint halves, sorted by fingerprint."""
    keys = _hash_candidates(words, candidates, length)
    check_hashes = _hash_candidates(words, candidates, length, seed=1)
    order = np.lexsort((check_hashes, keys))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(keys[order]) != 0) | (np.diff(check_hashes[order]) != 0)
    first_indices = order[is_first]
    return (
        np.flatnonzero(candidates)[first_indices],
        keys[first_indices],
        check_hashes[first_indices],
    )


def _dedup_block(block: DocumentBlock, window: int, layout: pa.Schema) -> pa.Table:
    words = _words(block)
    is_duplicate = _load_candidate_mask(block, words)
    first_starts, _, _ = _first_occurrences(words, is_duplicate, window)
    is_duplicate[first_starts] = block.answers()
    duplicate_cumsum = lengths_to_offsets(is_duplicate)
    remove_mask = (
        duplicate_cumsum[1:]
        > duplicate_cumsum[np.maximum(np.arange(len(words)) + 1 - window, 0)]
    )
    n_removed = np.diff(lengths_to_offsets(remove_mask)[words.firsts])
    texts = block.docs["text"].cast(pa.binary()).to_pylist()
    for doc_index in np.flatnonzero(n_removed):
        texts[doc_index] = _remove_words(words, doc_index, remove_mask)
    return (
        block.docs.drop_columns(["text", "lot", "block"])
        .append_column("n_words", pa.array(np.diff(words.firsts)))
        .append_column("n_removed", pa.array(n_removed))
        .append_column("kept_text", pa.array(texts, pa.string()))
        .cast(layout)
    )


def _remove_words(words: WordIndex, doc_index: int, remove_mask: np.ndarray) -> bytes:
    """Return a document's text without the masked words, by splitting where the mask flips and keeping alternate spans."""
    doc_slice = slice(words.firsts[doc_index], words.firsts[doc_index + 1])
    flip_offsets = words.starts[doc_slice][
        np.diff(remove_mask[doc_slice], prepend=False)
    ]
    boundaries = [words.offsets[doc_index], *flip_offsets, words.offsets[doc_index + 1]]
    return b"".join(
        words.data[start:stop].tobytes()
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
