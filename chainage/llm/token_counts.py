"""Count tokens without materializing them, using a prefix scan over per-chunk state maps.

Each transition of the tokenizer's transducer is annotated with the number of tokens it emits.
Texts are split into fixed-size chunks, ignoring word and character boundaries, and all chunks are processed
in parallel. A chunk's entry state is not known in advance, so its result is a *state map* from
entry state to exit state and token count. Map composition is associative, so a
parallel prefix scan gives the cumulative count at the end of each chunk (Ladner and Fischer, JACM 1980).

The transducer resets at the end of each pre-tokenized piece. Regardless of the number of states, a map can
therefore be stored as its *head* (the bytes up to the first piece boundary) plus the constant result of the rest.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainage.llm.pieces import mark_piece_ends
from chainage.llm.runtime import flatten_binary_array, map_texts, lengths_to_offsets
from chainage.llm.transducer import START, BroadcastVocabulary, Transducer
from chainage.llm.vocabulary import Vocabulary

CHUNK_BYTES = 160

# When ``settled`` is false, the span lies within a single piece and the head covers all of it.
STATE_MAP_DTYPE = np.dtype(
    [
        ("head_start", np.int64),
        ("head_stop", np.int64),
        ("count", np.int64),
        ("exit", np.int32),
        ("settled", bool),
    ]
)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes`` and ``n_tokens`` for each row. Each special token counts as one.

    Null or empty text has zero tokens, and long texts are never truncated. Rows are counted independently,
    including duplicates and rows without an id. Empty input gives empty output; other columns are ignored.
    """
    broadcast_vocab = BroadcastVocabulary(docs.sparkSession, vocabulary)
    special_tokens = vocabulary.special

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return count_batch_tokens(
            broadcast_vocab.transducer(), texts, special_tokens, chunk_bytes
        )

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long", keep)


def count_batch_tokens(
    transducer: Transducer,
    texts: pa.Array,
    special_tokens: Sequence[bytes] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte and token counts of each text, using a single scan over all chunks in the batch."""
    data, offsets = flatten_binary_array(texts)
    special_starts, special_stops = _find_special_spans(
        data.tobytes(), offsets, special_tokens
    )
    segment_bounds = np.concatenate([offsets, special_starts, special_stops])
    grid = np.arange(0, len(data), chunk_bytes)
    outside_special = np.searchsorted(special_starts, grid) == np.searchsorted(
        special_stops, grid
    )
    chunk_bounds = np.union1d(segment_bounds, grid[outside_special])

    chunks = ChunkStateMaps(transducer, data, mark_piece_ends(data, segment_bounds))
    maps = chunks.state_maps(chunk_bounds[:-1], chunk_bounds[1:])
    maps["count"][np.searchsorted(chunk_bounds, special_starts)] = 1
    cumulative_counts = np.append(0, prefix_scan(maps, chunks.compose)["count"])
    return np.diff(offsets), np.diff(
        cumulative_counts[np.searchsorted(chunk_bounds, offsets)]
    )


def prefix_scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive scan of ``items`` with an associative ``combine``, in O(log n) vectorized steps."""
    scanned = items.copy()
    if len(items) > 1:
        scanned[1::2] = prefix_scan(combine(items[:-1:2], items[1::2]), combine)
        scanned[2::2] = combine(scanned[1:-1:2], items[2::2])
    return scanned


@dataclass(frozen=True)
class ChunkStateMaps:
    """Builds and composes state maps for spans of ``data``. ``ends`` marks the last byte of each piece."""

    transducer: Transducer
    data: np.ndarray
    ends: np.ndarray

    def state_maps(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each chunk's state map independently of the preceding chunk's exit state."""
        piece_starts = np.flatnonzero(np.append(True, self.ends))
        next_piece_starts = piece_starts[np.searchsorted(piece_starts, starts)]
        maps = np.empty(len(starts), STATE_MAP_DTYPE)
        maps["head_start"], maps["head_stop"] = starts, np.minimum(
            next_piece_starts, stops
        )
        maps["settled"] = next_piece_starts <= stops
        maps["count"], maps["exit"] = self._read(
            maps["head_stop"], stops, np.full(len(starts), START)
        )
        return maps

    def compose(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compose each ``left`` map with the ``right`` map of the span that immediately follows it."""
        composed = right.copy()
        left_settled = left["settled"]
        composed["head_start"] = left["head_start"]
        left = left[left_settled]
        right = right[left_settled]
        head_counts, head_exits = self._read(
            right["head_start"], right["head_stop"], left["exit"]
        )
        composed["head_stop"][left_settled] = left["head_stop"]
        composed["count"][left_settled] += left["count"] + head_counts
        composed["exit"][left_settled] = np.where(
            right["settled"], right["exit"], head_exits
        )
        composed["settled"] |= left_settled
        return composed

    def _read(
        self, starts: np.ndarray, stops: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        moves, exit_states = self.transducer.run(
            self.data, self.ends, starts, stops, states
        )
        return (
            np.diff(
                lengths_to_offsets(self.transducer.counts(moves))[
                    lengths_to_offsets(stops - starts)
                ]
            ),
            exit_states,
        )


def _find_special_spans(
    data: bytes, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the start and stop offsets of special tokens within each text, using leftmost-longest matching."""
    spans = []
    if any(token in data for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T
