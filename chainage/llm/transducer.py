"""BPE merges compiled lazily into a deterministic finite-state transducer.

A state is the buffer of bytes that have been read but whose tokens could still change. For any continuation,
the token covering the next byte starts at a position where the rest of the buffer is a prefix of some token,
and the text before that position is encoded as if it ended there. These positions are the branches of
a non-deterministic automaton. Tokens shared by all branches are final, so a transition emits
them and buffers the rest. The buffer size is bounded by the vocabulary, not by the text (Berglund and
van der Merwe, NCMA 2023). The buffer is flushed at the end of each piece.

The full automaton would be very large, but a corpus reaches only a small part of it. Transitions are therefore
determinized on first use, and each worker caches them in a bounded table.
"""

from functools import lru_cache
from os.path import commonprefix

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from chainage.llm.runtime import lengths_to_offsets, concat_ranges
from chainage.llm.vocabulary import Vocabulary

START = 0
MAX_TRANSITIONS = 1_500_000

# Below this many lanes, a scalar loop is faster than a vectorized step.
_FEW_LANES = 16


class Transducer:
    """A lazily built transducer for a vocabulary.

    Transition ids start at 1 and are stored in a two-level table indexed by a byte's high and low nibble, which
    keeps the table small for states with few transitions. Each transition is annotated with the tokens it emits.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merged = lru_cache(1 << 14)(vocabulary.merged)
        self._token_starts = {
            token[:length]
            for token in vocabulary.ids
            for length in range(1, len(token))
        }
        self._held, self._states = [b""], {b"": START}
        self._by_high = np.zeros(16, np.int32)
        self._by_low = np.zeros(16, np.int32)
        self._low_rows = 1
        self._tokens = np.zeros(0, np.int32)
        self._token_count = 0
        # Indexed by move, defined as 2 * transition id, plus 1 if the byte ends a piece.
        self._targets = np.zeros(2, np.int32)
        self._counts = np.zeros(2, np.int16)
        self._first_tokens = np.zeros(1, np.int32)
        self.transitions = 0

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._held))

    def run(
        self,
        data: np.ndarray,
        piece_ends: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process the lanes ``data[starts[i]:stops[i]]`` in lockstep, starting lane ``i`` in ``states[i]``.

        ``piece_ends`` marks the last byte of each piece. Returns the move for each byte, concatenated in lane
        order, and the exit state of each lane.
        """
        lengths = stops - starts
        order = np.argsort(-lengths)
        offsets = lengths_to_offsets(lengths)
        moves = np.empty(offsets[-1], np.int32)
        read_offsets = starts[order]
        write_offsets = offsets[order]
        lane_states = states[order].astype(np.int32)
        lengths = lengths[order]
        vector_steps = lengths[_FEW_LANES] if len(lengths) > _FEW_LANES else 0
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(vector_steps))
        ):
            positions = read_offsets[:n_active] + step
            new_moves = 2 * self._transitions(
                lane_states[:n_active], data.take(positions)
            ) + piece_ends.take(positions)
            moves[write_offsets[:n_active] + step] = new_moves
            lane_states[:n_active] = self._targets.take(new_moves)
        for lane in np.flatnonzero(lengths > vector_steps):
            tail = slice(
                read_offsets[lane] + vector_steps, read_offsets[lane] + lengths[lane]
            )
            new_moves = self._walk(
                int(lane_states[lane]), data[tail].tobytes(), piece_ends[tail].tobytes()
            )
            moves[
                write_offsets[lane] + vector_steps : write_offsets[lane] + lengths[lane]
            ] = new_moves
            lane_states[lane] = self._targets[new_moves[-1]]
        return moves, lane_states[np.argsort(order)]

    def counts(self, moves: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by each move."""
        return self._counts.take(moves)

    def tokens(self, moves: np.ndarray) -> np.ndarray:
        """Return the token ids emitted by ``moves``, in order."""
        moves = moves[self.counts(moves) > 0]
        return self._tokens.take(
            concat_ranges(self._first_tokens.take(moves >> 1), self.counts(moves))
        )

    def _transitions(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        transition_ids = self._by_low.take(
            16 * self._by_high.take(16 * states + (data >> 4)) + (data & 15)
        )
        if not transition_ids.all():
            misses = np.flatnonzero(transition_ids == 0)
            transition_ids[misses] = list(
                map(self._transition, states[misses].tolist(), data[misses].tolist())
            )
        return transition_ids

    def _walk(self, state: int, data: bytes, piece_ends: bytes) -> np.ndarray:
        moves = np.empty(len(data), np.int32)
        for i, (byte, is_piece_end) in enumerate(zip(data, piece_ends)):
            moves[i] = move = 2 * self._transition(state, byte) + is_piece_end
            state = self._targets.item(move)
        return moves

    def _transition(self, state: int, byte: int) -> int:
        high_index = 16 * state + (byte >> 4)
        if not self._by_high.item(high_index):
            self._by_high[high_index] = self._low_rows
            self._low_rows += 1
            self._by_low = _ensure_capacity(self._by_low, 16 * self._low_rows)
        low_index = 16 * self._by_high.item(high_index) + (byte & 15)
        if not self._by_low.item(low_index):
            self._by_low[low_index] = self._determinise(
                self._held[state] + bytes([byte])
            )
        return self._by_low.item(low_index)

    def _determinise(self, buffer: bytes) -> int:
        """Add the transition that consumes the last byte of ``buffer`` and return its id."""
        tokens = final_tokens = self._merged(buffer)
        for pos in range(len(buffer)):
            if final_tokens and buffer[pos:] in self._token_starts:
                final_tokens = commonprefix([final_tokens, self._merged(buffer[:pos])])
        self.transitions = transition_id = self.transitions + 1
        token_offset, self._token_count = self._token_count, self._token_count + len(
            tokens
        )
        self._tokens = _ensure_capacity(self._tokens, self._token_count)
        self._tokens[token_offset : self._token_count] = [
            self._vocabulary.ids[token] for token in tokens
        ]
        self._first_tokens = _ensure_capacity(self._first_tokens, transition_id + 1)
        self._targets = _ensure_capacity(self._targets, 2 * transition_id + 2)
        self._counts = _ensure_capacity(self._counts, 2 * transition_id + 2)
        self._first_tokens[transition_id] = token_offset
        self._targets[2 * transition_id] = self._state(
            buffer[sum(map(len, final_tokens)) :]
        )
        self._counts[2 * transition_id], self._counts[2 * transition_id + 1] = len(
            final_tokens
        ), len(tokens)
        return transition_id

    def _state(self, buffer: bytes) -> int:
        state = self._states.setdefault(buffer, len(self._held))
        if state == len(self._held):
            self._held.append(buffer)
            self._by_high = _ensure_capacity(self._by_high, 16 * len(self._held))
        return state


def _ensure_capacity(values: np.ndarray, size: int) -> np.ndarray:
    return (
        values
        if size <= len(values)
        else np.append(values, np.zeros(size + size // 4 - len(values), values.dtype))
    )


class BroadcastVocabulary:
    """A vocabulary broadcast to the executors. Each worker caches its transducer across tasks."""

    _latest: dict[str, Transducer] = {}

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._digest = vocabulary.digest
        self._broadcast: Broadcast[Vocabulary] = spark.sparkContext.broadcast(
            vocabulary
        )

    def transducer(self) -> Transducer:
        """Return this worker's cached transducer, resetting it if it exceeds ``MAX_TRANSITIONS``."""
        cached = self._latest.get(self._digest)
        if cached is None or cached.transitions > MAX_TRANSITIONS:
            self._latest.clear()
            self._latest[self._digest] = Transducer(self._broadcast.value)
        return self._latest[self._digest]
