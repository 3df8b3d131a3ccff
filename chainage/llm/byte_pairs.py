"""Byte-level BPE: encoding with a lazily determinised transducer, and streaming decoding.

Token ids are stored as packed little-endian unsigned 32-bit integers, the format that training jobs
memory-map. Encoding and decoding both work row by row and require no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainage.llm.pieces import mark_piece_ends
from chainage.llm.runtime import (
    to_binary_array,
    flatten_binary_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from chainage.llm.transducer import START, BroadcastVocabulary, Transducer
from chainage.llm.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")

_LANE_BYTES = 128
_TOKENS_PER_CHUNK = 4096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``n_tokens`` and ``ids``.

    Special-token strings are treated as ordinary text. Null or empty text produces no tokens, and long text is
    never truncated. Rows are encoded independently, including duplicates and rows without an id. Empty input
    produces empty output, and other columns are ignored.
    """
    broadcast_vocab = BroadcastVocabulary(docs.sparkSession, vocabulary)
    return map_texts(
        docs,
        lambda texts: encode_texts(broadcast_vocab.transducer(), texts),
        "n_tokens long, ids binary",
        keep,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``ids`` of each row, returning the ``keep`` columns and ``text``.

    Null ids decode to an empty string, and trailing bytes that do not form a complete id are ignored. Unknown
    ids and invalid UTF-8 from truncated sequences are replaced with U+FFFD.
    """
    byte_table = TokenByteTable(vocabulary)
    return map_texts(
        encoded_df,
        lambda ids: [byte_table.texts(ids)],
        "text string",
        keep,
        source="coalesce(ids, X'')",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single pass, returning the ``encode`` columns and the decoded ``text``."""
    broadcast_vocab = BroadcastVocabulary(docs.sparkSession, vocabulary)
    byte_table = TokenByteTable(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list:
        token_counts, ids = encode_texts(broadcast_vocab.transducer(), texts)
        return [token_counts, ids, byte_table.texts(ids)]

    return map_texts(
        docs, encode_and_decode, "n_tokens long, ids binary, text string", keep
    )


def encode_texts(
    transducer: Transducer, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the token count and ids of each text. Input is split at piece boundaries into vectorized lanes."""
    data, offsets = flatten_binary_array(texts)
    is_piece_end = mark_piece_ends(data, offsets)
    piece_starts = np.flatnonzero(np.roll(is_piece_end, 1))
    lane_offsets = np.append(
        piece_starts[np.diff(piece_starts // _LANE_BYTES, prepend=-1) > 0], len(data)
    )
    transitions, _ = transducer.run(
        data,
        is_piece_end,
        lane_offsets[:-1],
        lane_offsets[1:],
        np.full(len(lane_offsets) - 1, START),
    )
    token_offsets = lengths_to_offsets(transducer.counts(transitions))[offsets]
    return np.diff(token_offsets), to_binary_array(
        transducer.tokens(transitions).astype(TOKEN_ID_DTYPE), token_offsets
    )


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    Its state is the number of continuation bytes still expected and the buffered bytes of the incomplete
    character. UTF-8 is self-synchronizing, so only the last three bytes need to be scanned.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete trailing character."""
        data = self._unfinished + data
        bytes_needed, lead_index = 0, 0
        for i in range(max(len(data) - 3, 0), len(data)):
            if 0x80 <= data[i] < 0xC0:
                bytes_needed = max(bytes_needed - 1, 0)
            else:
                bytes_needed = (data[i] >= 0xC0) + (data[i] >= 0xE0) + (data[i] >= 0xF0)
                lead_index = i
        complete_length = lead_index if bytes_needed else len(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer and reset the decoder for reuse. An incomplete character is returned as U+FFFD."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


class TokenByteTable:
    """Lookup table from token id to bytes for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {token_id: token for token, token_id in vocabulary.ids.items()}
        tokens = [
            id_to_token.get(token_id, _REPLACEMENT_BYTES)
            for token_id in range(max(id_to_token) + 2)
        ]
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(token) for token in tokens], np.int32)
        self._starts = lengths_to_offsets(self._lengths)[:-1].astype(np.int32)

    def spell(self, ids: np.ndarray) -> bytes:
        """Return the concatenated bytes of ``ids``, which may end in the middle of a character."""
        ids = np.minimum(ids, len(self._lengths) - 1)
        return self._data.take(
            concat_ranges(self._starts.take(ids), self._lengths.take(ids))
        ).tobytes()

    def texts(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of ids, streaming a bounded number of tokens at a time."""
        decoder, texts = Utf8StreamDecoder(), []
        for packed in packed_ids.to_pylist():
            ids = np.frombuffer(
                packed, TOKEN_ID_DTYPE, count=len(packed) // TOKEN_ID_DTYPE.itemsize
            )
            chunks = (
                ids[start : start + _TOKENS_PER_CHUNK]
                for start in range(0, len(ids), _TOKENS_PER_CHUNK)
            )
            texts.append(
                "".join(decoder.feed(self.spell(chunk)) for chunk in chunks)
                + decoder.close()
            )
        return pa.array(texts, pa.string())
