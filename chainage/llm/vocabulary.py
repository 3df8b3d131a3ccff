"""Byte-level BPE vocabularies, loaded from a tiktoken rank file or a tokenizer JSON file."""

import base64
import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

_NO_MERGE = 1 << 62
# JSON vocabularies encode these bytes as themselves and map all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary: token ``ids``, ranked ``merges`` and ``special`` tokens.

    If ``merges`` is None, any pair whose concatenation is a token can merge, lowest token id first.
    """

    ids: dict[bytes, int]
    merges: dict[tuple[bytes, bytes], int] | None = None
    special: tuple[bytes, ...] = ()

    def __post_init__(self):
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @cached_property
    def digest(self) -> str:
        """A SHA-256 content hash that identifies this vocabulary."""
        return hashlib.sha256(
            repr((self.ids, self.merges, self.special)).encode()
        ).hexdigest()

    def merged(self, piece: bytes) -> tuple[bytes, ...]:
        """Tokenize ``piece`` by applying BPE merges. This is the reference encoding, suitable only for short inputs."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = list(map(self._rank, parts, parts[1:]))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = self._rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self._rank(parts[i], parts[i + 1])
        if len(parts) > 1 and self.merges is None and piece in self.ids:
            raise ValueError(f"no order of merges leads to the token {piece!r}")
        return tuple(parts)

    def _rank(self, left: bytes, right: bytes) -> int:
        if self.merges is None:
            return self.ids.get(left + right, _NO_MERGE)
        return self.merges.get((left, right), _NO_MERGE)


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` or ``.json`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver; executors receive the vocabulary from the driver.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.suffix == ".json":
        return _parse_tokenizer_json(json.loads(path.read_bytes()))
    lines = map(bytes.split, path.read_bytes().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def _parse_tokenizer_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported = [
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        tokenizer["normalizer"] or pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "ignore_merges", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    special_tokens = [token["content"] for token in added_tokens]
    token_bytes = {
        text: text.translate(byte_decoder).encode("latin-1")
        for text in model["vocab"]
        if text not in special_tokens
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        ids={token: model["vocab"][text] for text, token in token_bytes.items()},
        merges={
            (token_bytes[left], token_bytes[right]): rank
            for rank, (left, right) in enumerate(merge_pairs)
        },
        special=tuple(text.encode() for text in special_tokens),
    )
