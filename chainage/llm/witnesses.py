"""An append-only binary Merkle tree that builds inclusion proofs incrementally."""

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Each proof step holds the left or the right sibling's digest. Both are null for a node with no sibling.
MERKLE_PROOF_TYPE = "array<struct<left: string, right: string>>"
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


class _Subtree(NamedTuple):
    first: int
    level: int
    digest: str


class IncrementalMerkleTree:
    """A Merkle tree of fixed ``height`` that holds up to ``capacity`` leaf digests, appended left to right.

    Only *open* subtrees are stored: those with no right sibling yet, at most one per level.
    Leaves of an open subtree have proofs up to that subtree's root. When its sibling is complete, the
    proofs in each subtree are extended with the root of the other.
    """

    def __init__(self, capacity: int, height: int):
        self._height = height
        self._count = 0
        self._open: list[_Subtree] = []
        self._steps: list[tuple[str | None, str | None]] = [(None, None)]
        self._step_numbers = np.zeros((capacity, height), np.int32)

    def append(self, digest: str) -> None:
        """Append a leaf digest and merge any subtrees it completes."""
        subtree = _Subtree(self._count, 0, digest)
        self._count += 1
        while self._has_open_sibling(subtree):
            subtree = self._parent(subtree)
        self._open.append(subtree)

    def close(self) -> str:
        """Finalize the tree and return the root digest. Nodes with no sibling are hashed alone."""
        subtree = self._open.pop()
        while subtree.level < self._height:
            subtree = self._parent(subtree)
        return subtree.digest

    def witnesses(self) -> pa.Array:
        """Return each leaf's inclusion proof, one step per level. Steps above an open subtree have null siblings."""
        steps = pa.array(self._steps, _PROOF_STEP_TYPE).take(
            self._step_numbers[: self._count].ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(self._count + 1, dtype=np.int32) * self._height, steps
        )

    def _has_open_sibling(self, subtree: _Subtree) -> bool:
        return bool(self._open) and self._open[-1].level == subtree.level

    def _parent(self, subtree: _Subtree) -> _Subtree:
        if not self._has_open_sibling(subtree):
            return _Subtree(
                subtree.first, subtree.level + 1, _sha256_hex(subtree.digest)
            )
        sibling = self._open.pop()
        self._extend(
            sibling.first, subtree.first, subtree.level, (None, subtree.digest)
        )
        self._extend(subtree.first, self._count, subtree.level, (sibling.digest, None))
        return _Subtree(
            sibling.first,
            subtree.level + 1,
            _sha256_hex(sibling.digest + subtree.digest),
        )

    def _extend(
        self, start: int, stop: int, level: int, step: tuple[str | None, str | None]
    ) -> None:
        self._step_numbers[start:stop, level] = len(self._steps)
        self._steps.append(step)


def _sha256_hex(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()
