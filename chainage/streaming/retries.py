"""File-based delay queue for deliveries awaiting retry."""

import re
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from chainage.sources.folder import Folder

RELEASED_GLOB = "released-*"

_WAITING_PATTERN = re.compile(r"waiting-(?P<label>.+)-until-(?P<due_ms>\d+)")


class RetryQueue:
    """A delay queue that stores each retry batch in a subfolder whose name encodes its due time.

    Batches are enqueued and released by atomic rename, so each survives a crash at any point and
    enters the stream of ``RELEASED_GLOB`` folders exactly once.
    """

    def __init__(self, folder: Folder, clock: Callable[[], float] = time.time):
        self.folder = folder
        self.clock = clock
        self._renaming = threading.Lock()

    def add(self, label: str, deliveries_df: DataFrame, backoff_ms: int) -> None:
        """Enqueue ``deliveries_df`` with a delay of ``backoff_ms``, unless this ``label`` was already added."""
        with self._renaming:
            if self.folder.has(f"released-{label}") or label in (
                match["label"] for match in self._waiting()
            ):
                return
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        deliveries_df.write.parquet(f"{self.folder.path}/{temp_dir}")
        self.folder.rename(
            temp_dir, f"waiting-{label}-until-{round(1000 * self.clock()) + backoff_ms}"
        )

    def release_due(self, coalesce_seconds: float = 0) -> None:
        """Release due batches, but only once every batch within ``coalesce_seconds`` of the earliest is due."""
        with self._renaming:
            if coalesce_seconds and self.seconds_to_next(coalesce_seconds):
                return
            for match in self._waiting():
                if int(match["due_ms"]) <= 1000 * self.clock():
                    self.folder.rename(match[0], f"released-{match['label']}")

    def seconds_to_next(self, coalesce_seconds: float = 0) -> float | None:
        """Return seconds until all batches within ``coalesce_seconds`` of the earliest are due; ``None`` if empty."""
        due_times = sorted(int(match["due_ms"]) / 1000 for match in self._waiting())
        return max(
            (
                max(due - self.clock(), 0)
                for due in due_times
                if due <= due_times[0] + coalesce_seconds
            ),
            default=None,
        )

    def _waiting(self) -> list[re.Match]:
        return [
            _WAITING_PATTERN.fullmatch(name) for name in self.folder.names("waiting-*")
        ]
