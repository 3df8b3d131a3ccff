"""Process refresh messages, retrying transient failures and dead-lettering permanent ones."""

import logging
import threading
import time
from abc import abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainage.plans import messages
from chainage.session import cached, collect_bounded, run_concurrently
from chainage.sinks.warehouse import Warehouse
from chainage.sources.folder import Folder
from chainage.streaming.job import BatchLog, StreamJob
from chainage.streaming.retries import RELEASED_GLOB, RetryQueue

log = logging.getLogger(__name__)

# Warehouse directory that receives resent dead letters. Every worker reads it.
RESENT_TABLE = "resent_messages"

_RELEASE_INTERVAL_SECONDS = 0.2
_POLL_INTERVAL_SECONDS = 1.0


class Worker(StreamJob):
    """Validates deliveries, processes the accepted ones, and records the outcome of every attempt.

    After a transient failure, a delivery is requeued on the worker's own stream with an incremented
    ``retry_count`` once its backoff has elapsed on ``clock``. Backoffs never block a batch. A retry
    keeps its ``delivery_id`` and uses its due time as ``received_at``.
    """

    routing_keys: Collection[str] = messages.ROUTING_KEYS
    # During catch-up, retries due within this window of each other share a batch. None is released early.
    gather_seconds: float = 0

    def __init__(
        self,
        warehouse: Warehouse,
        max_retries: int = messages.MAX_RETRIES,
        clock: Callable[[], float] = time.time,
        pause: Callable[[float], None] = time.sleep,
    ):
        super().__init__(warehouse)
        self.max_retries = max_retries
        self.pause = pause
        self._attempts = BatchLog(warehouse, f"{self.name}_attempts")
        self._dead_letters = BatchLog(warehouse, f"{self.name}_dead_letters")
        self._retries = RetryQueue(
            Folder(warehouse.spark, warehouse.path(f"{self.name}_retries")), clock
        )

    @abstractmethod
    def handle(self, requests: DataFrame) -> DataFrame:
        """Process the accepted ``requests`` and return them with result columns added.

        The result columns are ``run_ok``, ``run_count`` and ``run_error``, as expected by
        ``messages.decide_outcomes``, plus ``run_detail``, which describes a failure.
        """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union and validate new, retried and resent deliveries, dropping valid ones routed to other workers."""
        incoming_df = stream.select(*messages.ENVELOPE_COLUMNS)
        path_glob = self.warehouse.path(
            f"{{{self.name}_retries,{RESENT_TABLE}}}/{RELEASED_GLOB}"
        )
        requeued_df = (
            self.warehouse.spark.readStream.schema(incoming_df.schema)
            .option("maxFileAge", "36500d")
            .parquet(path_glob)
        )
        validated_df = messages.validate_deliveries(incoming_df.union(requeued_df))
        return validated_df.filter(
            F.expr("reason IS NOT NULL")
            | validated_df["routing_key"].isin(list(self.routing_keys))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handled_df = self.handle(messages.filter_accepted(batch))
            results_df = handled_df.unionByName(
                batch.filter("reason IS NOT NULL"), allowMissingColumns=True
            )
            outcomes_df = messages.decide_outcomes(results_df, self.max_retries)
            with cached(
                outcomes_df.withColumn("detail", F.coalesce("run_detail", "detail"))
            ) as outcomes_df:
                self._record(outcomes_df, batch_id)
                self._redeliver(outcomes_df.filter("outcome = 'retry'"), batch_id)

    def read(self) -> DataFrame:
        """Return all recorded attempts and their outcomes."""
        return self._attempts.read()

    def dead_letters(self) -> DataFrame:
        """Return the deliveries that were rejected or failed permanently."""
        return self._dead_letters.read()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. With a trigger interval, each retry runs in the first batch after it is due."""
        self._retries.release_due()
        query = super().start(stream, every)
        if every:
            threading.Thread(
                target=self._release_while_active, args=[query], daemon=True
            ).start()
        return query

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending deliveries and their retries until each completes or is dead-lettered."""
        while True:
            self._retries.release_due(self.gather_seconds)
            super().start(stream).awaitTermination()
            wait_seconds = self._retries.seconds_to_next(self.gather_seconds)
            if wait_seconds is None:
                return self.read()
            self.pause(min(wait_seconds, _POLL_INTERVAL_SECONDS))

    def _release_while_active(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self._retries.release_due()
            except Exception:
                log.exception("retries could not be released, and stay in their queue")
            time.sleep(_RELEASE_INTERVAL_SECONDS)

    def _record(self, outcomes_df: DataFrame, batch_id: int) -> None:
        context_columns = [
            "job_id",
            "routing_key",
            "survey_year",
            "semester",
            "retry_count",
            "received_at",
            "detail",
            "body",
        ]
        log_writes = [
            (
                self._attempts,
                outcomes_df.select(*messages.OUTCOME_COLUMNS, *context_columns),
            ),
            (self._dead_letters, messages.dead_letters(outcomes_df)),
        ]
        run_concurrently(
            self.warehouse.spark,
            lambda entry: entry[0].write(entry[1], batch_id),
            log_writes,
        )

    def _redeliver(self, retries_df: DataFrame, batch_id: int) -> None:
        """Enqueue a batch's retries, grouped by backoff duration. Idempotent if the batch is replayed."""
        next_attempts_df = retries_df.withColumns(
            {
                "received_at": retries_df["due_at"],
                "retry_count": retries_df["next_retry"],
            }
        )
        for (backoff_ms,) in collect_bounded(
            retries_df.select("backoff_ms").distinct(), self.max_retries, "backoffs"
        ):
            pending_df = next_attempts_df.filter(
                next_attempts_df["backoff_ms"] == backoff_ms
            ).select(*messages.ENVELOPE_COLUMNS)
            self._retries.add(
                f"batch-{batch_id:09d}-backoff-{backoff_ms}", pending_df, backoff_ms
            )
