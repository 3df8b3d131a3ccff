"""Shared streaming infrastructure: checkpointing, query execution and an idempotent batch log."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainage.sinks.partitioning import DerivedPartition
from chainage.sinks.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that stream the ``source`` table into ``warehouse``, resuming from a checkpoint there."""

    name: str
    source = "refresh_messages"
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``prepare`` output. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class BatchLog:
    """An append-only table that first writes each batch to its own partitions, making replays idempotent.

    Batches rotate through ``slots`` temporary partitions. Once all are used, their rows are compacted into one
    permanent partition. The log therefore grows by one partition per ``slots`` batches, and no row is moved twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        partition_by: Sequence[DerivedPartition] = (),
        slots: int = 64,
    ):
        self._table = warehouse.table(
            name, [*partition_by, "batch_group"], rebalance=bool(partition_by)
        )
        self._slots = slots

    def write(self, df: DataFrame, batch_id: int) -> int:
        full_groups, slot = divmod(batch_id, self._slots)
        if full_groups and not slot:
            self._table.move(
                f"batch_group < 0 AND batch_id < {batch_id:d}",
                "batch_group",
                full_groups - 1,
            )
        tagged_df = df.selectExpr(
            "*", f"{batch_id:d}L AS batch_id", f"{-1 - slot} AS batch_group"
        )
        return self._table.overwrite_partitions(tagged_df)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id", "batch_group")

    def earlier(
        self, df: DataFrame, batch_id: int, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return rows from earlier batches that match the keys in ``df``, reading only the relevant partitions."""
        if batch_id == 0:
            return df.limit(0)
        logged_df = (
            self._table.read_partitions_of(df)
            .filter(f"batch_id < {batch_id:d}")
            .drop("batch_id", "batch_group")
        )
        return logged_df.join(
            df.select(*key_columns).distinct(), list(key_columns), "left_semi"
        )
