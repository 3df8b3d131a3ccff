"""Streaming jobs that provide operational monitoring of refresh messages."""

from pyspark.sql import DataFrame

from chainage.functions.clock import microseconds_between
from chainage.functions.expressions import aliased_columns
from chainage.keys import PERIOD_KEY
from chainage.plans import messages
from chainage.session import cached
from chainage.sinks.partitioning import (
    DerivedPartition,
    partition_by_hash,
    partition_by_time,
)
from chainage.sinks.warehouse import Warehouse
from chainage.streaming.job import BatchLog, StreamJob

MICROS_PER_SECOND = 1_000_000


class DeadLetters(StreamJob):
    """Stores every delivery that was rejected or whose refresh was reported as permanently failed."""

    name = "dead_letters"

    def __init__(self, warehouse: Warehouse, max_retries: int = messages.MAX_RETRIES):
        super().__init__(warehouse)
        self.max_retries = max_retries
        self._letters = BatchLog(warehouse, self.name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.dead_letters(
            messages.decide_outcomes(
                messages.validate_deliveries(stream_df), self.max_retries
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._letters.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._letters.read()


class MergedRequests(StreamJob):
    """Merges messages into a single request per survey, period and ten-minute tumbling window.

    Routes are stored as rows in a separate table, because a burst of messages can list any number of them.
    """

    name = "merged_requests"
    key = ["routing_key", *PERIOD_KEY, "window_start"]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        time_partition = partition_by_time("window_start", warehouse.partition_days)
        self._requests = warehouse.table(self.name, [time_partition], rebalance=True)
        self._routes = BatchLog(warehouse, f"{self.name}_routes", [time_partition])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Explode to one row per delivery and route, keeping ``job_id`` only on each delivery's first row."""
        windowed_df = messages.filter_accepted(
            messages.validate_deliveries(stream_df)
        ).selectExpr("*", "window(received_at, '10 minutes').start AS window_start")
        exploded_df = windowed_df.selectExpr(
            "*", "posexplode_outer(array_distinct(routes)) AS (place, linkid)"
        )
        return exploded_df.select(
            *self.key,
            "linkid",
            "full_refresh",
            *aliased_columns(job_id="IF(place > 0, NULL, job_id)"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = aliased_columns(
            deliveries="count(job_id)",
            jobs="count(DISTINCT job_id)",
            all_routes="max(linkid IS NULL)",
            route_count="count(DISTINCT linkid)",
            full_refresh="max(full_refresh)",
        )
        with cached(batch_df):
            self._routes.write(batch_df, batch_id)
            combined_df = batch_df.unionByName(
                self._routes.earlier(batch_df, batch_id, self.key)
            )
            self._requests.upsert(
                combined_df.groupBy(*self.key).agg(*agg_exprs), self.key
            )

    def read(self) -> DataFrame:
        return self._requests.read()

    def routes(self) -> DataFrame:
        """Return the routes of each request, one row per route."""
        return (
            self._routes.read()
            .filter("linkid IS NOT NULL")
            .select(*self.key, "linkid")
            .distinct()
        )


class JobStatus(StreamJob):
    """Tracks each refresh job across its retries and redeliveries. The state is one small row per job."""

    name = "job_status"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, max_retries: int = messages.MAX_RETRIES):
        super().__init__(warehouse)
        self.max_retries = max_retries
        # Partition by the day a job was first seen, which never changes; batches mostly touch recent days.
        # Hash buckets split up a backlog whose jobs were all first seen on the same day.
        hash_partition = partition_by_hash("job_id", buckets=warehouse.route_buckets)
        self._jobs = warehouse.table(
            self.name, ["tracked_since_day", hash_partition], rebalance=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        agg_exprs = aliased_columns(
            deliveries="count(*)",
            first_received="min(received_at)",
            max_retry="max(coalesce(retry_count, 0))",
            latest="max(struct(received_at, delivery_id, outcome, reason))",
            ever_done="max(outcome = 'done')",
            tracked_since_day="min(today)",
        )
        outcomes_df = messages.decide_outcomes(
            messages.validate_deliveries(stream_df), self.max_retries
        )
        dated_df = outcomes_df.filter("job_id IS NOT NULL").select(
            "*", *aliased_columns(today="unix_date(current_date())")
        )
        jobs_df = dated_df.groupBy("job_id").agg(*agg_exprs)
        return jobs_df.selectExpr(
            "job_id",
            "deliveries",
            "first_received",
            "latest.received_at AS last_received",
            "max_retry",
            "latest.outcome",
            "latest.reason",
            "ever_done",
            "tracked_since_day",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._jobs.upsert(batch_df, ["job_id"])

    def read(self) -> DataFrame:
        return self._jobs.read().drop("tracked_since_day")


class DeliveryLag(StreamJob):
    """Measures message latency from emission to delivery, per routing key and emission date.

    Stale deliveries exceed ``stale_after_seconds`` (one hour by default). Early deliveries have a negative
    lag, which indicates clock skew on the sender. The state is one row per key and day.
    """

    name = "delivery_lag"
    output_mode = "update"
    key = ["routing_key", "emitted_day"]

    def __init__(self, warehouse: Warehouse, stale_after_seconds: int = 3600):
        super().__init__(warehouse)
        self.stale_after_seconds = stale_after_seconds
        self._days = warehouse.table(
            self.name,
            [DerivedPartition("emitted_year", "year(emitted_day)")],
            rebalance=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lags_df = messages.filter_accepted(
            messages.validate_deliveries(stream_df)
        ).select(
            "routing_key",
            *aliased_columns(
                emitted_day="date(emitted_at)",
                lag=microseconds_between("emitted_at", "received_at"),
            ),
        )
        return lags_df.groupBy(*self.key).agg(
            *aliased_columns(
                deliveries="count(*)",
                mean_lag_s=f"double(sum(CAST(lag AS DECIMAL(20, 0)))) / count(*) / {MICROS_PER_SECOND}",
                max_lag_s=f"max(lag) / {MICROS_PER_SECOND}",
                stale_deliveries=f"count_if(lag > {self.stale_after_seconds * MICROS_PER_SECOND}L)",
                early_deliveries="count_if(lag < 0)",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df, self.key)

    def read(self) -> DataFrame:
        return self._days.read()
