"""Streaming jobs that maintain tables from uploaded traffic counts and roughness readings.

These streams are as large as the surveys and their state never expires, so it is kept in
partitioned tables instead of Spark's state store. Each batch reads and rewrites only the
affected partitions.
"""

from pyspark.sql import DataFrame

from chainage.functions.clock import (
    COUNT_EPOCH_MINUTE,
    MINUTES_PER_HOUR,
    HAS_ROUTE_AND_TIME,
    MINUTES_PER_QUARTER_HOUR,
    epoch_minute_to_timestamp,
)
from chainage.functions.codes import HEAVY_VEHICLES, LIGHT_VEHICLES
from chainage.functions.expressions import sum_columns, aliased_columns
from chainage.keys import LANE_START_KEY, PERIOD_KEY
from chainage.operators.ordered import BLOCK_SIZE, label_islands
from chainage.operators.ranking import first_per_group
from chainage.session import cached
from chainage.sinks.partitioning import (
    partition_by_hash,
    partition_by_route,
    partition_by_time,
)
from chainage.sinks.warehouse import Warehouse
from chainage.streaming.job import BatchLog, StreamJob


class HourlyTraffic(StreamJob):
    """Aggregates light and heavy vehicle counts per route and clock hour, deduplicating re-uploaded rows.

    Each hour affected by a batch is recomputed from all distinct rows received for it so far.
    """

    name = "hourly_traffic"
    source = "traffic_counts"
    key = ["linkid", "hour_start"]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        partition_by = [
            partition_by_time("hour_start", warehouse.partition_days),
            partition_by_route(warehouse.route_buckets),
        ]
        self._hours = warehouse.table(self.name, partition_by, rebalance=True)
        self._counts = BatchLog(warehouse, f"{self.name}_counts", partition_by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = epoch_minute_to_timestamp(
            f"{COUNT_EPOCH_MINUTE} - pmod({COUNT_EPOCH_MINUTE}, {MINUTES_PER_HOUR})"
        )
        return (
            stream_df.filter(HAS_ROUTE_AND_TIME)
            .drop("update_date")
            .select("*", *aliased_columns(hour_start=hour_start))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = aliased_columns(
            row_count="count(*)",
            # Count distinct times with a bitmask (one bit per minute of the hour) to avoid another shuffle.
            quarters=f"bigint(bit_count(bit_or(shiftleft(1L, pmod(survey_minute, {MINUTES_PER_HOUR})))))",
            light_vehicles=f"sum({sum_columns(LIGHT_VEHICLES)})",
            heavy_vehicles=f"sum({sum_columns(HEAVY_VEHICLES)})",
        )
        logged_df = self._counts.earlier(batch_df, batch_id, self.key).selectExpr(
            "*", "true AS logged"
        )
        grouped = batch_df.unionByName(logged_df, allowMissingColumns=True).groupBy(
            *batch_df.columns
        )
        with cached(
            grouped.agg(*aliased_columns(is_new="count(logged) = 0"))
        ) as deduplicated_df:
            self._counts.write(
                deduplicated_df.filter("is_new").drop("is_new"), batch_id
            )
            self._hours.upsert(
                deduplicated_df.groupBy(*self.key).agg(*agg_exprs), self.key
            )

    def read(self) -> DataFrame:
        return self._hours.read()


class CountSessions(StreamJob):
    """Sessionizes each route's counts, splitting on gaps over an hour by default, and tracks session completeness.

    A late upload may bridge two sessions, so each batch is merged with the stored sessions of its routes
    and the result replaces them. A log of count times identifies which quarter-hours are new.
    """

    name = "count_sessions"
    source = "traffic_counts"
    key = ["linkid", "minute"]

    def __init__(self, warehouse: Warehouse, max_gap_minutes: int = 60):
        super().__init__(warehouse)
        self.max_pause_minutes = max_gap_minutes
        hash_partition = partition_by_hash("linkid", buckets=warehouse.route_buckets)
        time_partition = partition_by_time(
            epoch_minute_to_timestamp("minute"), warehouse.partition_days
        )
        self._sessions = warehouse.table(self.name, [hash_partition], rebalance=True)
        self._times = BatchLog(warehouse, f"{self.name}_times", [time_partition])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(HAS_ROUTE_AND_TIME).select(
            "linkid", *aliased_columns(minute=COUNT_EPOCH_MINUTE)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(*self.key).agg(*aliased_columns(row_count="count(*)"))
        ) as incoming_df:
            self._times.write(incoming_df.select(*self.key), batch_id)
            seen_df = (
                self._times.earlier(incoming_df, batch_id, self.key)
                .selectExpr(*self.key, "true AS known")
                .distinct()
            )
            intervals_df = incoming_df.join(seen_df, self.key, "left").select(
                "linkid",
                "row_count",
                *aliased_columns(
                    first_minute="minute",
                    last_minute="minute",
                    quarters="IF(known, 0L, 1L)",
                ),
            )
            if batch_id > 0:
                routes_df = incoming_df.select("linkid").distinct()
                existing_df = self._sessions.read_partitions_of(routes_df).join(
                    routes_df, "linkid", "left_semi"
                )
                # Upserts are atomic, so any stored row with this batch ID means the batch is a replay.
                if not existing_df.filter(f"batch_id = {batch_id:d}").isEmpty():
                    return
                intervals_df = intervals_df.unionByName(
                    existing_df.select(*intervals_df.columns)
                )
            self._sessions.upsert(self._merged(intervals_df, batch_id), ["linkid"])

    def read(self) -> DataFrame:
        return self._sessions.read().drop("first_minute", "last_minute", "batch_id")

    def _merged(self, intervals_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            label_islands(
                intervals_df,
                ["linkid"],
                "first_minute",
                "last_minute",
                self.max_pause_minutes,
            )
            .groupBy("linkid", *aliased_columns(first_minute="island"))
            .agg(
                *aliased_columns(
                    last_minute="max(last_minute)",
                    row_count="sum(row_count)",
                    quarters="sum(quarters)",
                )
            )
            .selectExpr(
                "linkid",
                f"{epoch_minute_to_timestamp('first_minute')} AS first_time",
                f"{epoch_minute_to_timestamp('last_minute')} AS last_time",
                "row_count",
                "quarters",
                f"(last_minute - first_minute) DIV {MINUTES_PER_QUARTER_HOUR} + 1 AS expected_quarters",
                "first_minute",
                "last_minute",
                f"{batch_id:d}L AS batch_id",
            )
        )


class LatestRoughness(StreamJob):
    """Keeps the latest reading per lane segment and period. Late-arriving older readings never overwrite it."""

    name = "latest_roughness"
    source = "roughness"
    version = ["update_date", "iri", "iri_pok", "to_sta"]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        # A short route stays in one bucket, so its upload rewrites little data; a long route spans several buckets.
        hash_partition = partition_by_hash(
            "linkid",
            f"floor(double(from_sta) / {BLOCK_SIZE})",
            buckets=warehouse.route_buckets,
        )
        self._readings = warehouse.table(
            self.name, [*PERIOD_KEY, hash_partition], rebalance=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["linkid", "lane_code", "from_sta", "iri"])
        return valid_df.select(
            *LANE_START_KEY, "to_sta", "iri", "iri_pok", "update_date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = first_per_group(
            batch_df,
            LANE_START_KEY,
            [f"{name} DESC NULLS LAST" for name in self.version],
        )
        self._readings.upsert(latest_df, LANE_START_KEY, version=self.version)

    def read(self) -> DataFrame:
        return self._readings.read()
