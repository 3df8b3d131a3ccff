"""Streaming reports. Each job starts from empty tables and runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from chainage.jobs.mart_definitions import MartOptions
from chainage.jobs.marts import read_mart_rows
from chainage.jobs.traffic import TrafficJob, traffic_table
from chainage.keys import ROUTE_KEY
from chainage.reports import REPORT_TIME
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.streaming.job import StreamJob
from chainage.streaming.measurements import (
    CountSessions,
    HourlyTraffic,
    LatestRoughness,
)
from chainage.streaming.monitors import (
    DeadLetters,
    DeliveryLag,
    JobStatus,
    MergedRequests,
)
from chainage.streaming.refresh import MartWorker, TrafficWorker


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all refresh messages and return the rows of every mart."""
    data = SurveyData(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, MartWorker.name)
    MartWorker(data, warehouse, MartOptions(as_of=REPORT_TIME)).catch_up(
        data.stream("refresh_messages")
    )
    return read_mart_rows(warehouse)


def stream_refresh_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all refresh messages for verified counts and return the traffic table."""
    data = SurveyData(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, TrafficWorker.name)
    TrafficWorker(data, warehouse).catch_up(data.stream("refresh_messages"))
    table = traffic_table(warehouse)
    traffic_df = (
        table.read() if table.exists() else TrafficJob(data).calculate(routes=[])
    )
    return traffic_df.select(*ROUTE_KEY, "vcr", "volume", "capacity", "cesa", "aadt")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected and permanently failed deliveries, with the fields needed to inspect and replay them."""
    return _run_stream_job(spark, data_dir, DeadLetters)


def stream_trigger_coalescing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each burst of messages for the same survey and period into a single request."""
    return _run_stream_job(spark, data_dir, MergedRequests)


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each refresh job across its retries and redeliveries."""
    return _run_stream_job(spark, data_dir, JobStatus)


def stream_trigger_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message latency from emission to delivery, per day and survey type."""
    return _run_stream_job(spark, data_dir, DeliveryLag)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly light and heavy vehicle counts per route, deduplicating repeated uploads."""
    return _run_stream_job(spark, data_dir, HourlyTraffic)


def stream_count_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the traffic counts of each route and report the completeness of each session."""
    return _run_stream_job(spark, data_dir, CountSessions)


def stream_latest_roughness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest roughness reading for each lane segment."""
    return _run_stream_job(spark, data_dir, LatestRoughness)


def _run_stream_job(
    spark: SparkSession, data_dir: str, job: type[StreamJob]
) -> DataFrame:
    return job(Warehouse.for_one_run(spark, job.name)).catch_up(
        SurveyData(spark, data_dir).stream(job.source)
    )
