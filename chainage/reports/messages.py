"""Reports on the refresh message log: validation, refresh scopes and delivery outcomes."""

from pyspark.sql import DataFrame, SparkSession

from chainage.jobs.triggers import TARGETS_BY_KEY, log_outcomes, outcome_log_table
from chainage.keys import PERIOD_KEY
from chainage.plans import messages
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.streaming.monitors import DeadLetters
from chainage.streaming.replay import replay_dead_letters


def trigger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's parsed request or rejection reason."""
    return _load_validated_messages(spark, data_dir).selectExpr(
        "delivery_id",
        "reason",
        "job_id",
        *PERIOD_KEY,
        "array_size(routes) AS route_count",
        "full_refresh",
        "emitted_at"
    )


def trigger_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh scope (target tables, period and routes) of each accepted delivery."""
    return messages.build_refresh_scopes(
        _load_validated_messages(spark, data_dir), TARGETS_BY_KEY
    )


def trigger_outcomes(
    spark: SparkSession, data_dir: str, max_retries: int = messages.MAX_RETRIES
) -> DataFrame:
    """Log and return each delivery's outcome (done, retry or dead) and its reason."""
    warehouse = Warehouse.for_one_run(spark, "outcomes")
    log_outcomes(
        SurveyData(spark, data_dir).table("refresh_messages"), warehouse, max_retries
    )
    return outcome_log_table(warehouse).read().select(*messages.OUTCOME_COLUMNS)


def trigger_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roughness and pavement refresh requests received before their routes' inventory was verified."""
    return messages.find_out_of_order_requests(
        _load_validated_messages(spark, data_dir)
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters and return the action for each: resend, repair, superseded or duplicate."""
    data = SurveyData(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "replay")
    dead_letters = DeadLetters(warehouse).catch_up(data.stream("refresh_messages"))
    log_outcomes(data.table("refresh_messages"), warehouse)
    replay_actions = replay_dead_letters(
        dead_letters, outcome_log_table(warehouse).read(), warehouse
    )
    return replay_actions.select(
        "delivery_id", "job_id", "reason", "open_requests", "action"
    )


def _load_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.validate_deliveries(
        SurveyData(spark, data_dir).table("refresh_messages")
    )
