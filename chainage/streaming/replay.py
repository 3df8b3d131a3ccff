"""Dead-letter replay: resend failed refreshes and quarantine invalid messages."""

import logging
import uuid

from pyspark.sql import DataFrame

from chainage.functions.expressions import (
    create_local_df,
    aliased_columns,
    timestamp_literal,
)
from chainage.operators.identifiers import with_object_ids
from chainage.plans.messages import triage_dead_letters
from chainage.session import materialize, utc_now
from chainage.sinks.partitioning import DerivedPartition
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.folder import Folder
from chainage.streaming.retries import RELEASED_GLOB
from chainage.streaming.worker import RESENT_TABLE

log = logging.getLogger(__name__)

_RESENT_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, routing_key string, retry_count int, body string, dead_id bigint"


def replay_dead_letters(
    dead_letters_df: DataFrame, outcomes_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Resend or quarantine dead letters according to ``triage_dead_letters``, and return the triage result.

    Resent messages are written as new deliveries with no retry count to the outbox that the ``warehouse`` workers
    read. They are published by one atomic rename and each references its dead letter, so an interrupted run never
    causes a duplicate resend. Their IDs are negative to avoid collisions with broker-assigned IDs.
    """
    triage_df = materialize(triage_dead_letters(dead_letters_df, outcomes_df))
    invalid_df = triage_df.filter("action = 'repair'").drop("open_requests", "action")
    get_repair_table(warehouse).upsert(invalid_df, ["delivery_id"])

    already_resent_df = read_resent_messages(warehouse)
    to_resend_df = triage_df.filter("action = 'resend'").selectExpr(
        "routing_key", "body", "delivery_id AS dead_id"
    )
    existing_ids_df = outcomes_df.select("delivery_id").union(
        already_resent_df.select("delivery_id")
    )
    id_offset = existing_ids_df.selectExpr("greatest(-min(delivery_id), 0)").first()[0]
    numbered_df, last_id = with_object_ids(
        to_resend_df.join(already_resent_df, "dead_id", "left_anti"), after=id_offset
    )
    if last_id > id_offset:
        envelope = dict(
            delivery_id="-objectid",
            received_at=timestamp_literal(utc_now()),
            retry_count="int(NULL)",
        )
        outbox = Folder(warehouse.spark, warehouse.path(RESENT_TABLE))
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        numbered_df.select(
            *aliased_columns(envelope), *to_resend_df.columns
        ).write.parquet(f"{outbox.path}/{temp_dir}")
        outbox.rename(temp_dir, RELEASED_GLOB.replace("*", f"up-to-{last_id}"))
    log.info("resent %d dead letters", last_id - id_offset)
    return triage_df


def read_resent_messages(warehouse: Warehouse) -> DataFrame:
    """Return all messages resent so far, with ``dead_id`` referencing the original delivery."""
    outbox = Folder(warehouse.spark, warehouse.path(RESENT_TABLE))
    released_paths = [f"{outbox.path}/{name}" for name in outbox.names(RELEASED_GLOB)]
    if not released_paths:
        return create_local_df(warehouse.spark, [], _RESENT_SCHEMA)
    return warehouse.spark.read.schema(_RESENT_SCHEMA).parquet(*released_paths)


def get_repair_table(warehouse: Warehouse) -> ParquetTable:
    """Return the quarantine table of messages that need repair, with their body and failure reason."""
    return warehouse.table(
        "messages_to_repair",
        [DerivedPartition("received_year", "year(received_at)")],
        rebalance=True,
    )
