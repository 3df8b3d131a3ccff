"""Map "survey verified" messages to the tables they refresh, and log delivery outcomes."""

from pyspark.sql import DataFrame

from chainage.jobs.mart_definitions import MART_GROUPS
from chainage.jobs.marts import read_mart_rows
from chainage.jobs.traffic import traffic_table
from chainage.keys import ROUTE_KEY
from chainage.plans import messages
from chainage.sinks.partitioning import DerivedPartition
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse

MARTS_BY_KEY = {
    messages.INVENTORY_VERIFIED: MART_GROUPS["all"],
    messages.ROUGHNESS_VERIFIED: MART_GROUPS["roughness"],
    messages.PAVEMENT_VERIFIED: MART_GROUPS["pavement"],
}
TARGETS_BY_KEY = {
    **{key: ["staging", *marts] for key, marts in MARTS_BY_KEY.items()},
    messages.COUNTS_VERIFIED: ["traffic_vcr"],
}


def outcome_log_table(warehouse: Warehouse) -> ParquetTable:
    return warehouse.table(
        "delivery_outcomes", [DerivedPartition("received_year", "year(received_at)")]
    )


def log_outcomes(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    max_retries: int = messages.MAX_RETRIES,
) -> int:
    """Determine and append the outcomes of deliveries not yet logged; return the number of rows appended."""
    table = outcome_log_table(warehouse)
    if table.exists():
        deliveries_df = deliveries_df.join(
            table.read_partitions_of(deliveries_df), "delivery_id", "left_anti"
        )
    outcomes_df = messages.decide_outcomes(
        messages.validate_deliveries(deliveries_df), max_retries
    )
    metadata_columns = ["job_id", "detail", "received_at", "routing_key", "body"]
    return table.append(
        outcomes_df.select(*messages.OUTCOME_COLUMNS, *metadata_columns)
    )


def build_delivery_report(attempts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report the final outcome of each delivery in the workers' attempt logs, e.g. after an outage.

    Returns the columns of ``messages.get_final_outcomes``. Completed deliveries also get ``stored_rows``,
    the number of rows currently in ``warehouse`` that match the request.
    """
    stored_df = read_mart_rows(warehouse).selectExpr("mart AS target", *ROUTE_KEY)
    traffic = traffic_table(warehouse)
    if traffic.exists():
        stored_df = stored_df.union(
            traffic.read().selectExpr("'traffic_vcr'", *ROUTE_KEY)
        )
    completed_df = messages.validate_deliveries(
        attempts_df.filter("outcome = 'done'").select(*messages.ENVELOPE_COLUMNS)
    )
    counts_df = messages.count_requested_rows(completed_df, stored_df, TARGETS_BY_KEY)
    return messages.get_final_outcomes(attempts_df).join(
        counts_df, "delivery_id", "left"
    )
