"""Ingest traffic counts that consultants deliver as CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from chainage.functions.codes import VEHICLE_PREFIX
from chainage.keys import ROUTE_YEAR_KEY
from chainage.plans.counts import SLOT_TIME_COLUMNS
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.schemas import LONG, SCHEMAS, TEXT, require_columns

log = logging.getLogger(__name__)

# Survey crew and equipment identifiers. No calculation uses them, so they are dropped on ingestion.
CREW_COLUMNS = ["surv_tool_id", "consultant_id", "team_lead_id"]

# Delivery CSV format: an empty field is null, "" is an empty string, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def counts_table(warehouse: Warehouse) -> ParquetTable:
    return warehouse.table("traffic_counts", ["survey_year"])


def read_count_files(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV delivery using the ``traffic_counts`` schema types and drop the crew columns.

    The header determines the columns and must be identical in all files. A value that cannot be parsed
    as its type fails the read instead of becoming null. Set ``multiline`` if fields may contain line
    breaks; each file is then read by a single task.
    """
    header = [
        name.lower() for name in spark.read.options(**CSV_OPTIONS).csv(path).columns
    ]
    declared_types = {field.name: field.dataType for field in SCHEMAS["traffic_counts"]}
    schema = StructType(
        [
            StructField(
                name,
                declared_types.get(
                    name, LONG if name.startswith(VEHICLE_PREFIX) else TEXT
                ),
            )
            for name in header
        ]
    )
    # Spark reads "" as null unless nullValue is set to a different string.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\0",
        "multiLine": multiline,
    }
    counts_df = (
        spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)
    )
    require_columns(counts_df, [*ROUTE_YEAR_KEY, *SLOT_TIME_COLUMNS], "the delivery")
    return counts_df.drop(*CREW_COLUMNS)


def ingest_counts(warehouse: Warehouse, path: str, multiline: bool = False) -> int:
    """Overwrite the counts table with a CSV delivery; return the number of rows written.

    To use it in calculations, pass ``data.with_tables(traffic_counts=counts_table(warehouse).read())``.
    """
    rows_written = counts_table(warehouse).overwrite(
        read_count_files(warehouse.spark, path, multiline)
    )
    log.info("ingested %d counts", rows_written)
    return rows_written
