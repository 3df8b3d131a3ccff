"""Helpers for building test data and comparing results."""

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chainage.functions.codes import ALL_VEHICLES
from chainage.keys import PERIOD_KEY
from chainage.sources.catalog import SurveyData
from chainage.sources.schemas import SCHEMAS
from chainage.streaming.job import StreamJob

ROUTE_A, ROUTE_B = "010000001", "020000002"
MONDAY_6AM = datetime(2025, 3, 3, 6)

_LANE_DEFAULTS = {
    "linkid": ROUTE_A,
    "survey_year": 2025,
    "semester": 2,
    "lane_code": "L1",
}


def lane(start: float | None = 0, **changes) -> dict:
    """Build a road inventory row for one paved 100 m lane."""
    stations = {"from_sta": start, "to_sta": None if start is None else start + 10}
    return {
        **_LANE_DEFAULTS,
        **stations,
        "segment_length": 0.1,
        "surf_type": 5,
        "road_type": 1,
        **changes,
    }


def reading(start: float, iri: float | None, **changes) -> dict:
    """Build a roughness row."""
    return {
        **_LANE_DEFAULTS,
        "from_sta": start,
        "to_sta": start + 10,
        "iri": iri,
        **changes,
    }


def make_pci_row(start: float, end: float, pci: float | None, **changes) -> dict:
    """Build a pavement condition row."""
    return {
        **_LANE_DEFAULTS,
        "from_sta": start,
        "to_sta": end,
        "segment_length": 0.05,
        "pci": pci,
        **changes,
    }


def count(timestamp: datetime, vehicles: int | None = 1, **changes) -> dict:
    """Build a traffic count row with the same count for every vehicle class."""
    time_fields = {
        "survey_date": timestamp.date(),
        "survey_hours": timestamp.hour,
        "survey_minute": timestamp.minute,
    }
    survey_fields = {
        "linkid": ROUTE_A,
        "survey_year": timestamp.year,
        "survey_direc": "N",
    }
    return {
        **survey_fields,
        **time_fields,
        **dict.fromkeys(ALL_VEHICLES, vehicles),
        **changes,
    }


def make_traffic_counts(
    num_intervals: int, start: datetime = MONDAY_6AM, vehicles: int = 1, **changes
) -> list[dict]:
    """Build traffic count rows for consecutive 15-minute intervals."""
    return [
        count(start + timedelta(minutes=15 * i), vehicles, **changes)
        for i in range(num_intervals)
    ]


def make_deflection_reading(objectid: int, instrument: str = "FWD", **changes) -> dict:
    """Build a deflection reading row."""
    survey_fields = {
        "survey_year": 2025,
        "linkid": ROUTE_A,
        "sta": 5,
        "from_sta": 0,
        "to_sta": 10,
        "survey_direc": "N",
    }
    conditions = {"asphalt_temp": 41.0, "surf_thickness": 50.0}
    return {
        "objectid": objectid,
        "instrument": instrument,
        **survey_fields,
        **conditions,
        **changes,
    }


def make_message_body(
    key: str = "verified.rni", without: str | None = None, **changes
) -> str:
    """A refresh message; its ids are made up for the tests."""
    fields = {"job_id": "job-1", "routing_key": key, "year": 2025, "semester": 2}
    fields |= {"emitted_at": "2025-08-01T10:00:00Z", **changes}
    return json.dumps(
        {name: value for name, value in fields.items() if name != without}
    )


def make_delivery(
    delivery_number: int,
    key: str = "verified.rni",
    envelope: dict | None = None,
    **body_changes,
) -> dict:
    """Build a delivery row with a body from ``make_message_body``."""
    metadata = {
        "delivery_id": delivery_number,
        "received_at": datetime(2025, 8, 1, 10) + timedelta(seconds=delivery_number),
    }
    return {
        **metadata,
        "routing_key": key,
        "body": make_message_body(key, **body_changes),
        **(envelope or {}),
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Omitted columns default to null."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        row
        | {
            column: Decimal(str(row[column]))
            for column in decimal_columns
            if row.get(column) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


class TableFactory:
    """Creates DataFrames with the source table schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __call__(self, name: str, *rows: dict) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])

    def other(self, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
        """Create a DataFrame with an arbitrary schema."""
        schema = self.spark.createDataFrame([], schema_ddl).schema
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )


class StreamSourceFolder:
    """A streaming job's source directory, to which tests add files incrementally."""

    def __init__(self, job: StreamJob, root: Path):
        self.job = job
        self.folder = root / f"{job.source}.parquet"
        self.folder.mkdir()
        self.data = SurveyData(job.warehouse.spark, str(root))

    def add(self, rows: pa.Table | list[dict]) -> None:
        """Add a file atomically so that a running stream never sees a partial write."""
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(self.job.source, rows)
        )
        pq.write_table(table, self.folder / "_unfinished")
        (self.folder / "_unfinished").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def deliver(self, rows: pa.Table | list[dict], stop_once: bool = False):
        """Add a file and process it. With ``stop_once``, fail between the batch's write and commit, then replay it."""
        self.add(rows)
        if stop_once:
            original_store = self.job.store

            def store_and_fail(batch, batch_id):
                original_store(batch, batch_id)
                raise ConnectionError("a stop made up for the test")

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made up"
            ):
                patch.setattr(self.job, "store", store_and_fail)
                self.job.catch_up(self.data.stream(self.job.source))
        return self.job.catch_up(self.data.stream(self.job.source))


class SurveyFolder:
    """A survey data directory, to which tests add files."""

    def __init__(self, spark: SparkSession, root: Path):
        root.mkdir()
        self.root = root
        self.data = SurveyData(spark, str(root))

    def add(self, survey: str, name: str, *rows: dict) -> Path:
        """Write a Parquet file, omitting the period columns if ``name`` starts with partition directories."""
        file = self.root / f"{survey}.parquet" / f"{name}.parquet"
        table = make_arrow_table(survey, rows)
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table.drop_columns(PERIOD_KEY) if "=" in name else table, file)
        return file


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Temporarily corrupt Parquet data pages so that reads fail, preserving file size, timestamps and footer."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def write_preserving_timestamps(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(
            file, ns=(originals[file][1].st_atime_ns, originals[file][1].st_mtime_ns)
        )

    for file, (content, _) in originals.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        write_preserving_timestamps(
            file,
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:],
        )
    try:
        yield
    finally:
        for file, (content, _) in originals.items():
            write_preserving_timestamps(file, content)


def stop(*_, **__):
    """Raise an error to simulate a failure at the patched step."""
    raise ConnectionError("a stop made up for the test")


def sum_plan_metric(rows: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``rows`` and sum a SQL metric over the physical plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_subtree(
                plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
            )
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return (
            plan.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        ) + sum(map(sum_subtree, children))

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in [
        *SCHEMAS,
        *(file.stem for file in Path(data_dir).glob("rni_*.parquet")),
    ]:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions over them, as sorted tuples with nulls last."""
    selected_df = rows.selectExpr(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_single_row(rows: DataFrame, **expected) -> None:
    """Assert that there is exactly one row and that it has the expected values."""
    (row,) = rows.collect()
    actual = {
        name: float(row[name]) if isinstance(row[name], Decimal) else row[name]
        for name in expected
    }
    approx_floats = {
        name: pytest.approx(value)
        for name, value in expected.items()
        if isinstance(value, float)
    }
    assert actual == expected | approx_floats


def assert_same_rows(actual: DataFrame, expected) -> None:
    """Assert that the columns, types and rows match another DataFrame or a DuckDB result, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows

    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            actual_table.column_names, key=lambda name: name in float_columns
        )
    ]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        if name in float_columns:
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-10,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert (
                actual_table[name].to_pylist() == expected_table[name].to_pylist()
            ), name
