"""Partitioned Parquet tables whose rows can be replaced by key or by scope.

A table is a plain directory that any Parquet reader can open. Spark has no ``MERGE`` for plain
Parquet, so an update rewrites only the affected partitions:

1. Write the new partition contents to a staging directory. A failure here leaves the table unchanged.
2. Write a commit marker to record that staging is complete.
3. Copy the staged data in with dynamic partition overwrite, then clear the marker.

A job that finds the marker of an interrupted run completes step 3 first, so a crash at any point
neither loses nor duplicates rows. Only one job at a time may access a table through this class.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chainage.functions.expressions import aliased_columns, is_in, quoted
from chainage.operators.identifiers import with_object_ids
from chainage.operators.scope import Scope
from chainage.session import bounded_tasks, cached, collect_bounded, setting
from chainage.sinks.partitioning import DerivedPartition
from chainage.sources.folder import Folder

MAX_PARTITIONS = 100_000

# Row group and page sizes set the granularity of data skipping for point lookups on sorted files.
ROWS_PER_GROUP, ROWS_PER_PAGE = 500_000, 2_000

_LAYOUT = "_layout.json"
_LAST_ID = "_last_id.json"
_READY = "_ready.json"
_ASIDE = "_aside"
_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


class ParquetTable:
    """A table at ``path``, partitioned by whole-number columns.

    Every write returns the number of rows that it put in. The first one creates the table, and
    refuses a folder that already holds something else. With ``rebalance``, rows are shuffled to their
    partitions first, which avoids many small files when every task has rows of every partition.

    Files are sorted on the column by which the table is ``looked_up``, and carry Bloom filters on it
    wherever they have no dictionary of it. A reader then skips all but the pages of the values that it wants.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str | DerivedPartition],
        rebalance: bool = False,
        looked_up: str | None = None,
    ):
        self.spark = spark
        self.looked_up = looked_up
        self.partition_by = [
            spec.column if isinstance(spec, DerivedPartition) else spec
            for spec in partition_by
        ]
        self._derived = {
            spec.column: spec
            for spec in partition_by
            if isinstance(spec, DerivedPartition)
        }
        self.rebalance = rebalance
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._schema() is not None

    def read(self) -> DataFrame:
        """Read the current table contents. Columns added after a row was written are null in that row."""
        return self._read([self.path])

    def read_buckets_of(self, scope: Scope) -> DataFrame:
        """Read the table, pruning route buckets that cannot match ``scope``."""
        predicates = ["true"]
        for name, spec in self._derived.items():
            if spec.on_route_alone and not scope.has_all_routes:
                bucket_ids = scope.route_buckets(
                    self.spark, spec.expression, MAX_PARTITIONS
                )
                full_scan_years = sorted(
                    {period.year for period in scope.whole_periods}
                )
                predicates.append(
                    f"({is_in(name, bucket_ids)} OR {is_in('survey_year', full_scan_years)})"
                )
        return self._read([self.path], " AND ".join(predicates))

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, matching on the leading partition columns they have."""
        return self._read_partitions(self._partitions_of(rows))

    def last_id(self) -> int:
        """Return the highest object ID assigned so far. It is stored in metadata to avoid a table scan."""
        stored_id = self._folder.read_note(_LAST_ID)
        if stored_id is None and self.exists():
            return self.read().selectExpr("coalesce(max(objectid), 0)").first()[0]
        return stored_id or 0

    def with_new_ids(self, rows: DataFrame, first_id: int = 1) -> DataFrame:
        """Materialize ``rows`` and assign object IDs the table has never used, starting at ``first_id`` or higher."""
        id_offset = max(self.last_id(), first_id - 1)
        with_ids_df, max_id = with_object_ids(rows, id_offset)
        if max_id > id_offset:
            if not self.exists():
                self._record(with_ids_df.schema)
            self._folder.write_note(_LAST_ID, max_id)
        return with_ids_df

    def append(self, rows: DataFrame, add_columns: bool = False) -> int:
        """Append ``rows`` to the table."""
        self._record(self._widened(rows, add_columns))
        return self._write(rows, "append")

    def overwrite_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows``."""
        self._record(self._widened(rows, add_columns=False))
        return self._write(rows, "overwrite")

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema with ``rows``, which must not be derived from this table."""
        if self._is_unwritten():
            self._record(rows.schema)
            return self._write(rows, "append")
        row_count = self._write(
            rows, "overwrite", replacing=self._folder.partitions(self.partition_by)
        )
        self._record(rows.schema)
        return row_count

    def clear(self) -> None:
        """Delete all rows."""
        self.overwrite(self.read().limit(0))

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        version: Sequence[str] = (),
        add_columns: bool = False,
    ) -> int:
        """Delete existing rows whose ``key`` appears in ``rows``, then insert ``rows``.

        A key must be non-null and always map to the same partition. It need not be unique unless
        ``version`` is given, in which case an incoming row is skipped if the existing version is higher.
        New columns are added to the schema if ``add_columns`` is set, and rejected otherwise.
        """
        if self._is_unwritten():
            return self.append(rows, add_columns)

        def merge_by_key(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            new_df = (
                _drop_stale_rows(rows, existing_df, key, version) if version else rows
            )
            return existing_df.join(new_df.select(*key), list(key), "left_anti"), new_df

        return self._update(rows, merge_by_key, add_columns=add_columns)

    def replace(self, rows: DataFrame, scope: Scope, add_columns: bool = False) -> int:
        """Delete existing rows in ``scope``, then insert ``rows``. The delete runs even if ``rows`` is empty."""
        if self._is_unwritten():
            return self.append(rows, add_columns)
        to_delete_df = scope.select(self.read_buckets_of(scope))
        return self._update(
            rows,
            lambda existing_df: (scope.exclude(existing_df), rows),
            to_delete_df,
            add_columns,
        )

    def replace_where(self, rows: DataFrame, condition: str) -> int:
        """Atomically delete the rows matching ``condition`` and insert ``rows``, even in a new table."""
        if not self.exists():
            self._record(rows.schema)
        to_delete_df = self.read().filter(condition)
        return self._update(
            rows,
            lambda df: (df.filter(f"({condition}) IS NOT TRUE"), rows),
            to_delete_df,
        )

    def move(self, condition: str, column: str, value: int) -> int:
        """Set the partition ``column`` to ``value`` in the rows matching ``condition``."""
        matched_df = self.read().filter(condition)
        updated_df = matched_df.withColumn(
            column, F.lit(value).cast(matched_df.schema[column].dataType)
        )
        return self.replace_where(updated_df, condition)

    def _update(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        to_delete_df: DataFrame | None = None,
        add_columns: bool = False,
    ) -> int:
        """Rewrite the partitions of ``rows`` and ``to_delete_df`` with the retained and new rows from ``merge_fn``."""
        schema = self._widened(rows, add_columns)
        with cached(rows), self._folder.scratch(_ASIDE) as staging_dir:
            affected_df = (
                rows
                if to_delete_df is None
                else rows.unionByName(to_delete_df, allowMissingColumns=True)
            )
            affected_partitions = sorted(self._partitions_of(affected_df))
            if not affected_partitions:
                self._record(schema)
                return 0
            retained_df, new_df = merge_fn(self._read_partitions(affected_partitions))
            merged_df = retained_df.unionByName(
                new_df.selectExpr("*", "true AS _new"), allowMissingColumns=True
            )
            if not self.rebalance:
                # Compact here, or every update would fragment the partitions into more and smaller files.
                merged_df = self._gathered(self._with_derived(merged_df)).drop(
                    *self._derived
                )
            observation = Observation()
            writer = (
                merged_df.observe(observation, *aliased_columns(new="count(_new)"))
                .drop("_new")
                .write
            )
            # Limit the row group size: the commit step sorts these rows and can only split its input by row group.
            writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(
                f"{self.path}/{staging_dir}"
            )
            commit_marker = {
                "folder": staging_dir,
                "partitions": affected_partitions,
                "schema": schema.jsonValue(),
            }
            self._folder.write_note(_READY, commit_marker)
            self._copy_in(commit_marker)
        return observation.get["new"]

    def _copy_in(self, commit_marker: dict) -> None:
        schema = StructType.fromJson(commit_marker["schema"])
        staged_df = self.spark.read.schema(schema).parquet(
            f"{self.path}/{commit_marker['folder']}"
        )
        self._write(staged_df, "overwrite", replacing=commit_marker["partitions"])
        self._record(schema)
        self._folder.write_note(_READY, None)

    def _write(self, rows: DataFrame, mode: str, replacing: Sequence[str] = ()) -> int:
        """Write ``rows`` to their partitions, and truncate any partition in ``replacing`` that received no rows."""
        rows = self._with_derived(rows)
        if self.rebalance:
            rows = self._gathered(rows)
        observation = Observation()
        metric_exprs = {"rows": "count(*)"}
        if replacing:
            metric_exprs["filled"] = (
                f"collect_set(struct({', '.join(self.partition_by)}))"
            )
        writer = self._writer(
            rows.observe(observation, *aliased_columns(metric_exprs))
        ).option("partitionOverwriteMode", "dynamic")
        # Spark reads this setting at both planning and execution, so pin it to stop an export changing it in between.
        pinned_conf = setting(
            rows.sparkSession,
            _FILE_WRITERS,
            int(rows.sparkSession.conf.get(_FILE_WRITERS)),
        )
        # Bound the task size for sorted tables, since each task sorts all the rows it writes.
        with pinned_conf, (
            bounded_tasks(rows.sparkSession) if self.looked_up else nullcontext()
        ):
            writer.parquet(self.path, mode=mode, partitionBy=self.partition_by)
        metrics = observation.get
        for partition in set(replacing) - {
            _partition_path(values) for values in metrics.get("filled", ())
        }:
            rows.drop(*self.partition_by).limit(0).write.parquet(
                f"{self.path}/{partition}", mode="overwrite"
            )
        return metrics["rows"]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.looked_up:
            return rows.write
        parquet_options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            f"parquet.bloom.filter.enabled#{self.looked_up}": True,
            f"parquet.bloom.filter.expected.ndv#{self.looked_up}": ROWS_PER_GROUP // 10,
        }
        return rows.sortWithinPartitions(
            *self.partition_by, self.looked_up
        ).write.options(**parquet_options)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows by partition, splitting large ones. Uses range partitioning without AQE, as in stateful streams."""
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return rows.hint("rebalance", *self.partition_by)
        return rows.repartitionByRange(
            *self.partition_by, F.xxhash64(*map(quoted, rows.columns))
        )

    def _holds_partitions(self) -> bool:
        return any(
            name.startswith(f"{self.partition_by[0]}=") for name in self._folder.names()
        )

    def _is_unwritten(self) -> bool:
        return not (self.exists() and self._holds_partitions())

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "*",
            *aliased_columns(
                {name: spec.expression for name, spec in self._derived.items()}
            ),
        )

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        rows = self._with_derived(rows)
        columns = takewhile(lambda name: name in rows.columns, self.partition_by)
        partitions = collect_bounded(
            rows.select(*columns).distinct(), MAX_PARTITIONS, "partitions"
        )
        return [_partition_path(values) for values in partitions]

    def _read_partitions(self, partitions: list[str]) -> DataFrame:
        paths = [
            f"{self.path}/{partition}"
            for partition in partitions
            if self._folder.has(partition)
        ]
        return self._read(paths) if paths else self.read().limit(0)

    def _read(self, paths: list[str], condition: str = "true") -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.filter(condition).selectExpr(*map(quoted, schema.names))

    def _schema(self) -> StructType | None:
        """Return the table schema, after completing any interrupted commit."""
        commit_marker = self._folder.read_note(_READY)
        if commit_marker:
            self._copy_in(commit_marker)
        layout = self._folder.read_note(_LAYOUT)
        if layout is None:
            return self._schema_of_files() if self._folder.has(_LAYOUT) else None
        if layout["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {layout['partition_by']}, not {self.partition_by}"
            )
        return StructType.fromJson(layout["schema"])

    def _schema_of_files(self) -> StructType | None:
        """Infer the schema from data files when the metadata is lost, so a populated table is not treated as new."""
        if not self._holds_partitions():
            return None
        return _to_nullable_schema(
            self.spark.read.parquet(self.path, mergeSchema=True)
            .drop(*self._derived)
            .schema
        )

    def _record(self, schema: StructType) -> None:
        """Save the schema to metadata, since it cannot be inferred from files while the table is empty."""
        layout = {
            "partition_by": self.partition_by,
            "schema": _to_nullable_schema(schema).jsonValue(),
        }
        if self._folder.read_note(_LAYOUT) != layout:
            self._folder.require_unused_or_marked(_LAYOUT)
            self._folder.write_note(_LAYOUT, layout)

    def _widened(self, rows: DataFrame, add_columns: bool) -> StructType:
        """Validate the schema of ``rows`` against the table schema and return the merged schema."""
        table_schema = self._schema()
        input_schema = _to_nullable_schema(rows.schema)
        if table_schema is None:
            return input_schema
        type_mismatches = [
            field.name
            for field in input_schema
            if field.name in table_schema.names and field != table_schema[field.name]
        ]
        if type_mismatches:
            raise ValueError(
                f"{self.path} has other types for the columns {', '.join(type_mismatches)}"
            )
        new_fields = [
            field for field in input_schema if field.name not in table_schema.names
        ]
        if new_fields and not add_columns:
            raise ValueError(
                f"{self.path} lacks the columns {', '.join(field.name for field in new_fields)}"
            )
        return StructType([*table_schema, *new_fields])


def _drop_stale_rows(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Drop rows whose version is lower than the existing version for their key. Nulls sort lowest."""
    version_expr = f"struct({', '.join(version)})"
    joined_df = rows.join(
        existing_df.select(*key, *aliased_columns(_stored=version_expr)),
        list(key),
        "left",
    )
    return joined_df.filter(f"_stored IS NULL OR {version_expr} >= _stored").select(
        *rows.columns
    )


def _partition_path(partition: Row) -> str:
    """Return the Hive-style relative path of a partition."""
    values = partition.asDict().items()
    return "/".join(
        f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        for name, value in values
    )


def _to_nullable_schema(schema: StructType) -> StructType:
    """Strip field metadata and make all fields nullable, as Spark does for Parquet columns."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toNullable()
