"""A catalog of the source tables in a directory."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import starmap
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainage.errors import MissingPeriodError
from chainage.functions.expressions import create_local_df, aliased_columns, is_in
from chainage.keys import PERIOD_KEY, Period, period_predicate
from chainage.session import collect_bounded
from chainage.sources.coefficients import Coefficients
from chainage.sources.folder import Folder
from chainage.sources.periods import (
    MAX_PERIODS,
    SURVEY_PREFIXES,
    list_periods,
    period_table_name,
    list_non_empty_periods,
)
from chainage.sources.schemas import SCHEMAS, conform_to_schema, require_columns

# Spark pushes filters on these metadata columns down to the file listing, before opening any file.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_SMALL_PERIOD_COUNT = 8

# Name patterns for per-period tables. Each named group is a column whose value is parsed from the table name.
_YEAR_PATTERN = "(?P<survey_year>[0-9][0-9][0-9][0-9])"
_PERIOD_TABLE_PATTERNS = {
    **{
        survey: f"{prefix}_(?P<semester>[12])_{_YEAR_PATTERN}"
        for survey, prefix in SURVEY_PREFIXES.items()
    },
    "traffic_counts": f"RTC_{_YEAR_PATTERN}",
    "deflection_readings": f"(?P<instrument>FWD|LWD|BB)_[12]_{_YEAR_PATTERN}",
}


@dataclass(frozen=True)
class SurveyData:
    """The source tables, each a Parquet file or directory at ``<root>/<table>.parquet``.

    Large tables should be partitioned by ``survey_year`` and ``semester``, so that a single-period run
    can prune the other periods. A survey with no table under its own name may instead be stored as
    per-period tables, such as ``rni_2_2025.parquet``, with case-insensitive names and no period columns.

    ``withdrawn`` maps table names to the IDs of files (see ``files``) to exclude from reads.
    """

    spark: SparkSession
    root: str
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)
    withdrawn: Mapping[str, Collection[int]] = field(default_factory=dict)

    def with_tables(self, **tables: DataFrame) -> "SurveyData":
        """Return a copy with some tables overridden by DataFrames from another source, such as a database."""
        unknown_tables = sorted(set(tables) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown source tables: {', '.join(unknown_tables)}")
        return replace(self, replacements={**self.replacements, **tables})

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name in self.replacements:
            return self.table_as_found(name)
        if self.comes_by_period(name):
            return _with_declared_columns(self.combined_periods(name), name)
        return self._counting(
            self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name)), name
        )

    def table_as_found(
        self, name: str, column_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a table with only the columns present in the source, including undeclared ones.

        ``column_names`` maps declared column names to source column names.
        """
        if name in self.replacements:
            return conform_to_schema(self.replacements[name], name, column_names)
        if self.comes_by_period(name):
            return conform_to_schema(self.combined_periods(name), name, column_names)
        return conform_to_schema(self._scan(name, self._path(name)), name, column_names)

    def combined_periods(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        """Union the per-period tables of ``name``. Raise if there are none, or any lacks a ``required`` column."""
        period_dfs = {
            match[0]: self._period_part(name, match)
            for match in self._period_names(name)
        }
        if not period_dfs:
            raise MissingPeriodError(
                f"{self.root} has no table that holds one period of {name}"
            )
        for file_name, period_df in period_dfs.items():
            require_columns(period_df, required, file_name)
        return reduce(_union_by_name, period_dfs.values())

    def period_table(self, survey: str, period: Period) -> DataFrame:
        """Read a survey's per-period table for ``period``. Raise if it is missing."""
        table_name = period_table_name(survey, period)
        matches = [
            match
            for match in self._period_names(survey)
            if match[0].upper() == f"{table_name}.PARQUET"
        ]
        if not matches:
            raise MissingPeriodError(f"{self.root} has no table {table_name}")
        return reduce(
            _union_by_name, (self._period_part(survey, match) for match in matches)
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists as a single table, as per-period tables or as an override."""
        is_stored = Folder(self.spark, self.root).has(
            f"{name}.parquet"
        ) or self.comes_by_period(name)
        return is_stored or name in self.replacements

    def has_files(self, name: str) -> bool:
        """Return whether the table is read from ``root`` rather than from an override."""
        return name not in self.replacements

    def probe(self, names: Iterable[str]) -> None:
        """Raise if any of these tables is file-based and ``root`` is missing or empty, e.g. not mounted."""
        if (
            any(map(self.has_files, names))
            and not Folder(self.spark, self.root).names()
        ):
            raise OSError(f"{self.root} is missing or empty")

    def files(self, name: str) -> DataFrame:
        """List the ``file_id``, ``path`` and ``bytes`` of each file in a table, without reading its contents.

        The ID is a hash of the path, size and modification time. Period columns are null unless encoded in the path.
        """
        metadata_columns = aliased_columns(
            file_id=_FILE_ID_EXPR,
            path="_metadata.file_path",
            bytes="_metadata.file_size",
        )
        listing_dfs = [
            create_local_df(
                self.spark,
                [],
                "file_id long, path string, bytes long, survey_year int, semester int",
            )
        ]
        for path, path_columns in self._parts(name).items():
            listing_df = self._listing(name, path).withColumns(path_columns)
            period_columns = [
                column for column in listing_df.columns if column.lower() in PERIOD_KEY
            ]
            listing_dfs.append(
                conform_to_schema(
                    listing_df.select(*metadata_columns, *period_columns), name
                )
            )
        return reduce(_union_by_name, listing_dfs).coalesce(
            self.spark.sparkContext.defaultParallelism
        )

    def rows_of_files(
        self,
        name: str,
        file_ids: Collection[int],
        as_found: bool = False,
        skip_broken: bool = False,
    ) -> DataFrame:
        """Scan only the given files of a table, even if withdrawn, and tag each row with its ``file_id``.

        The result has the declared columns, or the source columns if ``as_found`` is set. With ``skip_broken``,
        a corrupt file yields the rows read before the error.
        """
        if not file_ids and not (as_found and self.has(name)):
            return _with_declared_columns(
                create_local_df(self.spark, [], "file_id long"), name, "file_id"
            )

        def read_path(path: str, path_columns: Mapping[str, Column]) -> DataFrame:
            reader = (
                self._reader(name, path)
                if path_columns or as_found
                else self.spark.read.schema(SCHEMAS[name])
            )
            df = reader.option("ignoreCorruptFiles", skip_broken).parquet(path)
            with_file_id_df = df.withColumns(
                {"file_id": F.expr(_FILE_ID_EXPR), **path_columns}
            )
            return conform_to_schema(
                with_file_id_df.filter(is_in("file_id", file_ids)), name
            )

        combined_df = reduce(
            _union_by_name, starmap(read_path, self._parts(name).items())
        )
        return (
            combined_df
            if as_found
            else _with_declared_columns(combined_df, name, "file_id")
        )

    def periods(self, survey: str) -> list[Period]:
        """List the periods in which a survey has rows, oldest first.

        If partition or table names encode the period, no rows are scanned: only the file listing is read,
        plus one or a few Parquet footers per period to check that it is not empty.
        """
        survey_df = self.table(survey)
        is_partitioned = self.has_files(survey) and Folder(
            self.spark, self._path(survey)
        ).names("*=*")
        if is_partitioned or self.comes_by_period(survey):
            period_rows = collect_bounded(
                self.files(survey).select(*PERIOD_KEY).distinct(),
                MAX_PERIODS,
                "periods",
            )
            path_periods = list(starmap(Period, period_rows))
            if all(None not in period for period in path_periods):
                return list_non_empty_periods(survey_df, path_periods)
        return list_periods(survey_df)

    def periods_among(self, survey: str, requested_df: DataFrame) -> list[Period]:
        """List the periods in ``requested_df`` for which a survey has rows.

        With few periods, each gets an existence check that stops at the first row, so no other period is
        read. With many, listing all periods is faster and gives the same result.
        """
        periods_df = requested_df.select(*PERIOD_KEY).distinct()
        candidates = [Period(*row) for row in periods_df.take(_SMALL_PERIOD_COUNT + 1)]
        if len(candidates) > _SMALL_PERIOD_COUNT:
            return list_periods(
                periods_df.filter(period_predicate(self.periods(survey)))
            )
        return (
            list_non_empty_periods(self.table(survey), candidates) if candidates else []
        )

    def coefficients(self) -> Coefficients:
        """Load the engineering lookup tables."""
        return Coefficients.read(self.table_as_found("coefficients"))

    def stream(self, name: str, max_batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream, with micro-batch size limited by ``max_batch_bytes``.

        For per-period tables, the running stream also picks up the tables of new periods.
        """
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
        )
        if not self.comes_by_period(name):
            # A streaming source cannot point at a single file, but a brace glob can match one.
            is_folder = Folder(self.spark, self.root).has_folder(f"{name}.parquet")
            return reader.schema(SCHEMAS[name]).parquet(
                self._path(name if is_folder else f"{{{name}}}")
            )
        unnamed_pattern = re.sub(r"\?P<\w+>", "", _PERIOD_TABLE_PATTERNS[name])
        path_columns = {
            column: F.regexp_extract(
                "_metadata.file_path",
                rf"(?i).*/{unnamed_pattern}\.parquet(?:/|$)",
                group,
            )
            for column, group in re.compile(
                _PERIOD_TABLE_PATTERNS[name]
            ).groupindex.items()
        }
        file_schema = StructType(
            [column for column in SCHEMAS[name] if column.name not in path_columns]
        )
        stream_df = (
            reader.schema(file_schema)
            .parquet(
                f"{self.root}/{_to_case_insensitive_glob(f'{unnamed_pattern}.PARQUET')}"
            )
            .withColumns(path_columns)
        )
        return conform_to_schema(stream_df.select(*SCHEMAS[name].names), name)

    def comes_by_period(self, name: str) -> bool:
        """Return whether ``name`` is stored as one table per period."""
        if name not in _PERIOD_TABLE_PATTERNS or name in self.replacements:
            return False
        return not Folder(self.spark, self.root).has(f"{name}.parquet") and bool(
            self._period_names(name)
        )

    def _period_names(self, name: str) -> list[re.Match]:
        pattern = re.compile(rf"{_PERIOD_TABLE_PATTERNS[name]}\.parquet", re.IGNORECASE)
        return list(
            filter(None, map(pattern.fullmatch, Folder(self.spark, self.root).names()))
        )

    def _period_part(self, name: str, match: re.Match) -> DataFrame:
        return conform_to_schema(
            self._scan(name, f"{self.root}/{match[0]}").withColumns(
                _columns_from_table_name(match)
            ),
            name,
        )

    def _scan(self, name: str, path: str) -> DataFrame:
        return self._counting(self._reader(name, path).parquet(path), name)

    def _listing(self, name: str, path: str) -> DataFrame:
        return self._counting(self.spark.read.format("binaryFile").load(path), name)

    def _counting(self, scan_df: DataFrame, name: str) -> DataFrame:
        """Filter withdrawn files out of a file scan."""
        return (
            scan_df.filter(f"NOT {is_in(_FILE_ID_EXPR, self.withdrawn[name])}")
            if self.withdrawn.get(name)
            else scan_df
        )

    def _reader(self, name: str, path: str) -> DataFrameReader:
        """Return a reader for ``path`` that avoids inferring the schema from a withdrawn file."""
        if not self.withdrawn.get(name):
            return self.spark.read
        (first_file,) = (
            self._listing(name, path).selectExpr("min(_metadata.file_path)").first()
        )
        return self.spark.read.schema(
            self.spark.read.parquet(_escape_glob(first_file)).schema
            if first_file
            else SCHEMAS[name]
        )

    def _parts(self, name: str) -> dict[str, dict[str, Column]]:
        """Map each of a table's paths to the columns parsed from its name."""
        if self.comes_by_period(name):
            return {
                f"{self.root}/{match[0]}": _columns_from_table_name(match)
                for match in self._period_names(name)
            }
        return {self._path(name): {}}

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def _columns_from_table_name(match: re.Match) -> dict[str, Column]:
    return {column: F.lit(value.upper()) for column, value in match.groupdict().items()}


def _with_declared_columns(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    missing_columns = {
        column.name: F.lit(None).cast(column.dataType)
        for column in SCHEMAS[name]
        if column.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*SCHEMAS[name].names, *extra_columns)


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters, so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _to_case_insensitive_glob(pattern: str) -> str:
    """Convert a regex of uppercase letters, character ranges and alternations to a case-insensitive glob."""
    case_insensitive_pattern = re.sub(
        "[A-Z]", lambda match: f"[{match[0]}{match[0].lower()}]", pattern
    )
    return case_insensitive_pattern.translate(str.maketrans("(|)", "{,}"))
