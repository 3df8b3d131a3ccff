"""Persisted per-file aggregates of a source table, maintained incrementally so each file is scanned only once.

Minima, maxima and counts are mergeable. A job that needs one for a whole period merges the partial
aggregates of that period's files, and scans only the files that have not been recorded yet.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from chainage.functions.expressions import aliased_columns, is_in
from chainage.operators.scope import EVERYTHING, Scope
from chainage.session import materialize
from chainage.sinks.table import ParquetTable
from chainage.sources.catalog import SurveyData

log = logging.getLogger(__name__)

# Maximum number of file IDs held on the driver at a time.
FILES_AT_ONCE = 50_000

# File metadata entries have a null period, which keeps the file list in its own partition.
_IS_FILE_ENTRY = "survey_year IS NULL AND path IS NOT NULL"


class FileChanges(NamedTuple):
    """A batch of changes: ledger ``entries`` for new files, and the IDs of removed files in ``gone``."""

    entries: DataFrame
    gone: list[int]


class FileLedger:
    """Stores the ``measures`` aggregates of the ``source`` table in ``table``, grouped by file and ``key``.

    ``key`` includes the year. Files are identified by path, size and modification time, so a rewritten file
    counts as both removed and new. All entries for a file are written atomically, even if a run is interrupted.
    """

    def __init__(
        self,
        data: SurveyData,
        source: str,
        table: ParquetTable,
        key: Sequence[str],
        measures: Mapping[str, str],
    ):
        self.data = data
        self.source = source
        self.table = table
        self.key = key
        self.measures = measures

    def catch_up(self, scope: Scope = EVERYTHING) -> "FileLedger":
        """Record all pending ``changes``."""
        for changes in self.changes(scope):
            self.record(changes)
        return self

    def changes(self, scope: Scope = EVERYTHING) -> Iterator[FileChanges]:
        """Diff the source file listing against the ledger. Call ``record`` on each batch before fetching the next.

        New files are skipped if their path places them outside the periods in ``scope``.
        """
        has_more = self.data.has_files(self.source)
        while has_more:
            files = self.data.files(self.source)
            diff = self._differing(files, scope).take(FILES_AT_ONCE)
            new_ids, removed_ids = (
                [file_id for file_id, is_new in diff if is_new == flag]
                for flag in (True, False)
            )
            if diff:
                log.info(
                    "%s has %d new files, and %d are gone",
                    self.source,
                    len(new_ids),
                    len(removed_ids),
                )
                metadata_df = files.filter(is_in("file_id", new_ids)).select(
                    "file_id", "path", "bytes"
                )
                agg_df = self._summarised(
                    self.data.rows_of_files(self.source, new_ids), "file_id"
                )
                yield FileChanges(
                    materialize(
                        agg_df.unionByName(metadata_df, allowMissingColumns=True)
                    ),
                    removed_ids,
                )
            has_more = len(diff) == FILES_AT_ONCE

    def keys_in(self, changes: FileChanges) -> DataFrame:
        """Return the distinct keys in the new and removed files. Call this before recording ``changes``."""
        entries_df = changes.entries
        if changes.gone:
            entries_df = entries_df.unionByName(
                self.table.read().filter(is_in("file_id", changes.gone))
            )
        return entries_df.filter("path IS NULL").select(*self.key).distinct()

    def record(self, changes: FileChanges) -> None:
        """Insert the entries for new files and delete the entries for removed files."""
        self.table.replace_where(changes.entries, is_in("file_id", changes.gone))

    def files(self) -> DataFrame:
        """Return the ``file_id``, ``path`` and ``bytes`` of each recorded file."""
        return (
            self.table.read().filter(_IS_FILE_ENTRY).select("file_id", "path", "bytes")
        )

    def unrecorded(self, file_ids: set[int]) -> set[int]:
        """Return the subset of ``file_ids`` missing from the ledger."""
        if not file_ids or not self.table.exists():
            return file_ids
        return file_ids - {
            row.file_id
            for row in self.files()
            .filter(is_in("file_id", file_ids))
            .take(len(file_ids))
        }

    def summaries(self, scope: Scope = EVERYTHING) -> DataFrame:
        """Return the key and measures of each recorded file, filtered to ``scope``.

        A source that is not file-based cannot be tracked incrementally, so it is aggregated from scratch.
        """
        if not self.data.has_files(self.source):
            return self._summarised(scope.select(self.data.table(self.source)))
        if not self.table.exists():
            return self._summarised(self.data.rows_of_files(self.source, []), "file_id")
        return scope.select(
            self.table.read_buckets_of(scope).filter("path IS NULL")
        ).drop("path", "bytes")

    def rows_in(self, scope: Scope, as_found: bool = False) -> DataFrame:
        """Read the source rows in ``scope``, pruning to the matching recorded files when they can be listed."""
        return scope.select(self.rows_around(scope, as_found))

    def rows_around(self, scope: Scope, as_found: bool = False) -> DataFrame:
        """Read the same files as ``rows_in`` without filtering rows, for jobs that apply ``scope`` themselves."""
        if self.data.has_files(self.source):
            matching_files = (
                self.summaries(scope)
                .select("file_id")
                .distinct()
                .take(FILES_AT_ONCE + 1)
            )
            if len(matching_files) <= FILES_AT_ONCE:
                rows = self.data.rows_of_files(
                    self.source, [file_id for (file_id,) in matching_files], as_found
                )
                return rows.drop("file_id")
        return (
            self.data.table_as_found(self.source)
            if as_found
            else self.data.table(self.source)
        )

    def _differing(self, files: DataFrame, scope: Scope) -> DataFrame:
        """Return the ``file_id`` and ``is_new`` flag of files found only in the listing or only in the ledger."""
        null_period = "survey_year IS NULL OR semester IS NULL"
        listed_df = files.filter(null_period).union(
            scope.with_all_routes().select(files.filter(f"NOT ({null_period})"))
        )
        listed_df = listed_df.selectExpr("file_id", "true AS is_new")
        if not self.table.exists():
            return listed_df
        ledger_df = self.files().selectExpr("file_id", "false AS is_new")
        return listed_df.join(ledger_df, "file_id", "left_anti").union(
            ledger_df.join(files, "file_id", "left_anti")
        )

    def _summarised(self, rows: DataFrame, *file_cols: str) -> DataFrame:
        return rows.groupBy(*file_cols, *self.key).agg(*aliased_columns(self.measures))
