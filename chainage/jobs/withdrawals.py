"""Withdraw (soft-delete) delivered survey files without modifying them.

A crew's files may turn out to be incorrect or unreadable but still have to remain in place. The warehouse
therefore records which files are withdrawn, and every job that writes to it skips them. A file ledger treats a
withdrawn file as deleted, and as new once it is reinstated.
"""

import logging
import re
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.errors import SurveyError
from chainage.functions.expressions import aliased_columns, is_in, sum_where
from chainage.session import collect_bounded, utc_now
from chainage.sinks.file_ledger import FileLedger
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.folder import Folder

log = logging.getLogger(__name__)

# Capped because a survey's withdrawn file ids are inlined in a filter on its file listing.
MAX_WITHDRAWN = 50_000

# Listed paths are URI-encoded, where a plus sign is literal, so escape it before URL decoding.
_DECODED_PATH = "url_decode(replace(path, '+', '%2B'))"


class Withdrawal(NamedTuple):
    """A withdrawn file, with the ``reason`` and the UTC time of withdrawal (``since``)."""

    file_id: int
    path: str
    reason: str
    since: str


class WithdrawalRegistry:
    """Tracks which files of one ``survey`` in ``data`` are withdrawn from ``warehouse``.

    Files are selected by a glob *pattern* matched against the trailing path components, such as
    ``crew-4/*.parquet``, where ``*`` matches any characters except ``/``. A pattern with no matches is an error.
    A withdrawal applies to one version of a file, so a correction delivered under the same name is not excluded.
    """

    def __init__(self, data: SurveyData, warehouse: Warehouse, survey: str):
        self.data = replace(data, withdrawn={})
        self.survey = survey
        self._notes = _notes(warehouse)

    def entries(self) -> list[Withdrawal]:
        """Return all withdrawals, oldest first."""
        return [
            Withdrawal(**entry)
            for entry in self._notes.read_note(f"{self.survey}.json") or []
        ]

    def find(self, pattern: str) -> dict[int, str]:
        """Return the paths of files matching ``pattern``, keyed by file id, without opening any file."""
        files_df = self.data.files(self.survey).select(
            "file_id", *aliased_columns(path=_DECODED_PATH)
        )
        matches = collect_bounded(
            files_df.filter(F.col("path").rlike(_glob_to_regex(pattern))),
            MAX_WITHDRAWN,
            "such files",
        )
        if not matches:
            raise SurveyError(f"{self.survey} has no file {pattern}")
        return dict(matches)

    def withdraw(self, pattern: str, reason: str) -> list[Withdrawal]:
        """Atomically withdraw matching files and return the new entries. Existing entries keep their reason."""
        existing = self.entries()
        now = utc_now().isoformat()
        existing_ids = {entry.file_id for entry in existing}
        candidates = (
            Withdrawal(file_id, path, reason, now)
            for file_id, path in self.find(pattern).items()
        )
        added = sorted(
            (entry for entry in candidates if entry.file_id not in existing_ids),
            key=lambda entry: entry.path,
        )
        if len(existing) + len(added) > MAX_WITHDRAWN:
            raise SurveyError(
                f"no more than {MAX_WITHDRAWN:,} files of {self.survey} can be withdrawn"
            )
        self._store(existing + added)
        log.info("withdrew %d files of %s: %s", len(added), self.survey, reason)
        return added

    def reinstate(self, pattern: str) -> list[Withdrawal]:
        """Reinstate the withdrawn files matching ``pattern`` and return the removed entries."""
        matches_pattern = re.compile(_glob_to_regex(pattern)).search
        entries = self.entries()
        reinstated = [entry for entry in entries if matches_pattern(entry.path)]
        if not reinstated:
            raise SurveyError(f"{self.survey} has no withdrawn file {pattern}")
        self._store([entry for entry in entries if not matches_pattern(entry.path)])
        log.info("reinstated %d files of %s", len(reinstated), self.survey)
        return reinstated

    def _store(self, entries: list[Withdrawal]) -> None:
        self._notes.write_note(
            f"{self.survey}.json", [entry._asdict() for entry in entries]
        )


def exclude_withdrawn_files(data: SurveyData, warehouse: Warehouse) -> SurveyData:
    """Return ``data`` without the files currently withdrawn from ``warehouse``. Table overrides are not filtered."""
    surveys = (name.removesuffix(".json") for name in _notes(warehouse).names("*.json"))
    entries_by_survey = {
        survey: WithdrawalRegistry(data, warehouse, survey).entries()
        for survey in surveys
    }
    return replace(
        data,
        withdrawn={
            survey: [entry.file_id for entry in entries]
            for survey, entries in entries_by_survey.items()
        },
    )


def compute_route_losses(ledger: FileLedger, file_ids: list[int]) -> DataFrame:
    """Return ``rows_lost`` and ``rows_left`` for each route and period affected by excluding ``file_ids``.

    Counts come from a route ledger, so no survey rows are read, and files that were never ingested have no effect.
    """
    is_excluded = is_in("file_id", file_ids)
    aggregates = aliased_columns(
        rows_lost=sum_where("row_count", is_excluded),
        rows_left=sum_where("row_count", f"NOT {is_excluded}"),
    )
    return (
        ledger.summaries().groupBy(*ledger.key).agg(*aggregates).filter("rows_lost > 0")
    )


def _notes(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.path("withdrawals"))


def _glob_to_regex(pattern: str) -> str:
    return f"/{'[^/]*'.join(map(re.escape, pattern.lstrip('/').split('*')))}$"
