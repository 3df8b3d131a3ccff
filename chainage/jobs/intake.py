"""File-based change detection for jobs that incrementally refresh only the affected routes.

There are no arrival notifications, so changes are detected against a ledger of ingested files. Routes that
appear in a new or removed file are *pending*. They are persisted before the ledger is updated and cleared
only after all results are written, so the next run resumes an interrupted one.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.jobs.ledgers import route_ledger
from chainage.jobs.withdrawals import WithdrawalRegistry, compute_route_losses
from chainage.keys import PERIOD_KEY, ROUTE_KEY
from chainage.session import materialize
from chainage.sinks.file_ledger import FileLedger
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.folder import Folder

log = logging.getLogger(__name__)

Report = TypeVar("Report")


class Intake(ABC, Generic[Report]):
    """Keep output tables in ``warehouse`` consistent with a full recomputation from the survey files in ``folder``.

    Files land in ``<folder>/<survey>.parquet/`` and have a ``_`` name prefix until they are complete. Each file is
    included exactly once, regardless of its row dates, until it is removed or withdrawn. ``reference_data``
    provides all other source tables; changes to those are not detected.

    Each loader type has its own ledgers, so loaders can run on independent schedules.
    """

    surveys: tuple[str, ...]
    # Ledger name suffix, name of the pending-routes table, and factory for the report returned when nothing changed.
    purpose: str
    pending_table: str
    idle_report: Callable[[], Report]

    def __init__(self, folder: str, reference_data: SurveyData, warehouse: Warehouse):
        self.register = reference_data
        self.warehouse = warehouse
        self._surveys = SurveyData(warehouse.spark, folder)
        self._pending = warehouse.table(
            self.pending_table, ["survey_number"], rebalance=True
        )
        self._notes = Folder(warehouse.spark, warehouse.root)

    @classmethod
    def has_run_on(cls, warehouse: Warehouse) -> bool:
        """Return whether this loader type has ever ingested a file into ``warehouse``."""
        return Folder(warehouse.spark, warehouse.root).has(cls.pending_table)

    def ledger(self, survey: str) -> FileLedger:
        """Return the ledger of a survey's ingested files."""
        return route_ledger(self._surveys, self.warehouse, survey, self.purpose)

    def withdrawals(self, survey: str) -> WithdrawalRegistry:
        """Return the registry of a survey's withdrawn files. Changes reach stored results on the next ``take_in``."""
        return WithdrawalRegistry(self._surveys, self.warehouse, survey)

    def losses(self, survey: str, pattern: str) -> DataFrame:
        """Return the route losses that withdrawing the files matching ``pattern`` would cause. This is a dry run."""
        return compute_route_losses(
            self.ledger(survey), list(self.withdrawals(survey).find(pattern))
        )

    def take_in(self) -> Report:
        """Refresh the results affected by files added or removed since the last run.

        No survey rows are read if nothing changed. Previously ingested files are read only if they contain a
        route being refreshed.
        """
        for survey in self.surveys:
            self._note_changes(self.ledger(survey))
        if not self._pending.exists() or self._pending.read().isEmpty():
            log.info("no file of %s has changed any route", " or ".join(self.surveys))
            return self.idle_report()
        report = self._refresh(materialize(self._pending.read().distinct()))
        self._pending.clear()
        return report

    @abstractmethod
    def _refresh(self, pending_df: DataFrame) -> Report:
        """Recompute the pending periods and routes. Each row's ``survey_number`` is an index into ``surveys``."""

    def _note_changes(self, ledger: FileLedger) -> None:
        # A survey's folder may not exist yet. If it disappears after ingestion, that is an error, not a withdrawal.
        if not (ledger.table.exists() or self._surveys.has(ledger.source)):
            return
        state_file = f"_{ledger.source}_{self.purpose}_withdrawn.json"
        withdrawn = ledger.data.withdrawn.get(ledger.source, [])
        previously_withdrawn = self._notes.read_note(state_file) or []
        if withdrawn != previously_withdrawn:
            if untracked_files := ledger.unrecorded(
                set(withdrawn) - set(previously_withdrawn)
            ):
                untracked_df = ledger.data.rows_of_files(
                    ledger.source, untracked_files, skip_broken=True
                )
                keys_df = untracked_df.select(*ledger.key).dropna(
                    subset=[name for name in PERIOD_KEY if name in ledger.key]
                )
                self._note_strays(ledger.source, materialize(keys_df.distinct()))
            self._notes.write_note(state_file, withdrawn)
        for changes in ledger.changes():
            self._note_pending(ledger.source, ledger.keys_in(changes))
            ledger.record(changes)

    def _note_strays(self, survey: str, keys_df: DataFrame) -> None:
        """Mark the keys of files withdrawn before ingestion as pending, since another job may have read those files."""
        self._note_pending(survey, keys_df)

    def _note_pending(self, survey: str, keys_df: DataFrame) -> None:
        key_exprs = (
            name if name in keys_df.columns else f"int(NULL) AS {name}"
            for name in ROUTE_KEY
        )
        self._pending.append(
            keys_df.selectExpr(*key_exprs).withColumn(
                "survey_number", F.lit(self.surveys.index(survey))
            )
        )
