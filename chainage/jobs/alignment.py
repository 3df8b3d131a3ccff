"""Copies of the inventory and roughness surveys, bucketed on their lane-level join key.

Joining these surveys is the largest shuffle in any job. When whole periods are joined repeatedly, such as after
rule changes or during planning, it is cheaper to shuffle once when a period arrives and persist the result.
"""

import logging

from pyspark.sql import DataFrame

from chainage.jobs.ledgers import period_ledger
from chainage.jobs.mart_definitions import INVENTORY, ROUGHNESS
from chainage.keys import PERIOD_KEY, Period, period_predicate
from chainage.operators.fingerprints import compute_fingerprints
from chainage.operators.scope import Scope
from chainage.plans.roughness import ALIGNMENT_KEY, with_alignment_key
from chainage.plans.stations import scales_from_summaries
from chainage.session import collect_bounded, run_concurrently
from chainage.sinks.bucketed import BucketedTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import MAX_PERIODS

log = logging.getLogger(__name__)


def align_surveys(
    data: SurveyData, warehouse: Warehouse, num_buckets: int
) -> SurveyData:
    """Return ``data`` with both surveys replaced by bucketed copies, which work with all plans.

    The surveys must be file-based, and only periods whose files have changed are rewritten. Rows are hashed by
    route, station and lane, so the longest route is spread across all buckets. Each task joins one bucket, so set
    ``num_buckets`` high enough to keep the cluster busy.
    """

    def refresh_bucketed_copy(survey: str) -> DataFrame:
        if not data.has_files(survey):
            raise ValueError(
                f"{survey} does not come as files, so a copy of it could not be kept up to date"
            )
        ledger = period_ledger(data, warehouse, survey).catch_up()
        scales = (
            scales_from_summaries(ledger.summaries()) if survey == ROUGHNESS else None
        )
        schema = with_alignment_key(
            data.rows_of_files(survey, []).drop("file_id"), scales
        ).schema
        table = BucketedTable(
            data.spark,
            warehouse.path(f"aligned_{survey}"),
            schema,
            ALIGNMENT_KEY,
            num_buckets,
        )

        fingerprints = collect_bounded(
            compute_fingerprints(ledger.summaries(), PERIOD_KEY, ["file_id"]),
            MAX_PERIODS,
            "periods",
        )
        versions = {
            Period(year, semester): str(fingerprint)
            for year, semester, fingerprint in fingerprints
        }
        for period, version in sorted(versions.items() - table.versions().items()):
            log.info("aligning %s of %s", survey, period)
            table.overwrite(
                period,
                with_alignment_key(ledger.rows_in(Scope(*period)), scales),
                version,
            )
        return table.read().filter(period_predicate(versions))

    surveys = INVENTORY, ROUGHNESS
    return data.with_tables(
        **dict(
            zip(surveys, run_concurrently(data.spark, refresh_bucketed_copy, surveys))
        )
    )
