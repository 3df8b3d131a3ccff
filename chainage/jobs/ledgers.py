"""Ledgers that track per-file metadata for the survey sources."""

from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import PERIOD_KEY
from chainage.plans.stations import SPAN_AGGREGATES
from chainage.sinks.file_ledger import FileLedger
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.schemas import SCHEMAS

ROUTE_AGGREGATES = {"row_count": "count(*)", "last_update": "max(update_date)"}


def period_ledger(data: SurveyData, warehouse: Warehouse, survey: str) -> FileLedger:
    """Return the ledger of periods per survey file, with the minimum span used to infer the station unit."""
    table = warehouse.table(
        f"ledgers/{survey}_periods", ["survey_year"], rebalance=True
    )
    return FileLedger(
        exclude_withdrawn_files(data, warehouse),
        survey,
        table,
        PERIOD_KEY,
        SPAN_AGGREGATES,
    )


def route_ledger(
    data: SurveyData, warehouse: Warehouse, survey: str, purpose: str
) -> FileLedger:
    """Return the ledger of routes per survey file, with their ``ROUTE_AGGREGATES``.

    Each ``purpose`` has its own ledger and processes a new file once. Counts and deflections are keyed by year;
    surveys with a semester are keyed by period and also record their minimum span.
    """
    period_columns, span_aggregates = (
        (PERIOD_KEY, SPAN_AGGREGATES)
        if "semester" in SCHEMAS[survey].names
        else (["survey_year"], {})
    )
    table = warehouse.route_table(f"ledgers/{survey}_{purpose}", period_columns)
    return FileLedger(
        exclude_withdrawn_files(data, warehouse),
        survey,
        table,
        [*period_columns, "linkid"],
        ROUTE_AGGREGATES | span_aggregates,
    )
