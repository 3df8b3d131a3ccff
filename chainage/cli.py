"""Run the road survey jobs from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chainage.errors import SurveyError
from chainage.functions import grades
from chainage.functions.codes import PAVED, UNPAVED
from chainage.functions.expressions import aliased_columns
from chainage.jobs import exports, marts, staging
from chainage.jobs.alignment import align_surveys
from chainage.jobs.arrivals import Arrivals, DeflectionArrivals, TrafficArrivals
from chainage.jobs.backfill import backfill_marts
from chainage.jobs.deflection import deflection_table, load_backlog, refresh_deflections
from chainage.jobs.ingest import ingest_counts
from chainage.jobs.intake import Intake
from chainage.jobs.mart_definitions import MART_GROUPS, MARTS, MartOptions
from chainage.jobs.reconcile import findings_table, reconcile_deflections
from chainage.jobs.traffic import TrafficJob
from chainage.jobs.triggers import build_delivery_report
from chainage.jobs.withdrawals import exclude_withdrawn_files
from chainage.keys import PERIOD_KEY
from chainage.plans.condition import LANE_RULES
from chainage.plans.counts import GROWTH_FACTOR, AADT_EXCLUDED_CLASSES
from chainage.plans.deflection import (
    STATION_KEY,
    INTERVAL_KEY,
    INSTRUMENTS,
    STANDARD_LOAD,
)
from chainage.plans.messages import MAX_RETRIES
from chainage.plans.reconciliation import Tolerances
from chainage.plans.traffic import TrafficRules
from chainage.reports import (
    audits,
    deflection,
    messages,
    models,
    network,
    planning,
    streams,
    traffic,
)
from chainage.reports import exports as export_reports
from chainage.reports import marts as mart_reports
from chainage.session import build_session
from chainage.sinks.export import write_export
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData
from chainage.sources.coefficients import read_damage_factors
from chainage.sources.database import Database
from chainage.sources.periods import MAX_PERIODS
from chainage.streaming.measurements import (
    CountSessions,
    HourlyTraffic,
    LatestRoughness,
)
from chainage.streaming.monitors import (
    DeadLetters,
    DeliveryLag,
    JobStatus,
    MergedRequests,
)
from chainage.streaming.refresh import MartWorker, RefreshWorker, TrafficWorker
from chainage.streaming.replay import replay_dead_letters

Arguments = argparse.Namespace

_REPORT_MODULES = (
    mart_reports,
    network,
    traffic,
    deflection,
    export_reports,
    messages,
    streams,
    audits,
    planning,
    models,
)
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

INCREMENTAL_LOADERS = {
    "marts": Arrivals,
    "traffic": TrafficArrivals,
    "deflections": DeflectionArrivals,
}
WORKERS = {worker.name: worker for worker in (MartWorker, TrafficWorker)}
STREAMS = {
    job.name: job
    for job in (
        DeadLetters,
        MergedRequests,
        JobStatus,
        DeliveryLag,
        HourlyTraffic,
        CountSessions,
        LatestRoughness,
    )
}
_STREAMS_WITH_MAX_RETRIES = {*WORKERS, DeadLetters.name, JobStatus.name}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run one command, creating a session if ``spark`` is not provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for option in ("full", "period_tables"):
        if getattr(args, option, False) and (args.year or args.semester or args.routes):
            parser.error(f"--{option.replace('_', '-')} covers all periods and routes")
    if getattr(args, "latest_inventory", False) and args.semester:
        parser.error("--latest-inventory chooses the semester itself")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chainage").setLevel(logging.INFO)
    spark = spark or build_session()
    if "data" in args:
        args.data = SurveyData(spark, args.data)
    if "warehouse" in args:
        args.warehouse = Warehouse(
            spark, args.warehouse, args.route_buckets, args.partition_days
        )
    try:
        args.run(spark, args)
    except* (SurveyError, FileExistsError) as error_group:
        parser.exit(
            1, "".join(f"{parser.prog}: {error}\n" for error in error_group.exceptions)
        )


def _stage(spark: SparkSession, given: Arguments) -> None:
    """Load one period's new and changed routes into the staged inventory, or rebuild it."""
    if given.period_tables:
        staging.stage_period_tables(given.data, given.warehouse)
    elif given.full:
        staging.rebuild_staging(given.data, given.warehouse)
    else:
        staging.refresh_staging(
            given.data, given.warehouse, given.year, given.semester, given.routes
        )


def _marts(spark: SparkSession, given: Arguments) -> None:
    """Refresh or rebuild staging and the condition and inventory marts."""
    options = _build_mart_options(given)
    if given.full:
        marts.rebuild_marts(given.data, given.warehouse, given.select, options)
    else:
        scope = given.year, given.semester, given.routes
        marts.refresh_marts(
            given.data,
            given.warehouse,
            given.select,
            *scope,
            options,
            through_staging=True,
        )


def _arrivals(spark: SparkSession, given: Arguments) -> None:
    """Process survey files added or removed since the last run and refresh the affected rows."""
    for name in given.into:
        _build_loader(given, INCREMENTAL_LOADERS[name]).take_in()


def _withdraw(spark: SparkSession, given: Arguments) -> None:
    """Exclude matching survey files from processing and refresh the rows derived from them."""
    loaders = _get_survey_loaders(given)
    if given.preview:
        impact_df = loaders[0].losses(given.survey, given.pattern)
        period_cols = [name for name in PERIOD_KEY if name in impact_df.columns]
        aggs = aliased_columns(
            routes="count(*)",
            routes_emptied="count_if(rows_left = 0)",
            rows_lost="sum(rows_lost)",
        )
        impact_df.groupBy(*period_cols).agg(*aggs).orderBy(*period_cols).show(
            MAX_PERIODS
        )
    else:
        loaders[0].withdrawals(given.survey).withdraw(given.pattern, given.reason)
        for loader in loaders:
            loader.take_in()


def _reinstate(spark: SparkSession, given: Arguments) -> None:
    """Reinstate withdrawn survey files and refresh the affected rows."""
    loaders = _get_survey_loaders(given)
    loaders[0].withdrawals(given.survey).reinstate(given.pattern)
    for loader in loaders:
        loader.take_in()


def _get_survey_loaders(given: Arguments) -> list[Intake]:
    """Return the survey's loaders that have run on the warehouse, falling back to the first that supports it."""
    supported_classes = [
        cls for cls in INCREMENTAL_LOADERS.values() if given.survey in cls.surveys
    ]
    active_classes = [
        cls for cls in supported_classes if cls.has_run_on(given.warehouse)
    ]
    return [
        _build_loader(given, cls) for cls in active_classes or supported_classes[:1]
    ]


def _build_loader(given: Arguments, loader_cls: type[Intake]) -> Intake:
    common_args = given.folder or given.data.root, given.data, given.warehouse
    if loader_cls is TrafficArrivals:
        return TrafficArrivals(*common_args, _build_traffic_rules(given))
    if loader_cls is DeflectionArrivals:
        return DeflectionArrivals(*common_args, dict(given.table), given.first_id)
    return Arrivals(*common_args, _build_mart_options(given), given.select)


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Correct all years of the stored condition marts under new rules, and report what changed."""
    data = (
        align_surveys(given.data, given.warehouse, given.aligned_buckets)
        if given.aligned_buckets
        else given.data
    )
    changes_df = backfill_marts(
        data, given.warehouse, given.select, _build_mart_options(given)
    )
    changes_df.groupBy("mart").pivot("change_kind").count().orderBy("mart").show(
        truncate=False
    )


def _traffic(spark: SparkSession, given: Arguments) -> None:
    """Recompute daily traffic, volume and capacity, and overwrite them in the traffic table."""
    rules = _build_traffic_rules(given)
    job = TrafficJob(
        given.data,
        rules,
        dict(given.column),
        dict(given.count_column),
        dict(given.post_column),
    )
    if given.latest_inventory:
        job.refresh_on_latest_inventory(given.warehouse, given.year, given.routes)
    else:
        job.refresh(given.warehouse, given.year, given.semester, given.routes)


def _deflection(spark: SparkSession, given: Arguments) -> None:
    """Apply corrections to one instrument's deflection readings and overwrite them in its table."""
    refresh_deflections(
        given.data,
        given.warehouse,
        given.instrument,
        given.year,
        given.routes,
        given.semester,
        given.standard_load,
        INTERVAL_KEY if given.by_interval else STATION_KEY,
        dict(given.column),
        given.table,
        given.first_id,
    )


def _deflection_backlog(spark: SparkSession, given: Arguments) -> None:
    """Refresh every instrument's deflection table for the routes whose readings have changed."""
    load_backlog(given.data, given.warehouse, dict(given.table), given.first_id)


def _deflection_reconcile(spark: SparkSession, given: Arguments) -> None:
    """Reconcile stored deflections with the current readings and coefficients, and repair mismatches."""
    findings_df = reconcile_deflections(
        {
            name: deflection_table(given.warehouse, name, dict(given.table).get(name))
            for name in INSTRUMENTS
        },
        exclude_withdrawn_files(given.data, given.warehouse).table_as_found(
            "deflection_readings"
        ),
        given.data.coefficients(),
        findings_table(given.warehouse),
        Tolerances(given.tolerance, given.beam_tolerance),
        repair=not given.verify_only,
    )
    findings_df.groupBy("instrument").pivot("finding").count().orderBy(
        "instrument"
    ).show()


def _export_surveys(spark: SparkSession, given: Arguments) -> None:
    """Export each survey period as a separate Parquet dataset, with a manifest."""
    exports.export_surveys(given.data, given.out)


def _export_budget(spark: SparkSession, given: Arguments) -> None:
    """Export the line items of each work unit's latest budget revision."""
    exports.export_latest_budget(given.data, given.out)


def _extract(spark: SparkSession, given: Arguments) -> None:
    """Extract a database table or query result to Parquet."""
    properties = json.loads(given.properties.read_text()) if given.properties else {}
    database = Database(spark, given.url, properties)
    exports.extract_from_database(
        database, given.source, given.out, given.split_by, given.connections
    )


def _ingest_counts(spark: SparkSession, given: Arguments) -> None:
    """Ingest traffic counts from CSV files."""
    ingest_counts(given.warehouse, given.files)


def _stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job, either continuously or until all available data is processed."""
    kwargs = (
        {"max_retries": given.max_retries}
        if given.name in _STREAMS_WITH_MAX_RETRIES
        else {}
    )
    if given.name == MartWorker.name:
        kwargs["options"] = _build_mart_options(given)
    job = (
        _build_worker(given, **kwargs)
        if given.name in WORKERS
        else STREAMS[given.name](given.warehouse, **kwargs)
    )
    stream_df = given.data.stream(job.source)
    if given.every:
        job.start(stream_df, given.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _replay(spark: SparkSession, given: Arguments) -> None:
    """Replay a worker's dead letters that no later run has resolved, and quarantine invalid ones."""
    worker = _build_worker(given)
    replay_dead_letters(worker.dead_letters(), worker.read(), worker.warehouse).groupBy(
        "action"
    ).count().show()


def _deliveries(spark: SparkSession, given: Arguments) -> None:
    """Export a worker's delivery report: the attempts, outcome and currently stored rows for each delivery."""
    write_export(
        build_delivery_report(_build_worker(given).read(), given.warehouse), given.out
    )


def _report(spark: SparkSession, given: Arguments) -> None:
    """Run a built-in report and export it or show its first rows."""
    report_df = REPORTS[given.name](spark, given.data.root)
    if given.out:
        write_export(report_df, given.out)
    else:
        report_df.show()


def _build_worker(given: Arguments, **kwargs) -> RefreshWorker:
    state_warehouse = given.state and replace(given.warehouse, root=given.state)
    return WORKERS[given.name](
        given.data, given.warehouse, state=state_warehouse, **kwargs
    )


def _build_traffic_rules(given: Arguments) -> TrafficRules:
    factors = read_damage_factors(given.damage_factors)
    return TrafficRules(
        given.data.coefficients(),
        factors,
        given.growth_factor,
        aadt_omits=given.aadt_omits,
    )


def _build_mart_options(given: Arguments) -> MartOptions:
    surfaces = given.paved_surfaces, given.unpaved_surfaces
    return MartOptions(
        as_of=given.as_of,
        lane_rule=given.lane_rule,
        iri_grading=grades.iri_grading(
            given.paved_iri_limits, given.unpaved_iri_limits, *surfaces
        ),
        pci_grading=grades.pci_grading(
            given.pci_limits, *surfaces, with_poor=given.fill_pci_poor_band
        ),
        convert_pci_stations=given.convert_pci_stations,
        org_units=given.org_units,
    )


def _build_mart_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("rules of the marts")
    group.add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: the time of each run"
    )
    group.add_argument("--lane-rule", default="mean", choices=LANE_RULES)
    limits = {
        "paved-iri": grades.PAVED_IRI_LIMITS,
        "unpaved-iri": grades.UNPAVED_IRI_LIMITS,
        "pci": grades.PCI_LIMITS,
    }
    for name, default in limits.items():
        help_text = f"where good, fair and poor end; default: {default}"
        group.add_argument(
            f"--{name}-limits",
            nargs=3,
            type=float,
            default=default,
            metavar="LIMIT",
            help=help_text,
        )
    for name, default in (("paved", PAVED), ("unpaved", UNPAVED)):
        group.add_argument(
            f"--{name}-surfaces", nargs="+", type=int, default=default, metavar="CODE"
        )
    group.add_argument(
        "--fill-pci-poor-band",
        action="store_true",
        help="grade ratings between fair and bad as poor",
    )
    group.add_argument(
        "--convert-pci-stations",
        action="store_true",
        help="convert routes rated in kilometres",
    )
    group.add_argument(
        "--org-units",
        action="store_true",
        help="name the work unit and office in every condition mart",
    )
    return parser


def _add_pair_option(
    parser: argparse.ArgumentParser,
    option: str,
    help_text: str,
    metavar=("STANDARD", "ACTUAL"),
) -> None:
    parser.add_argument(
        option, nargs=2, action="append", default=[], metavar=metavar, help=help_text
    )


def _build_parser() -> argparse.ArgumentParser:
    mart_options = _build_mart_options_parser()
    data, warehouse, out, scope, full, columns, state = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    state.add_argument(
        "--state",
        help="folder for a worker's checkpoint, logs and retries; default: the warehouse",
    )
    data.add_argument("--data", required=True, help="folder of source tables")
    warehouse.add_argument("--warehouse", required=True, help="folder of result tables")
    for setting in ("route_buckets", "partition_days"):
        option = f"--{setting.replace('_', '-')}"
        default = getattr(Warehouse, setting)
        warehouse.add_argument(
            option,
            type=int,
            default=default,
            help="the same for all runs on a warehouse",
        )
    out.add_argument("--out", required=True, help="where to export to")
    scope.add_argument("--year", type=int)
    scope.add_argument("--semester", type=int, choices=(1, 2))
    scope.add_argument("--routes", nargs="+", metavar="LINKID", help="default: all")
    full.add_argument(
        "--full",
        action="store_true",
        help="rebuild all periods and routes from scratch",
    )
    _add_pair_option(
        columns, "--column", "a column that has another name in the source"
    )

    parser = argparse.ArgumentParser(prog="chainage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    subparser = add_command("stage", _stage, data, warehouse, scope, full)
    subparser.add_argument(
        "--period-tables",
        action="store_true",
        help="rebuild from the tables named like rni_2_2025",
    )

    add_command("export-surveys", _export_surveys, data, out)
    add_command("export-budget", _export_budget, data, out)
    add_command("ingest-counts", _ingest_counts, warehouse).add_argument(
        "files", help="a CSV file or a folder"
    )

    selection = argparse.ArgumentParser(add_help=False, parents=[mart_options])
    selection.add_argument(
        "--select",
        nargs="+",
        default="all",
        choices=[*MART_GROUPS, *MARTS],
        metavar="MART_OR_GROUP",
    )
    add_command("marts", _marts, data, warehouse, scope, full, selection)

    subparser = add_command("backfill", _backfill, data, warehouse, selection)
    subparser.add_argument(
        "--aligned-buckets",
        type=int,
        help="keep bucketed copies of the surveys, and join those",
    )

    traffic_options, targets = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    aadt_help = f"default: {AADT_EXCLUDED_CLASSES}"
    traffic_options.add_argument(
        "--damage-factors",
        help="JSON file with the standard axles of each vehicle class",
    )
    traffic_options.add_argument("--growth-factor", type=float, default=GROWTH_FACTOR)
    traffic_options.add_argument(
        "--aadt-omits",
        nargs="*",
        default=AADT_EXCLUDED_CLASSES,
        metavar="CLASS",
        help=aadt_help,
    )
    _add_pair_option(
        targets,
        "--table",
        "another table for an instrument's results",
        ("INSTRUMENT", "NAME"),
    )
    targets.add_argument(
        "--first-id",
        type=int,
        default=1,
        help="the lowest objectid to give a deflection",
    )

    loader_options = argparse.ArgumentParser(
        add_help=False, parents=[data, warehouse, selection, traffic_options, targets]
    )
    loader_options.add_argument(
        "--folder",
        help="where survey files arrive; default: the folder of source tables",
    )
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "survey",
        choices=sorted(
            {survey for cls in INCREMENTAL_LOADERS.values() for survey in cls.surveys}
        ),
    )
    files.add_argument(
        "pattern", help="the last parts of the files' paths, such as 'crew-4/*.parquet'"
    )
    subparser = add_command("arrivals", _arrivals, loader_options)
    subparser.add_argument(
        "--into",
        nargs="+",
        default=["marts"],
        choices=INCREMENTAL_LOADERS,
        help="default: marts",
    )
    subparser = add_command("withdraw", _withdraw, loader_options, files)
    mode_group = subparser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--reason", help="why the files must not count; it is kept with their names"
    )
    mode_group.add_argument(
        "--preview", action="store_true", help="only show what each period would lose"
    )
    add_command("reinstate", _reinstate, loader_options, files)

    subparser = add_command(
        "traffic", _traffic, data, warehouse, scope, columns, traffic_options
    )
    subparser.add_argument(
        "--latest-inventory",
        action="store_true",
        help="use the newest inventory up to each count year",
    )
    _add_pair_option(
        subparser, "--count-column", "a column that has another name in the counts"
    )
    _add_pair_option(
        subparser,
        "--post-column",
        "a column that has another name in the counting posts",
    )

    subparser = add_command("deflection", _deflection, data, warehouse, scope, columns)
    subparser.add_argument("instrument", choices=INSTRUMENTS)
    subparser.add_argument("--standard-load", type=float, default=STANDARD_LOAD)
    subparser.add_argument(
        "--by-interval",
        action="store_true",
        help="place readings by segment, not by station",
    )
    subparser.add_argument("--table", help="default: named after the instrument")
    subparser.add_argument(
        "--first-id", type=int, default=1, help="the lowest objectid to hand out"
    )

    add_command("deflection-backlog", _deflection_backlog, data, warehouse, targets)

    subparser = add_command(
        "deflection-reconcile", _deflection_reconcile, data, warehouse
    )
    _add_pair_option(
        subparser,
        "--table",
        "another table for an instrument's results",
        ("INSTRUMENT", "NAME"),
    )
    subparser.add_argument(
        "--verify-only",
        action="store_true",
        help="write the findings, but repair nothing",
    )
    subparser.add_argument(
        "--tolerance",
        type=float,
        default=Tolerances.calculated,
        help="for calculated values",
    )
    subparser.add_argument(
        "--beam-tolerance",
        type=float,
        default=Tolerances.beam_corrected,
        help="for corrected rebounds",
    )

    subparser = add_command("extract", _extract, out)
    subparser.add_argument("source", help="a table name or a SELECT statement")
    subparser.add_argument("--url", required=True, help="JDBC address")
    subparser.add_argument(
        "--properties",
        type=Path,
        help="JSON file with the login and other JDBC options",
    )
    subparser.add_argument(
        "--split-by", required=True, help="numeric column on which the work is divided"
    )
    subparser.add_argument("--connections", type=int, default=8)

    subparser = add_command("stream", _stream, data, warehouse, state, mart_options)
    subparser.add_argument("name", choices=[*WORKERS, *STREAMS])
    subparser.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    subparser.add_argument("--max-retries", type=int, default=MAX_RETRIES)

    add_command("replay", _replay, data, warehouse, state).add_argument(
        "name", choices=WORKERS
    )
    add_command("deliveries", _deliveries, data, warehouse, state, out).add_argument(
        "name", choices=WORKERS
    )

    subparser = add_command("report", _report, data)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {report.__doc__}" for name, report in REPORTS.items()
    )
    subparser.add_argument("name", choices=REPORTS, metavar="NAME")
    subparser.add_argument("--out", help="where to export to")
    return parser
