"""Reports on the staging table and the 19 condition and inventory marts."""

from pyspark.sql import DataFrame, SparkSession

from chainage.functions.exact import from_ticks, to_ticks
from chainage.functions.expressions import aliased_columns
from chainage.functions.grades import PCI_GRADING_WITH_POOR
from chainage.jobs.backfill import backfill_marts
from chainage.jobs.mart_definitions import MARTS, MartOptions
from chainage.jobs.marts import read_mart_rows, rebuild_marts, refresh_marts
from chainage.jobs.staging import rebuild_staging, stage_period_tables, staging_table
from chainage.keys import ROUTE_KEY, ROUTE_YEAR_KEY
from chainage.operators.ranking import keep_latest_semester
from chainage.plans import condition, inventory, pavement, roughness
from chainage.plans.stations import convert_to_decametres_by_route
from chainage.reports import REPORT_TIME
from chainage.session import run_concurrently
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData

_BANDS = ["total_length", *condition.BAND_LENGTH_COLUMNS, "mantap_psn"]
_BANDS_AND_MARGINAL = [
    "total_length",
    *condition.BAND_LENGTH_COLUMNS,
    *condition.MARGINAL_LENGTH_COLUMNS,
    "mantap_psn",
]
_WIDTHS = ["prov_id", "total_length", "lane_width", *inventory.WIDTH_CLASSES]
_LAYOUTS = ["prov_id", "total_length", *inventory.LAYOUT_CLASSES]
_PAVEMENTS = ["prov_id", "total_length", *inventory.PAVEMENT_CLASSES]


def inventory_staging_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the inventory staging table from all survey periods and return it."""
    warehouse = Warehouse.for_one_run(spark, "staging")
    rebuild_staging(SurveyData(spark, data_dir), warehouse)
    return staging_table(warehouse).read()


def inventory_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the per-period inventory tables by name and union them into the staging table."""
    warehouse = Warehouse.for_one_run(spark, "staging")
    stage_period_tables(SurveyData(spark, data_dir), warehouse)
    return staging_table(warehouse).read()


def marts_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and all marts, and return the row count, route count and total length per mart and year."""
    warehouse = Warehouse.for_one_run(spark, "marts")
    rebuild_marts(
        SurveyData(spark, data_dir), warehouse, options=MartOptions(as_of=REPORT_TIME)
    )
    return (
        read_mart_rows(warehouse)
        .groupBy("mart", "survey_year")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                route_count="count(DISTINCT linkid)",
                total_length=from_ticks(f"sum({to_ticks('total_length')})"),
            )
        )
    )


def marts_rule_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pavement marts with kilometre stations converted and the poor band enabled; return the row diff."""
    data = SurveyData(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark, "backfill")
    refresh_marts(data, warehouse, "pavement", options=MartOptions(REPORT_TIME))
    corrected_options = MartOptions(
        REPORT_TIME, pci_grading=PCI_GRADING_WITH_POOR, convert_pci_stations=True
    )
    changes = backfill_marts(data, warehouse, "pavement", corrected_options)
    return changes.drop("semester").withColumnsRenamed(
        {"old_index": "old_pci", "new_index": "new_pci"}
    )


def condition_mean_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length in good, fair, poor and bad condition, graded on mean IRI across lanes."""
    return _build_and_read_mart(
        spark, data_dir, "condition_mean_iri", ["prov_id", "iri", *_BANDS_AND_MARGINAL]
    )


def condition_mean_iri_pok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length by condition, graded on the budget programme's IRI (``iri_pok``)."""
    return _build_and_read_mart(
        spark,
        data_dir,
        "condition_mean_iri_pok",
        ["prov_id", "iri_pok", *_BANDS_AND_MARGINAL],
    )


def condition_lane_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's lane-kilometres by IRI grade."""
    return _build_and_read_mart(
        spark, data_dir, "condition_lane_iri", ["prov_id", "iri", *_BANDS]
    )


def condition_lane_iri_pok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's lane-kilometres by ``iri_pok`` grade, with the responsible work unit and office."""
    columns = ["prov_id", "satker_ppk_id", "balai_code", "iri_pok", *_BANDS]
    return _build_and_read_mart(spark, data_dir, "condition_lane_iri_pok", columns)


def condition_max_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max-IRI mart under both lane rules: lane mean (as published) and worst lane."""
    return _build_mart_per_lane_rule(spark, data_dir, "condition_max_iri")


def condition_mean_iri_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean-IRI condition lengths scaled to each route's official length."""
    return _build_and_read_mart(
        spark,
        data_dir,
        "condition_mean_iri_sk",
        ["prov_id", "iri", *_BANDS_AND_MARGINAL],
    )


def condition_mean_iri_pok_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``iri_pok`` condition lengths scaled to each route's official length."""
    return _build_and_read_mart(
        spark,
        data_dir,
        "condition_mean_iri_pok_sk",
        ["prov_id", "iri_pok", *_BANDS_AND_MARGINAL],
    )


def condition_max_iri_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max-IRI condition lengths under both lane rules, scaled to each route's official length."""
    return _build_mart_per_lane_rule(spark, data_dir, "condition_max_iri_sk")


def condition_mean_pci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length by PCI grade, averaging PCI across lanes."""
    return _build_and_read_mart(
        spark, data_dir, "condition_mean_pci", ["prov_id", "pci", *_BANDS]
    )


def condition_max_pci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length by PCI grade, using the maximum interval PCI as the route's PCI."""
    return _build_and_read_mart(
        spark, data_dir, "condition_max_pci", ["prov_id", "pci", *_BANDS]
    )


def condition_mean_pci_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean-PCI condition lengths scaled to each route's official length."""
    return _build_and_read_mart(
        spark, data_dir, "condition_mean_pci_sk", ["prov_id", "pci", *_BANDS]
    )


def condition_max_pci_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max-PCI condition lengths scaled to each route's official length."""
    return _build_and_read_mart(
        spark, data_dir, "condition_max_pci_sk", ["prov_id", "pci", *_BANDS]
    )


def width_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean carriageway width and its length by width class and standard compliance."""
    return _build_and_read_mart(spark, data_dir, "width_summary", _WIDTHS)


def width_summary_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return width-class lengths scaled to each route's official length."""
    return _build_and_read_mart(spark, data_dir, "width_summary_sk", _WIDTHS)


def road_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length in each of the five lane-layout classes."""
    return _build_and_read_mart(spark, data_dir, "road_type_summary", _LAYOUTS)


def road_type_summary_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lane-layout lengths scaled to each route's official length."""
    return _build_and_read_mart(spark, data_dir, "road_type_summary_sk", _LAYOUTS)


def pavement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length by pavement type (asphalt, rigid, earth)."""
    return _build_and_read_mart(spark, data_dir, "pavement_summary", _PAVEMENTS)


def pavement_summary_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's lane-kilometres by pavement type (asphalt, rigid, earth)."""
    return _build_and_read_mart(spark, data_dir, "pavement_summary_lane", _PAVEMENTS)


def pavement_summary_sk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asphalt, rigid and earth lengths scaled to each route's official length."""
    return _build_and_read_mart(spark, data_dir, "pavement_summary_sk", _PAVEMENTS)


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full condition report: 18 lengths and their percentages by surface, grade and stability."""
    data = SurveyData(spark, data_dir)
    segments = roughness.measured_segments(
        data.table("road_inventory"), data.table("roughness")
    )
    return condition.centreline_condition(segments).select(
        *ROUTE_KEY,
        "total_length",
        *condition.LENGTH_COLUMNS,
        *condition.PERCENTAGE_COLUMNS,
    )


def condition_pci_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCI report with kilometre stations converted to decametres and the poor band enabled."""
    data = SurveyData(spark, data_dir)
    ratings = convert_to_decametres_by_route(data.table("pavement_condition"))
    intervals = pavement.aggregate_rated_intervals(
        data.table("road_inventory"), ratings
    )
    routes = condition.centreline_condition(
        intervals, condition.ConditionIndex("pci", PCI_GRADING_WITH_POOR)
    )
    return keep_latest_semester(routes).select(
        *ROUTE_YEAR_KEY, "prov_id", "pci", *_BANDS
    )


def _build_mart_per_lane_rule(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Build the mart once per lane rule and union the results, since a stored mart holds only one rule."""
    columns = ["lane_rule", "prov_id", "iri", *_BANDS_AND_MARGINAL]
    lane_mean_df, worst_lane_df = run_concurrently(
        spark,
        lambda rule: _build_and_read_mart(
            spark, data_dir, name, columns, lane_rule=rule
        ),
        condition.LANE_RULES,
    )
    return lane_mean_df.union(worst_lane_df)


def _build_and_read_mart(
    spark: SparkSession, data_dir: str, name: str, columns: list[str], **options
) -> DataFrame:
    """Build a mart (and its source mart, if derived) and return its key columns plus ``columns``."""
    mart = MARTS[name]
    warehouse = Warehouse.for_one_run(spark, name)
    selection = [mart.source, name] if mart.is_derived else name
    refresh_marts(
        SurveyData(spark, data_dir),
        warehouse,
        selection,
        options=MartOptions(REPORT_TIME, **options),
    )
    return mart.table(warehouse).read().select(*mart.key, *columns)
