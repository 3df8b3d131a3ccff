"""Data quality audits of the surveys: available periods, station units, completeness and changes."""

from pyspark.sql import DataFrame, SparkSession

from chainage.plans import audits, sketches, stations
from chainage.sources.catalog import SurveyData
from chainage.sources.periods import SURVEY_PREFIXES


def period_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available survey periods with their sequence number, size and last update."""
    data = SurveyData(spark, data_dir)
    return audits.summarise_periods(
        {survey: data.table(survey) for survey in SURVEY_PREFIXES}
    )


def station_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each roughness and pavement period is in kilometres, in decametres or in both."""
    data = SurveyData(spark, data_dir)
    surveys = ("roughness", "pavement_condition")
    return audits.union_surveys(
        {survey: stations.station_units(data.table(survey)) for survey in surveys}
    )


def roughness_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each route's inventory matched by the roughness survey, to reveal rows the join drops."""
    data = SurveyData(spark, data_dir)
    return audits.roughness_coverage(
        data.table("road_inventory"), data.table("roughness")
    )


def pavement_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's pavement ratings that match an inventory segment, to reveal ratings the join drops."""
    data = SurveyData(spark, data_dir)
    return audits.pavement_coverage(
        data.table("road_inventory"), data.table("pavement_condition")
    )


def inventory_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the inventory's coverage of each lane."""
    return audits.find_gaps_and_overlaps(
        SurveyData(spark, data_dir).table("road_inventory")
    )


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List segments added, removed or changed in surface, width or road type between a route's successive inventories."""
    return audits.detect_inventory_changes(
        SurveyData(spark, data_dir).table("road_inventory")
    )


def official_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's surveyed length with its official length as of the end of each period."""
    data = SurveyData(spark, data_dir)
    inventory = data.table("road_inventory")
    return audits.reconcile_lengths(
        inventory, data.table("road_network"), data.periods("road_inventory")
    )


def iri_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of roughness per province, which route averages obscure."""
    return sketches.roughness_quantiles(SurveyData(spark, data_dir).table("roughness"))


def surveyed_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lane segments measured in each province, per period and cumulatively."""
    return sketches.approx_distinct_segments(
        stations.convert_to_decametres(SurveyData(spark, data_dir).table("roughness"))
    )
