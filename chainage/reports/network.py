"""Reports on the official route register and the organisational units responsible for each route."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainage.plans import network
from chainage.reports import REPORT_TIME
from chainage.sources.catalog import SurveyData


def active_network(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the route versions in the register that are active at ``as_of``."""
    return network.get_active_versions(
        SurveyData(spark, data_dir).table("road_network"), as_of
    )


def route_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surveyed route's province from the route mapping, falling back to the route ID prefix."""
    return network.with_province(*_load_routes_and_mappings(spark, data_dir))


def route_org_units(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the work unit and regional office responsible for each surveyed route."""
    return network.with_org_units(*_load_routes_and_mappings(spark, data_dir), as_of)


def _load_routes_and_mappings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    data = SurveyData(spark, data_dir)
    routes = network.distinct_routes(data.table("road_inventory"))
    return routes, data.table("route_assignments"), data.table("provinces")
