"""Survey and budget export reports."""

from pyspark.sql import DataFrame, SparkSession

from chainage.jobs.exports import export_latest_budget, export_surveys
from chainage.keys import PERIOD_KEY
from chainage.session import create_run_folder
from chainage.sinks.export import write_export
from chainage.sources.catalog import SurveyData


def survey_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each survey period as a separate dataset and return the manifest."""
    return export_surveys(
        SurveyData(spark, data_dir), create_run_folder(spark, "surveys")
    )


def budget_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the budget lines of each work unit's latest revision and read them back."""
    path = create_run_folder(spark, "budget")
    export_latest_budget(SurveyData(spark, data_dir), path)
    return spark.read.parquet(path)


def export_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pavement survey with its geometries serialised as JSON and read it back."""
    path = create_run_folder(spark, "pavement")
    write_export(SurveyData(spark, data_dir).table_as_found("pavement_condition"), path)
    columns = [
        "linkid",
        *PERIOD_KEY,
        "from_sta",
        "to_sta",
        "lane_code",
        "pci",
        "shape",
        "update_date",
    ]
    return spark.read.parquet(path).select(*columns)
