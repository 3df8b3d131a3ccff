"""Corrected pavement deflection reports for the FWD, LWD and BB instruments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainage.jobs.deflection import (
    calculate_deflections,
    deflection_table,
    refresh_deflections,
)
from chainage.keys import ROUTE_YEAR_KEY
from chainage.plans import deflection
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData


def deflection_fwd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one falling-weight drop per test point, normalised to the standard load and corrected for temperature."""
    results = [
        "norm_fwd_d1",
        "norm_fwd_d2",
        "d0_d200",
        "corr_fwd_d1",
        "corr_fwd_d2",
        "corr_d0_d200",
    ]
    return _stored(spark, data_dir, "FWD", results)


def deflection_lwd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every light-weight reading, normalised to the standard load and corrected for temperature."""
    results = [
        "norm_lwd_d0",
        "norm_lwd_d1",
        "d0_d200",
        "corr_lwd_d0",
        "corr_lwd_d1",
        "corr_d0_d200",
    ]
    return _stored(spark, data_dir, "LWD", results)


def deflection_bb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beam reading's rebound deflection, temperature-corrected value and falling-weight equivalent."""
    results = [
        "bb_d0",
        "bb_d0_d200",
        "bb_d0_corr",
        "bb_d0_d200_corr",
        "fwd_d0",
        "fwd_d0_d200",
    ]
    return _stored(spark, data_dir, "BB", results)


def fwd_closest_drop(
    spark: SparkSession,
    data_dir: str,
    standard_load: float = deflection.STANDARD_LOAD,
    location: Sequence[str] = deflection.INTERVAL_KEY,
) -> DataFrame:
    """Return the uncorrected falling-weight drop closest to the standard load for each segment and direction."""
    drops = deflection.filter_by_instrument(
        SurveyData(spark, data_dir).table("deflection_readings"), "FWD"
    )
    location_columns = [*ROUTE_YEAR_KEY, "survey_direc", "from_sta", "to_sta"]
    reading_columns = [
        "objectid",
        "sta",
        "force_kn",
        "fwd_d1",
        "fwd_d2",
        "survey_date",
        "update_date",
    ]
    return deflection.select_closest_drops(drops, standard_load, location).select(
        *location_columns, *reading_columns
    )


def deflection_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deflection readings with duplicates from repeated loads removed."""
    readings = deflection.deduplicate_readings(
        SurveyData(spark, data_dir).table("deflection_readings")
    )
    return readings.select(
        "objectid", "instrument", *ROUTE_YEAR_KEY, "sta", "copies", "last_update"
    )


def deflection_route_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's design deflection and whether the route is uniform enough for a single overlay."""
    return deflection.compute_design_deflections(
        calculate_deflections(SurveyData(spark, data_dir), "FWD")
    )


def _stored(
    spark: SparkSession, data_dir: str, instrument: str, results: list[str]
) -> DataFrame:
    warehouse = Warehouse.for_one_run(spark, "deflection")
    refresh_deflections(SurveyData(spark, data_dir), warehouse, instrument)
    stored_df = deflection_table(warehouse, instrument).read()
    return stored_df.select(
        "source_id", *ROUTE_YEAR_KEY, "sta", "survey_direc", *results
    )
