"""Reports that train and evaluate models on the survey data."""

from pyspark.sql import DataFrame, SparkSession

from chainage.keys import Period
from chainage.models import day_factors, segments, traffic_profiles
from chainage.plans.counts import quarter_hour_volumes
from chainage.plans.roughness import measured_segments
from chainage.reports import planning
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData

# Holdout period for evaluation: the last main survey before the report time. Models train on earlier surveys.
HELD_OUT = Period(2025, 2)


def iri_deterioration_model(
    spark: SparkSession, data_dir: str, base_year: int = HELD_OUT.year - 1
) -> DataFrame:
    """Return each segment's predicted and actual IRI for the next survey."""
    warehouse = Warehouse.for_one_run(spark, "models")
    return segments.forecast_roughness(
        _load_segments(spark, data_dir), warehouse, base_year
    ).predictions


def instability_risk_model(
    spark: SparkSession, data_dir: str, base_year: int = HELD_OUT.year - 1
) -> DataFrame:
    """Return each good or fair segment's probability of becoming poor or bad within a year, with the actual label."""
    warehouse = Warehouse.for_one_run(spark, "models")
    return segments.estimate_instability_risk(
        _load_segments(spark, data_dir), warehouse, base_year
    ).predictions


def pci_from_roughness_model(
    spark: SparkSession, data_dir: str, period: Period = HELD_OUT
) -> DataFrame:
    """Return each segment's PCI predicted from roughness, with the actual rating where available."""
    warehouse = Warehouse.for_one_run(spark, "models")
    ratings = planning.pci_segment_overlay(spark, data_dir)
    return segments.estimate_pavement_index(
        _load_segments(spark, data_dir), ratings, warehouse, period
    ).predictions


def day_factor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekday and hour factors from all traffic counts to validate the expansion factors."""
    return day_factors.calibrate_factors(_load_quarter_hour_volumes(spark, data_dir))


def traffic_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes with traffic counts into four clusters by daily traffic profile."""
    profiles = traffic_profiles.build_daily_profiles(
        _load_quarter_hour_volumes(spark, data_dir)
    )
    return traffic_profiles.cluster_profiles(
        profiles, Warehouse.for_one_run(spark, "models")
    )


def _load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    data = SurveyData(spark, data_dir)
    return measured_segments(data.table("road_inventory"), data.table("roughness"))


def _load_quarter_hour_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_hour_volumes(
        SurveyData(spark, data_dir).table_as_found("traffic_counts")
    )
