"""Traffic reports that expose each pipeline stage, from raw counts to the volume-to-capacity ratio."""

from pyspark.sql import DataFrame, SparkSession

from chainage.jobs.traffic import TrafficJob, traffic_table
from chainage.keys import ROUTE_YEAR_KEY
from chainage.plans import counts, traffic
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData


def count_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per route and 15-minute slot, summed over directions, with the count post class."""
    data = SurveyData(spark, data_dir)
    return counts.aggregate_slots(
        data.table_as_found("traffic_counts"), data.table("count_posts")
    )


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16-hour and 40-hour windows used for daily traffic, with their day factor and elapsed time."""
    windows_df = counts.aggregate_windows(
        count_slots(spark, data_dir), SurveyData(spark, data_dir).coefficients()
    )
    measure_cols = [
        "slot_count",
        "is_used",
        "elapsed_minutes",
        "vehicles",
        "day_factor",
    ]
    return windows_df.select(
        *ROUTE_YEAR_KEY, "survey_date", "survey_hours", *measure_cols
    )


def traffic_aadt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual average daily traffic (AADT) per vehicle class, with the total and cumulative standard axles."""
    return _job(spark, data_dir).daily()


def count_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose official AADT is inflated by join fan-out from duplicate count post entries."""
    data = SurveyData(spark, data_dir)
    rules = traffic.TrafficRules(data.coefficients())
    return traffic.audit_duplicate_posts(
        data.table_as_found("traffic_counts"), data.table("count_posts"), rules
    )


def route_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's most common terrain and road type and its typical width, as used in the traffic formulas."""
    return traffic.build_route_profiles(
        SurveyData(spark, data_dir).table("road_inventory")
    )


def band_flow_pce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly flow, interpolated passenger-car equivalents (PCE) and load per counted route and flow band."""
    return traffic.flow_band_loads(*_job(spark, data_dir).inputs())


def traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hourly volume of each counted route, in passenger-car equivalents."""
    return _job(spark, data_dir).volume()


def traffic_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length-weighted hourly capacity of each counted route."""
    return _job(spark, data_dir).capacity()


def segment_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly capacity per segment of each counted route, to expose bottlenecks hidden by the route mean."""
    return traffic.segment_volume_to_capacity(*_job(spark, data_dir).inputs())


def traffic_vcr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full traffic job and read back the traffic table, with route IDs as spelled in the source counts."""
    warehouse = Warehouse.for_one_run(spark, "traffic")
    _job(spark, data_dir).refresh(warehouse)
    traffic_df = traffic_table(warehouse).read()
    return traffic_df.withColumn("linkid", traffic_df["counted_linkid"]).drop(
        "counted_linkid"
    )


def traffic_vcr_latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume-to-capacity ratios using the latest inventory as of each count year."""
    vcr_df = _job(spark, data_dir).calculate_with_latest_inventory()
    inventory_cols = ["inventory_year", "inventory_semester", "in_year"]
    return vcr_df.select(
        *ROUTE_YEAR_KEY, *inventory_cols, "vcr", "volume", "capacity", "aadt"
    )


def traffic_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured peak hour per route and year, for comparison with the modelled volume."""
    return counts.find_peak_hours(
        counts.quarter_hour_volumes(
            SurveyData(spark, data_dir).table_as_found("traffic_counts")
        )
    )


def _job(spark: SparkSession, data_dir: str) -> TrafficJob:
    return TrafficJob(SurveyData(spark, data_dir))
