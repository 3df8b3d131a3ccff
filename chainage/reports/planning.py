"""Segment-level condition and maintenance planning reports."""

from pyspark.sql import DataFrame, SparkSession

from chainage.jobs.deflection import calculate_deflections
from chainage.jobs.traffic import TrafficJob
from chainage.plans import budget, condition, network, pavement, planning, roughness
from chainage.plans.stations import convert_to_decametres_by_route
from chainage.reports import REPORT_TIME
from chainage.sources.catalog import SurveyData


def segment_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each inventory segment by the roughness of its lanes."""
    return roughness.grade_segments(
        _load_measured_segments(SurveyData(spark, data_dir))
    )


def pci_segment_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay PCI ratings on inventory segments, weighted by overlap length."""
    data = SurveyData(spark, data_dir)
    ratings = convert_to_decametres_by_route(data.table("pavement_condition"))
    return pavement.overlay_ratings(data.table("road_inventory"), ratings)


def deflection_segment_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay corrected deflections on graded segments to distinguish structural weakness from surface roughness."""
    deflections = calculate_deflections(SurveyData(spark, data_dir), "FWD")
    return planning.overlay_deflections(segment_condition(spark, data_dir), deflections)


def condition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the official network's stable percentage and IRI by work unit, office, province and grand total."""
    data = SurveyData(spark, data_dir)
    routes = condition.centreline_condition(_load_measured_segments(data))
    scaled_routes = network.scale_to_official_length(
        routes, condition.LENGTH_COLUMNS, data.table("road_network"), REPORT_TIME
    )
    assignments = data.table("route_assignments")
    provinces = data.table("provinces")
    return condition.roll_up_condition(
        network.with_org_units(scaled_routes, assignments, provinces, REPORT_TIME)
    )


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year segment grade transitions per province."""
    return planning.count_grade_transitions(segment_condition(spark, data_dir))


def condition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's length by grade ten years ahead, using its province's annual grade transitions."""
    return planning.forecast_condition(segment_condition(spark, data_dir))


def unstable_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent poor and bad segments into stretches that can be tendered as repair works."""
    return planning.find_unstable_stretches(segment_condition(spark, data_dir))


def homogeneous_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each route into sections of uniform roughness."""
    return planning.homogeneous_sections(segment_condition(spark, data_dir))


def budget_condition_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roughness of each budgeted stretch before and after its budget year."""
    budget_lines = budget.keep_latest_revision(
        SurveyData(spark, data_dir).table("budget_lines")
    )
    return planning.overlay_budget(
        segment_condition(spark, data_dir), budget.budgeted_stretches(budget_lines)
    )


def maintenance_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes per province by daily vehicle-kilometres on poor or bad segments."""
    data = SurveyData(spark, data_dir)
    routes = condition.centreline_condition(_load_measured_segments(data))
    return planning.rank_maintenance_priorities(routes, TrafficJob(data).daily())


def _load_measured_segments(data: SurveyData) -> DataFrame:
    return roughness.measured_segments(
        data.table("road_inventory"), data.table("roughness")
    )
