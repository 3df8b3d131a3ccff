"""Tests that models, sketches and other approximate results meet their error bounds and invariants."""

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F

from chainage.errors import ConvergenceError
from chainage.keys import Period
from chainage.models import day_factors, segments, traffic_profiles
from chainage.plans import sketches
from chainage.plans.counts import quarter_hour_volumes
from chainage.plans.roughness import measured_segments
from chainage.plans.stations import convert_to_decametres
from chainage.reports import audits, models, planning
from chainage.reports.marts_sql import ROUGHNESS_IN_DECAMETRES_SQL
from chainage.reports.planning_sql import PCI_SEGMENT_OVERLAY_SQL, SEGMENT_CONDITION_SQL
from chainage.reports.traffic_sql import QUARTER_VOLUMES_SQL
from chainage.sources.catalog import SurveyData
from tests.helpers import (
    assert_single_row,
    assert_same_rows,
    count,
    lane,
    reading,
    collect_tuples,
)

YEAR_PAIRS_SQL = f"""
WITH main AS (FROM ({SEGMENT_CONDITION_SQL}) WHERE semester = 2 AND to_sta IS NOT NULL)
SELECT a.*, b.iri AS actual_iri, b.grade IN ('poor', 'bad') AS failed
FROM main a LEFT JOIN (SELECT * REPLACE (survey_year - 1 AS survey_year) FROM main) b
USING (survey_year, linkid, from_sta, to_sta)
"""
RATED_SEGMENTS_SQL = f"""
FROM ({SEGMENT_CONDITION_SQL})
LEFT JOIN ({PCI_SEGMENT_OVERLAY_SQL}) USING (survey_year, semester, linkid, from_sta, to_sta)
"""


def test_roughness_forecast_beats_no_change_baseline(spark, data_dir, sql):
    result = models.iri_deterioration_model(spark, data_dir)
    expected_sql = f"SELECT linkid, from_sta, to_sta, iri, actual_iri FROM ({YEAR_PAIRS_SQL}) WHERE survey_year = 2024"
    assert_same_rows(result.drop("predicted_iri"), sql.sql(expected_sql))

    predictions = result.toPandas()
    assert (
        np.isfinite(predictions.predicted_iri).all()
        and (predictions.predicted_iri >= 0).all()
    )
    model_mae, baseline_mae = (
        (predictions[column] - predictions.actual_iri).abs().mean()
        for column in ("predicted_iri", "iri")
    )
    assert model_mae <= 0.95 * baseline_mae


def test_instability_risk_beats_historical_failure_rate_baseline(spark, data_dir, sql):
    result = models.instability_risk_model(spark, data_dir)
    stable_sql = f"FROM ({YEAR_PAIRS_SQL}) WHERE grade IN ('good', 'fair')"
    expected_sql = f"SELECT linkid, from_sta, to_sta, iri, grade, failed {stable_sql} AND survey_year = 2024"
    assert_same_rows(result.drop("risk"), sql.sql(expected_sql))

    [(failure_rate,)] = sql.sql(
        f"SELECT avg(failed::INT) {stable_sql} AND survey_year < 2024"
    ).fetchall()
    predictions = result.selectExpr("risk", "double(failed) AS fate").toPandas()
    assert predictions.risk.between(0, 1).all()
    assert ((predictions.risk - predictions.fate) ** 2).mean() <= 0.75 * (
        (failure_rate - predictions.fate) ** 2
    ).mean()


def test_pavement_index_estimate_beats_mean_baseline(spark, data_dir, sql):
    result = models.pci_from_roughness_model(spark, data_dir)
    holdout_filter = "survey_year = 2025 AND semester = 2"
    expected_sql = f"SELECT linkid, from_sta, to_sta, iri, pci AS actual_pci {RATED_SEGMENTS_SQL} WHERE {holdout_filter}"
    assert_same_rows(result.drop("predicted_pci"), sql.sql(expected_sql))

    [(mean_pci,)] = sql.sql(
        f"SELECT avg(pci) {RATED_SEGMENTS_SQL} WHERE NOT ({holdout_filter})"
    ).fetchall()
    predictions = result.toPandas()
    assert predictions.predicted_pci.between(0, 100).all()
    model_rmse, baseline_rmse = (
        np.sqrt(((estimate - predictions.actual_pci) ** 2).mean())
        for estimate in (predictions.predicted_pci, mean_pci)
    )
    assert model_rmse <= 0.6 * baseline_rmse


@pytest.mark.parametrize(
    ("train", "outcome"),
    [
        (segments.forecast_roughness, "actual_iri"),
        (segments.estimate_instability_risk, "failed"),
    ],
)
def test_holdout_year_does_not_leak_into_predictions(tiny, warehouse, train, outcome):
    inventory = tiny.table("road_inventory")
    roughness = tiny.table("roughness")
    perturbed = roughness.withColumn(
        "iri", F.expr("IF(survey_year >= 2025, iri * 3, iri)")
    ).repartition(3)
    original_run, perturbed_run = (
        train(measured_segments(inventory, df), warehouse, 2024)
        for df in (roughness, perturbed)
    )
    assert collect_tuples(original_run.predictions.drop(outcome)) == collect_tuples(
        perturbed_run.predictions.drop(outcome)
    )
    assert original_run.evaluation.model_error < perturbed_run.evaluation.model_error


def test_holdout_ratings_do_not_leak_into_predictions(spark, tiny, warehouse):
    measured = measured_segments(tiny.table("road_inventory"), tiny.table("roughness"))
    ratings = planning.pci_segment_overlay(spark, tiny.root)
    period = Period(2025, 2)
    with_holdout, without_holdout = (
        segments.estimate_pavement_index(measured, df, warehouse, period)
        for df in (ratings, ratings.where(f"NOT {period.condition}"))
    )
    assert collect_tuples(
        with_holdout.predictions.drop("actual_pci")
    ) == collect_tuples(without_holdout.predictions.drop("actual_pci"))
    assert (
        without_holdout.evaluation.rows == 0
        and without_holdout.evaluation.model_error is None
    )


def test_saved_model_reproduces_run_predictions(tiny, warehouse):
    measured = measured_segments(tiny.table("road_inventory"), tiny.table("roughness"))
    run = segments.forecast_roughness(measured, warehouse, 2024)
    model = GeneralizedLinearRegressionModel.load(f"{run.folder}/model")
    history = segments.build_yearly_history(measured).where("survey_year = 2024")
    assert_same_rows(segments.predict_roughness(model, history), run.predictions)
    assert json.loads(Path(run.folder, "evaluation.json").read_text()) == vars(
        run.evaluation
    )


def test_roughness_forecast_trains_on_every_labelled_segment(tables, warehouse):
    inventory = tables(
        "road_inventory", *(lane(survey_year=year) for year in (2023, 2024))
    )
    doubling_roughness = tables(
        "roughness", reading(0, 3, survey_year=2023), reading(0, 7, survey_year=2024)
    )
    (row,) = segments.forecast_roughness(
        measured_segments(inventory, doubling_roughness), warehouse, 2024
    ).predictions.collect()
    assert row.predicted_iri > 14


def test_risk_model_raises_if_it_does_not_converge(tiny, warehouse, monkeypatch):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 2)
    measured = measured_segments(tiny.table("road_inventory"), tiny.table("roughness"))
    with pytest.raises(ConvergenceError):
        segments.estimate_instability_risk(measured, warehouse, 2024)


def test_models_without_history_fall_back_to_their_prior(tables, warehouse):
    inventory = tables("road_inventory", lane(survey_year=2024))
    measured = measured_segments(
        inventory, tables("roughness", reading(0, 3.5, survey_year=2024))
    )
    assert_single_row(
        segments.forecast_roughness(measured, warehouse, 2024).predictions,
        predicted_iri=3.5,
    )
    (row,) = segments.estimate_instability_risk(
        measured, warehouse, 2024
    ).predictions.collect()
    assert row.risk == pytest.approx(0.05, abs=0.001)


def test_day_factors_reproduce_marginal_totals(spark, data_dir, sql):
    factors = (
        models.day_factor_calibration(spark, data_dir)
        .toPandas()
        .set_index(["factor_kind", "factor_name"])
    )
    quarter_hours = sql.sql(
        f"""SELECT survey_year || '/' || linkid AS route, upper(dayname(counted_at)) AS weekday,
                   strftime(counted_at, '%H') AS hour, volume
            FROM ({QUARTER_VOLUMES_SQL}) WHERE volume > 0"""
    ).df()
    kinds = ["route", "weekday", "hour"]
    quarter_hours["modelled"] = np.prod(
        [quarter_hours[kind].map(factors.factor[kind]) for kind in kinds], axis=0
    )
    for kind in kinds:
        actual = factors.loc[kind].sort_index()
        groups = quarter_hours.groupby(kind)
        assert actual.quarters.to_dict() == groups.size().to_dict()
        assert actual.observed.to_dict() == groups.volume.sum().to_dict()
        np.testing.assert_allclose(actual.fitted, groups.modelled.sum(), rtol=1e-9)
        np.testing.assert_allclose(actual.fitted, actual.observed, rtol=1e-4)
    assert [factors.factor[kind].mean() for kind in kinds[1:]] == pytest.approx([1, 1])


def test_day_factors_handle_routes_counted_on_disjoint_days(tables):
    monday = datetime(2025, 3, 3, 8)
    friday = datetime(2025, 3, 7, 22)
    counts = tables(
        "traffic_counts",
        count(monday, 1),
        count(monday + timedelta(hours=1), 5000),
        count(friday, 7, linkid="other"),
        count(friday + timedelta(hours=1), 0, linkid="other"),
    )
    factors = day_factors.calibrate_factors(quarter_hour_volumes(counts)).toPandas()
    assert sorted(factors.factor_name[factors.factor_kind != "route"]) == [
        "08",
        "09",
        "22",
        "FRIDAY",
        "MONDAY",
    ]
    np.testing.assert_allclose(factors.fitted, factors.observed, rtol=1e-4)
    assert day_factors.calibrate_factors(
        quarter_hour_volumes(counts.where("false"))
    ).isEmpty()


def _best_kmeans_cost(profiles: np.ndarray, num_clusters: int) -> float:
    """Return the lowest k-means cost over many random restarts."""
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(500):
        centroids = profiles[rng.choice(len(profiles), num_clusters, replace=False)]
        for _ in range(15):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_profile_clusters_are_near_optimal(spark, data_dir, sql):
    actual = (
        models.traffic_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index(["survey_year", "linkid"])
    )
    quarter_hours = sql.sql(
        f"SELECT *, hour(counted_at) AS hour FROM ({QUARTER_VOLUMES_SQL})"
    ).df()
    hourly_means = (
        quarter_hours.pivot_table("volume", ["survey_year", "linkid"], "hour")
        .dropna()
        .astype(float)
    )
    profiles = hourly_means.div(hourly_means.sum(axis=1), axis=0)[
        hourly_means.sum(axis=1) > 0
    ]
    assert sorted(actual.index) == sorted(profiles.index)

    actual = actual.loc[profiles.index]
    residuals = profiles - profiles.groupby(actual.cluster_no.to_numpy()).transform(
        "mean"
    )
    assert set(actual.cluster_no) == {1, 2, 3, 4}
    np.testing.assert_allclose(actual.top_share, profiles.max(axis=1), atol=1e-11)
    np.testing.assert_allclose(
        actual.distance, np.sqrt((residuals**2).sum(axis=1)), atol=1e-10
    )
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (actual.distance**2).sum() <= _best_kmeans_cost(
        profiles.to_numpy(), 4
    ) + 0.1 * total_sum_of_squares


def test_routes_that_differ_only_in_scale_share_a_cluster(tables, warehouse):
    volume_fns = {
        "flat": lambda hour: 3,
        "flat, busier": lambda hour: 21,
        "rising": lambda hour: hour + 1,
    }
    counts = [
        count(datetime(2025, 3, 3, hour), volume_fn(hour), linkid=route)
        for (route, volume_fn), hour in itertools.product(volume_fns.items(), range(24))
    ]
    partial_day_count = count(datetime(2025, 3, 3), linkid="not around the clock")
    profiles = traffic_profiles.build_daily_profiles(
        quarter_hour_volumes(tables("traffic_counts", *counts, partial_day_count))
    )
    clustered = traffic_profiles.cluster_profiles(profiles, warehouse)
    assert collect_tuples(clustered, "linkid", "cluster_no", "distance") == [
        ("flat", 1, 0),
        ("flat, busier", 1, 0),
        ("rising", 2, 0),
    ]
    stored = traffic_profiles.get_cluster_table(warehouse).read()
    assert collect_tuples(stored, "cluster_no", "routes", "size(mean_profile)") == [
        (1, 2, 24),
        (2, 1, 24),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, sql
):
    readings = sql.sql(
        """SELECT survey_year, semester, unnest([linkid[:2], 'all']) AS prov_id, iri::DOUBLE AS iri
           FROM roughness WHERE linkid IS NOT NULL AND iri IS NOT NULL"""
    ).df()
    groups = dict(iter(readings.groupby(["survey_year", "semester", "prov_id"]).iri))
    actual = {
        tuple(row[:3]): row
        for row in audits.iri_quantiles_approx(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key].readings == len(values)
        for name, probability in sketches.QUANTILES.items():
            estimate = actual[key][name]
            assert (values == estimate).any()
            assert (values < estimate).mean() <= probability + 0.005 and (
                values <= estimate
            ).mean() >= probability - 0.005


def test_approx_distinct_segment_counts_are_within_tolerance(spark, data_dir, sql):
    expected = sql.sql(f"""WITH measured AS (
                SELECT survey_year, semester, linkid[:2] AS prov_id, (linkid, lane_code, from_sta) AS place
                FROM ({ROUGHNESS_IN_DECAMETRES_SQL})
                WHERE linkid IS NOT NULL AND lane_code IS NOT NULL AND from_sta IS NOT NULL AND iri IS NOT NULL
            )
            SELECT survey_year, semester, prov_id, count(*), count(DISTINCT place),
                   (SELECT count(DISTINCT place) FROM measured e WHERE e.prov_id = m.prov_id
                    AND e.survey_year * 2 + e.semester <= m.survey_year * 2 + m.semester)
            FROM measured m GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""").fetchall()
    actual = collect_tuples(audits.surveyed_segments_approx(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=0.05, abs=3)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    roughness = convert_to_decametres(SurveyData(spark, sample_dir).table("roughness"))
    original, with_duplicates = (
        sketches.approx_distinct_segments(df, precision_bits=8).drop("readings")
        for df in (roughness, roughness.union(roughness).repartition(5))
    )
    assert_same_rows(original, with_duplicates)
