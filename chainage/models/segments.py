"""Segment-level models: next-year roughness, instability risk and pavement condition index (PCI).

All three are generalised linear models over a few engineered features. They train in a single pass over
the network without sampling, so results do not depend on how the data is partitioned.
No data from the evaluation period leaks into the training rows or the features.
"""

from pyspark.ml import Model
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from chainage.functions.codes import RIGID, UNPAVED
from chainage.functions.exact import from_ticks, mean_from_ticks
from chainage.functions.expressions import aliased_columns, is_in
from chainage.functions.grades import IRI_GRADING, STABLE_GRADES, UNSTABLE_GRADES
from chainage.keys import PERIOD_KEY, SEGMENT_KEY, Period
from chainage.models.training import (
    ModelResult,
    ModelRun,
    mean_label_sql,
    with_features,
)
from chainage.plans.planning import IN_MAIN_SURVEY, LOCATION_KEY, value_at_year_offset
from chainage.plans.roughness import grade_segments
from chainage.session import cached
from chainage.sinks.warehouse import Warehouse

# A reading above this multiple of the mean of the segment's other readings is treated as an instrument fault.
SPIKE_RATIO = 2

# A yearly change in log roughness of at least this size is on the scale of a repair and does not predict future wear.
REPAIR_STEP = 0.35

# Scale of the Cauchy weights: an example whose change is this far from the median gets half the weight.
WEAR_SPREAD = 0.1

MAX_ITERATIONS = 100

_RIDGE = 1e-6
_IS_UNPAVED = f"int({is_in('surf_type', UNPAVED)})"
_IS_RIGID = f"int({is_in('surf_type', RIGID)})"

# Quantise features to steps of about 1 percent of roughness to bound their cardinality.
_LEVEL = "(rint(level * 100) / 100)"
_LAST_WEAR = f"IF(abs(level - previous_level) < {REPAIR_STEP}, rint((level - previous_level) * 100) / 100, NULL)"
_HISTORY = [_LAST_WEAR, f"int({_LAST_WEAR} IS NULL)"]
_FAIR_LIMIT = f"IF({IRI_GRADING.unpaved.applies}, {IRI_GRADING.unpaved.fair.high}, {IRI_GRADING.paved.fair.high})"
_MARGIN = f"(ln(1 + {_FAIR_LIMIT}) - {_LEVEL})"

# Polynomial terms of log roughness, capped at an IRI of about 32 to limit extrapolation beyond the data.
_POWERS = [f"pow(least({_LEVEL}, 3.5D), {power})" for power in (1, 2, 3)]

WEAR_FEATURES = [*_POWERS[:2], _IS_UNPAVED, _IS_RIGID, *_HISTORY]
RISK_FEATURES = [
    *(f"least({_MARGIN}, {knot}D)" for knot in (0.1, 0.2, 0.4)),
    _IS_UNPAVED,
    _IS_RIGID,
    *_HISTORY,
]
PCI_FEATURES = [*_POWERS, _IS_UNPAVED, f"{_IS_UNPAVED} * {_POWERS[0]}", _IS_RIGID]


def build_yearly_history(segments: DataFrame) -> DataFrame:
    """Return the main-survey rows of ``roughness.measured_segments`` with previous- and next-year values.

    ``level`` is log roughness, excluding a single outlier reading. Wear is roughly additive on this scale.
    """
    main_survey_df = _with_log_roughness(segments).filter(
        f"{IN_MAIN_SURVEY} AND to_sta IS NOT NULL"
    )
    return main_survey_df.select(
        "survey_year",
        *LOCATION_KEY,
        "surf_type",
        "iri",
        "grade",
        "level",
        *aliased_columns(
            {
                f"next_{name}": value_at_year_offset(name, 1)
                for name in ("iri", "grade", "level")
            }
        ),
        *aliased_columns(previous_level=value_at_year_offset("level", -1)),
    )


def forecast_roughness(
    segments: DataFrame, warehouse: Warehouse, base_year: int
) -> ModelResult:
    """Train on yearly wear up to ``base_year`` and predict next-survey roughness for that year's segments.

    Training uses every labelled segment, with Cauchy weights that down-weight outlying changes.
    Repairs and faulty readings therefore have little influence, and the forecast assumes no
    maintenance. The model is evaluated against a no-change baseline.
    """
    run = ModelRun(warehouse, "roughness_forecast")
    with cached(build_yearly_history(segments)) as history_df:
        train_df = history_df.filter(f"survey_year < {base_year:d}").select(
            "*", *aliased_columns(label="next_level - level")
        )
        train_df = train_df.filter("label IS NOT NULL")
        median_wear = train_df.selectExpr(
            "coalesce(median(round(label, 3)), 0)"
        ).first()[0]
        weight_sql = f"1 / (1 + pow((label - {median_wear}D) / {WEAR_SPREAD}D, 2))"
        model = run.fit(
            GeneralizedLinearRegression(regParam=100 * _RIDGE),
            train_df,
            WEAR_FEATURES,
            0,
            weight_sql,
        )
        predictions_df = predict_roughness(
            model, history_df.filter(f"survey_year = {base_year:d}")
        )
        return run.finish(
            predictions_df,
            "mean absolute error",
            "actual_iri",
            "predicted_iri",
            baseline="iri",
        )


def predict_roughness(model: Model, history_df: DataFrame) -> DataFrame:
    """Score rows from ``build_yearly_history`` with a model saved by ``forecast_roughness``."""
    return model.transform(with_features(history_df, WEAR_FEATURES)).select(
        *LOCATION_KEY,
        "iri",
        *aliased_columns(
            actual_iri="next_iri",
            predicted_iri="round(greatest(expm1(level + prediction), 0), 4)",
        ),
    )


def estimate_instability_risk(
    segments: DataFrame, warehouse: Warehouse, base_year: int
) -> ModelResult:
    """Model the probability that a good or fair segment becomes poor or bad within a year, and score ``base_year``.

    The model is evaluated against a baseline that assigns every segment the historical failure rate.
    """
    run = ModelRun(warehouse, "instability_risk")
    prior = 0.05
    stable_df = build_yearly_history(segments).filter(f"grade IN {STABLE_GRADES}")
    with cached(
        stable_df.select(
            "*", *aliased_columns(label=f"next_grade IN {UNSTABLE_GRADES}")
        )
    ) as history_df:
        train_df = history_df.filter(
            f"survey_year < {base_year:d} AND label IS NOT NULL"
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=10 * _RIDGE, maxIter=MAX_ITERATIONS
        )
        model = run.fit(estimator, train_df, RISK_FEATURES, prior)
        predictions_df = predict_risk(
            model, history_df.filter(f"survey_year = {base_year:d}")
        )
        return run.finish(
            predictions_df,
            "mean squared error",
            "int(failed)",
            "risk",
            mean_label_sql(train_df, prior),
        )


def predict_risk(model: Model, history_df: DataFrame) -> DataFrame:
    """Score good and fair rows from ``build_yearly_history`` with a model saved by ``estimate_instability_risk``."""
    return model.transform(with_features(history_df, RISK_FEATURES)).select(
        *LOCATION_KEY,
        "iri",
        "grade",
        *aliased_columns(
            failed=f"next_grade IN {UNSTABLE_GRADES}", risk="round(prediction, 6)"
        ),
    )


def estimate_pavement_index(
    segments: DataFrame, ratings: DataFrame, warehouse: Warehouse, period: Period
) -> ModelResult:
    """Train a PCI model on roughness and surface type before ``period``, and predict PCI for ``period``.

    ``ratings`` is the output of ``pavement.overlay_ratings``. The model is evaluated against a baseline
    that predicts the mean of the earlier ratings.
    """
    run = ModelRun(warehouse, "pavement_index")
    prior = 70
    labels_df = ratings.selectExpr(*SEGMENT_KEY, "pci AS label")
    with cached(
        _with_log_roughness(segments).join(labels_df.hint("merge"), SEGMENT_KEY, "left")
    ) as rated_df:
        is_before_period = f"array({', '.join(PERIOD_KEY)}) < array({period.year:d}, {period.semester:d})"
        train_df = rated_df.filter(f"{is_before_period} AND label IS NOT NULL")
        model = run.fit(
            GeneralizedLinearRegression(regParam=100 * _RIDGE),
            train_df,
            PCI_FEATURES,
            prior,
        )
        predictions_df = model.transform(
            with_features(rated_df.filter(period.condition), PCI_FEATURES)
        ).select(
            *LOCATION_KEY,
            "iri",
            *aliased_columns(
                actual_pci="label",
                predicted_pci="round(greatest(least(prediction, 100), 0), 4)",
            ),
        )
        baseline = mean_label_sql(train_df, prior)
        return run.finish(
            predictions_df,
            "root mean squared error",
            "actual_pci",
            "predicted_pci",
            baseline,
        )


def _with_log_roughness(segments: DataFrame) -> DataFrame:
    overall_mean = mean_from_ticks("iri_total", "iri_count")
    mean_without_max = mean_from_ticks("iri_total - iri_max", "iri_count - 1")
    is_spike = f"{mean_without_max} > 0 AND {from_ticks('iri_max')} > {SPIKE_RATIO} * {mean_without_max}"
    return grade_segments(
        segments,
        level=f"log1p(greatest(IF({is_spike}, {mean_without_max}, {overall_mean}), 0))",
    )
