"""Helpers to fit and save a model, then score held-out rows with the saved copy."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chainage.errors import ConvergenceError
from chainage.functions.expressions import create_local_df, aliased_columns
from chainage.session import materialize, utc_now
from chainage.sinks.warehouse import Warehouse
from chainage.sources.folder import Folder

log = logging.getLogger(__name__)

# SQL templates that aggregate per-row errors into each evaluation metric.
METRICS = {
    "mean absolute error": "mean(abs({error}))",
    "mean squared error": "mean(pow({error}, 2))",
    "root mean squared error": "sqrt(mean(pow({error}, 2)))",
}

_PRIOR_WEIGHT = 0.001
_EXAMPLE_SCHEMA = "features array<double>, label double, weight double"


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline errors on held-out rows. Both are ``None`` if there are no such rows."""

    metric: str
    rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class ModelResult:
    """A run's stored predictions, their evaluation, and the output folder containing both and the model."""

    predictions: DataFrame
    evaluation: Evaluation
    folder: str


class ModelRun:
    """A single training run. Each run writes to a new versioned folder, so earlier models stay available."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        version = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.folder = Folder(
            warehouse.spark, warehouse.path(f"models/{name}/{version}")
        )

    def fit(
        self,
        estimator: Estimator,
        train_df: DataFrame,
        feature_exprs: Sequence[str],
        prior: float,
        weight_sql: str = "1D",
    ) -> Model:
        """Fit ``estimator`` to the ``label`` column of ``train_df``, save the model and return the reloaded copy.

        Rows with identical features are first aggregated into one weighted row. This does not change the
        fit of a generalised linear model and avoids scanning the whole network on every iteration.
        The ``prior`` label is added with a negligible weight, so the model predicts it when there is
        no training data yet. Raises ``ConvergenceError`` if the fit does not converge.
        """
        weighted_df = train_df.select(
            *aliased_columns(
                features=_feature_array_sql(feature_exprs),
                label="double(label)",
                weight=weight_sql,
            )
        )
        prior_row = {
            "features": [0] * len(feature_exprs),
            "label": prior,
            "weight": _PRIOR_WEIGHT,
        }
        aggregated_df = (
            weighted_df.union(
                create_local_df(self.folder.spark, [prior_row], _EXAMPLE_SCHEMA)
            )
            .groupBy("features")
            .agg(
                *aliased_columns(
                    label="sum(label * weight) / sum(weight)", weight="sum(weight)"
                )
            )
        )
        vectorized_df = materialize(aggregated_df).withColumn(
            "features", array_to_vector("features")
        )
        model = estimator.setWeightCol("weight").fit(vectorized_df)
        if model.summary.numIterations >= estimator.getMaxIter():
            raise ConvergenceError(
                f"{self.name} has not converged after {estimator.getMaxIter()} iterations"
            )
        model.save(f"{self.folder.path}/model")
        return type(model).load(f"{self.folder.path}/model")

    def finish(
        self,
        predictions_df: DataFrame,
        metric: str,
        actual: str,
        predicted: str,
        baseline: str,
    ) -> ModelResult:
        """Write the predictions, along with the model and ``baseline`` errors over rows where ``actual`` is not null."""
        observation = Observation()
        metric_cols = aliased_columns(
            rows=f"count({actual})",
            model_error=METRICS[metric].format(error=f"{predicted} - {actual}"),
            baseline_error=METRICS[metric].format(error=f"{baseline} - {actual}"),
        )
        path = f"{self.folder.path}/predictions"
        predictions_df.observe(observation, *metric_cols).write.parquet(path)
        evaluation = Evaluation(metric, **observation.get)
        self.folder.write_note("evaluation.json", asdict(evaluation))
        log.info("%s: %s", self.name, evaluation)
        stored_df = self.folder.spark.read.schema(predictions_df.schema).parquet(path)
        return ModelResult(stored_df, evaluation, self.folder.path)


def with_features(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from the given SQL expressions, replacing nulls with 0."""
    return df.withColumn(
        "features", array_to_vector(F.expr(_feature_array_sql(feature_exprs)))
    )


def mean_label_sql(train_df: DataFrame, default: float) -> str:
    """Return the mean ``label``, or ``default`` if there are no labels, as a SQL literal for use as a naive baseline."""
    mean = train_df.selectExpr("mean(double(label))").first()[0]
    return f"{float(default if mean is None else mean)}D"


def _feature_array_sql(feature_exprs: Sequence[str]) -> str:
    return (
        f"array({', '.join(f'coalesce(double({expr}), 0D)' for expr in feature_exprs)})"
    )
