"""Minimum covariance determinant (MCD) estimation in SQL, for any number of groups at once.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance
has the smallest determinant, which makes it robust to outliers. It is fitted with concentration steps
(Rousseeuw and Van Driessen, 1999): select the points nearest to the current estimate and refit on them,
until the determinant stops decreasing. Initialisation is deterministic, using the halves nearest to the
median and the mean instead of random subsets (Hubert et al., 2012). Diagonal regularisation keeps the
matrix invertible when a coordinate is constant across most points (Boudt et al., 2020).

Each step is one aggregation. Points are pre-aggregated into narrow distance bins (``shell``) and only
the bins are sorted, so skewed group sizes are not a problem. Matrices are stored as row-major arrays.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.runtime import store
from chainage.operators.skew import skew_join

# Each estimate is under 1 KB. Above this count, use a salted shuffle join instead of a broadcast.
MAX_BROADCAST_ESTIMATES = 10_000

_SHELLS_PER_DOUBLING = 32
_LEAST_GAIN = 0.01
_REWEIGHTING_LEVEL = 0.975
_GRID = 1024


def on_grid(value: str) -> str:
    """Build SQL that quantises a coordinate to a binary grid, so sums are order-independent and medians use little memory."""
    return f"rint(({value}) * {_GRID}) / {_GRID}"


def fit_robust_covariance(
    points: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Estimate the ``centre``, ``covariance`` and ``precision`` (inverse covariance) of every ``scope``, however small.

    ``points`` is a materialised table with ``scope`` and ``x``, an array of coordinates quantised by ``on_grid``.
    ``std_floors`` is each coordinate's minimum standard deviation, and ``support`` the fraction of points to keep.
    """
    size = len(std_floors)
    # Reweighting refits on all inliers to recover the statistical efficiency lost to trimming. The second
    # pass also removes the variance inflation caused by counting outliers as part of the population.
    estimates = fit_min_covariance_determinant(points, std_floors, support)
    factor = _consistency_factor(_REWEIGHTING_LEVEL, size)
    for correction in (_consistency_factor(support, size), 1):
        threshold = chi_square_quantile(_REWEIGHTING_LEVEL, size) * correction
        inliers = with_mahalanobis_distance(points, estimates, size).filter(
            f"distance2 <= {threshold}"
        )
        moments = inliers.groupBy("scope", "start").agg(
            *aliased_columns(_moment_aggregates(size))
        )
        estimates = store(
            _estimates_from_moments(moments, std_floors, factor), "estimates"
        )
    return estimates.select("scope", "centre", "covariance", "precision")


def fit_min_covariance_determinant(
    points: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Return the raw MCD estimates and their ``log_det``, fitted on the ``support`` fraction of each scope's points."""
    initial = _concentration_step(
        points, store(_starts(points, std_floors), "estimates"), std_floors, 0.5
    )
    active = store(initial.withColumn("log_det", F.lit(math.inf)), "estimates")
    converged = []
    while not converged or not active.isEmpty():
        previous = active.selectExpr("scope", "start", "log_det AS log_det_before")
        updated = store(
            _concentration_step(points, active, std_floors, support).join(
                previous, ["scope", "start"]
            ),
            "estimates",
        )
        converged.append(updated.filter(f"log_det >= log_det_before - {_LEAST_GAIN}"))
        active = updated.filter(f"log_det < log_det_before - {_LEAST_GAIN}")
    best = (
        reduce(DataFrame.unionByName, converged)
        .withColumn(
            "place",
            F.expr("row_number() OVER (PARTITION BY scope ORDER BY log_det, start)"),
        )
        .filter("place = 1")
    )
    return store(best, "estimates")


def mixture_moments_sql(component: str, other: str, share: str, size: int) -> str:
    """Build SQL for the ``centre`` and ``covariance`` of a mixture of ``component`` (with weight ``share``) and ``other``.

    Both inputs are structs with those two fields.
    """
    row_delta, column_delta = (
        f"({component}.centre[{index}] - {other}.centre[{index}])"
        for index in (f"int(at div {size})", f"at % {size}")
    )
    centre = (
        f"zip_with({component}.centre, {other}.centre, (a, b) -> b + {share} * (a - b))"
    )
    entry = f"{share} * cell + (1 - {share}) * ({other}.covariance[at] + {share} * {row_delta} * {column_delta})"
    return f"named_struct('centre', {centre}, 'covariance', transform({component}.covariance, (cell, at) -> {entry}))"


def with_precision(estimates: DataFrame, size: int) -> DataFrame:
    """Add the inverse and ``log_det`` of each ``covariance``, using Gauss-Jordan elimination with diagonal pivots."""
    row = f"int(at div {size})"
    column = f"at % {size}"
    pivot = f"so_far.cells[k * {size + 1}]"
    inverse_sql = f"""aggregate(
        sequence(0, {size - 1}), named_struct('cells', covariance, 'log_det', 0D),
        (so_far, k) -> named_struct(
            'cells', transform(so_far.cells, (cell, at) -> CASE
                WHEN {row} = k THEN IF({column} = k, 1, cell) / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - so_far.cells[{row} * {size} + k] * so_far.cells[k * {size} + {column}] / {pivot} END),
            'log_det', so_far.log_det + ln({pivot})))"""
    return estimates.withColumn("inverted", F.expr(inverse_sql)).selectExpr(
        *estimates.columns, "inverted.cells AS precision", "inverted.log_det"
    )


def with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, size: int, how: str = "inner"
) -> DataFrame:
    """Join ``points`` to ``estimates`` on ``scope`` and add the squared Mahalanobis distance as ``distance2``."""
    if estimates.count() <= MAX_BROADCAST_ESTIMATES:
        joined = points.join(F.broadcast(estimates), "scope", how)
    else:
        joined = skew_join(points, estimates, ["scope"], how, spread_by=["x"])
    terms = [
        f"{1 + (i != j)} * precision[{i * size + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(size)
    ]
    return joined.withColumn("distance2", F.expr(f"abs({' + '.join(terms)})"))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value``, using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1)
        for k in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    """Find the chi-square quantile at probability ``share`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def _consistency_factor(share: float, size: int) -> float:
    """Return the factor that corrects the covariance of a normal distribution trimmed to its central ``share``."""
    return share / chi_square_cdf(chi_square_quantile(share, size), size + 2)


def _starts(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Return two initial estimates per scope: the median with minimum variances, and the mean with observed variances."""

    def initial_estimate_sql(
        name: str, centre_template: str, variance_template: str
    ) -> str:
        inverse_variances = [
            f"1 / ({variance_template.format(i)} + {floor**2}D)"
            for i, floor in enumerate(std_floors)
        ]
        entries = (
            value if i == j else "0D"
            for i, value in enumerate(inverse_variances)
            for j in range(len(std_floors))
        )
        centres = ", ".join(centre_template.format(i) for i in range(len(std_floors)))
        return f"named_struct('start', '{name}', 'centre', array({centres}), 'precision', array({', '.join(entries)}))"

    starts = f"array({initial_estimate_sql('median', 'median(x[{}])', '0')}, {initial_estimate_sql('mean', 'avg(x[{}])', 'var_pop(x[{}])')})"
    return (
        points.groupBy("scope")
        .agg(*aliased_columns(starts=starts))
        .selectExpr("scope", "inline(starts)")
    )


def _concentration_step(
    points: DataFrame, estimates: DataFrame, std_floors: Sequence[float], share: float
) -> DataFrame:
    """Run one C-step: refit each estimate on the nearest ``share`` of the points in its scope."""
    aggregates = _moment_aggregates(len(std_floors))
    subset_moments = (
        with_mahalanobis_distance(points, estimates, len(std_floors))
        .groupBy(
            "scope",
            "start",
            *aliased_columns(
                shell=f"floor({_SHELLS_PER_DOUBLING} * log2(1 + distance2))"
            ),
        )
        .agg(*aliased_columns(aggregates))
        .withColumn(
            "within",
            F.expr("sum(n) OVER (PARTITION BY scope, start ORDER BY shell) - n"),
        )
        .withColumn("total", F.expr("sum(n) OVER (PARTITION BY scope, start)"))
        .filter(f"within < {share} * total")
        .groupBy("scope", "start")
        .agg(*aliased_columns({name: f"sum({name})" for name in aggregates}))
    )
    return _estimates_from_moments(subset_moments, std_floors)


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i, size)]


def _moment_aggregates(size: int) -> dict[str, str]:
    return {
        "n": "count(*)",
        **{f"sum_{i}": f"sum(x[{i}])" for i in range(size)},
        **{
            f"sum_{i}_{j}": f"sum(x[{i}] * x[{j}])"
            for i, j in _upper_triangle_indices(size)
        },
    }


def _estimates_from_moments(
    moments: DataFrame, std_floors: Sequence[float], factor: float = 1.0
) -> DataFrame:
    size = len(std_floors)
    entries = (
        f"{factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {(i == j) * std_floors[i] ** 2}D"
        for i in range(size)
        for j in range(size)
    )
    centre = f"array({', '.join(f'sum_{i} / n' for i in range(size))})"
    covariance = f"array({', '.join(entries)})"
    return with_precision(
        moments.select(
            "scope", "start", *aliased_columns(centre=centre, covariance=covariance)
        ),
        size,
    )
