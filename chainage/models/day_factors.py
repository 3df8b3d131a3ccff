"""Weekday and hour factors estimated jointly from all traffic counts.

Quarter-hour volume is modelled as route-year level x weekday factor x hour factor, fitted so that
the marginal totals by route-year, weekday and hour match the observed counts (a Poisson log-linear model).
Simple averages would be biased, because high- and low-volume routes are counted on different days.

Given the 31 calendar factors, each level has a closed-form solution from its route's total. That leaves
31 unknowns regardless of the number of routes, which Newton's method solves in a few iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainage.functions.clock import HOURS_PER_DAY, WEEKDAYS, epoch_minute_to_timestamp
from chainage.functions.expressions import nested_literal, aliased_columns
from chainage.keys import ROUTE_YEAR_KEY
from chainage.session import collect_bounded, materialize

MAX_PASSES = 200

_NUM_DAYS = len(WEEKDAYS)
_NUM_FACTORS = _NUM_DAYS + HOURS_PER_DAY

# One row per hour of the week, one-hot encoding its weekday and its hour of day.
_DESIGN_MATRIX = np.hstack(
    [
        np.repeat(np.eye(_NUM_DAYS), HOURS_PER_DAY, axis=0),
        np.tile(np.eye(HOURS_PER_DAY), (_NUM_DAYS, 1)),
    ]
)


def calibrate_factors(volumes_df: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Fit the model to the positive volumes from ``counts.quarter_hour_volumes``.

    Returns one row per factor: each route-year, each weekday and each hour. ``fitted`` matches ``observed``
    within the relative ``tolerance``. Weekday and hour factors are each normalized to a mean of 1.
    """
    timestamp_sql = epoch_minute_to_timestamp("minute")
    routes_df = materialize(
        volumes_df.filter("volume > 0")
        .groupBy(
            *ROUTE_YEAR_KEY,
            *aliased_columns(
                week_hour=f"weekday({timestamp_sql}) * {HOURS_PER_DAY} + hour({timestamp_sql})"
            ),
        )
        .agg(*aliased_columns(quarters="count(*)", observed="sum(volume)"))
        .groupBy(*ROUTE_YEAR_KEY)
        .agg(
            *aliased_columns(
                total="sum(observed)",
                cells="collect_list(struct(week_hour, quarters, observed))",
            )
        )
    )
    weekday_factors, hour_factors = _fit_factors(routes_df.select("cells"), tolerance)
    calendar = nested_literal(
        [
            {
                "day": day_name,
                "hour": f"{hour:02d}",
                "day_factor": day_factor,
                "hour_factor": hour_factor,
            }
            for day_name, day_factor in zip(WEEKDAYS, weekday_factors.tolist())
            for hour, hour_factor in enumerate(hour_factors.tolist())
        ],
        "array<struct<day string, hour string, day_factor double, hour_factor double>>",
    )
    rate_sql = (
        "calendar[cell.week_hour].day_factor * calendar[cell.week_hour].hour_factor"
    )
    unpivot_sql = (
        "stack(3, 'route', survey_year || '/' || linkid, level, 'weekday', slot.day, slot.day_factor,"
        " 'hour', slot.hour, slot.hour_factor) AS (factor_kind, factor_name, factor)"
    )
    return (
        routes_df.withColumn("calendar", calendar)
        .select(
            "*",
            *aliased_columns(
                level=f"total / aggregate(cells, 0D, (sum, cell) -> sum + cell.quarters * {rate_sql})"
            ),
        )
        .selectExpr("*", "inline(cells)")
        .selectExpr("*", "calendar[week_hour] AS slot")
        .selectExpr(
            "quarters",
            "observed",
            "quarters * level * slot.day_factor * slot.hour_factor AS fitted",
            unpivot_sql,
        )
        .groupBy("factor_kind", "factor_name")
        .agg(
            *aliased_columns(
                quarters="sum(quarters)",
                observed="sum(observed)",
                fitted="sum(fitted)",
                factor="max(factor)",
            )
        )
    )


def _fit_factors(
    routes_df: DataFrame, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weekday and hour factors. Each pass over ``routes_df`` collects about 1,000 sums to the driver."""
    log_factors = step = np.zeros(_NUM_FACTORS)
    best_log_likelihood = -np.inf
    for _ in range(MAX_PASSES):
        log_likelihood, observed, fitted, neg_hessian = _evaluate_likelihood(
            routes_df, log_factors + step
        )
        if log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step = step / 2
            continue
        log_factors, best_log_likelihood = log_factors + step, log_likelihood
        has_data = observed > 0
        log_residuals = np.zeros(_NUM_FACTORS)
        log_residuals[has_data] = np.log(observed[has_data] / fitted[has_data])
        if np.abs(log_residuals).max() <= tolerance:
            return tuple(
                factors / factors[mask].mean() if mask.any() else factors
                for factors, mask in zip(
                    np.split(np.exp(log_factors), [_NUM_DAYS]),
                    np.split(has_data, [_NUM_DAYS]),
                )
            )
        scale = np.where(has_data, 1 / np.sqrt(np.where(has_data, fitted, 1)), 0)
        step = (
            scale
            * np.linalg.lstsq(
                neg_hessian * np.outer(scale, scale),
                scale * (observed - fitted),
                rcond=1e-10,
            )[0]
        )
        step = step / max(1.0, np.abs(step).max() / 3)
    raise RuntimeError(f"the factors did not settle in {MAX_PASSES} passes")


def _evaluate_likelihood(
    routes_df: DataFrame, log_factors: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-likelihood, per-factor observed and fitted totals, and negative Hessian at ``log_factors``."""
    design = _DESIGN_MATRIX

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_lists = batch.column("cells")
            cells = cell_lists.flatten()
            cell_index = (
                cell_lists.value_parent_indices().to_numpy(),
                cells.field("week_hour").to_numpy(),
            )
            n_quarters, volumes = np.zeros((2, len(cell_lists), len(design)))
            n_quarters[cell_index], volumes[cell_index] = (
                cells.field("quarters").to_numpy(),
                cells.field("observed").to_numpy(),
            )

            expected = n_quarters * np.exp(design @ log_factors)
            route_totals = volumes.sum(axis=1)
            normalizers = expected.sum(axis=1)
            shares = expected / normalizers[:, None]
            fitted = route_totals @ shares
            factor_shares = shares @ design
            observed = volumes.sum(axis=0) @ design
            neg_hessian = (design.T * fitted) @ design - (
                factor_shares.T * route_totals
            ) @ factor_shares
            log_likelihood = observed @ log_factors - route_totals @ np.log(normalizers)
            sums = np.concatenate(
                [[log_likelihood], observed, fitted @ design, neg_hessian.ravel()]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    sums = np.zeros(1 + 2 * _NUM_FACTORS + _NUM_FACTORS**2)
    totals_df = (
        routes_df.mapInArrow(compute_partial_sums, "place long, amount double")
        .groupBy("place")
        .sum("amount")
    )
    for index, value in collect_bounded(totals_df, len(sums), "sums"):
        sums[index] = value
    observed, fitted, neg_hessian = np.split(sums[1:], [_NUM_FACTORS, 2 * _NUM_FACTORS])
    return sums[0], observed, fitted, neg_hessian.reshape(_NUM_FACTORS, _NUM_FACTORS)
