"""Ridge-penalised logistic regression by Newton's method, with one aggregation per iteration.

With few features this converges to machine precision in about six passes, whereas a quasi-Newton
solver takes dozens and only approximates the optimum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, expr, negative, try_divide

from wattpanel.estimation import ConvergenceError
from wattpanel.functions.vectors import sum_as_vector
from wattpanel.operators.ranking import running_totals

MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], ridge: float = 1.0
) -> Column | None:
    """Return the fitted probability of the boolean `label`, or None if either class is absent.

    Minimises the negative log-likelihood plus `ridge / 2` times the squared slopes; the
    intercept is not penalised. `df` is scanned once per iteration, so it should be materialised.
    """
    n, n_positive = df.agg(count("*"), count_if(label)).first()
    if n_positive in (0, n):
        return None
    columns = ["1D", *features]
    upper = np.triu_indices(len(columns))
    penalty = np.diag([0.0] + [ridge] * len(features))
    agg_exprs = [
        expr(f"sum(greatest(_z, 0) + log1p(exp(-abs(_z))) - IF({label}, _z, 0))"),
        sum_as_vector(f"(_p - int({label})) * {column}" for column in columns),
        sum_as_vector(
            f"_p * (1 - _p) * {columns[i]} * {columns[j]}" for i, j in zip(*upper)
        ),
    ]

    coef, best_loss = np.zeros(len(columns)), np.inf
    step = np.eye(len(columns))[0] * np.log(n_positive / (n - n_positive))
    for _ in range(MAX_ITERATIONS):
        trial = coef + step
        scored_df = df.withColumn("_z", _linear_predictor(trial, columns)).withColumn(
            "_p", _logistic("_z")
        )
        loss, gradient, hessian_upper = scored_df.agg(*agg_exprs).first()
        loss += trial @ penalty @ trial / 2
        if loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        hessian = np.zeros(penalty.shape)
        hessian[upper] = hessian.T[upper] = hessian_upper
        coef, best_loss = trial, loss
        step = -np.linalg.solve(hessian + penalty, gradient + penalty @ coef)
        if np.abs(step).max() < _TOLERANCE:
            return _logistic(_linear_predictor(coef + step, columns))
    raise ConvergenceError(
        f"The logistic model did not converge in {MAX_ITERATIONS} steps"
    )


def area_under_roc(df: DataFrame, label: str, score: str) -> float | None:
    """Return the ROC AUC: the probability that a positive outscores a negative (ties count 0.5)."""
    counts = df.groupBy(score).agg(
        count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
    )
    u_statistic = expr("sum(positives * (running - negatives / 2))")
    auc = try_divide(u_statistic, expr("sum(positives * double(overall))"))
    return running_totals(counts, [], [score], "negatives").agg(auc).first()[0]


def _linear_predictor(coef: np.ndarray, columns: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"{value!r}D * {name}" for value, name in zip(coef.tolist(), columns)
        )
    )


def _logistic(log_odds: Column | str) -> Column:
    return 1 / (1 + exp(negative(log_odds)))
