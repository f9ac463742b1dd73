"""Heterogeneous treatment effects, cross-fitted by cluster.

The model is `change = a(x) + effect(x) * dose`, with both functions linear in the features. Each
fold of clusters is scored by a model trained on the other folds, so heterogeneity in the
predicted effects can be tested without overfitting bias (Chernozhukov et al., 2018).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, posexplode, xxhash64

from wattpanel.functions.vectors import sum_as_vector
from wattpanel.operators.small import collect_summary, create_summary_df

N_FOLDS = 5
# Ridge penalty on each slope, expressed as a number of pseudo-observations with zero slope.
SHRINKAGE = 20.0


def cross_fitted_effects(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add out-of-fold predictions of the `baseline` change and the `effect` per unit of dose.

    `df` must have non-null `outcome`, `cluster`, `dose`, `change` and feature columns, and is
    scanned twice. One pass computes the cross-products of all folds, and each model is fitted on
    their sum excluding the held-out fold. Both predictions are null if all other folds are empty.
    """
    terms = ["1D", *features]
    columns = [*terms, *[f"dose * {name}" for name in terms], "change"]
    df = df.withColumn("fold", pmod(xxhash64("cluster"), lit(N_FOLDS)))
    products = _cross_products(df, ["outcome", "fold"], columns)

    models = []
    for outcome, fold in products:
        training = [
            sums
            for key, sums in products.items()
            if key[0] == outcome and key[1] != fold
        ]
        if training:
            coef = _fit_ridge(sum(training), len(terms)).reshape(2, -1)
            models.append((outcome, fold, *coef.tolist()))
    schema = "outcome string, fold bigint, baseline array<double>, effect array<double>"
    coef_df = broadcast(create_summary_df(df.sparkSession, models, schema))
    predictions = {
        component: expr(
            " + ".join(f"{component}[{i}] * {name}" for i, name in enumerate(terms))
        )
        for component in ("baseline", "effect")
    }
    return (
        df.join(coef_df, ["outcome", "fold"], "left")
        .withColumns(predictions)
        .drop("fold")
    )


def calibration(scored_df: DataFrame) -> dict[str, dict[str, float]]:
    """Return the average effect and out-of-fold calibration slope for each outcome.

    A `slope` near 1 means that the predicted heterogeneity is real, and one near 0 that it is
    noise.
    """
    columns = ["1D", "effect", "baseline", "dose", "dose * effect", "change"]
    report = {}
    valid_df = scored_df.where("effect IS NOT NULL")
    for (outcome,), sums in _cross_products(valid_df, ["outcome"], columns).items():
        *_, level, slope = np.linalg.lstsq(sums[:-1, :-1], sums[:-1, -1], rcond=1e-12)[
            0
        ]
        report[outcome] = {
            "mean_effect": level + slope * sums[0, 1] / sums[0, 0],
            "slope": slope,
        }
    return report


def _cross_products(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> dict[tuple, np.ndarray]:
    n_cols = len(columns)
    products_df = (
        df.selectExpr(*group_cols, f"array({', '.join(columns)}) AS _values")
        .select("*", posexplode("_values"))
        .groupBy(*group_cols, "pos")
        .agg(sum_as_vector(f"col * _values[{i}]" for i in range(n_cols)))
    )
    products = defaultdict(lambda: np.zeros((n_cols, n_cols)))
    for *key, position, values in collect_summary(products_df):
        products[tuple(key)][position] = values
    return dict(sorted(products.items()))


def _fit_ridge(products: np.ndarray, n_terms: int) -> np.ndarray:
    """Fit a ridge regression with a scale-invariant penalty that excludes both intercepts."""
    xtx, xty = products[:-1, :-1], products[:-1, -1]
    n = xtx[0, 0]
    variances = np.maximum(np.diag(xtx)[:n_terms] / n - (xtx[0, :n_terms] / n) ** 2, 0)
    penalty = SHRINKAGE * np.concatenate(
        [variances, variances * xtx[n_terms, n_terms] / n]
    )
    return np.linalg.lstsq(xtx + np.diag(penalty), xty, rcond=1e-12)[0]
