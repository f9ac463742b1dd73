"""Record-level residuals and clustered standard errors from a regression fitted on cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from wattpanel.estimation.ols import Regression
from wattpanel.operators.joins import lookup_join


def record_residuals(
    records: DataFrame, regression: Regression, cell_cols: Sequence[str]
) -> DataFrame:
    """Return the in-sample records with `y_within`, each `TERM_within` and `residual` added.

    `records` must have the model columns, `unit`, `period`, `y` and the `cell_cols` used to group
    records into cells. `cell_cols` must include the terms, so that a record differs from its cell
    only in its outcome.
    """
    join_keys = [*regression.cells.by, "unit", "period", *cell_cols]
    fitted = regression.residuals.selectExpr(
        *join_keys,
        *[f"{term}_within" for term in regression.terms],
        "y - y_within AS _effects",
        "y - residual AS _fitted",
    )
    return (
        lookup_join(records.where("y IS NOT NULL"), fitted, join_keys)
        .where("_fitted IS NOT NULL")
        .withColumns(
            {"y_within": expr("y - _effects"), "residual": expr("y - _fitted")}
        )
        .drop("_effects", "_fitted")
    )


def cluster_score_sums(
    scores: DataFrame, by: Sequence[str], clusterings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `n_clusters` and `squares` (sum of squared cluster scores) per model and `clustering`.

    Each clustering lists its key columns, and null is treated as a regular key value. An empty
    list makes every record its own cluster. Records are aggregated only once, at the finest grain.
    """
    keys = list(
        dict.fromkeys(key for columns in clusterings.values() for key in columns)
    )
    partial_sums = scores.groupBy(*by, *keys).agg(
        count("*").alias("n"),
        F.sum("score").alias("score"),
        expr("sum(score * score) AS own"),
    )
    grouping_sets = [
        struct(
            lit(name).alias("clustering"),
            lit(not columns).alias("apart"),
            *[when(lit(key in columns), col(key)).alias(key) for key in keys],
        )
        for name, columns in clusterings.items()
    ]
    return (
        partial_sums.select(*by, "n", "score", "own", inline(array(*grouping_sets)))
        .groupBy(*by, "clustering", "apart", *keys)
        .agg(
            expr("IF(apart, sum(n), 1) AS n_clusters"),
            expr("IF(apart, sum(own), pow(sum(score), 2)) AS squares"),
        )
        .groupBy(*by, "clustering")
        .agg(F.sum("n_clusters").alias("n_clusters"), F.sum("squares").alias("squares"))
    )


def multiway_cluster_se(
    components: Sequence[tuple[int, int, float]],
    xx: float,
    n_obs: int,
    n_parameters: int,
) -> float | None:
    """Compute a slope's standard error from one `(sign, n_clusters, squares)` per clustering.

    Return None if there are too few clusters or records, or if the signed variance is negative.
    """
    if n_obs <= n_parameters or any(n_clusters < 2 for _, n_clusters, _ in components):
        return None
    meat = sum(
        sign * n_clusters / (n_clusters - 1) * squares
        for sign, n_clusters, squares in components
    )
    return (
        (meat * (n_obs - 1) / (n_obs - n_parameters)) ** 0.5 / xx if meat >= 0 else None
    )
