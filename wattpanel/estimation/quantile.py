"""Quantile effects via recentred influence function regression (Firpo, Fortin and Lemieux, 2009).

A treatment that moves a fraction s of the records above a quantile shifts that quantile by about s
divided by the density there. The effect can therefore be estimated by a linear regression of a
rescaled indicator, with the usual fixed effects and clustered standard errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wattpanel.estimation.cells import Cells, comoment_column_name
from wattpanel.estimation.ols import two_way_regression
from wattpanel.operators.joins import lookup_join
from wattpanel.operators.ranking import exact_quantiles
from wattpanel.scratch import materialize

# The density at a quantile is estimated by a finite difference over level +/- BANDWIDTH.
BANDWIDTH = 0.025


def quantile_effects(
    records: DataFrame,
    term: str,
    levels: Sequence[float],
    by: Sequence[str] = ("outcome",),
) -> DataFrame:
    """Return the estimates for `term` and the `quantile_value` per model (`by`) and `quantile`.

    `records` must have the non-null columns `by`, `unit`, `period`, `term` and `y`.
    """
    by, cell_keys = list(by), [*by, "unit", "period", term]
    counts = materialize(records.groupBy(*cell_keys, "y").agg(count("*").alias("n")))
    probabilities, stack_args = {}, []
    for i, level in enumerate(levels):
        low = max(level - BANDWIDTH, 0.0)
        high = min(level + BANDWIDTH, 1.0)
        probabilities |= {f"low_{i}": low, f"at_{i}": level, f"high_{i}": high}
        stack_args.append(f"{level!r}D, at_{i}, (high_{i} - low_{i}) / {high - low!r}D")
    value_counts = counts.groupBy(*by, "y").agg(F.sum("n").alias("n"))
    quantiles = materialize(
        exact_quantiles(value_counts, by, "y", "n", probabilities).selectExpr(
            *by,
            f"stack({len(levels)}, {', '.join(stack_args)}) AS (quantile, quantile_value, sparsity)",
        )
    )

    share_above = "sum(IF(y > quantile_value, n, 0)) / sum(n)"
    cells = (
        lookup_join(counts, quantiles, by)
        .groupBy(*cell_keys, "quantile", "sparsity")
        .agg(
            expr(f"sparsity * {share_above} AS y"),
            expr(
                f"sparsity * sparsity * sum(n) * {share_above} * (1 - {share_above}) AS {comoment_column_name('y', 'y')}"
            ),
            expr("double(sum(n)) AS w"),
            expr("sum(n) AS n"),
        )
    )
    estimates = two_way_regression(
        Cells.store(cells, [*by, "quantile"]), [term]
    ).estimates()
    return quantiles.drop("sparsity").join(estimates, [*by, "quantile"])
