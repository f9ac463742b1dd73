"""Recovery of fixed-effect estimates from a fitted regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wattpanel.estimation.ols import Regression


def fixed_effects(regression: Regression) -> DataFrame:
    """Return one fixed effect per model, `effect_type` (`unit` or `period`) and `level`.

    Within each connected component of units and periods, the `effect` of the earliest period is
    normalised to 0. There is no separate intercept.
    """
    cells, terms = regression.cells, regression.terms
    rows = []
    for model, moments in regression.moments.items():
        effects = regression.period_effects(model)
        effects = effects - effects[_earliest_connected_periods(moments.period_links)]
        slopes = [regression.slopes[model].get(term, 0.0) for term in terms]
        rows += [(*model, *pair, *slopes) for pair in zip(cells.periods, effects)]
    columns = [
        "period int",
        "period_level double",
        *[f"{term}_slope double" for term in terms],
    ]
    fitted = cells.attach(rows, ", ".join(columns))
    unit_effect = " - ".join(
        ["y", "period_level", *[f"{term}_slope * {term}" for term in terms]]
    )
    levels = expr(
        f"stack(2, 'unit', string(unit), {unit_effect}, 'period', string(period), period_level)"
        " AS (effect_type, level, value)"
    )
    return (
        fitted.frame.select(*cells.by, "n", "w", levels)
        .groupBy(*cells.by, "effect_type", "level")
        .agg(expr("sum(w * value) / sum(w) AS effect"), F.sum("n").alias("n_obs"))
    )


def _earliest_connected_periods(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable @ reachable
    return reachable.argmax(axis=1)
