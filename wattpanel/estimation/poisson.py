"""Poisson pseudo-maximum likelihood with unit and period fixed effects (Wooldridge, 1999)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wattpanel.estimation.absorb import absorb
from wattpanel.estimation.cells import Cells, Model, comoment_column_name
from wattpanel.estimation.ols import CLUSTERS_ONLY, Regression
from wattpanel.operators.small import collect_summary

MAX_ITERATIONS = 30
_TOLERANCE = 1e-8


def poisson_regression(
    cells: Cells, term: str, max_steps: int = MAX_ITERATIONS
) -> tuple[Regression, dict[Model, bool]]:
    """Fit `E[y] = exp(slope * term + effects)` to non-negative outcomes.

    Units and periods whose outcomes are all 0 are dropped. Unit effects have a closed form, so
    each Newton step is one weighted pass over the cells. Returns the final step's regression,
    which holds the Poisson estimates, and a convergence flag for each model.
    """
    cells = cells.by_unit().with_columns(
        unit_total=expr(f"sum(n * y) {cells.over('unit')}")
    )
    cells = cells.where("unit_total > 0")
    period_stats = cells.frame.groupBy(*cells.by, "period").agg(
        expr("sum(n * y) / sum(n) AS mean"),
        F.min(term).alias("low"),
        F.max(term).alias("high"),
    )
    effects = defaultdict(dict)
    bounds = defaultdict(list)
    for row in collect_summary(period_stats.where("mean > 0")):
        effects[cells.model_of(row)][row.period] = np.log(row["mean"])
        bounds[cells.model_of(row)] += [row.low, row.high]
    slopes = dict.fromkeys(effects, 0.0)

    converged = dict.fromkeys(cells.models, True)
    for _ in range(max_steps):
        working_cells = _linearize(cells, term, slopes, effects)
        regression = Regression(
            absorb(working_cells, [term, "y"]), [term], CLUSTERS_ONLY
        )
        for model, current in effects.items():
            proposed = dict(zip(cells.periods, regression.period_effects(model)))
            deltas = {
                period: proposed[period] - value for period, value in current.items()
            }
            slope_delta = regression.slopes[model].get(term, 0.0) - slopes[model]
            step_norm = abs(slope_delta) * np.ptp(bounds[model]) + np.ptp(
                list(deltas.values())
            )
            converged[model] = bool(step_norm < _TOLERANCE)
            # Damp the step to prevent overshooting; the factor tends to 1 as steps shrink (Bach, 2010).
            damping = np.log1p(step_norm) / step_norm if step_norm else 1.0
            slopes[model] += damping * slope_delta
            effects[model] = {
                period: current[period] + damping * deltas[period] for period in deltas
            }
        if all(converged.values()):
            break
    return regression, converged


def _linearize(
    cells: Cells,
    term: str,
    slopes: dict[Model, float],
    effects: dict[Model, dict[int, float]],
) -> Cells:
    """Build the weighted least-squares problem whose solution is the next Newton iterate."""
    current = cells.attach(
        [
            (*model, *pair, slopes[model])
            for model in effects
            for pair in effects[model].items()
        ],
        "period int, _effect double, _slope double",
    )
    eta = f"(_slope * {term} + _effect)"
    expected = f"unit_total * n * exp({eta}) / sum(n * exp({eta})) {cells.over('unit')}"
    response = expr(f"{eta} + coalesce(try_divide(n * y, w), 0) - 1")
    weighted = current.with_columns(w=expr(expected))
    return weighted.with_columns(
        **{"y": response, comoment_column_name("y", "y"): lit(0.0)}
    )
