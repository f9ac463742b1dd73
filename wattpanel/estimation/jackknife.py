"""Exact leave-one-unit-out and leave-one-group-out refits of a single-term regression."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit

from wattpanel.estimation.cells import Model
from wattpanel.estimation.ols import Fit, Regression, tidy_estimates, two_way_regression
from wattpanel.estimation.pieces import (
    CELLS_PER_BLOCK,
    Refits,
    group_by_unit_block,
    unit_sufficient_statistics,
)
from wattpanel.operators.small import collect_summary


def leave_one_unit_out_slopes(
    regression: Regression, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Return each model's `slope` with each `unit` left out, or null if it is not identified."""
    cells = regression.cells
    periods = regression.cells.periods
    blocks, _ = group_by_unit_block(
        regression, cells_per_block, lit("all").alias("group")
    )
    totals = {
        model: sums["all"][1:]
        for model, sums in _group_sums(regression, blocks).items()
    }
    floors = regression.identification_floors()

    def jackknife_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        model = key[:-1]
        refits = Refits(
            totals[model] - unit_sufficient_statistics(block, periods),
            len(periods),
            floors[model],
        )
        return pd.DataFrame(
            [(*model, *row) for row in zip(np.unique(block["unit"]), refits.slope)]
        )

    schema = cells.frame.select(
        *cells.by, "unit", lit(None).cast("double").alias("slope")
    ).schema
    return blocks.applyInPandas(jackknife_block, schema)


def leave_one_group_out_estimates(
    regression: Regression, group: Column, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Return each model's full estimates with each group of units left out.

    `group` must be a string column. The `left_out` column identifies the excluded group.
    """
    cells = regression.cells
    periods = regression.cells.periods
    blocks, _ = group_by_unit_block(regression, cells_per_block, group.alias("group"))
    floors = regression.identification_floors()
    group_names, refits, n_units = {}, {}, {}
    for model, sums in _group_sums(regression, blocks).items():
        leave_out_sums = (1 - np.eye(len(sums))) @ np.array(list(sums.values()))
        group_names[model], n_units[model] = list(sums), leave_out_sums[:, 0]
        refits[model] = Refits(leave_out_sums[:, 1:], len(periods), floors[model])
    squared_scores = _squared_scores(regression, blocks, group_names, refits)

    fits, groups_to_refit = {}, set()
    for model, refit in refits.items():
        for i, name in enumerate(group_names[model]):
            sums = squared_scores[model][i], round(n_units[model][i])
            fits[(*model, name)] = _fit(regression, model, refit, i, *sums)
            if regression.convention.drops_singletons and 1 in refit.period_weights[i]:
                groups_to_refit.add(name)
    if groups_to_refit:
        # Excluding any of these groups leaves a singleton period, so the sample must be rebuilt.
        sample = cells.for_each("left_out", sorted(groups_to_refit)).where(
            group != col("left_out")
        )
        full_refits = two_way_regression(
            sample, regression.terms, regression.convention
        ).fits
        fits = {model: full_refits.get(model, fit) for model, fit in fits.items()}
    keys = cells.model_schema("left_out string")
    return tidy_estimates(cells.frame.sparkSession, keys, fits, regression.convention)


def _group_sums(
    regression: Regression, blocks: GroupedData
) -> dict[Model, dict[str, np.ndarray]]:
    """Return the unit count followed by the summed sufficient statistics, per model and group."""
    cells = regression.cells
    periods = regression.cells.periods

    def aggregate_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        unit_stats = np.insert(
            unit_sufficient_statistics(block, periods), 0, 1.0, axis=1
        )
        sums = pd.DataFrame(unit_stats).groupby(_unit_groups(block)).sum()
        return pd.DataFrame(
            [(*key[:-1], *row) for row in zip(sums.index, sums.to_numpy())]
        )

    totals = defaultdict(lambda: defaultdict(float))
    schema = cells.model_schema("group string, sums array<double>")
    for row in collect_summary(blocks.applyInPandas(aggregate_block, schema)):
        totals[cells.model_of(row)][row.group] += np.array(row.sums)
    return totals


def _squared_scores(
    regression: Regression,
    blocks: GroupedData,
    group_names: dict[Model, list[str]],
    refits: dict[Model, Refits],
) -> dict[Model, np.ndarray]:
    """Sum the squared scores of the included units for each model and refit."""
    cells = regression.cells
    periods = regression.cells.periods

    def aggregate_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        model = key[:-1]
        scores = (
            unit_sufficient_statistics(block, periods) @ refits[model].score_weights()
        )
        in_sample = _unit_groups(block)[:, None] != np.array(
            group_names[model], dtype=object
        )
        return pd.DataFrame(
            [(*model, np.nansum(np.square(scores * in_sample), axis=0))]
        )

    totals = defaultdict(float)
    schema = cells.model_schema("squares array<double>")
    for row in collect_summary(blocks.applyInPandas(aggregate_block, schema)):
        totals[cells.model_of(row)] += np.array(row.squares)
    return totals


def _unit_groups(block: pd.DataFrame) -> np.ndarray:
    return block.groupby("unit")["group"].first().to_numpy()


def _fit(
    regression: Regression,
    model: Model,
    refits: Refits,
    i: int,
    meat: float,
    n_units: int,
) -> Fit:
    slope = refits.slope[i]
    xx = refits.xx[i]
    tolerance = regression.noise(model)
    counts = {
        "n_obs": round(refits.period_weights[i].sum()),
        "n_clusters": n_units,
        "n_units": n_units,
        "n_periods": np.count_nonzero(refits.period_weights[i]),
    }
    if np.isnan(slope):
        return Fit(regression.terms, **counts)
    coef = np.array([slope if slope**2 * xx > tolerance else 0.0])
    sandwich = np.array([[meat / xx**2 if meat > tolerance * xx else 0.0]])
    return Fit(regression.terms, regression.terms, coef, sandwich, **counts)
