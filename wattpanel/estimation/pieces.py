"""Per-unit sufficient statistics for the normal equations of a single-term regression.

The normal equations of any unit-level resample are a weighted sum of these statistics, so
hundreds of refits reduce to one matrix product per block of units.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattpanel.estimation.moments import invert_period_system
from wattpanel.estimation.ols import Regression

CELLS_PER_BLOCK = 8_000


def group_by_unit_block(
    regression: Regression, cells_per_block: int, *extra_cols: Column
) -> tuple[GroupedData, int]:
    """Return the absorbed cells grouped by model and unit hash `block`, and the block count."""
    cells, (term,) = regression.cells, regression.terms
    n_blocks = max(
        math.ceil(cells.size / max(len(regression.moments), 1) / cells_per_block), 1
    )
    df = cells.frame.select(
        *cells.by,
        *("unit", "period", "w", *extra_cols),
        col(f"{term}_within").alias("x"),
        col("y_within").alias("y"),
        pmod(xxhash64("unit"), lit(n_blocks)).alias("block"),
    )
    keys = [*cells.by, "block"]
    return df.repartition(2 * n_blocks, *keys).groupBy(*keys), n_blocks


def unit_sufficient_statistics(
    block: pd.DataFrame, periods: tuple[int, ...]
) -> np.ndarray:
    """Return one row of sufficient statistics per unit, sorted by unit.

    Each row holds xx, xy, the per-period weights and weighted sums of x and y, and the flattened
    period overlap matrix.
    """
    unit = pd.factorize(block["unit"], sort=True)[0]
    w, x, y = (block[name].to_numpy() for name in "wxy")
    by_period = np.zeros((unit.max() + 1, 3, len(periods)))
    for i, values in enumerate((w, w * x, w * y)):
        np.add.at(
            by_period[:, i], (unit, np.searchsorted(periods, block["period"])), values
        )
    weights = by_period[:, 0]
    overlaps = (
        weights[:, :, None] * (weights / weights.sum(axis=1, keepdims=True))[:, None, :]
    )
    stats = (
        np.bincount(unit, w * x * x),
        np.bincount(unit, w * x * y),
        by_period,
        overlaps,
    )
    return np.hstack([stat.reshape(len(weights), -1) for stat in stats])


class Refits:
    """One refit per row of summed statistics. Its `slope` is NaN unless `xx` exceeds `floor`."""

    def __init__(self, sums: np.ndarray, n_periods: int, floor: float):
        split = 2 + 3 * n_periods
        sums = sums.reshape(-1, split + n_periods**2)
        self.period_weights, x, y = (
            sums[:, 2:split].reshape(-1, 3, n_periods).swapaxes(0, 1)
        )
        overlaps = sums[:, split:].reshape(-1, n_periods, n_periods)
        system = self.period_weights[:, :, None] * np.eye(n_periods) - overlaps
        inverse = invert_period_system(system, self.period_weights)
        self._x_effects, self._y_effects = (
            np.einsum("dst,dt->ds", inverse, v) for v in (x, y)
        )
        self.xx = sums[:, 0] - (self._x_effects * x).sum(axis=1)
        xy = sums[:, 1] - (self._x_effects * y).sum(axis=1)
        self.slope = np.divide(
            xy, self.xx, out=np.full(len(xy), np.nan), where=self.xx > floor
        )

    def score_weights(self) -> np.ndarray:
        """Return the matrix mapping unit statistics to scores (sum of x * residual) per refit."""
        slope, x = self.slope[:, None], self._x_effects
        fitted = self._y_effects - slope * x
        overlaps = (x[:, :, None] * fitted[:, None, :]).reshape(len(x), -1)
        weights = (
            -slope,
            np.ones_like(slope),
            x * fitted,
            slope * x - fitted,
            -x,
            -overlaps,
        )
        return np.hstack(weights).T
