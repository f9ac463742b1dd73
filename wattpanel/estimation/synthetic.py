"""Synthetic controls: convex combinations of donors (Abadie, Diamond and Hainmueller, 2010)."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import bool_or, lit, pmod, xxhash64

from wattpanel.scratch import ScratchTable

UNITS_PER_BLOCK = 50_000
_TOLERANCE = 1e-9
_SCHEMA = (
    "unit string, path array<double>, donors array<string>, weights array<double>,"
    " donor_paths array<double>, blend array<double>, improved boolean"
)


def fit_synthetic_controls(
    targets: DataFrame,
    donors: DataFrame,
    n_fit_periods: int,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Fit a synthetic control to the first `n_fit_periods` values of each target.

    Both inputs need a string `unit` and a time series `path` of equal length. Adds the selected
    `donors` (sorted), their positive `weights`, which sum to 1, and the full synthetic series
    as `blend`.

    Each task processes one block of donors at a time, plus the donors its targets already use.
    Iteration cycles through the blocks until none improves the fit, which is then globally optimal.
    """
    n_donors = donors.count()
    if not n_donors:
        return targets.sparkSession.createDataFrame([], _SCHEMA).drop(
            "donor_paths", "improved"
        )
    n_blocks = math.ceil(n_donors / units_per_block)
    parallelism = targets.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(targets.count() / units_per_block))

    def group_by_shard(units: DataFrame) -> GroupedData:
        return units.repartition(n_shards, "shard").groupBy("shard")

    def refit_shard(shard: pd.DataFrame, donor_block: pd.DataFrame) -> pd.DataFrame:
        donor_block = donor_block.sort_values("unit")
        donor_ids = donor_block["unit"].to_numpy()
        paths = np.array(donor_block["path"].tolist())
        return pd.DataFrame(
            [_refit(row, donor_ids, paths, n_fit_periods) for row in shard.itertuples()]
        )

    state = targets.selectExpr(
        "unit",
        "path",
        "CAST(array() AS array<string>) AS donors",
        "CAST(array() AS array<double>) AS donor_paths",
        "CAST(NULL AS array<double>) AS blend",
    )
    n_converged = 0
    for block_id in itertools.cycle(range(n_blocks)):
        candidates = donors.where(
            pmod(xxhash64("unit"), lit(n_blocks)) == block_id
        ).selectExpr("unit", "path", f"explode(sequence(0L, {n_shards - 1}L)) AS shard")
        sharded = state.withColumn("shard", pmod(xxhash64("unit"), lit(n_shards)))
        refitted = (
            group_by_shard(sharded)
            .cogroup(group_by_shard(candidates))
            .applyInPandas(refit_shard, _SCHEMA)
        )
        checkpoint = ScratchTable(refitted, improved=bool_or("improved"))
        state = checkpoint.frame
        n_converged = 1 if checkpoint.metrics["improved"] else n_converged + 1
        if n_converged == n_blocks:
            return state.drop("donor_paths", "improved")


def _refit(
    target: tuple, donor_ids: np.ndarray, paths: np.ndarray, n_fit_periods: int
) -> tuple:
    """Refit a target on its current donors plus a block of candidates; return a `_SCHEMA` row."""
    donor_ids = np.concatenate([target.donors, donor_ids])
    if not len(donor_ids):
        return target.unit, target.path, [], [], [], None, False
    paths = np.concatenate([target.donor_paths, paths.ravel()]).reshape(
        len(donor_ids), -1
    )
    active, weights = _min_norm_point(
        paths[:, :n_fit_periods] - target.path[:n_fit_periods]
    )
    donor_ids, first_idx, inverse_idx = np.unique(
        donor_ids[active], return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse_idx, weights)
    paths = paths[active[first_idx]]
    synthetic = weights @ paths

    def distance(path: np.ndarray) -> float:
        return np.linalg.norm((path - target.path)[:n_fit_periods])

    margin = _TOLERANCE * (1 + distance(synthetic))
    improved = target.blend is None or bool(
        distance(synthetic) + margin < distance(target.blend)
    )
    return (
        target.unit,
        target.path,
        donor_ids,
        weights,
        paths.ravel(),
        synthetic,
        improved,
    )


def _min_norm_point(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of the minimum-norm convex combination (Wolfe, 1976)."""
    active = np.array([np.square(points).sum(axis=1).argmin()])
    weights = np.ones(1)
    while True:
        nearest = weights @ points[active]
        squared_norm = nearest @ nearest
        dot_products = points @ nearest
        if squared_norm < _TOLERANCE**2 or dot_products.min() >= squared_norm * (
            1 - _TOLERANCE
        ):
            return active, weights
        new_active, new_weights = _optimize_active_set(
            points, np.append(active, dot_products.argmin()), np.append(weights, 0)
        )
        if np.square(new_weights @ points[new_active]).sum() >= squared_norm * (
            1 - _TOLERANCE
        ):
            return active, weights
        active, weights = new_active, new_weights


def _optimize_active_set(
    points: np.ndarray, active: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the weights of the `active` rows, dropping each row whose weight reaches 0."""
    while True:
        base = points[active[0]]
        others = points[active[1:]]
        other_weights = np.linalg.lstsq((others - base).T, -base, rcond=None)[0]
        optimal = np.append(1 - other_weights.sum(), other_weights)
        if (optimal >= 0).all():
            return active[optimal > 0], optimal[optimal > 0]
        step_limits = np.divide(
            weights,
            weights - optimal,
            out=np.full(len(optimal), np.inf),
            where=optimal < 0,
        )
        weights = np.delete(
            weights + step_limits.min() * (optimal - weights), step_limits.argmin()
        )
        active = np.delete(active, step_limits.argmin())
