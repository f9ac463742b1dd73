"""Cross-products of model variables after partialling out unit and period fixed effects.

Unit effects are removed by demeaning. The period effects then reduce to a linear system with one
equation per period, which is aggregated across Spark tasks and solved directly (Wansbeek and
Kapteyn, 1989). This needs neither iteration nor unit dummy columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from wattpanel.estimation.cells import Cells, Model, comoment_column_name
from wattpanel.functions.vectors import sum_as_vector
from wattpanel.operators.small import collect_summary

_RANK_TOLERANCE = 1e-11
# Marginal totals after each row's cross-products: count, weight, weighted sum, sum of squares.
_N_MARGINS = 4
_ENTRY_SCHEMA = "entry bigint, value double"
# Units are aggregated in blocks of at most this many unit-period pairs.
_MAX_BLOCK = 2**22


@dataclass(frozen=True)
class Moments:
    """Moments of one model, indexed by period and by variable in the requested order.

    Attributes:
        period_sizes: The number of records in each period.
        period_inverse: A generalised inverse of the period system.
        period_links: The adjacency matrix of periods that share a unit.
        period_effects: The fitted period effects of each variable.
        within: The cross-products of the variables after removing all fixed effects.
        mean: Each variable's weighted mean.
        raw: Each variable's uncentred sum of squares.
        total: Each variable's sum of squares about the mean.
    """

    period_sizes: np.ndarray
    period_inverse: np.ndarray
    period_links: np.ndarray
    period_effects: np.ndarray
    within: np.ndarray
    mean: np.ndarray
    raw: np.ndarray
    total: np.ndarray

    def select(self, positions: list[int]) -> Moments:
        """Return the moments of the variables at `positions`."""
        return replace(
            self,
            period_effects=self.period_effects[:, positions],
            within=self.within[np.ix_(positions, positions)],
            mean=self.mean[positions],
            raw=self.raw[positions],
            total=self.total[positions],
        )


def panel_moments(
    cells: Cells, variables: Sequence[str], unit_trends: bool = False
) -> dict[Model, Moments]:
    """Compute the moments of `variables` for every model in one pass over the cells.

    Spark has no aggregate for a cross-product matrix, and expanding one into hundreds of sums
    takes three times as long as matrix multiplication within each task. Tasks emit only nonzero
    entries, so pairs of periods with no unit in common add nothing to the shuffle.
    """
    cells = cells.by_unit()
    by = list(cells.by)
    periods = np.array(cells.periods)
    comoments = _comoment_columns(cells, variables)
    n_rows = len(periods) + len(variables)

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered = list(batches)
        for model, rows in pd.concat(buffered).groupby(by) if buffered else ():
            blocks = rows.groupby(
                pd.factorize(rows["unit"])[0] * len(periods) // _MAX_BLOCK
            )
            partials = [
                _sum_cells(b, periods, [*variables], comoments, unit_trends)
                for _, b in blocks
            ]
            entries = pd.concat(partials).groupby("entry", as_index=False).sum()
            yield entries.assign(**dict(zip(by, model)))

    cols = [
        *by,
        "unit",
        "period",
        "n",
        "w",
        *variables,
        *sorted(set(comoments.values())),
    ]
    partials = cells.frame.select(*cols).mapInPandas(
        sum_partition, cells.model_schema(_ENTRY_SCHEMA)
    )
    sums = (
        partials.repartition(*by)
        .groupBy(*by, "entry")
        .agg(F.sum("value").alias("value"))
    )
    sparse_df = sums.groupBy(*by).agg(
        collect_list(struct("entry", "value")).alias("sums")
    )
    moments = {}
    for *model, entries, values in collect_summary(
        sparse_df.select(*by, "sums.entry", "sums.value")
    ):
        matrix = np.zeros((n_rows, n_rows + _N_MARGINS))
        matrix.flat[entries] = values
        moments[tuple(model)] = _partial_out(matrix, len(periods))
    return moments


def absorbed_moments(cells: Cells, variables: Sequence[str]) -> dict[Model, Moments]:
    """Compute moments from `_within` columns that already have the fixed effects removed."""
    comoments = _comoment_columns(cells, variables)

    def build_row_exprs(i: int, name: str) -> list[str]:
        others = enumerate(variables)
        products = [
            f"w * {name}_within * {b}_within + {comoments.get((i, j), 0)}"
            for j, b in others
        ]
        square = f"w * {name} * {name} + {comoments.get((i, i), 0)}"
        return [*products, "n", "w", f"w * {name}", square]

    rows = {
        str(i): sum_as_vector(build_row_exprs(i, name))
        for i, name in enumerate(variables)
    }
    sums = cells.frame.groupBy(*cells.by).agg(
        *[value.alias(i) for i, value in rows.items()]
    )
    return {
        cells.model_of(summary): _partial_out(np.array([summary[i] for i in rows]), 0)
        for summary in collect_summary(sums)
    }


def invert_period_system(system: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a generalised inverse of one period system or a batch of them.

    The system is singular because unit and period effects are identified only up to a constant.
    Scaling by the period `weights` puts its eigenvalues in [0, 1], so a fixed tolerance can
    detect those that are numerically zero.
    """
    scale = np.divide(
        1.0, np.sqrt(weights), out=np.zeros(weights.shape), where=weights > 0
    )
    eigvals, eigvecs = np.linalg.eigh(
        system * scale[..., :, None] * scale[..., None, :]
    )
    inverted = np.divide(
        1.0, eigvals, out=np.zeros(eigvals.shape), where=eigvals > _RANK_TOLERANCE
    )
    eigvecs = eigvecs * scale[..., :, None]
    return (eigvecs * inverted[..., None, :]) @ eigvecs.swapaxes(-1, -2)


def _comoment_columns(
    cells: Cells, variables: Sequence[str]
) -> dict[tuple[int, int], str]:
    """Map each pair of positions in `variables` to its co-moment column, if it has one."""
    varying = [(i, name) for i, name in enumerate(variables) if name in cells.varying]
    return {
        (i, j): comoment_column_name(a, b)
        for (i, a), (j, b) in product(varying, repeat=2)
    }


def _sum_cells(
    cells: pd.DataFrame,
    periods: np.ndarray,
    variables: list[str],
    comoments: dict[tuple[int, int], str],
    unit_trends: bool,
) -> pd.DataFrame:
    """Return a block's contribution to the moment matrix as sparse entries.

    The matrix has a row per period and per variable. `cells` must contain complete units.
    """
    unit = pd.factorize(cells["unit"])[0]
    observed, period = np.unique(cells["period"], return_inverse=True)
    n = cells["n"].to_numpy()
    w = cells["w"].to_numpy()
    size = len(observed)

    def normalise(basis: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.bincount(unit, w * basis**2))[unit]
        return np.divide(basis, norm, out=0 * norm, where=norm > 0)

    def project_out(values: np.ndarray, basis: np.ndarray) -> np.ndarray:
        dot, norm = (np.bincount(unit, w * basis * other) for other in (values, basis))
        return values - basis * np.divide(dot, norm, out=0 * norm, where=norm > 0)[unit]

    bases = [np.ones(len(w))]
    if unit_trends:
        bases.append(project_out(cells["period"].to_numpy(float), bases[0]))
    within = columns = cells[variables].to_numpy(float).T
    system = np.diag(weights := np.bincount(period, w))
    for basis in bases:
        within = np.array([project_out(values, basis) for values in within])
        loadings = np.bincount(
            unit * size + period, w * normalise(basis), (unit.max() + 1) * size
        )
        system -= loadings.reshape(-1, size).T @ loadings.reshape(-1, size)
    rhs = np.array([np.bincount(period, w * values) for values in within])

    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), name in comoments.items():
        scatter[i, j] = cells[name].sum()
    totals = np.broadcast_arrays(
        n.sum(), w.sum(), columns @ w, columns**2 @ w + np.diag(scatter)
    )
    matrix = np.block(
        [
            [
                system,
                rhs.T,
                np.column_stack([np.bincount(period, n), weights, weights, weights]),
            ],
            [rhs, (within * w) @ within.T + scatter, np.column_stack(totals)],
        ]
    )
    trailing_idx = len(periods) + np.arange(len(variables) + _N_MARGINS)
    global_idx, (row, col) = np.append(
        np.searchsorted(periods, observed), trailing_idx
    ), np.nonzero(matrix)
    flat_idx = global_idx[row] * (trailing_idx[-1] + 1) + global_idx[col]
    return pd.DataFrame({"entry": flat_idx, "value": matrix[row, col]})


def _partial_out(matrix: np.ndarray, n_periods: int) -> Moments:
    products, (count, weight, weighted_sum, raw) = (
        matrix[:, :-_N_MARGINS],
        matrix[:, -_N_MARGINS:].T,
    )
    system = products[:n_periods, :n_periods]
    rhs = products[:n_periods, n_periods:]
    inverse = invert_period_system(system, weight[:n_periods])
    effects = inverse @ rhs
    mean = weighted_sum[n_periods:] / weight[n_periods:]
    return Moments(
        period_sizes=count[:n_periods].astype(int),
        period_inverse=inverse,
        period_links=system != 0,
        period_effects=effects,
        within=products[n_periods:, n_periods:] - rhs.T @ effects,
        mean=mean,
        raw=raw[n_periods:],
        total=raw[n_periods:] - mean * weighted_sum[n_periods:],
    )
