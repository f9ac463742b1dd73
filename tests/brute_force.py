"""Reference implementations of the estimators, using dummy columns and one row per observation."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

COUNTY_YEAR = ("fips_5", "year")


def drop_singletons(df: pd.DataFrame, effects=COUNTY_YEAR) -> pd.DataFrame:
    while True:
        is_singleton = np.any(
            [~df[effect].duplicated(keep=False) for effect in effects], axis=0
        )
        if not is_singleton.any():
            return df
        df = df[~is_singleton]


def sample(df: pd.DataFrame, outcome: str, term: str = "shale_post") -> pd.DataFrame:
    return drop_singletons(df.dropna(subset=[outcome, term]))


def dummies(labels: pd.Series) -> np.ndarray:
    return pd.get_dummies(labels).to_numpy(float)


def residualize(
    values: np.ndarray, design: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    weighted = design.T * weights
    inverse = np.linalg.pinv(weighted @ design, rcond=1e-12, hermitian=True)
    return values - design @ (inverse @ (weighted @ values))


def absorb_fixed_effects(df, values, effects, weights) -> np.ndarray:
    """Residualize on two fixed effects: the first by demeaning, the second with dummy columns."""
    group_ids = pd.factorize(df[effects[0]])[0]

    def demean(matrix):
        sums = (
            pd.DataFrame(matrix * weights[:, None]).groupby(group_ids).sum().to_numpy()
        )
        return matrix - (sums / np.bincount(group_ids, weights)[:, None])[group_ids]

    return residualize(demean(values), demean(dummies(df[effects[1]])), weights)


@dataclass
class Fit:
    rows: pd.DataFrame
    x: np.ndarray
    y: np.ndarray
    weights: np.ndarray
    outcome: str

    def __post_init__(self):
        self.bread = np.linalg.inv(self.x.T @ (self.x * self.weights[:, None]))
        self.coef = self.bread @ self.x.T @ (self.y * self.weights)
        self.residual = self.y - self.x @ self.coef
        self.n = len(self.rows)
        self.g, self.t = self.rows.fips_5.nunique(), self.rows.year.nunique()

    @property
    def r2(self) -> float:
        return 1 - self.residual @ self.residual / (
            self.rows[self.outcome].var(ddof=0) * self.n
        )

    def meat(self, clusters) -> np.ndarray:
        scores = pd.DataFrame(self.x * (self.residual * self.weights)[:, None])
        sums = scores.groupby(np.asarray(clusters)).sum().to_numpy()
        return len(sums) / (len(sums) - 1) * sums.T @ sums

    def covariance(self, k: int = 1) -> np.ndarray:
        return (
            (self.n - 1)
            / (self.n - k)
            * self.bread
            @ self.meat(self.rows.fips_5)
            @ self.bread
        )

    def absorbed(self, i: int = 0) -> tuple:
        """Return (coef, se, pval, n_obs, n_clusters) using K = T + k and a t-test."""
        se = math.sqrt(self.covariance(self.t + len(self.coef))[i, i])
        pval = f_upper_tail((self.coef[i] / se) ** 2, 1, self.g - 1) if se else None
        return self.coef[i], se, pval, self.n, self.g

    def with_dummies(self) -> tuple:
        """Return (coef, se, pval, n_obs, n_clusters) using K = G + T + 2 and a z-test."""
        se = math.sqrt(self.covariance(self.g + self.t + 2)[0, 0])
        return (
            self.coef[0],
            se,
            math.erfc(abs(self.coef[0]) / se / 2**0.5),
            self.n,
            self.g,
        )

    def untested(self) -> tuple:
        """Return (coef, se, n_obs, n_clusters) without correcting for the number of parameters."""
        return self.coef[0], math.sqrt(self.covariance()[0, 0]), self.n, self.g


def fit(df, outcome, terms=("shale_post",), effects=COUNTY_YEAR, weights=None) -> Fit:
    weights = np.ones(len(df)) if weights is None else np.asarray(weights)
    demeaned = absorb_fixed_effects(
        df, df[[*terms, outcome]].to_numpy(float), effects, weights
    )
    return Fit(df, demeaned[:, :-1], demeaned[:, -1], weights, outcome)


def f_upper_tail(f_stat: float, dfn: int, dfd: int) -> float:
    """Compute the F survival function by quadrature of the beta density, with x = sin(angle)^2."""
    nodes, node_weights = np.polynomial.legendre.leggauss(200)
    max_angle = math.asin(math.sqrt(dfd / (dfd + dfn * f_stat)))
    angle = (nodes + 1) * max_angle / 2
    log_beta = (
        math.lgamma(dfd / 2) + math.lgamma(dfn / 2) - math.lgamma((dfn + dfd) / 2)
    )
    density = (
        np.sin(angle) ** (dfd - 1) * np.cos(angle) ** (dfn - 1) / math.exp(log_beta)
    )
    return float(max_angle * node_weights @ density)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    members = {}
    for a, b in edges:
        small, large = sorted(
            (members.setdefault(a, {a}), members.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            members.update(dict.fromkeys(small, large))
    return members
