"""Least squares on absorbed cells, with cluster-robust standard errors (Liang and Zeger, 1986)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode_outer, try_divide
from pyspark.sql.types import StructType

from wattpanel.estimation.absorb import AbsorbedCells, absorb
from wattpanel.estimation.cells import Cells, Model, comoment_column_name
from wattpanel.estimation.collinear import COLLINEARITY_TOLERANCE, check_collinearity
from wattpanel.estimation.singletons import without_lone_units, without_singletons
from wattpanel.functions.distributions import normal_two_sided, student_two_sided
from wattpanel.functions.vectors import sum_as_vector
from wattpanel.operators.small import collect_summary, create_summary_df

# A sum of squares below this fraction of the outcome's is rounding error and is treated as 0.
_ROUNDOFF_TOLERANCE = 1e-24
_SINGULARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Fit:
    """One fitted model. Arrays are indexed by the `kept` terms; the others were omitted."""

    terms: tuple[str, ...]
    kept: tuple[str, ...] = ()
    coef: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sandwich: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    term_means: np.ndarray | None = None
    outcome_mean: float | None = None
    n_obs: int = 0
    n_clusters: int = 0
    n_units: int = 0
    n_periods: int = 0
    r2: float | None = None


@dataclass(frozen=True)
class Convention:
    """Inference settings that differ between statistics packages. They do not affect slopes.

    Attributes:
        drops_singletons: Whether to drop singletons (the only record in a unit or period).
        student: Whether p-values use Student's t with clusters - 1 degrees of freedom.
        n_parameters: K in the small-sample correction `G / (G - 1) * (N - 1) / (N - K)`.
        flat_share: Slopes are set to 0 if at most this fraction of the outcome's variance remains
            after removing the fixed effects.
    """

    drops_singletons: bool
    student: bool
    n_parameters: Callable[[Fit], int]
    flat_share: float = 1e-14

    def covariance(self, fit: Fit) -> np.ndarray | None:
        """Return the coefficient covariance, or None if there are too few clusters or records."""
        n_clusters = fit.n_clusters
        n = fit.n_obs
        k = self.n_parameters(fit)
        if n_clusters < 2 or n <= k:
            return None
        return fit.sandwich * n_clusters / (n_clusters - 1) * (n - 1) / (n - k)

    def joint_test(self, fit: Fit, terms: Sequence[str]) -> float | None:
        """Return the joint Wald F statistic of `terms`, or None if their covariance is singular."""
        covariance = self.covariance(fit)
        if covariance is None or not 0 < len(terms) < fit.n_clusters:
            return None
        indices = [fit.kept.index(term) for term in terms]
        eigvals, eigvecs = np.linalg.eigh(covariance[np.ix_(indices, indices)])
        if eigvals[0] <= _SINGULARITY_TOLERANCE * eigvals[-1]:
            return None
        return float(np.mean((fit.coef[indices] @ eigvecs) ** 2 / eigvals))


# Count parameters as if every fixed effect were a dummy column and no term had been omitted.
DUMMY = Convention(
    False, False, lambda fit: len(fit.terms) + fit.n_units + fit.n_periods - 1
)
# Unit effects are nested in the clusters, so they use no degrees of freedom.
ABSORB = Convention(True, True, lambda fit: len(fit.kept) + fit.n_periods)
# Apply only the G / (G - 1) correction, for models with an unknown number of free effects.
CLUSTERS_ONLY = Convention(False, True, lambda fit: 1)
CONVENTIONS = {"dummy": DUMMY, "absorb": ABSORB}


class Regression:
    """The regression of `y` on `terms` in every model of `absorbed`.

    Slopes come from the precomputed moments. Standard errors are computed lazily and require one
    more pass over the cells.
    """

    def __init__(
        self,
        absorbed: AbsorbedCells,
        terms: Sequence[str],
        convention: Convention = ABSORB,
        cluster: str = "unit",
    ):
        self.cells = absorbed.cells
        self.moments = absorbed.moments
        self.terms = tuple(terms)
        self.convention = convention
        self._cluster = cluster
        self._position = absorbed.variables.index

    @cached_property
    def slopes(self) -> dict[Model, dict[str, float]]:
        """The coefficient of each term that is not omitted."""
        slopes, y = {}, self._position("y")
        for model, moments in self.moments.items():
            checks = check_collinearity(moments, self._positions(self.terms))
            retained = [
                term
                for term, check in zip(self.terms, checks)
                if check.status == "kept"
            ]
            indices = self._positions(retained)
            xty = (
                np.zeros(len(indices))
                if self._is_flat(model)
                else moments.within[indices, y]
            )
            coef = np.linalg.solve(moments.within[np.ix_(indices, indices)], xty)
            slopes[model] = dict(zip(retained, coef.tolist()))
        return slopes

    def period_effects(self, model: Model) -> np.ndarray:
        """Return the fitted effect of each period, identified up to a constant."""
        effects = self.moments[model].period_effects
        slopes = self.slopes[model]
        explained = effects[:, self._positions(list(slopes))] @ list(slopes.values())
        return effects[:, self._position("y")] - explained

    def identification_floors(self) -> dict[Model, float]:
        """Return the sum of squares the first term must exceed to be identified in a refit."""
        first = self._position(self.terms[0])
        return {
            model: max(
                COLLINEARITY_TOLERANCE * moments.total[first],
                _ROUNDOFF_TOLERANCE * moments.raw[first],
            )
            for model, moments in self.moments.items()
        }

    def noise(self, model: Model) -> float:
        """Return the tolerance below which a sum of squares in outcome units is treated as 0."""
        return _ROUNDOFF_TOLERANCE * self.moments[model].raw[self._position("y")]

    def variation_within(self, model: Model, name: str) -> float:
        """Return a variable's sum of squares after removing the fixed effects."""
        return float(np.diag(self.moments[model].within)[self._position(name)])

    @cached_property
    def residuals(self) -> DataFrame:
        """The cells with their mean `residual`, each `TERM_slope` and the model's `y_mean`."""
        y = self._position("y")
        fitted = self.cells.attach(
            [
                (
                    *model,
                    self.moments[model].mean[y],
                    *[slopes.get(t, 0.0) for t in self.terms],
                )
                for model, slopes in self.slopes.items()
            ],
            ", ".join(
                ["y_mean double", *[f"{term}_slope double" for term in self.terms]]
            ),
        )
        residual = " - ".join(
            ["y_within", *[f"{t}_slope * {t}_within" for t in self.terms]]
        )
        return fitted.frame.withColumn("residual", expr(residual))

    @cached_property
    def fits(self) -> dict[Model, Fit]:
        """The fit of each model. Models with no records have all terms omitted."""
        sums = defaultdict(dict)
        for row in collect_summary(self._cluster_sums()):
            sums[self.cells.model_of(row)][row["pos"]] = row
        fits = {model: self._fit(model, by_term) for model, by_term in sums.items()}
        return dict.fromkeys(self.cells.models, Fit(self.terms)) | fits

    def estimates(self, constant: bool = False) -> DataFrame:
        """Return the `tidy_estimates` of all models."""
        df = self.cells.frame
        keys = df.select(*self.cells.by).schema
        return tidy_estimates(
            df.sparkSession, keys, self.fits, self.convention, constant
        )

    def _positions(self, names: Sequence[str]) -> list[int]:
        return [self._position(name) for name in names]

    def _is_flat(self, model: Model) -> bool:
        moments = self.moments[model]
        y = self._position("y")
        threshold = max(
            self.convention.flat_share * moments.total[y], self.noise(model)
        )
        return moments.within[y, y] <= threshold

    def _cluster_sums(self) -> DataFrame:
        """Aggregate the cross-products of cluster scores into one row per model and term."""
        varying = [term for term in self.terms if term in self.cells.varying]

        def comoment_sql(name: str) -> str:
            """Build the SQL for the within-cell co-moment of `name` and the residual."""
            if name not in self.cells.varying:
                return "0"
            fitted = [
                f"{term}_slope * {comoment_column_name(name, term)}" for term in varying
            ]
            return f"({' - '.join([comoment_column_name(name, 'y'), *fitted])})"

        scores = [
            f"w * {term}_within * residual + {comoment_sql(term)}"
            for term in self.terms
        ]
        cell_rss = " - ".join(
            [comoment_sql("y"), *[f"{t}_slope * {comoment_sql(t)}" for t in varying]]
        )
        totals = {
            "n_obs": "sum(n)",
            "n_units": "1" if self._cluster == "unit" else "count(DISTINCT unit)",
            "unexplained": f"sum(w * residual * residual + {cell_rss})",
            "variation": f"sum(w * pow(y - y_mean, 2) + {comoment_column_name('y', 'y')})",
        }
        clusters = self.residuals.groupBy(*self.cells.by, self._cluster).agg(
            sum_as_vector(scores).alias("scores"),
            *[expr(value).alias(name) for name, value in totals.items()],
        )
        return (
            clusters.select("*", posexplode_outer("scores"))
            .groupBy(*self.cells.by, "pos")
            .agg(
                sum_as_vector(f"col * scores[{i}]" for i in range(len(scores))).alias(
                    "products"
                ),
                count("*").alias("n_clusters"),
                *[F.sum(name).alias(name) for name in totals],
            )
        )

    def _fit(self, model: Model, sums: dict[int, Row]) -> Fit:
        moments = self.moments[model]
        slopes = self.slopes[model]
        totals = next(iter(sums.values()))
        indices = self._positions(list(slopes))
        y = self._position("y")
        tolerance = self.noise(model)
        xtx = moments.within[np.ix_(indices, indices)]
        retained = [self.terms.index(term) for term in slopes]
        meat = np.reshape(
            [sums[a].products[b] for a in retained for b in retained], xtx.shape
        )
        if self._is_flat(model) or (np.diag(meat) <= tolerance * np.diag(xtx)).all():
            meat = np.zeros(xtx.shape)
        bread = np.linalg.inv(xtx)
        return Fit(
            terms=self.terms,
            kept=tuple(slopes),
            coef=np.array(list(slopes.values())),
            sandwich=bread @ meat @ bread,
            term_means=moments.mean[indices],
            outcome_mean=moments.mean[y],
            n_obs=totals.n_obs,
            n_clusters=totals.n_clusters,
            n_units=totals.n_units,
            n_periods=int(np.count_nonzero(moments.period_sizes)),
            r2=(
                1 - totals.unexplained / totals.variation
                if totals.variation > tolerance
                else None
            ),
        )


def two_way_regression(
    cells: Cells,
    terms: Sequence[str],
    convention: Convention = ABSORB,
    cluster: str = "unit",
) -> Regression:
    """Regress `y` on `terms` with unit and period effects. Units must be nested in clusters."""
    variables = [*terms, "y"]
    drop_singletons = convention.drops_singletons
    singleton_filter = without_singletons if cells.thin else without_lone_units
    absorbed = absorb(singleton_filter(cells) if drop_singletons else cells, variables)
    # Singleton periods are rare unless `cells.thin`, so only filter again if the moments show one.
    if drop_singletons and any(
        1 in moments.period_sizes for moments in absorbed.moments.values()
    ):
        absorbed = absorb(without_singletons(cells), variables)
    return Regression(absorbed, terms, convention, cluster)


def tidy_estimates(
    spark: SparkSession,
    keys: StructType,
    fits: Mapping[Model, Fit],
    convention: Convention,
    constant: bool = False,
) -> DataFrame:
    """Return one row per model and `term`, with `coef`, `se`, `t`, `pval` and fit statistics.

    `keys` is the schema of the model key columns. The `constant` is the intercept when the fixed
    effects are normalised to mean 0. Undefined values are null, including the constant if no
    slope could be estimated.
    """
    rows = [
        (*model, *term_row, fit.n_obs, fit.n_clusters, fit.r2)
        for model, fit in fits.items()
        for term_row in _iter_term_rows(fit, convention.covariance(fit), constant)
    ]
    columns = StructType.fromDDL(
        "term string, coef double, se double, omitted boolean,"
        " n_obs bigint, n_clusters bigint, r2 double"
    )
    t = try_divide("coef", "se")
    dof = col("n_clusters") - 1
    pval = student_two_sided(t, dof) if convention.student else normal_two_sided(t)
    return create_summary_df(spark, rows, StructType([*keys, *columns])).select(
        *keys.names,
        "term",
        "coef",
        "se",
        t.alias("t"),
        pval.alias("pval"),
        "omitted",
        "n_obs",
        "n_clusters",
        "r2",
    )


def _iter_term_rows(
    fit: Fit, covariance: np.ndarray | None, constant: bool
) -> Iterator[tuple]:
    def std_error(weights: np.ndarray) -> float | None:
        return (
            None
            if covariance is None
            else max(weights @ covariance @ weights, 0.0) ** 0.5
        )

    for term in fit.terms:
        if term in fit.kept:
            i = fit.kept.index(term)
            yield term, fit.coef[i], std_error(np.eye(len(fit.kept))[i]), False
        else:
            yield term, None, None, True
    if constant and fit.kept:
        yield "constant", fit.outcome_mean - fit.term_means @ fit.coef, std_error(
            fit.term_means
        ), False
    elif constant:
        yield "constant", None, None, False
