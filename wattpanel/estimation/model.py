"""High-level API for two-way fixed-effects regression on any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from wattpanel.estimation.cells import collapse_to_cells
from wattpanel.estimation.ols import CONVENTIONS, two_way_regression
from wattpanel.functions.numbers import finite
from wattpanel.operators.columns import column, require_columns
from wattpanel.operators.joins import find_duplicate_keys


def fe_ols(
    df: DataFrame,
    outcomes: Sequence[str],
    regressors: Sequence[str],
    unit: str,
    period: str,
    cluster: str | None = None,
    convention: str = "absorb",
) -> DataFrame:
    """Regress each outcome on `regressors` with unit and period fixed effects.

    The input is scanned once, regardless of the number of outcomes. Each outcome's sample is the
    rows in which it and all other model variables are non-null and finite.

    Args:
        period: An integer column, such as the year.
        cluster: The column to cluster standard errors by, by default the unit. Units must be
            nested within clusters.
        convention: `absorb` or `dummy`; see `wattpanel.estimation.ols`.

    Returns:
        One row per `outcome` and `term`, including the constant, with `coef`, `se`, `t`, `pval`,
        `omitted`, `n_obs`, `n_clusters` and `r2`. Collinear regressors are omitted.
    """
    keys = {"unit": unit, "period": period, **({"cluster": cluster} if cluster else {})}
    require_columns(df, [*outcomes, *regressors, *keys.values()])
    if not isinstance(df.select(column(period)).schema[0].dataType, IntegralType):
        raise TypeError(f"The period column '{period}' must hold integers")
    ys = {f"y{i}": name for i, name in enumerate(outcomes)}
    xs = {f"x{i}": name for i, name in enumerate(regressors)}
    model_df = df.select(
        *[column(name).alias(key) for key, name in keys.items()],
        *[
            finite(column(name).cast("double")).alias(key)
            for key, name in (ys | xs).items()
        ],
    )
    fixed_cols = ["cluster"] if cluster else []
    cells = collapse_to_cells(
        model_df, list(ys), "unit", "period", fixed_cols, list(xs)
    )
    if cluster:
        duplicate = find_duplicate_keys(
            cells.frame.select("unit", "cluster").distinct(), ["unit"]
        ).first()
        if duplicate:
            raise ValueError(
                f"{unit} {duplicate.unit!r} lies in several clusters of {cluster}"
            )
    cluster_col = "cluster" if cluster else "unit"
    regression = two_way_regression(
        cells, list(xs), CONVENTIONS[convention], cluster_col
    )
    return regression.estimates(constant=True).replace(
        ys | xs, subset=["outcome", "term"]
    )
