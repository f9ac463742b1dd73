"""Exact absorption of unit and period fixed effects from the cells of an unbalanced panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.estimation.cells import Cells, Model
from wattpanel.estimation.moments import Moments, panel_moments


@dataclass(frozen=True)
class AbsorbedCells:
    """Cells with a `NAME_within` column for each of `variables`, plus per-model moments."""

    cells: Cells
    variables: tuple[str, ...]
    moments: dict[Model, Moments]

    def one_at_a_time(
        self, candidates: Sequence[str], label_col: str, term: str
    ) -> AbsorbedCells:
        """Expand each model into one single-regressor model per candidate.

        The regressor is aliased to `term`, and its original name is stored in `label_col`.
        """
        structs = ", ".join(
            f"struct('{name}' AS a, {name}_within AS b)" for name in candidates
        )
        array_type = f"array<struct<{label_col} string, {term}_within double>>"
        df = self.cells.frame.selectExpr(
            "*", f"inline(CAST(array({structs}) AS {array_type}))"
        )
        y_index = self.variables.index("y")
        moments = {
            (*model, name): model_moments.select([self.variables.index(name), y_index])
            for model, model_moments in self.moments.items()
            for name in candidates
        }
        cells = replace(self.cells, frame=df, by=(*self.cells.by, label_col), models=())
        return AbsorbedCells(cells, (term, "y"), moments)


def absorb(
    cells: Cells, variables: Sequence[str], unit_trends: bool = False
) -> AbsorbedCells:
    """Project unit and period effects, and optionally linear unit trends, out of `variables`."""
    exprs = {
        f"{name}_within": f"({name} - _effects[{i}])"
        for i, name in enumerate(variables)
    }
    cells = cells.by_unit().drop(*exprs)
    moments = panel_moments(cells, variables, unit_trends)
    effects = [
        (*model, period, values)
        for model, model_moments in moments.items()
        for period, values in zip(cells.periods, model_moments.period_effects.tolist())
    ]
    joined_df = cells.attach(effects, "period int, _effects array<double>").frame
    within_df = demean(joined_df, exprs, cells.over("unit"), unit_trends).drop(
        "_effects"
    )
    return AbsorbedCells(replace(cells, frame=within_df), tuple(variables), moments)


def period_dummies(periods: Sequence[int]) -> dict[str, str]:
    """Return a SQL indicator expression for each period, keyed by column name."""
    return {
        f"in_{i}": f"double(period = {period:d})" for i, period in enumerate(periods)
    }


def demean(
    df: DataFrame, columns: Mapping[str, str], window: str, trend: bool = False
) -> DataFrame:
    """Add a column for each SQL expression in `columns`, minus its weighted mean over `window`.

    If `trend` is set, also remove the weighted linear time trend. The window spans one unit's
    cells, so its size is bounded by the number of periods regardless of the record count.
    """
    if trend:
        columns = {**columns, "_time": "double(period)"}
    df = df.selectExpr(
        "*",
        *[
            f"{expr} - try_divide(sum(w * {expr}) {window}, sum(w) {window}) AS {name}"
            for name, expr in columns.items()
        ],
    )
    if not trend:
        return df

    def detrend(name: str) -> Column:
        slope = f"try_divide(sum(w * _time * {name}) {window}, sum(w * _time * _time) {window})"
        return F.expr(f"{name} - _time * coalesce({slope}, 0)")

    return df.withColumns({name: detrend(name) for name in columns}).drop("_time")
