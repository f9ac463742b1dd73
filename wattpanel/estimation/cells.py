"""Sufficient statistics of a regression sample, one row per model, unit and period."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import StructType

from wattpanel.operators.small import create_summary_df
from wattpanel.scratch import ScratchTable

_MIN_CELLS_PER_TASK = 20_000
_MAX_CELLS_PER_TASK = 200_000

Model = tuple


@dataclass(frozen=True)
class Cells:
    """Records aggregated into sufficient statistics for least squares.

    Attributes:
        frame: DataFrame with the `by` columns, `unit`, `period`, record count `n`, total weight
            `w`, mean outcome `y` and the regressors.
        by: Key columns that identify a model. A tuple of their values is a `Model`.
        periods: All periods, sorted.
        size: Upper bound on the number of cells.
        models: Models to report on even if they have no cells.
        varying: Variables that vary within a cell. Each pair has a co-moment column, named by
            `comoment_column_name`.
        partitioned: Whether `frame` is already partitioned by unit.
        thin: Whether any period has only single-record cells, as happens with outlier years.
    """

    frame: DataFrame
    by: tuple[str, ...]
    periods: tuple[int, ...]
    size: int
    models: tuple[Model, ...] = ()
    varying: tuple[str, ...] = ("y",)
    partitioned: bool = False
    thin: bool = False

    @classmethod
    def store(
        cls, df: DataFrame, by: Sequence[str], models: Sequence[Model] = ()
    ) -> Cells:
        """Materialize `df`. This is the only step of a fit that scales with the record count."""
        scratch = ScratchTable(
            df,
            periods=collect_set("period"),
            filled=F.size(collect_set(F.expr("IF(n > 1, period, NULL)"))),
            size=F.count("*"),
        )
        periods = tuple(sorted(scratch.metrics["periods"]))
        size = scratch.metrics["size"]
        has_sparse_period = scratch.metrics["filled"] < len(periods)
        return cls(
            scratch.frame,
            tuple(by),
            periods,
            size,
            tuple(models),
            thin=has_sparse_period,
        )

    @property
    def n_tasks(self) -> int:
        """Number of tasks needed to keep the cell count per task bounded.

        Cells are small but expensive to process, so Spark's size-based partitioning would create
        too few tasks.
        """
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        cells_per_task = min(
            max(self.size / cores, _MIN_CELLS_PER_TASK), _MAX_CELLS_PER_TASK
        )
        return max(round(self.size / cells_per_task), 1)

    def by_unit(self) -> Cells:
        """Hash-partition by unit into `n_tasks` partitions, unless already partitioned."""
        if self.partitioned:
            return self
        return replace(
            self, frame=self.frame.repartition(self.n_tasks, "unit"), partitioned=True
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Cells:
        """Apply `func` to `frame`. Unlike the methods below, this may not preserve partitioning."""
        return replace(self, frame=func(self.frame), partitioned=False)

    def where(self, condition: Column | str) -> Cells:
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> Cells:
        return replace(self, frame=self.frame.withColumns(columns))

    def drop(self, *columns: str) -> Cells:
        return replace(self, frame=self.frame.drop(*columns))

    def attach(self, rows: Sequence[Sequence], columns: str) -> Cells:
        """Broadcast join a `model_table` built from `rows`, dropping unmatched cells.

        The join keys are the model key columns, plus `period` if `columns` declares it.
        """
        lookup_df = self.model_table(rows, columns)
        join_keys = [name for name in (*self.by, "period") if name in lookup_df.columns]
        return replace(self, frame=self.frame.join(broadcast(lookup_df), join_keys))

    def for_each(self, name: str, values: Sequence, dtype: str = "string") -> Cells:
        """Replicate each model once per value, adding a model key column `name` of type `dtype`.

        Rows are exploded after repartitioning by unit, so the copies are never shuffled or
        materialized.
        """
        cells = replace(self, size=self.size * len(values)).by_unit()
        exploded_values = explode(lit(list(values)).cast(f"array<{dtype}>"))
        return replace(
            cells,
            frame=cells.frame.withColumn(name, exploded_values),
            by=(*self.by, name),
            models=tuple((*model, value) for model in self.models for value in values),
        )

    def model_of(self, row: Row) -> Model:
        return tuple(row[name] for name in self.by)

    def model_schema(self, columns: str) -> StructType:
        """Return a schema of the model keys followed by the fields in the DDL string `columns`."""
        key_fields = [self.frame.schema[name] for name in self.by]
        return StructType([*key_fields, *StructType.fromDDL(columns)])

    def model_table(self, rows: Sequence[Sequence], columns: str) -> DataFrame:
        """Create a small DataFrame from rows of model keys followed by values for `columns`."""
        return create_summary_df(
            self.frame.sparkSession, rows, self.model_schema(columns)
        )

    def over(self, *keys: str) -> str:
        """Return a SQL window clause partitioned by `keys` and the model key columns."""
        return f"OVER (PARTITION BY {', '.join([*keys, *self.by])})"


def comoment_column_name(a: str, b: str) -> str:
    """Return the column name for the sum of products of `a` and `b` about their cell means."""
    return "spread_{}_{}".format(*sorted((a, b)))


def factorize_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Encode the combinations of `keys` in one task's rows as consecutive integers from 0."""
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = pd.factorize(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    return codes


def cell_statistics(
    df: DataFrame,
    outcomes: Sequence[str],
    unit: str,
    period: str,
    fixed: Sequence[str] = (),
    varying: Sequence[str] = (),
) -> DataFrame:
    """Compute cell statistics in a single aggregation, with a separate sample per outcome.

    `fixed` columns have one value per unit and period, or at most a few; `varying` regressors
    may differ in every row. A row is in an outcome's sample only if that outcome, `unit`,
    `period` and all `fixed` and `varying` columns are non-null.
    """

    def build_stats_expr(outcome: str) -> str:
        exprs = {"y": f"double(`{outcome}`)"}
        exprs |= {
            name: f"IF(`{outcome}` IS NULL, NULL, double({name}))" for name in varying
        }
        count = f"count(`{outcome}`)"
        means = [f"avg({expr}) AS {name}" for name, expr in exprs.items()]
        comoments = [
            f"{count} * covar_pop({exprs[a]}, {exprs[b]}) AS {comoment_column_name(a, b)}"
            for a, b in combinations_with_replacement(exprs, 2)
        ]
        return f"struct({count} AS n, double({count}) AS w, {', '.join(means + comoments)})"

    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in (unit, period, *fixed, *varying)
    )
    grouped = df.where(not_null).groupBy(
        col(unit).alias("unit"), col(period).alias("period"), *fixed
    )
    outcome_stats = F.expr(f"array({', '.join(map(build_stats_expr, outcomes))})")
    return (
        grouped.agg(
            map_from_arrays(lit(list(outcomes)), outcome_stats).alias("samples")
        )
        .select("unit", "period", *fixed, explode("samples").alias("outcome", "cell"))
        .select("outcome", "unit", "period", *fixed, "cell.*")
        .where("n > 0")
    )


def collapse_to_cells(
    df: DataFrame,
    outcomes: Sequence[str],
    unit: str,
    period: str,
    fixed: Sequence[str] = (),
    varying: Sequence[str] = (),
) -> Cells:
    """Compute and materialize the `cell_statistics` of `df`, with one model per outcome."""
    stats_df = cell_statistics(df, outcomes, unit, period, fixed, varying)
    cells = Cells.store(stats_df, ["outcome"], [(outcome,) for outcome in outcomes])
    return replace(cells, varying=("y", *varying))
