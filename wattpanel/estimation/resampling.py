"""Unit-level bootstrap and permutation inference for a single-term two-way fixed-effects model.

Draws never rescan the records. They depend only on the seed and the units, not on row order or
partitioning, so task retries are deterministic.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from wattpanel.estimation.absorb import demean, period_dummies
from wattpanel.estimation.ols import Regression
from wattpanel.estimation.pieces import (
    CELLS_PER_BLOCK,
    Refits,
    group_by_unit_block,
    unit_sufficient_statistics,
)
from wattpanel.functions.vectors import dot, sum_as_vector
from wattpanel.operators.joins import lookup_join
from wattpanel.operators.small import collect_summary
from wattpanel.scratch import materialize

_DRAWS_PER_BATCH = 64


def bootstrap_slopes(
    regression: Regression,
    n_draws: int,
    seed: int = 0,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Resample units with replacement and return one `slope` per model and usable `draw`.

    Each draw samples as many units as the model has. Units are hashed into blocks. Every task
    derives the same per-block sample sizes and then samples within its own block, which is
    equivalent to sampling uniformly from all units.
    """
    cells = regression.cells
    periods = regression.cells.periods
    blocks, n_blocks = group_by_unit_block(regression, cells_per_block)
    block_sizes = defaultdict(lambda: np.zeros(n_blocks, dtype=int))
    for *model, block_id, n in collect_summary(blocks.agg(count_distinct("unit"))):
        block_sizes[tuple(model)][block_id] = n
    floors = regression.identification_floors()

    def resample_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        model, block_id = key[:-1], int(key[-1])
        size = block_sizes[model][block_id]
        n_units = block_sizes[model].sum()
        shared_rng, block_rng = (
            np.random.default_rng([seed, stream]) for stream in (0, block_id + 1)
        )
        sample_sizes = shared_rng.multinomial(
            n_units, block_sizes[model] / n_units, n_draws
        )
        sums = block_rng.multinomial(
            sample_sizes[:, block_id], [1 / size] * size
        ) @ unit_sufficient_statistics(block, periods)
        batch_starts = range(0, n_draws, _DRAWS_PER_BATCH)
        return pd.DataFrame(
            [(*model, i, sums[i : i + _DRAWS_PER_BATCH].ravel()) for i in batch_starts]
        )

    def solve_batch(key: tuple, partial_sums: pd.DataFrame) -> pd.DataFrame:
        model, first_draw = key[:-1], int(key[-1])
        slopes = Refits(partial_sums["sums"].sum(), len(periods), floors[model]).slope
        return pd.DataFrame([(*model, *pair) for pair in enumerate(slopes, first_draw)])

    return (
        blocks.applyInPandas(
            resample_block, cells.model_schema("first_draw int, sums array<double>")
        )
        .groupBy(*cells.by, "first_draw")
        .applyInPandas(solve_batch, cells.model_schema("draw int, slope double"))
        .where("slope IS NOT NULL")
    )


def permutation_slopes(
    regression: Regression, exposure: str, timing: str, n_draws: int, seed: int = 0
) -> DataFrame:
    """Permute `exposure` across units and return one `slope` per model and `draw`.

    The regressor is `exposure` times `timing`. Unidentified slopes are reported as 0. Each draw
    ranks one row per unit, so the cost scales with units and draws but not with records.
    """
    cells = regression.cells
    by = list(cells.by)
    dummies = period_dummies(cells.periods).values()
    unit_stats = materialize(
        demean(cells.frame, {"_timing": timing}, cells.over("unit"))
        .groupBy(*by, "unit")
        .agg(
            F.max(exposure).alias("value"),
            expr("sum(w * _timing * _timing) AS xx"),
            expr("sum(w * _timing * y_within) AS xy"),
            sum_as_vector(f"w * _timing * {dummy}" for dummy in dummies).alias("loads"),
        )
        .withColumn("seat", row_number().over(Window.partitionBy(*by).orderBy("unit")))
    )

    # Shuffle only one copy of the units per bucket of draws (`lane`), then explode its draws.
    n_buckets = min(
        unit_stats.sparkSession.sparkContext.defaultParallelism * 4, n_draws
    )
    sort_key = xxhash64(lit(seed), "draw", "seat")
    permutation_window = Window.partitionBy("draw", "lane", *by).orderBy(sort_key)
    permuted = (
        unit_stats.select(
            *by, "seat", "value", expr(f"explode(sequence(0, {n_buckets - 1})) AS lane")
        )
        .repartition(n_buckets, "lane", *by)
        .withColumn(
            "draw", expr(f"explode(sequence(lane, {n_draws - 1}, {n_buckets}))")
        )
        .withColumn("seat", row_number().over(permutation_window))
    )
    joined = lookup_join(permuted, unit_stats.drop("unit", "value"), [*by, "seat"])
    sums = joined.groupBy(*by, "lane", "draw").agg(
        expr("sum(value * value * xx) AS xx"),
        expr("sum(value * xy) AS xy"),
        sum_as_vector(f"value * loads[{i}]" for i in range(len(dummies))).alias(
            "loads"
        ),
    )

    floors = regression.identification_floors()
    period_inverses = cells.model_table(
        [
            (*m, regression.moments[m].period_inverse.tolist(), floor)
            for m, floor in floors.items()
        ],
        "inverse array<array<double>>, floor double",
    )
    explained_xx = dot(transform("inverse", lambda row: dot(row, "loads")), "loads")
    slope = when(col("xx") > col("floor"), col("xy") / col("xx")).otherwise(0.0)
    return (
        sums.join(broadcast(period_inverses), by)
        .withColumn("xx", col("xx") - explained_xx)
        .select(*by, "draw", slope.alias("slope"))
    )
