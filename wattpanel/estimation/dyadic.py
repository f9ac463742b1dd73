"""Dyadic regression, with errors that may be correlated across pairs sharing a unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    regr_sxx,
    regr_sxy,
)

from wattpanel.operators.aggregates import total
from wattpanel.operators.small import create_summary_df
from wattpanel.scratch import ScratchTable


def dyadic_regression(
    observations: DataFrame, outcomes: Sequence[str], term: str
) -> DataFrame:
    """Regress each outcome on `term` with a fixed effect for each pair `(a, b)`.

    Pairs with fewer than two observations are dropped. The dyadic-robust variance sums score
    products over all combinations of pairs that share a unit (Aronow, Samii and Assenova, 2015).
    To avoid enumerating these combinations, it is computed as the sum of each unit's squared
    total score, minus the squared pair scores that would otherwise be double-counted.
    """
    pair_sums = observations.groupBy("a", "b").agg(
        count("*").alias("n"),
        regr_sxx(term, term).alias("xx"),
        *[regr_sxy(name, term).alias(name) for name in outcomes],
    )
    pairs = ScratchTable(
        pair_sums.where("n > 1"),
        n_pairs=count("*"),
        n_varying=count_if(col("xx") > 0),
        **{name: total(name) for name in ("n", "xx", *outcomes)},
    )
    totals = pairs.metrics
    slopes = std_errors = dict.fromkeys(outcomes)
    if totals["n_varying"]:
        slopes = {name: totals[name] / totals["xx"] for name in outcomes}
        scores = {name: col(name) - slope * col("xx") for name, slope in slopes.items()}
        degree = count_if(col("xx") > 0)
        n_adjacent, *variances = (
            pairs.frame.withColumn("unit", explode(array("a", "b")))
            .groupBy("unit")
            .agg(
                (degree * (degree - 1)).alias("touching"),
                *[
                    (F.sum(s) ** 2 - F.sum(s * s) / 2).alias(name)
                    for name, s in scores.items()
                ],
            )
            .agg(*map(F.sum, ("touching", *outcomes)))
            .first()
        )
        # If every two pairs share a unit, the scores cancel and the variance cannot be estimated.
        if n_adjacent < totals["n_varying"] * (totals["n_varying"] - 1):
            std_errors = {
                name: variance**0.5 / totals["xx"] if variance > 0 else None
                for name, variance in zip(outcomes, variances)
            }
    pairs.discard()
    return create_summary_df(
        observations.sparkSession,
        [
            (name, slopes[name], std_errors[name], totals["n_pairs"], totals["n"])
            for name in outcomes
        ],
        "outcome string, coef double, se double, n_pairs bigint, n_obs bigint",
    )
