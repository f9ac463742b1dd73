"""Mix a corpus to target weights by iterative proportional fitting, using only DataFrame APIs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from wattpanel.llm.expressions import keyword_topic, let, uniform, words
from wattpanel.operators.columns import column
from wattpanel.operators.joins import lookup_join
from wattpanel.scratch import ScratchTable

# Either explicit weights per value, or an exponent applied to the observed proportions: 1 preserves
# them and 0 makes them uniform.
Target = Mapping[str | None, float] | float
TARGETS: Mapping[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.9}

_CELLS_PER_TASK = 1_000_000
_MAX_BROADCAST_LEVELS = 100_000
_log = logging.getLogger(__name__)


def with_tokens_and_topic(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `n_tokens` (the word count) and a keyword-based `topic`, for corpora that lack them."""
    features = let(
        words(column(text)),
        lambda tokens: struct(
            size(tokens).alias("n_tokens"), keyword_topic(tokens).alias("topic")
        ),
    )
    return docs.drop("n_tokens", "topic").select("*", inline(array(features)))


def mix_corpus(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    budget: float = 0.5,
    seed: int = 0,
    token_count_col: str = "n_tokens",
) -> DataFrame:
    """Add each document's calibrated sampling `rate` and its number of `copies` in the mixture.

    In expectation, the copies total `budget` times the tokens in `docs` and match the distribution
    of each column in `targets`. A rate below 1 is the sampling probability. Above 1, the document
    is upsampled, and the fractional part is the probability of one extra copy. Sampling uses a hash
    of `doc_id` and `seed`, so it is deterministic regardless of partitioning or retries.

    Nulls in target columns form their own category. Documents with a zero or null token count have
    zero weight and get no copies; long documents are not capped. Duplicate rows each count, and
    rows with equal or null ids get the same random draw. Existing `rate` and `copies` columns are
    overwritten and other columns are preserved. Empty input gives empty output.
    """
    weight = greatest(column(token_count_col), lit(0))
    levels = [
        column(name).cast("string").alias(f"level_{i}")
        for i, name in enumerate(targets)
    ]
    keyed = docs.select(struct("*").alias("doc"), *levels, weight.alias("n"))
    keys = keyed.columns[1:-1]
    cells = keyed.groupBy(*keys).agg(F.sum("n").alias("tokens"))
    raked = rake(cells, dict(zip(keys, targets.values())), budget)
    with_rates = lookup_join(
        keyed, raked.selectExpr(*keys, "weight / tokens AS rate"), keys, null_safe=True
    )
    rate = coalesce(when(col("n") > 0, col("rate")), lit(0.0))
    copies = floor(rate + uniform(col("doc.doc_id"), lit(seed)))
    output_doc = col("doc").withField("rate", rate).withField("copies", copies)
    return with_rates.select(output_doc.alias("doc")).select("doc.*")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_corpus` into one row per copy, with a 1-based `copy` index."""
    sampled = mixed.where("copies > 0")
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    budget: float = 1.0,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> DataFrame:
    """Return the cells with positive `tokens`, each with a `weight` fitted to the target marginals.

    Each iteration rescales the weights to every marginal in turn, until no relative change exceeds
    `tolerance`. The cells are never collected to the driver, so their number is not limited.
    Explicit weights are normalized over the observed values; unlisted values get zero weight.
    If the targets conflict, a warning is logged and the last marginal is matched exactly.
    """
    scratch = ScratchTable(
        cells.where("tokens > 0"), total=F.sum("tokens"), size=count("*")
    )
    total = budget * (scratch.metrics["total"] or 0)
    # The session's partition count is sized for documents, and there are far fewer cells.
    n_partitions = scratch.metrics["size"] // _CELLS_PER_TASK + 1
    cells = scratch.frame.coalesce(n_partitions).withColumn(
        "weight", col("tokens") * float(budget)
    )
    marginals = [
        _Marginal(cells, name, target, total, n_partitions)
        for name, target in targets.items()
    ]

    for _ in range(max_iterations):
        cells = cells.withColumns({"error": lit(0.0), "before": col("weight")})
        for marginal in marginals:
            cells = marginal.fit(cells)
        total_change = F.sum(F.abs(F.expr("weight - before")))
        previous = scratch
        scratch = ScratchTable(cells, error=F.max("error"), moved=total_change)
        previous.discard()
        cells, error = (
            scratch.frame.coalesce(n_partitions),
            scratch.metrics["error"] or 0.0,
        )
        if error <= tolerance or scratch.metrics["moved"] <= total * tolerance**2:
            break
    if error > tolerance:
        _log.warning(
            "The targets cannot all be met: a marginal is off by %.2g%%", 100 * error
        )
    return cells.select(*targets, "tokens", "weight")


class _Marginal:
    """The target token count for each value of one column."""

    def __init__(
        self,
        cells: DataFrame,
        name: str,
        target: Target,
        total: float,
        n_partitions: int,
    ):
        self._level = column(name)
        self._tasks = n_partitions
        levels = cells.groupBy(self._level.alias("level")).agg(
            F.sum("tokens").alias("tokens")
        )
        scratch = ScratchTable(
            levels.select("level", _preference(target)),
            sum=F.sum("preference"),
            size=count("*"),
        )
        target_tokens = col("preference") * (total / (scratch.metrics["sum"] or 1))
        self._goals = scratch.frame.select(
            "level", target_tokens.alias("goal"), lit(0.0).alias("weight")
        )
        self._strategy = (
            "broadcast" if scratch.metrics["size"] <= _MAX_BROADCAST_LEVELS else "merge"
        )

    def fit(self, cells: DataFrame) -> DataFrame:
        """Rescale the weights to the targets, tracking the largest relative change in `error`."""
        combined = self._goals.union(cells.select(self._level, lit(0.0), "weight"))
        factor = coalesce(try_divide(F.sum("goal"), F.sum("weight")), lit(1.0))
        factors = (
            combined.coalesce(self._tasks).groupBy("level").agg(factor.alias("factor"))
        )
        scaled = cells.join(
            factors.hint(self._strategy), self._level.eqNullSafe(col("level"))
        )
        updates = {
            "weight": "weight * factor",
            "error": "greatest(error, abs(factor - 1))",
        }
        scaled = scaled.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )
        return scaled.drop("level", "factor")


def _preference(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("tokens", target).alias("preference")
    weights = [
        when(col("level").eqNullSafe(level), float(w)) for level, w in target.items()
    ]
    return coalesce(*weights, lit(0.0)).alias("preference")
