"""Treatment variables for a difference-in-differences design."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log1p

from wattpanel.functions.text import as_column


def log_index(score: Column | str) -> Column:
    """Return `ln(1 + score)`, or null if `score` <= -1. A null score counts as zero exposure."""
    return log1p(coalesce(as_column(score), lit(0.0)))


def post_flag(period: Column | str, cutoff: Column | int) -> Column:
    """Return 1 for periods at or after `cutoff`, 0 for earlier ones, and null for a null period."""
    return (as_column(period) >= cutoff).cast("int")
