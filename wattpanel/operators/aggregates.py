"""Aggregations for summarising tables and auditing joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
)

from wattpanel.functions.numbers import finite
from wattpanel.functions.text import as_column


def total(col: Column | str) -> Column:
    """Sum `col`, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(col), lit(0))


def distinct_count(col: Column | str, count_null: bool = False) -> Column:
    """Return the exact distinct count, including null as a value if `count_null` is set."""
    return count_distinct(struct(col) if count_null else col)


def null_fraction(col: Column | str) -> Column:
    """Return the fraction of rows where `col` is null, or null if there are no rows."""
    return avg(as_column(col).isNull().cast("double"))


def match_metrics(is_matched: Column | str) -> dict[str, Column]:
    """Return the matched count, row count and match rate from a lookup join's indicator column."""
    return {
        "n_matched": count_if(is_matched),
        "n_rows": count("*"),
        "match_rate": try_divide(count_if(is_matched), count("*")),
    }


def aggregate_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `sums` and `maxima` per group, each given as `{output_column: source_column}`.

    Null, NaN and infinite values are ignored. With no valid values, sums are 0 and maxima are null.
    """
    return df.groupBy(*group_cols).agg(
        *extra_aggs,
        *[total(finite(source)).alias(name) for name, source in sums.items()],
        *[F.max(finite(source)).alias(name) for name, source in maxima.items()],
    )
