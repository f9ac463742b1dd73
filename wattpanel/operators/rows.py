"""Row filtering, deduplication and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of `columns` are null or empty."""
    return df.where(concat_ws("", *columns) != "")


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`.

    Unlike `dropna`, this allows predicate pushdown and lets Spark rewrite outer joins as inner.
    """
    return reduce(DataFrame.where, [col(name).isNotNull() for name in columns], df)


def drop_sentinel_rows(df: DataFrame, column: str, sentinel: object) -> DataFrame:
    """Drop rows where `column` equals `sentinel`, such as totals. Unlike `!=`, this keeps nulls."""
    return df.where(~col(column).eqNullSafe(sentinel))


def skip_rows(
    df: DataFrame, n: int, position_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Drop the first `n` rows ordered by `position_col`, globally or within each `per` group.

    Positions must be unique within a group. Each task emits only its local top `n` rows per
    group, which avoids sorting the table in a single partition.
    """
    keys = [*per, position_col]
    if per:
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(position_col))
        skipped_df = df.select(*keys, row_number.alias("_number")).where(
            col("_number") <= n
        )
    else:
        skipped_df = df.select(position_col).orderBy(position_col).limit(n)
    return df.join(skipped_df, keys, "left_anti").select(df.columns)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest tuple of `order` columns for each key, with nulls sorting lowest.

    Uses an aggregate rather than a ranking window, so partial aggregation leaves one row per key
    in each task before the shuffle. `aggregates` are computed over all rows of the key.
    """
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*order)).alias("_greatest"), *aggregates
    )
    return grouped_df.select(*keys, "_greatest.*", *grouped_df.columns[len(keys) + 1 :])


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union `dfs`, prepending a `label_col` column with the name of each row's source."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
