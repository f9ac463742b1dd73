"""Running totals and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from wattpanel.operators.joins import lookup_join
from wattpanel.scratch import materialize


def running_totals(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative sum (`running`) and total (`overall`) of `value_col` within each group.

    Rows are range-partitioned. Each partition is summed independently, then offset by the totals
    of the preceding partitions. Rows that tie on `order` get the same running total.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    keys = [*group_by, "_range"]
    # This window runs over one aggregated row per range partition, not over the input rows.
    range_window = Window.partitionBy(*group_by).orderBy("_range")
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            (F.sum("_sum").over(range_window) - col("_sum")).alias("_before"),
            F.sum("_sum").over(group_window).alias("overall"),
        )
    )
    local_sum = F.sum(value_col).over(Window.partitionBy(*keys).orderBy(*order))
    joined_df = lookup_join(partitioned_df, offsets_df, keys, null_safe=True)
    return joined_df.withColumn("running", local_sum + col("_before")).drop(
        "_range", "_before"
    )


def exact_quantiles(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a column per quantile in `levels`, given as `{name: p}`.

    `counts_df` has one row per group and distinct non-null value. The quantile at p is linearly
    interpolated at zero-based position `p * (n - 1)` of the sorted values.
    """

    def build_value_at_sql(position: str) -> str:
        return f"min(IF(running > {position}, {value_col}, NULL))"

    def build_quantile_sql(p: float) -> str:
        position = f"{p!r}D * (overall - 1)"
        low = build_value_at_sql(f"floor({position})")
        high = build_value_at_sql(f"ceil({position})")
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    cumulative_df = running_totals(counts_df, group_by, [value_col], count_col)
    return cumulative_df.groupBy(*group_by).agg(
        *[expr(build_quantile_sql(p)).alias(name) for name, p in levels.items()]
    )
