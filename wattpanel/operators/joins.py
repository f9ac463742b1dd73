"""Left joins of a fact table to a lookup table, validated and audited."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wattpanel.operators.columns import column, rename, require_columns
from wattpanel.operators.sizing import estimated_bytes, row_bytes
from wattpanel.scratch import ScratchTable, materialize

BROADCAST_SETTING = "spark.wattpanel.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Size estimates are based on compressed files, so require this safety factor below the limit.
_ESTIMATE_MARGIN = 64
_HOT_KEY_SAMPLE = 0.01
_HOT_KEY_ROWS = 1000
_MAX_HOT_KEYS = 500
# Sorting this many filings takes about 300 MB, which fits in one task without spilling.
_ROWS_PER_TASK = 1_500_000


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has duplicates of a key that must be unique."""


class KeyCounts(NamedTuple):
    """Materialized row counts per key. Null keys count toward `n_rows` but not `n_keys`."""

    frame: DataFrame
    n_rows: int
    n_keys: int


def count_keys(facts: DataFrame, key: str) -> KeyCounts:
    """Count fact rows by `key` in a single pass, for reuse in reports and `lookup_join`."""
    counts = ScratchTable(
        facts.groupBy(key).count(), n_rows=F.sum("count"), n_keys=count(key)
    )
    return KeyCounts(
        counts.frame, counts.metrics["n_rows"] or 0, counts.metrics["n_keys"]
    )


def materialize_lookup(table: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Materialize `table`, measuring its `table_bytes` for `lookup_join` during the write."""
    # Account for the key copies and indicator column that the join may add to each row.
    size = F.sum(row_bytes(table.select("*", *keys, lit(True)).schema))
    observation = Observation()
    materialized_df = materialize(table.observe(observation, size.alias("size")))
    return materialized_df, observation.get["size"] or 0


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count, `n_rows`, ignoring keys that contain nulls."""
    counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("n_rows"))
    )
    return counts_df.where("n_rows > 1")


def require_unique(
    df: DataFrame, keys: Sequence[str], table: str = "the lookup"
) -> DataFrame:
    """Return `df`, or raise if any fully non-null key is duplicated, even one no join uses."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise DuplicateKeyError(f"{duplicate.n_rows} rows of {table} have {key}")
    return df


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    *,
    suffix: str = "_right",
    indicator: str | None = None,
    unique: bool = False,
    null_safe: bool = False,
    fixed_inputs: Sequence[DataFrame] = (),
    table_bytes: int | None = None,
    aggregated: bool = False,
    profile: DataFrame | None = None,
    key_counts: KeyCounts | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Left join `facts` to `table`. All fact rows are kept, and duplicate lookup keys fan out.

    The table is broadcast if its measured, uncompressed size and the session config allow it.
    Otherwise both sides are shuffled, with the hot keys of `facts` salted across all partitions.

    Args:
        on: Join keys common to both sides, or `{fact key: table key}`. A table key whose name
            differs from its fact key is kept in the result.
        suffix: Appended to table columns whose names collide with `facts`, ignoring case.
        indicator: Name of a boolean output column that flags matched rows.
        unique: Fail fast if the table has duplicate keys.
        null_safe: Let null keys match each other.
        fixed_inputs: Reference tables that do not grow with the data and whose combined size is
            at least that of `table`. If their files are small enough, `table` is not measured.
        table_bytes: Size returned by `materialize_lookup`. Avoids materializing the table again.
        aggregated: Whether `facts` is already aggregated to a few rows per key. This rules out
            skew, so the extra pass for hot key detection is skipped.
        profile: A static table with a key distribution similar to `facts`, used to detect hot
            keys. Required for streaming input.
        key_counts: The result of `count_keys` on `facts`, if the caller already needs it. Avoids
            scanning the facts for hot keys.
        clustered: Shuffle even if the table is small, so that the output is clustered by key.
            Useful when writing the result, as the added columns then compress very well.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    require_columns(facts, keys, "the facts")
    require_columns(table, keys.values(), "the lookup")
    if unique:
        require_unique(table, list(keys.values()))

    if indicator:
        facts, table = facts.drop(indicator), table.withColumn(indicator, lit(True))
    aliases = [f"_key_{i}" for i in range(len(keys))]
    table = table.withColumns(dict(zip(aliases, map(column, keys.values()))))
    table = table.drop(*[name for name in keys if keys[name] == name])
    fact_columns = {name.lower() for name in facts.columns}
    table = rename(
        table, lambda name: name + suffix if name.lower() in fact_columns else name
    )

    left_keys = [column(name) for name in keys]
    right_keys = [col(alias) for alias in aliases]
    predicates = [
        a.eqNullSafe(b) if null_safe else a == b for a, b in zip(left_keys, right_keys)
    ]
    condition = reduce(operator.and_, predicates)
    table, can_broadcast = (
        (table, False)
        if clustered
        else _check_broadcastable(table, fixed_inputs, table_bytes)
    )
    if can_broadcast:
        joined_df = facts.join(broadcast(table), condition, "left")
    elif aggregated:
        joined_df = facts.join(table.hint("merge"), condition, "left")
    else:
        joined_df = _salted_join(
            facts,
            table,
            left_keys,
            right_keys,
            condition,
            "left",
            profile,
            null_safe,
            key_counts,
        )
    joined_df = joined_df.drop(*aliases)
    return (
        joined_df.withColumn(indicator, col(indicator).isNotNull())
        if indicator
        else joined_df
    )


def find_unmatched(
    facts: DataFrame, table: DataFrame, on: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Return the fact rows that `lookup_join` leaves unmatched, including duplicates."""
    keys_df = table.select(*(on.values() if isinstance(on, Mapping) else on)).distinct()
    flagged_df = lookup_join(facts, keys_df, on, indicator="_found")
    return flagged_df.where("NOT _found").select(*map(column, facts.columns))


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `facts` to a table that grows with the data, salting hot fact keys.

    Detecting hot keys takes an extra scan. If `facts` is expensive to compute, pass a
    materialized table with the same keys as `profile`.
    """
    aliases = {name: f"_key_{i}" for i, name in enumerate(keys)}
    left_keys = [column(name) for name in keys]
    right_keys = [col(alias) for alias in aliases.values()]
    condition = reduce(operator.and_, map(operator.eq, left_keys, right_keys))
    joined_df = _salted_join(
        facts, rename(table, aliases), left_keys, right_keys, condition, how, profile
    )
    return joined_df.drop(*aliases.values())


def _check_broadcastable(
    table: DataFrame, fixed_inputs: Sequence[DataFrame], table_bytes: int | None
) -> tuple[DataFrame, bool]:
    """Return `(table, can_broadcast)`. A table of unknown size is materialized to measure it."""
    conf = table.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return table, False
    limit = int(conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    if table_bytes is not None:
        return table, table_bytes <= limit
    if (
        fixed_inputs
        and sum(map(estimated_bytes, fixed_inputs)) * _ESTIMATE_MARGIN < limit
    ):
        return table, True
    scratch_table = ScratchTable(table, size=F.sum(row_bytes(table.schema)))
    return scratch_table.frame, (scratch_table.metrics["size"] or 0) <= limit


def _detect_hot_keys(
    keys: DataFrame, key_counts: KeyCounts | None = None
) -> tuple[list[int], float]:
    """Return the hashes of the hot keys and the approximate total row count.

    If `key_counts` is provided, `keys` is not scanned.
    """
    key_hash = xxhash64(*map(column, keys.columns)).alias("key")

    def get_top_keys(counts_df: DataFrame, min_count: float, limit: int) -> dict:
        frequent_df = counts_df.where(col("count") >= min_count)
        return dict(frequent_df.orderBy(desc("count"), "key").take(limit))

    if key_counts:
        counts = get_top_keys(
            key_counts.frame.select(key_hash, "count"), _HOT_KEY_ROWS, _MAX_HOT_KEYS
        )
        return list(counts), key_counts.n_rows
    sample_counts_df = (
        keys.sample(_HOT_KEY_SAMPLE, seed=0).select(key_hash).rollup("key").count()
    )
    counts = get_top_keys(
        sample_counts_df, _HOT_KEY_ROWS * _HOT_KEY_SAMPLE, _MAX_HOT_KEYS + 1
    )
    # Hashes are never null, so the null key is the rollup's grand total.
    n_rows = counts.pop(None, 0) / _HOT_KEY_SAMPLE
    return list(counts), n_rows


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    left_keys: list[Column],
    right_keys: list[Column],
    condition: Column,
    how: str = "left",
    profile: DataFrame | None = None,
    null_safe: bool = False,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their fact rows across all partitions.

    The salt comes from the input partition ID, which splits even identical rows and is stable
    across task retries. Large inputs get more partitions than the session default to avoid
    spilling during the sort. Sampling only determines the partition count and which keys to
    salt; it does not affect the result.
    """
    shuffle_partitions = int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_types = [field.dataType for field in facts.select(*left_keys).schema]
    left_hash = xxhash64(*left_keys)
    right_hash = xxhash64(
        *[key.try_cast(dtype) for key, dtype in zip(right_keys, key_types)]
    )
    hot_hashes, n_rows = _detect_hot_keys(
        (profile or facts).select(*left_keys), key_counts
    )
    # Keep the default partition count with a profile, which does not give the fact row count, or
    # with cast or null-safe keys, for which Spark would shuffle a second time.
    types_match = key_types == [
        field.dataType for field in table.select(*right_keys).schema
    ]
    can_repartition = profile is None and types_match and not null_safe
    n_salts = (
        max(shuffle_partitions, math.ceil(n_rows / _ROWS_PER_TASK))
        if can_repartition
        else shuffle_partitions
    )

    salt = when(left_hash.isin(hot_hashes), spark_partition_id() % n_salts).otherwise(0)
    max_salt = when(right_hash.isin(hot_hashes), n_salts - 1).otherwise(0)
    salted_df = facts.withColumn("_salt", salt)
    replicated_df = table.withColumn("_copy", explode(sequence(lit(0), max_salt)))
    if n_salts > shuffle_partitions:
        salted_df = salted_df.repartition(n_salts, *left_keys, "_salt")
        replicated_df = replicated_df.repartition(n_salts, *right_keys, "_copy")
    condition = condition & (col("_salt") == col("_copy"))
    return salted_df.join(replicated_df.hint("merge"), condition, how).drop(
        "_salt", "_copy"
    )
