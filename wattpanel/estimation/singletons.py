"""Removal of singletons: records that are the only member of a fixed-effect group.

A singleton is fitted perfectly and carries no information about a slope, but it would count as an
observation and understate the standard errors (Correia, 2015).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    spark_partition_id,
)

from wattpanel.estimation.cells import Cells, factorize_keys
from wattpanel.operators.joins import lookup_join
from wattpanel.scratch import ScratchTable

ROWS_PER_BLOCK = 1_000_000


def without_lone_units(cells: Cells) -> Cells:
    """Drop the units that have a single record."""
    with_sizes = cells.by_unit().with_columns(
        _size=expr(f"sum(n) {cells.over('unit')}")
    )
    return with_sizes.where("_size > 1").drop("_size")


def without_singletons(cells: Cells) -> Cells:
    """Iteratively drop unit and period singletons until none remain, and remove empty periods."""
    keys, remaining = [*cells.by, "period"], cells
    while True:
        filtered = without_lone_units(remaining)
        period_counts = ScratchTable(
            filtered.frame.groupBy(*keys).agg(F.sum("n").alias("n")),
            lone=count_if(col("n") == 1),
            periods=collect_set(expr("IF(n > 1, period, NULL)")),
        )
        if not period_counts.metrics["lone"]:
            return replace(
                filtered,
                periods=tuple(sorted(period_counts.metrics["periods"])),
                thin=False,
            )
        # Safe to broadcast: one row per model and period is far smaller than their linear system.
        valid_periods = broadcast(period_counts.frame.where("n > 1"))
        remaining = replace(
            cells, frame=cells.frame.join(valid_periods, keys, "left_semi")
        )


def find_singletons(
    counts: DataFrame,
    effects: Sequence[Sequence[str]],
    count_col: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the keys of the singletons to drop, for fixed `effects` of any cardinality.

    `counts` is a materialized table of record counts per key combination. Each round drops every
    record that is a singleton at the start of that round, and `pass_no` gives the round number.

    Rows are range-partitioned into blocks of bounded size, and each block is pruned independently.
    The result is exact up to the first round in which a group spanning blocks loses a record, and
    the next iteration resumes from there. Rows that a block proves can never be dropped are
    filtered out, so later iterations read only the remaining candidates.
    """
    keys = list(dict.fromkeys(itertools.chain(*effects)))
    range_keys = list(dict.fromkeys(itertools.chain(*reversed(effects))))
    held_cols = [f"held_{i}" for i in range(len(effects))]
    has_multiple_records = col(count_col) > 1
    rows = counts.select(
        *keys, *[has_multiple_records.alias(name) for name in ("safe", *held_cols)]
    )
    n_rows = counts.count()
    completed_rounds = 0
    singleton_dfs = []
    while True:
        partitioned = rows.where("NOT safe").repartitionByRange(
            n_rows // rows_per_block + 1, *range_keys
        )
        blocks = ScratchTable(partitioned.withColumn("block", spark_partition_id()))
        pruned = ScratchTable(
            _prune_blocks(blocks.frame, rows.where("safe"), effects),
            horizon=F.min(expr("IF(on_border, round, NULL)")),
            size=count_if(~col("safe")),
        )
        blocks.discard()
        last_exact_round = pruned.metrics["horizon"]
        n_rows = pruned.metrics["size"]
        is_dropped = (
            col("round") <= last_exact_round
            if last_exact_round
            else col("round").isNotNull()
        )
        pass_no = (col("round") + completed_rounds).alias("pass_no")
        singleton_dfs.append(pruned.frame.where(is_dropped).select(*keys, pass_no))
        if not last_exact_round:
            return reduce(DataFrame.union, singleton_dfs)
        rows = pruned.frame.where(~is_dropped.eqNullSafe(True)).select(*rows.columns)
        completed_rounds += last_exact_round


def _prune_blocks(
    rows: DataFrame, safe_rows: DataFrame, effects: Sequence[Sequence[str]]
) -> DataFrame:
    """Label each candidate row with the `round` in which its block drops it, or as `safe`.

    A group is `held` if it contains a safe row, so it can never become a singleton. Only groups
    that are held or span blocks need a lookup; all others can be resolved within their block.
    """
    candidates, effect_ids = rows, range(len(effects))
    all_rows = rows.unionByName(safe_rows, allowMissingColumns=True)
    for i, effect in enumerate(effects):
        group_flags = all_rows.groupBy(*effect).agg(
            expr(f"bool_or(safe OR held_{i}) AS held_{i}"),
            expr(f"min(block) != max(block) AS split_{i}"),
        )
        group_flags = group_flags.where(
            f"split_{i} IS NOT NULL AND (held_{i} OR split_{i})"
        )
        non_null_rows = candidates.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in effect)
        )
        flagged = lookup_join(
            non_null_rows.drop(f"held_{i}"), group_flags, effect, profile=rows
        )
        candidates = flagged.fillna(False, [f"held_{i}", f"split_{i}"])
    on_border = expr(" OR ".join(f"split_{i} AND NOT held_{i}" for i in effect_ids))
    candidates = candidates.withColumns(
        {"on_border": on_border, "round": lit(None).cast("int")}
    )
    schema = candidates.select(
        *rows.drop("block").columns, "on_border", "round"
    ).schema.toNullable()

    def prune_block(block: pa.Table) -> pa.Table:
        groups = [factorize_keys(block, effect) for effect in effects]
        is_protected = np.array([block[f"held_{i}"].to_numpy() for i in effect_ids])
        spans_blocks = np.array([block[f"split_{i}"].to_numpy() for i in effect_ids])
        rounds = _compute_drop_rounds(groups, is_protected | spans_blocks)
        updates = {
            "round": pa.array(rounds, mask=rounds == 0),
            "safe": _compute_drop_rounds(groups, is_protected) == 0,
        }
        return pa.table({name: updates.get(name, block[name]) for name in schema.names})

    return candidates.groupBy("block").applyInArrow(prune_block, schema)


def _compute_drop_rounds(
    groups: list[np.ndarray], is_protected: np.ndarray
) -> np.ndarray:
    """Return the round in which each row is dropped, or 0 if it is kept. A round's cost scales with
    the rows it drops, because a singleton group's sum of row indices identifies its only row.
    """
    row_ids = np.arange(is_protected.shape[1])
    sizes = [
        np.bincount(group) + 2 * (np.bincount(group, mask) > 0)
        for group, mask in zip(groups, is_protected)
    ]
    id_sums = [np.bincount(group, row_ids).astype(np.int64) for group in groups]
    rounds, frontier = np.zeros(len(row_ids), dtype=np.int32), row_ids
    for round_no in itertools.count(1):
        singletons = [
            s[g[frontier]][n[g[frontier]] == 1]
            for g, n, s in zip(groups, sizes, id_sums)
        ]
        frontier = np.unique(np.concatenate(singletons))
        if not len(frontier):
            return rounds
        rounds[frontier] = round_no
        for group, size, id_sum in zip(groups, sizes, id_sums):
            np.subtract.at(size, group[frontier], 1)
            np.subtract.at(id_sum, group[frontier], frontier)
