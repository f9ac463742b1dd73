"""The rarest-first prefixes of sets, from exact counts of their elements over all sets.

A join of every element to a table of counts would shuffle a row per element three times over.
Instead, the sets are dealt into blocks. A block asks for each of its distinct elements once, in
packed arrays, and gets the counts back in the same order. So an element that every set has costs
one request per block, and no task grows with the data.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from wattpanel.llm.text import (
    to_list_array,
    pack_binary,
    concat_ranges,
    run_starts,
    unpack_binary,
)

ELEMENTS_PER_BLOCK = 500_000


def with_prefixes(
    sets: DataFrame,
    n_elements: int,
    threshold: Fraction,
    keep_shingles: bool = True,
    per_block: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Add `n_private` and `prefix` to stored `sets` (node, size, shingles) of `n_elements` in all.

    Two sets that reach `threshold` share one of the first `size * (1 - threshold) + 1` elements of
    each. Private elements, which no other set has, come first and can match nothing. They are left
    out of `prefix`, so it is empty for a set without a partner.
    """
    blocks = n_elements // per_block + 1

    def one_task_each(rows: DataFrame, number: str) -> GroupedData:
        return rows.repartitionById(blocks, number).groupBy(number)

    block = pmod(xxhash64("node"), blocks).cast("int")
    dealt = one_task_each(sets.withColumn("block", block), "block")
    requests = dealt.applyInArrow(
        lambda key, rows: _build_count_requests(key[0], rows, buckets=blocks),
        "block int, bucket int, elements binary, counts binary",
    )
    replies = one_task_each(requests, "bucket").applyInArrow(
        _build_count_responses, "asker int, bucket int, counts binary"
    )
    kept = (sets if keep_shingles else sets.drop("shingles")).schema

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        added = _compute_prefixes(
            block, unpack_binary(answers.sort_by("bucket")["counts"], "<u4"), threshold
        )
        return pa.table({name: block[name] for name in kept.names} | added)

    schema = StructType(
        [*kept, *StructType.fromDDL("n_private bigint, prefix array<bigint>")]
    )
    return dealt.cogroup(one_task_each(replies, "asker")).applyInArrow(cut, schema)


def prefix_length(size, threshold: Fraction):
    """For a column or an array of sizes: one more than the elements that a partner may lack."""
    spare = size * (threshold.denominator - threshold.numerator)
    return (spare - spare % threshold.denominator) / threshold.denominator + 1


def _flatten_shingles(block: pa.Table) -> np.ndarray:
    return pc.list_flatten(block["shingles"]).to_numpy().view(np.uint64)


def _unique_with_counts(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = np.sort(elements)
    firsts = run_starts(ordered)
    return ordered[firsts], np.diff(firsts, append=len(ordered)).astype("<u4")


def _build_count_requests(number: pa.Scalar, block: pa.Table, buckets: int) -> pa.Table:
    """One request per bucket. Buckets are ranges, so replies line up with the sorted elements."""
    elements, counts = _unique_with_counts(_flatten_shingles(block))
    bucket = ((elements >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )
    starts = run_starts(bucket)
    return pa.table(
        {
            "block": pa.repeat(number, len(starts)),
            "bucket": bucket[starts],
            "elements": pack_binary(elements, starts),
            "counts": pack_binary(counts, starts),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    element = pd.factorize(unpack_binary(requests["elements"], "<u8"))[0]
    totals = np.minimum(
        np.bincount(element, unpack_binary(requests["counts"], "<u4")), 2**32 - 1
    )
    sizes = pc.binary_length(requests["counts"]).to_numpy() // 4
    counts = pack_binary(totals.astype("<u4")[element], np.cumsum(sizes) - sizes)
    return pa.table(
        {"asker": requests["block"], "bucket": requests["bucket"], "counts": counts}
    )


def _compute_prefixes(block: pa.Table, totals: np.ndarray, threshold: Fraction) -> dict:
    elements = _flatten_shingles(block)
    place = pd.Index(_unique_with_counts(elements)[0][totals > 1]).get_indexer(elements)
    owner = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["shingles"]).to_numpy()
    )
    n_private = np.bincount(owner[place < 0], minlength=len(block))
    room = (
        prefix_length(block["size"].to_numpy(), threshold).astype(np.int64) - n_private
    )

    # Each set is sorted already, so a stable sort breaks ties in all of them alike.
    shared = np.flatnonzero((place >= 0) & (room > 0)[owner])
    frequency = totals[totals > 1][place[shared]]
    shared = shared[np.argsort(owner[shared] << 32 | frequency, kind="stable")]
    n_shared = np.bincount(owner[shared], minlength=len(block))
    lengths = np.clip(room, 0, n_shared)
    prefix = elements[shared[concat_ranges(np.cumsum(n_shared) - n_shared, lengths)]]
    return {
        "n_private": n_private,
        "prefix": to_list_array(prefix.view(np.int64), lengths),
    }
