"""Exact edit-distance join that only compares strings sharing a segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, levenshtein


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with equal `on` keys and a text edit distance within `max_edits`.

    Each right-side string is split into `max_edits + 1` segments. In any match, at least one stays
    intact and near its original position, which reduces the search to an equi-join on segments (Li,
    Deng, Wang and Feng, 2011). The result has the columns of both sides plus `edit_distance`.
    """

    def segment_key(text_col: str, length: str, index: int, shift: int) -> Column:
        start, end = (
            f"({length}) * {n} DIV {max_edits + 1}" for n in (index, index + 1)
        )
        return expr(
            f"struct({length} AS length, {index} AS number,"
            f" substring({text_col}, int({start} + {shift} + 1), int({end} - {start})) AS text)"
        )

    indices = range(max_edits + 1)
    offsets = range(-max_edits, max_edits + 1)
    right_keys = [
        segment_key(right_col, f"length({right_col})", index, 0) for index in indices
    ]
    # Edits before a segment shift it; edits after it account for the remaining length difference.
    left_keys = [
        segment_key(left_col, f"length({left_col}) - ({length_diff})", index, shift)
        for index in indices
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    candidates = left.withColumn("_piece", explode(array(*left_keys))).join(
        right.withColumn("_piece", explode(array(*right_keys))), [*on, "_piece"]
    )
    scored = candidates.withColumn("edit_distance", levenshtein(left_col, right_col))
    return scored.where(col("edit_distance") <= max_edits).drop("_piece").distinct()
