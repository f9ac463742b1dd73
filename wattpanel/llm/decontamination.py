"""Benchmark decontamination: find exact and near-duplicate benchmark passages in a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from wattpanel.llm.qgrams import SEPARATOR, SPACE, PassageIndex, merge_overlaps
from wattpanel.llm.text import code_points, to_list_array, map_texts
from wattpanel.scratch import ScratchTable

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for leak detection. Texts are lowercased before comparison, and each
    run of non-alphanumeric characters is collapsed to a single space.

    Attributes:
        passage_chars: Sliding window length. The passage at every offset of a benchmark item is
            searched for. A shorter item is treated as a single passage.
        min_chars: Minimum length of an item or word sequence. Shorter ones are ignored because
            they are not evidence of a leak.
        error_rate: Edits allowed per character of a passage.
        q: The q-gram length.
        min_shared: Minimum number of q-grams a match must share with a passage. The edit budget
            of short passages is reduced to guarantee this.
        run_words: An exact match of this many consecutive words also counts as a leak, even if
            it is shorter than a passage.
    """

    passage_chars: int = 100
    min_chars: int = 30
    error_rate: float = 0.1
    q: int = 8
    min_shared: int = 10
    run_words: int = 13

    def __post_init__(self):
        if (
            not self.q
            <= self.q + self.min_shared - 1
            <= self.min_chars
            <= self.passage_chars
        ):
            raise ValueError(
                "The shortest passage must hold min_shared q-grams, and at least one"
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        qgram_bound = (lengths + 1 - self.min_shared) // self.q - 1
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), qgram_bound
        )


class _NormalizedTexts(NamedTuple):
    """Concatenated texts as normalized code points (`chars`). `origins` holds the offset of each
    character and `starts` the start offset of each text, both before normalization."""

    chars: np.ndarray
    origins: np.ndarray
    starts: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 2_000_000,
    text: str = "text",
) -> DataFrame:
    """Add a `leaks` column with the text spans that match a `benchmark` item (item_id, text).

    Each leak has the `item_id`, `start` and `end` offsets in code points, and the minimum `edits`
    over its matching passages. The corpus is never shuffled. The benchmark is sent to the tasks in
    blocks of about `block_chars` passage characters, and each block costs one pass over the corpus.

    Null and empty texts never match on either side, and long texts are not truncated. Duplicate
    documents each get their own leaks. A duplicate item is reported once per id, and null ids are
    preserved. An existing `leaks` column is replaced, and other columns pass through. An empty
    benchmark produces no leaks, and an empty corpus produces an empty result.
    """
    char_map = _normalization_table()
    annotated_df = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    checkpoint = None
    for block_id, block in enumerate(
        _passage_blocks(benchmark, rule, char_map, block_chars)
    ):
        if block_id:
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(annotated_df)
            annotated_df = checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.discard()
        annotated_df = annotated_df.withColumn(
            "leaks", concat("leaks", _search_passage_block(block, rule, char_map, text))
        )
    return annotated_df.withColumn("leaks", sort_array("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` finds a leak, preserving all columns."""
    nested_df = docs.select(struct("*").alias("doc"), options.get("text", "text"))
    return (
        find_leaks(nested_df, benchmark, **options)
        .where("size(leaks) = 0")
        .select("doc.*")
    )


def _normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps the rest to a space.
    Unicode planes beyond the first four contain no letters and are clipped to the last entry.
    """
    all_chars = map(chr, range(4 * 2**16))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else SPACE for c in all_chars],
        dtype=np.uint32,
    )


def _normalize_texts(
    texts: pa.Array, char_map: np.ndarray, padding: int
) -> _NormalizedTexts:
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths + padding)
    chars = char_map.take(
        code_points((" " * padding).join([*texts.to_pylist(), ""])), mode="clip"
    )
    chars[ends[:, None] - 1 - np.arange(padding)] = SEPARATOR
    is_space = chars == SPACE
    origins = np.flatnonzero(~(is_space & np.append(False, is_space[:-1])))
    return _NormalizedTexts(chars[origins], origins, ends - lengths - padding)


def _passage_blocks(
    benchmark: DataFrame, rule: LeakRule, char_map: np.ndarray, block_chars: int
) -> Iterator[pa.Table]:
    """Yield hash-partitioned tables of `item_id` and normalized `passage`, each with about
    `block_chars` characters.

    Long items are split into chunks that overlap by `rule.passage_chars`, so every window is
    fully contained in a chunk.
    """

    def split_item(item: str) -> list[str]:
        window = rule.passage_chars
        starts = range(0, max(len(item) - window, 1), 4 * window)
        return [
            item[start : start + 5 * window]
            for start in starts
            if len(item) >= rule.min_chars
        ]

    def extract_passages(items: pa.Array) -> list[list[str]]:
        normalized = (
            _normalize_texts(items, char_map, 1).chars.tobytes().decode("utf-32-le")
        )
        return [
            split_item(item.strip()) for item in normalized.split(chr(SEPARATOR))[:-1]
        ]

    exploded = posexplode(map_texts(extract_passages, "text", "array<string>")).alias(
        "number", "passage"
    )
    # Keep an item's passages in the same block, unless the item is very long.
    passages_df = benchmark.select(
        "item_id", xxhash64("text").alias("item"), exploded
    ).selectExpr(
        "bigint(item_id) AS item_id", "passage", "xxhash64(item, number DIV 200) AS lot"
    )
    scratch = ScratchTable(passages_df.distinct(), size=F.sum(length("passage")))
    n_blocks = math.ceil((scratch.metrics["size"] or 0) / block_chars)
    for block_id in range(n_blocks):
        block_df = scratch.frame.where(
            pmod(xxhash64("item_id", "lot"), n_blocks) == block_id
        )
        if table := block_df.toArrow():
            yield table
    scratch.discard()


def _search_passage_block(
    block: pa.Table, rule: LeakRule, char_map: np.ndarray, text: str
) -> Column:
    lengths = pc.utf8_length(block["passage"]).to_numpy().astype(np.int64)
    chars = code_points("".join(block["passage"].to_pylist()))
    starts = np.cumsum(lengths) - lengths
    edit_budgets = rule.budgets(np.minimum(lengths, rule.passage_chars))
    index = PassageIndex(
        chars,
        starts,
        lengths,
        edit_budgets,
        rule.q,
        rule.passage_chars,
        rule.run_words,
        rule.min_chars,
    )
    item_ids = (
        block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )

    def search(texts: pa.Array) -> pa.Array:
        # Matches can extend into the padding from both sides, so make it too wide for them to meet.
        normalized = _normalize_texts(texts, char_map, 2 * int(edit_budgets.max()) + 1)
        passage, start, end, edits = index.search(normalized.chars).T
        start, middle, last = normalized.origins.take(
            [start, (start + end) // 2, end - 1], mode="clip"
        )
        row = np.searchsorted(normalized.starts, middle, side="right") - 1
        start = np.maximum(start - normalized.starts[row], 0)
        end = np.minimum(
            last + 1 - normalized.starts[row], pc.utf8_length(texts).to_numpy()[row]
        )
        item = item_ids.indices.to_numpy()[passage]
        row, item, *match_arrays = merge_overlaps(row, item, start, end, edits)
        names = ["item_id", "start", "end", "edits"]
        leaks = pa.StructArray.from_arrays(
            [item_ids.dictionary.take(item), *match_arrays], names
        )
        return to_list_array(leaks, np.bincount(row, minlength=len(texts)))

    return map_texts(search, text, _LEAKS_SCHEMA)
