"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each state
emits a symbol: either a frequent token or a class of rarer words bucketed by suffix. A class
distributes its probability over its words by corpus count and reserves some mass for unseen words.
This bounds the size of the model that tasks hold in memory, while the full vocabulary stays in a
DataFrame that grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from wattpanel.llm.hmm import Hmm
from wattpanel.llm.text import (
    TokenizedTexts,
    iter_text_chunks,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    pack_binary,
    concat_ranges,
    split_words,
    unpack_binary,
)
from wattpanel.operators.joins import salted_join
from wattpanel.scratch import ScratchTable, materialize

SMOOTHING = 0.1
# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
_MAX_LISTED_BYTES = 64
_MIN_SYMBOL_COUNT = 5
_SEGMENT_LENGTH = 256
_SEEDS_PER_STATE = 2
# Oversample, because the sampled segments are then deduplicated.
_N_SAMPLED_SEGMENTS = 256
_TRAINING_CHUNK_BYTES = 2**20
# Large chunks amortize the cost of re-indexing the lexicon and iterating over the longest text.
_TEXT_CHUNK_BYTES = 8 * 2**20


class Lexicon(NamedTuple):
    """The most frequent `tokens` and their `counts`. The first `n_own` have dedicated symbols,
    followed by the class symbols. `class_mass` is the smoothed total count of each class.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    class_mass: np.ndarray

    @property
    def n_symbols(self) -> int:
        return self.n_own + len(self.class_mass)

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        rank = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        class_symbols = self.n_own + _word_classes(tokens, len(self.class_mass))
        return (
            np.where(rank < self.n_own, rank, class_symbols),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` contains every training `token` and its `count`."""

    hmm: Hmm
    lexicon: Lexicon
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs`, returning only `doc_id` and the following columns:

        - `n_tokens` and `n_known`: the token count, and how many of those were seen in training.
        - `score`: the exact log10 probability of the full text, without truncation.
        - `unigram_score`: the log10 probability under a smoothed unigram baseline.

        Null and empty texts are scored as just the end token. Duplicate rows and rows with null
        ids are each scored, other columns are ignored, and empty input produces an empty result.
        """
        hmm, lexicon = self.hmm, self.lexicon
        sums = map_texts(
            lambda texts: _score_with_lexicon(hmm, lexicon, texts),
            "text",
            "n_tokens bigint, n_listed bigint, log_counts double, log_model double, "
            "unlisted array<string>",
            _TEXT_CHUNK_BYTES,
        )
        partial_df = docs.select("doc_id", sums.alias("sums")).select(
            "doc_id", "sums.*"
        )
        partial_df = materialize(
            partial_df.withColumn("row", monotonically_increasing_id())
        )

        # Out-of-lexicon words were scored as unseen. Their counts add the same correction to both
        # scores, because a word's probability within its class is independent of the state.
        unlisted_df = partial_df.select("row", explode("unlisted").alias("token"))
        correction = F.sum(log10(1 + col("count") / SMOOTHING))
        corrections = salted_join(unlisted_df, self.vocabulary, ["token"]).groupBy(
            "row"
        )
        corrections = corrections.agg(
            count("*").alias("n_found"), correction.alias("gain")
        )
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        scored_df = partial_df.join(corrections.hint("merge"), "row", "left").fillna(
            0, ["n_found", "gain"]
        )
        return scored_df.select(
            "doc_id",
            "n_tokens",
            expr("n_listed + n_found").alias("n_known"),
            expr("log_model + gain").alias("score"),
            (expr("log_counts + gain") - col("n_tokens") * log_total).alias(
                "unigram_score"
            ),
        )


def train_language_model(
    docs: DataFrame,
    states: int = 16,
    iterations: int = 4,
    own_symbols: int = 8192,
    classes: int = 2048,
    listed_tokens: int = 200_000,
) -> LanguageModel:
    """Train on the `text` column of `docs`. Duplicates are kept, and nulls are treated as empty.

    Args:
        states: Number of hidden states.
        iterations: Number of Baum-Welch passes over the corpus. For training only, texts are split
            into 256-token segments so that long texts cost no more per token than short ones.
        own_symbols: Maximum number of frequent tokens with dedicated emission probabilities.
        classes: Number of word classes for all remaining tokens.
        listed_tokens: Maximum number of token counts sent to the tasks. The rest are looked up
            with a join, so this does not affect scores as long as it is at least `own_symbols`.

    If `docs` is empty, the model assigns the same probability to every symbol.
    """
    if own_symbols + classes > 2**16:
        raise ValueError("own_symbols and classes may add up to 65,536 at most")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("text").cast("string"))
    token_counts = ScratchTable(
        _count_tokens(texts, classes), n=F.sum("count"), distinct=count("*")
    )
    lexicon = _build_lexicon(token_counts.frame, own_symbols, classes, listed_tokens)

    segments = ScratchTable(_encode_segments(texts, lexicon))
    hmm = _initialize_hmm(segments.frame, lexicon, states)
    for _ in range(iterations):
        hmm = Hmm.from_counts(_sum_expected_counts(segments.frame, hmm))
    segments.discard()
    vocabulary = token_counts.frame.select("token", "count")
    totals = token_counts.metrics
    return LanguageModel(hmm, lexicon, vocabulary, totals["n"] or 0, totals["distinct"])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, rows = split_words(texts)
    row_ids = np.arange(len(texts))
    ends = np.searchsorted(rows, row_ids, side="right")
    extended_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
    )
    codes = np.insert(codes, ends, len(vocabulary))
    return TokenizedTexts(extended_vocabulary, codes, np.insert(rows, ends, row_ids))


def _word_classes(tokens: pa.Array, classes: int) -> np.ndarray:
    """Assign each token to a word class by hashing its last four bytes."""
    padded = pc.binary_replace_slice(tokens.cast(pa.binary()), 0, 0, bytes(4))
    suffixes = (
        pc.binary_slice(padded, -4).cast(pa.binary(4)).view(pa.uint32()).to_numpy()
    )
    hashes = suffixes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return (hashes % classes).astype(np.int32)


def _count_tokens(texts: DataFrame, classes: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
                tokens, codes, _ = _tokenize(chunk)
                counts = np.bincount(codes, minlength=len(tokens))
                columns = {
                    "token": tokens,
                    "class": _word_classes(tokens, classes),
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(counts > 0)

    partial_df = texts.mapInArrow(
        count_partition, "token string, class int, count bigint"
    )
    return partial_df.groupBy("token", "class").agg(F.sum("count").alias("count"))


def _build_lexicon(
    vocabulary: DataFrame, own_symbols: int, classes: int, max_size: int
) -> Lexicon:
    short_tokens = vocabulary.where(octet_length("token") <= _MAX_LISTED_BYTES)
    top = short_tokens.where(col("count") >= _MIN_SYMBOL_COUNT).orderBy(
        desc("count"), "token"
    )
    top = top.limit(max_size).toArrow()
    counts = top["count"].to_numpy()
    n_own = min(len(top), own_symbols)

    totals = vocabulary.groupBy("class").agg(
        F.sum("count").alias("n"), count("*").alias("v")
    )
    totals, own_classes = totals.toArrow(), top["class"].to_numpy()[:n_own]

    def get_residuals(total_col: str, own_counts: np.ndarray | None) -> np.ndarray:
        class_totals = np.bincount(
            totals["class"].to_numpy(), totals[total_col].to_numpy(), classes
        )
        return class_totals - np.bincount(own_classes, own_counts, classes)

    class_mass = get_residuals("n", counts[:n_own]) + SMOOTHING * (
        get_residuals("v", None) + 1
    )
    return Lexicon(top["token"].combine_chunks(), counts, n_own, class_mass)


def _encode_segments(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode texts as segments of uint16 `symbols` to avoid re-tokenizing on every iteration."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
                tokens, codes, rows = _tokenize(chunk)
                symbols = lexicon.look_up(tokens)[0].astype("<u2")[codes]
                lengths = np.bincount(rows)
                starts = np.flatnonzero(
                    concat_ranges(np.zeros_like(lengths), lengths) % _SEGMENT_LENGTH
                    == 0
                )
                yield pa.record_batch({"symbols": pack_binary(symbols, starts)})

    return texts.mapInArrow(encode_partition, "symbols binary")


def _initialize_hmm(segments: DataFrame, lexicon: Lexicon, states: int) -> Hmm:
    """Seed each state from a few hash-sampled segments, with a high self-transition probability.

    This breaks symmetry: nearly identical initial states would take many iterations to diverge.
    """
    sample = segments.orderBy(xxhash64("symbols")).limit(_N_SAMPLED_SEGMENTS).toArrow()
    seeds = list(dict.fromkeys(sample["symbols"].to_pylist()))[
        : states * _SEEDS_PER_STATE
    ]
    counts = np.append(lexicon.counts[: lexicon.n_own], lexicon.class_mass)
    emission_counts = np.outer(
        counts / counts.sum(), np.full(states, float(_SEGMENT_LENGTH))
    )
    for i, seed in enumerate(seeds):
        np.add.at(emission_counts[:, i % states], np.frombuffer(seed, "<u2"), 1)
    transition = 0.9 * np.eye(states) + 0.1 / states
    return Hmm(
        np.full(states, 1 / states),
        transition,
        emission_counts / emission_counts.sum(axis=0),
    )


def _sum_expected_counts(segments: DataFrame, hmm: Hmm) -> np.ndarray:
    """Compute one expected-count matrix per partition, then sum them by row index in Spark."""
    state_cols = [f"state_{i}" for i in range(len(hmm.start))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in iter_text_chunks(batch["symbols"], _TRAINING_CHUNK_BYTES):
                lengths = pc.binary_length(chunk).to_numpy() // 2
                total += hmm.expected_counts(unpack_binary(chunk, "<u2"), lengths)
        table = pa.record_batch(
            {"row": np.arange(len(total)), **dict(zip(state_cols, total.T))}
        )
        yield table.filter(total.any(axis=1))

    partial_df = segments.mapInArrow(
        count_partition, "row bigint" + "".join(f", {c} double" for c in state_cols)
    )
    totals = (
        partial_df.groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in state_cols])
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack([totals[c] for c in state_cols])
    return counts


def _score_with_lexicon(hmm: Hmm, lexicon: Lexicon, texts: pa.Array) -> dict:
    """Return each text's partial scores and out-of-lexicon words, which are scored as unseen."""
    tokens, codes, rows = _tokenize(texts)
    symbols, counts = lexicon.look_up(tokens)
    log_counts = np.log10(counts + SMOOTHING)
    in_class = symbols >= lexicon.n_own
    log_mass = np.log10(np.append(np.ones(lexicon.n_own), lexicon.class_mass))
    log_within_class = np.where(in_class, log_counts - log_mass[symbols], 0)

    lengths = np.bincount(rows)
    is_unlisted = (counts == 0)[codes]
    n_unlisted = np.bincount(rows[is_unlisted], minlength=len(texts))
    log_likelihoods = hmm.log10_likelihoods(symbols[codes], lengths)
    return {
        "n_tokens": lengths,
        "n_listed": lengths - n_unlisted,
        "log_counts": np.bincount(rows, log_counts[codes]),
        "log_model": log_likelihoods + np.bincount(rows, log_within_class[codes]),
        "unlisted": to_list_array(tokens.take(codes[is_unlisted]), n_unlisted),
    }
