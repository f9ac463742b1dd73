"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

As in multiple-instance learning, a sentence takes the score of its witness: its highest-scoring
word or word window (Andrews, Tsochantaridis and Hofmann 2002). Words and windows use separate SVMs.

Sentences inherit labels from their documents: every sentence in a clean document is clean, and the
high-scoring sentences in a toxic document are toxic. A labelled row may also be a single sentence.
Logistic calibration then converts a text's sentence margins into its score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wattpanel.llm.phrases import fit_phrase_svm, compute_phrase_margins
from wattpanel.llm.sentences import Sentences, split_sentences
from wattpanel.llm.string_kernel import SLOTS, KernelSvm, SubsequenceKernel
from wattpanel.llm.text import map_texts, run_starts
from wattpanel.scratch import ScratchTable

THRESHOLD = 0.7
_INDICATIVE_SHARE = 0.12
_MIN_SLOPE = 0.5
_TRAINING_ROUNDS = 3
_WORDS_PER_ROUND = 1500
_NON_LETTER_CHAR = "_"


class ToxicityModel(NamedTuple):
    """Word and phrase classifiers with document-level `calibration` coefficients. If the training
    data lacks either class, no classifier is fitted and every text scores 0."""

    svm: KernelSvm | None = None
    calibration: np.ndarray | None = None
    phrases: KernelSvm | None = None

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `toxicity` score from 0 to 1, based only on the text. Requires no shuffle.

        Null or empty text scores the same as text with no flagged words, and long texts are not
        truncated. All rows are kept, and duplicates get the same score. An existing `toxicity`
        column is replaced, other columns pass through, and empty input gives empty output.
        """
        return docs.withColumn(
            "toxicity", map_texts(self.probabilities, text_col, "double")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        return docs.where(map_texts(self.probabilities, text_col, "double") < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.svm is None:
            return np.zeros(len(texts))
        sentences = split_sentences(texts)
        margins = self.svm.margins(sentences.vocabulary)
        features = _calibration_features(sentences, margins, self.phrases, len(texts))
        return _sigmoid(features @ self.calibration)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 8_000_000,
    landmarks: int = 600,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a model on the `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, toxic).

    Other labels and null IDs are ignored, an ID with both labels is treated as toxic, and identical
    texts are deduplicated.

    Args:
        max_rows: Maximum number of training documents per class, sampled by ID hash.
        max_bytes: Maximum bytes of training text per class. Texts are never truncated.
        landmarks: Number of words, and of windows, that span the kernel's feature space.
    """
    sample = _collect_labelled_sample(docs, labels, max_rows, max_bytes)
    return _fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy() == 1,
        kernel,
        landmarks,
    )


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, kernel: SubsequenceKernel, landmarks: int
) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()

    def tokenize(batch: pa.Array) -> Sentences:
        sentences = split_sentences(batch)
        pa.default_memory_pool().release_unused()
        return sentences

    is_novel = _is_mostly_novel(tokenize(texts), is_toxic)
    sentences = tokenize(texts.filter(is_novel))
    is_toxic = is_toxic[is_novel]
    svm, margins = _fit_sentence_classifier(sentences, is_toxic, kernel, landmarks)
    phrase_svm = fit_phrase_svm(sentences, is_toxic, margins, kernel, landmarks)
    features = _calibration_features(sentences, margins, phrase_svm, len(is_toxic))
    return ToxicityModel(svm, _calibrate(features, is_toxic), phrase_svm)


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a training sample. IDs are sampled first so only the selected texts are shuffled."""
    labels = labels.select("doc_id", col("toxic").cast("int")).where("toxic IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = ScratchTable(
        labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    ids_by_class = [
        matched_labels.frame.where(col("toxic") == label) for label in (0, 1)
    ]
    clean_ids, toxic_ids = (
        ids.orderBy(*sort_keys).limit(max_rows) for ids in ids_by_class
    )
    text_bytes = octet_length("text")
    sampled = docs.select("doc_id", "text").join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    sampled = sampled.where(
        col("text").rlike(r"\S") & (text_bytes <= max_bytes)
    ).groupBy("text")
    sampled = sampled.agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    cum_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(*sort_keys, "text")
    )
    table = (
        sampled.withColumn("so_far", cum_bytes)
        .where(col("so_far") <= max_bytes)
        .toArrow()
    )
    matched_labels.discard()
    return table.sort_by([("toxic", "ascending"), ("so_far", "ascending")])


def _is_mostly_novel(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Flag texts in which at least half of the word 4-grams are new to their class. Without this
    filter, every word in a cluster of near-duplicates would appear predictive."""
    rows = sentences.word_rows
    ngrams = sentences.codes.astype(np.uint32)
    for lag in (1, 2, 3):
        ngrams *= np.uint32(0x9E3779B1)
        ngrams[lag:] += (sentences.codes[:-lag] + 1).view("u4") * (
            rows[lag:] == rows[:-lag]
        )
    ngrams ^= is_toxic[rows]
    # Sort by (4-gram, text), so each 4-gram's first entry is the earliest text containing it.
    entries = ngrams.astype(np.uint64) << np.uint64(32) | rows.view(np.uint32)
    entries.sort()
    entries = entries[run_starts(entries)].view("<u4").reshape(-1, 2)
    novel_counts = np.bincount(
        entries[run_starts(entries[:, 1]), 0], minlength=len(is_toxic)
    )
    return 2 * novel_counts >= np.bincount(entries[:, 0], minlength=len(is_toxic))


def _fit_sentence_classifier(
    sentences: Sentences,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
) -> tuple[KernelSvm, np.ndarray]:
    """Fit the word-level SVM and return it with the margin of each vocabulary word.

    Each round relabels sentences using the current scores, then trains on the witnesses of toxic
    sentences against the highest-scoring clean witnesses so far (hard negative mining).
    """
    words = sentences.vocabulary
    in_toxic_doc = is_toxic[sentences.rows]
    scores = _initial_word_scores(sentences, is_toxic, kernel)
    negatives = np.empty(0, dtype=np.int64)
    clean_freq = np.bincount(
        sentences.codes, np.repeat(~in_toxic_doc, sentences.lengths), len(words)
    )
    common = np.argsort(-clean_freq, kind="stable")[
        : min(landmarks // 4, np.count_nonzero(clean_freq))
    ]
    for _ in range(_TRAINING_ROUNDS):
        witnesses = pd.DataFrame(
            {"row": sentences.rows, "word": sentences.witnesses(scores)}
        )
        witnesses = witnesses.assign(
            score=scores[witnesses["word"]], toxic=in_toxic_doc
        )
        witnesses = witnesses.sort_values("score", ascending=False, kind="stable")
        # To tolerate label noise, require a toxic sentence from only half of the toxic texts.
        cutoff = min(
            witnesses["score"][
                witnesses["toxic"] & ~witnesses["row"].duplicated()
            ].median(),
            0,
        )
        is_positive = witnesses["toxic"] & (witnesses["score"] >= cutoff)
        positives = witnesses["word"][is_positive].value_counts()[:_WORDS_PER_ROUND]
        hard_negatives = witnesses["word"][~witnesses["toxic"]].unique()[
            :_WORDS_PER_ROUND
        ]
        negatives = pd.unique(np.concatenate([hard_negatives, negatives, common]))

        landmark_ids = pd.unique(
            np.concatenate([positives.index[: landmarks // 2], negatives])
        )[:landmarks]
        strings, weights = _augment_with_obfuscations(
            words.take(positives.index.to_numpy()), positives.to_numpy()
        )
        svm = KernelSvm.fit(
            kernel,
            pa.concat_arrays([strings, words.take(negatives)]),
            np.repeat([1.0, -1.0], [len(strings), len(negatives)]),
            np.concatenate([weights, clean_freq[negatives]]),
            words.take(landmark_ids),
        )
        scores = svm.margins(words)
    return svm, scores


def _initial_word_scores(
    sentences: Sentences, is_toxic: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Score a word above 0 if it, or many of its subsequences, is overrepresented in toxic text."""
    words = sentences.vocabulary
    word_freqs = np.zeros((2, len(words)), dtype=np.float32)
    doc_ends = np.searchsorted(sentences.word_rows, np.arange(1, len(is_toxic)))
    for label, codes in zip(is_toxic.astype(int), np.split(sentences.codes, doc_ends)):
        word_ids, counts = np.unique(codes, return_counts=True)
        word_freqs[label, word_ids] += np.sqrt(counts)
    batches = [slice(start, start + 20_000) for start in range(0, len(words), 20_000)]

    slot_freqs = np.zeros((2, SLOTS), dtype=np.float32)
    for batch in batches:
        for rows, slots, _ in kernel.occurrences(words[batch]):
            for slot_freq, word_ids in zip(slot_freqs, word_freqs[:, batch]):
                np.add.at(slot_freq, slots, word_ids[rows])
    # Given the vocabulary size, some words occur `chance_freq` times, all in toxic text, by chance.
    odds = float((word_freqs[1].sum() + 1) / (word_freqs[0].sum() + 1))
    chance_freq = math.log(len(words) / 10 + 2) / math.log1p(1 / odds)

    def score_association(clean_freq: np.ndarray, toxic_freq: np.ndarray) -> np.ndarray:
        return 1 - 1 / (1 + (toxic_freq / (4 * odds * clean_freq + chance_freq)) ** 4)

    slot_scores = score_association(*slot_freqs)
    sums = np.zeros(len(words))
    sizes = np.ones(len(words))
    for batch in batches:
        for rows, slots, _ in kernel.occurrences(words[batch]):
            sums[batch] += np.bincount(rows, slot_scores[slots], len(sums[batch]))
            sizes[batch] += np.bincount(rows, minlength=len(sums[batch]))
    return np.maximum(
        sums / sizes - _INDICATIVE_SHARE, score_association(*word_freqs) - 0.5
    )


def _augment_with_obfuscations(
    toxic_words: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return words and weights, adding variants of frequent words with a non-letter inserted."""
    strings = toxic_words.to_pylist()
    weights = list(counts)
    for word, count in zip(toxic_words.to_pylist(), counts):
        if count > 2 and len(word) < 30:
            strings += [
                word[:pos] + _NON_LETTER_CHAR + word[pos:]
                for pos in range(1, len(word))
            ]
            weights += [count / len(word)] * (len(word) - 1)
    return pa.array(strings, toxic_words.type), np.array(weights, dtype=np.float64)


def _calibration_features(
    sentences: Sentences,
    word_margins: np.ndarray,
    phrase_svm: KernelSvm | None,
    n_texts: int,
) -> np.ndarray:
    """Build per-text features: intercept, maximum margin, and toxic sentence density and count."""
    margins = np.maximum(
        sentences.highest(word_margins), compute_phrase_margins(phrase_svm, sentences)
    )
    margins = np.minimum(margins, 1)
    max_margin = np.full(n_texts, -1.0)
    np.maximum.at(max_margin, sentences.rows, margins)
    n_flagged = np.bincount(sentences.rows, np.clip(margins + 0.5, 0, 1), n_texts)
    density = (
        100
        * n_flagged
        / (np.bincount(sentences.rows, sentences.lengths, n_texts) + 100)
    )
    return np.column_stack(
        [np.ones(n_texts), max_margin, np.tanh(density), np.tanh(n_flagged / 3)]
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, ridge: float = 0.05
) -> np.ndarray:
    """Fit a class-balanced logistic regression by coordinate descent.

    Slopes are constrained to be positive, so increasing a feature never lowers the score.
    """
    weights = np.where(is_toxic, 0.5 / is_toxic.mean(), 0.5 / (1 - is_toxic.mean()))
    coefficients = np.zeros(features.shape[1])
    for _ in range(200):
        for i, values in enumerate(features.T):
            p = _sigmoid(features @ coefficients)
            gradient = values @ (weights * (is_toxic - p)) - ridge * coefficients[i]
            step = np.clip(
                gradient / (values**2 @ (weights * p * (1 - p)) + ridge), -1, 1
            )
            coefficients[i] = max(coefficients[i] + step, _MIN_SLOPE if i else -np.inf)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
