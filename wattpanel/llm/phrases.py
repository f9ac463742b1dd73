"""Phrase-level string kernel: detects toxic phrases of benign words and insults split by spaces.

Sentences are scored as sliding windows of words. The windows are wide enough to contain every
subsequence the kernel would count in the full sentence, so sentence length does not dilute scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattpanel.llm.sentences import Sentences
from wattpanel.llm.string_kernel import KernelSvm, SubsequenceKernel
from wattpanel.llm.text import to_list_array, concat_ranges, run_starts, slices_by_size

_BLOCK_CHARS = 2**16
_ROUNDS = 4
_WINDOWS_PER_ROUND = 1000


class _Windows:
    """Sliding word windows over the sentences selected by `mask`, skipping words with no letter."""

    def __init__(
        self, sentences: Sentences, kernel: SubsequenceKernel, mask: np.ndarray
    ):
        self.vocabulary = sentences.vocabulary
        self.sizes = pc.utf8_length(self.vocabulary).to_numpy() + 1
        sentence_ids = np.repeat(
            np.arange(len(mask), dtype=np.int32), sentences.lengths
        )
        word_mask = (self.sizes > 1)[sentences.codes] & mask[sentence_ids]
        self.codes = sentences.codes[word_mask]
        self.owners = sentence_ids[word_mask]
        self.widths = range(
            2, max((max(kernel.lengths) + kernel.max_gaps + 1) // 2, 2) + 1
        )

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where `width` words fit within one sentence."""
        return (
            self.owners
            == np.append(self.owners, np.full(width, -1, np.int32))[width - 1 : -1]
        )

    def strings(self, starts: np.ndarray, width: int) -> list[str]:
        widths = np.full(len(starts), width)
        words = to_list_array(
            self.vocabulary.take(self.codes[concat_ranges(starts, widths)]), widths
        )
        return pc.binary_join(words, pa.scalar(" ", self.vocabulary.type)).to_pylist()

    def above(self, svm: KernelSvm, floor: float) -> Iterator[tuple[int, str, float]]:
        """Yield (sentence index, text, margin) for every window whose margin exceeds `floor`."""
        table = svm.table()
        start_masks = {width: self.fits(width) for width in self.widths}
        for block in slices_by_size(self.sizes[self.codes], _BLOCK_CHARS):
            codes = self.codes[block.start : block.stop + self.widths[-1] - 1]
            (text,) = self.strings(np.array([block.start]), len(codes))
            offsets = np.append(0, np.cumsum(self.sizes[codes]))
            starts = [np.flatnonzero(mask[block]) for mask in start_masks.values()]
            ends = np.concatenate(
                [offsets[idx + width] - 1 for idx, width in zip(starts, start_masks)]
            )
            starts = np.concatenate(starts)
            matches = svm.substrings_above(text, offsets[starts], ends, table, floor)
            for idx, phrase, margin in matches:
                yield self.owners[block.start + starts[idx]], phrase, margin


def compute_phrase_margins(svm: KernelSvm | None, sentences: Sentences) -> np.ndarray:
    """Return each sentence's highest window margin, or -1 if no window is classified as toxic."""
    margins = np.full(len(sentences.starts), -1.0)
    if svm is not None:
        windows = _Windows(sentences, svm.kernel, np.ones(len(margins), dtype=bool))
        for sentence_id, _, margin in windows.above(svm, 0.0):
            margins[sentence_id] = max(margins[sentence_id], margin)
    return margins


def fit_phrase_svm(
    sentences: Sentences,
    toxic: np.ndarray,
    word_margins: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
) -> KernelSvm | None:
    """Fit an SVM on word windows, or return None if either class has no examples.

    Positives are phrases overrepresented in toxic texts, plus recurring insults with a space
    inserted. Negatives are windows sampled from clean texts, extended by hard negative mining.
    """
    kernel, is_toxic = replace(kernel, ends="  "), toxic[sentences.rows]
    toxic_windows = _Windows(sentences, kernel, is_toxic)
    clean_windows = _Windows(sentences, kernel, ~is_toxic)
    positives = _find_discriminative_phrases(
        toxic_windows, clean_windows, sentences.rows, word_margins > 0
    )
    word_counts = np.bincount(toxic_windows.codes, minlength=len(word_margins))
    for code in np.flatnonzero(
        (word_margins > 0) & (word_counts > 2) & (toxic_windows.sizes <= 30)
    ):
        word = sentences.vocabulary[code].as_py()
        for i in range(1, len(word)):
            positives[f"{word[:i]} {word[i:]}"] += word_counts[code] / len(word)
    negatives = Counter()
    for width in clean_windows.widths:
        starts = np.flatnonzero(clean_windows.fits(width))
        negatives.update(
            clean_windows.strings(
                starts[:: 2 * len(starts) // _WINDOWS_PER_ROUND + 1], width
            )
        )
    if not positives or not negatives:
        return None

    positives = dict(positives.most_common(2 * _WINDOWS_PER_ROUND))

    def fit_svm() -> KernelSvm:
        landmark_phrases = [
            *list(positives)[: landmarks // 2],
            *dict(negatives.most_common(landmarks)),
        ]
        return KernelSvm.fit(
            kernel,
            pa.array([*positives, *negatives]),
            np.repeat([1.0, -1.0], [len(positives), len(negatives)]),
            np.array([*positives.values(), *negatives.values()], dtype=np.float64),
            pa.array(landmark_phrases[:landmarks]),
        )

    for _ in range(_ROUNDS - 1):
        svm = fit_svm()
        # A window scoring at or below the bias shows no similarity to the positive examples.
        matches = clean_windows.above(svm, max(-0.5, svm.bias))
        hard_negatives = Counter((margin, phrase) for _, phrase, margin in matches)
        for key in sorted(hard_negatives, reverse=True)[:_WINDOWS_PER_ROUND]:
            negatives[key[1]] += hard_negatives[key] + 1
    return fit_svm()


def _find_discriminative_phrases(
    toxic_windows: _Windows,
    clean_windows: _Windows,
    rows: np.ndarray,
    is_insult: np.ndarray,
) -> Counter:
    """Return the insult-free phrases that occur in more toxic texts than expected by chance, with
    their document frequency in those texts."""

    def count_documents(windows: _Windows, width: int) -> tuple[np.ndarray, ...]:
        is_valid = windows.fits(width)
        keys = np.zeros(len(windows.codes), dtype=np.uint64)
        for shift in range(width):
            codes = np.roll(windows.codes, -shift)
            is_valid &= ~is_insult[codes]
            keys += codes.view(np.uint32)
            keys *= np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys, kind="stable").astype(np.int32)
        order = order[is_valid[order]]
        keys = keys[order]
        doc_ids = rows[windows.owners[order]]
        key_starts = run_starts(keys)
        is_new_doc = doc_ids != np.roll(doc_ids, 1)
        is_new_doc[key_starts] = True
        return (
            keys[key_starts],
            np.add.reduceat(is_new_doc, key_starts, dtype=np.int32),
            order[key_starts],
        )

    phrase_counts = Counter()
    odds = (len(toxic_windows.codes) + 1) / (len(clean_windows.codes) + 1)
    threshold = math.log(len(toxic_windows.codes) + 2) / math.log1p(1 / odds)
    for width in toxic_windows.widths:
        keys, toxic_counts, starts = count_documents(toxic_windows, width)
        keys, toxic_counts, starts = (
            values[toxic_counts > threshold] for values in (keys, toxic_counts, starts)
        )
        clean_keys, clean_counts, _ = count_documents(clean_windows, width)
        left, right = (
            np.searchsorted(clean_keys, keys, side) for side in ("left", "right")
        )
        mask = (
            toxic_counts
            > 4 * odds * np.append(clean_counts, 0)[left] * (right - left) + threshold
        )
        phrase_counts.update(
            dict(
                zip(
                    toxic_windows.strings(starts[mask], width),
                    toxic_counts[mask].tolist(),
                )
            )
        )
    return phrase_counts
