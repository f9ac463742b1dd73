"""Split texts into sentences of normalized words, reversing common word obfuscations."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattpanel.llm.text import (
    TokenizedTexts,
    to_list_array,
    concat_ranges,
    run_starts,
    split_words,
)

_MIN_SPACED_LETTERS = 3
_LONGEST_WORD = 1000
_WORD_PIECE = re.compile(rf"\S{{1,{_LONGEST_WORD}}}", re.ASCII)


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    `codes` index into `vocabulary`. Sentence i starts at word `starts[i]`, in text `rows[i]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.codes))

    @property
    def word_rows(self) -> np.ndarray:
        return np.repeat(self.rows, self.lengths)

    def highest(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the maximum word score in each sentence."""
        return np.maximum.reduceat(word_scores[self.codes], self.starts)

    def witnesses(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the highest-scoring word in each sentence."""
        order = np.argsort(word_scores, kind="stable")
        return order[self.highest(np.argsort(order))]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at line breaks and after words ending in `.`, `!` or `?`.

    Words are lowercased and stripped of non-letters, so `I.d.i.o.t!` becomes `idiot`. Runs of
    space-separated letters are also joined into one word, and tokens over 1,000 characters are split.
    """
    raw_vocab, codes, rows = _split_bounded_words(
        pc.replace_substring(texts, "\n", ". ")
    )
    last_chars = pc.utf8_slice_codeunits(raw_vocab, -1)
    ends_sentence = pc.is_in(last_chars, pa.array([*".!?"], last_chars.type)).to_numpy(
        zero_copy_only=False
    )[codes]
    starts = run_starts(np.cumsum(ends_sentence) - ends_sentence + rows)

    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(raw_vocab), r"[^\pL\pM]+", ""
    )
    is_single_letter = (pc.utf8_length(normalized_vocab).to_numpy() == 1)[codes]
    run_offsets = run_starts(2 * rows + is_single_letter)
    run_lengths = np.diff(run_offsets, append=len(codes))
    is_spaced = is_single_letter[run_offsets] & (run_lengths >= _MIN_SPACED_LETTERS)
    letters = to_list_array(
        normalized_vocab.take(
            codes[concat_ranges(run_offsets[is_spaced], run_lengths[is_spaced])]
        ),
        run_lengths[is_spaced],
    )
    codes[run_offsets[is_spaced]] = len(normalized_vocab) + np.arange(len(letters))

    joined_words = pc.binary_join(letters, pa.scalar("", normalized_vocab.type))
    encoded = pa.concat_arrays([normalized_vocab, joined_words]).dictionary_encode()
    return Sentences(
        encoded.dictionary, encoded.indices.to_numpy()[codes], starts, rows[starts]
    )


def _split_bounded_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, splitting oversized tokens such as encoded blobs.

    Token length is capped because the kernel holds all subsequences of a word in memory at once.
    """
    words = split_words(texts)
    if pc.binary_length(words.vocabulary).to_numpy().max(initial=0) <= _LONGEST_WORD:
        return words
    return split_words(
        pa.array([" ".join(_WORD_PIECE.findall(t)) for t in texts.to_pylist()])
    )
