"""Approximate string matching for many passages at once, based on the q-gram lemma.

A window of n characters that occurs with at most k edits shares at least n + 1 - q(k + 1) of its
q-grams with the text, all within k + 1 adjacent diagonals (Jokinen and Ukkonen 1991;
Rasmussen, Stoye and Myers 2006). Only bands with that many hits are aligned, and this filter has
no false negatives. Each passage is indexed once, and its window slides along every candidate band
one character at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wattpanel.llm.text import concat_ranges, run_starts, slices_by_size

# Sentinel that never occurs in a passage. Enough of them between two texts prevent a match from
# spanning both.
SEPARATOR = 0
SPACE = ord(" ")
_SPAN = 2**17
_MAX_HITS = 2**21
_MAX_CELLS = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PassageIndex:
    """Inverted q-gram index of the passages at `starts` in `chars`, each with an edit budget.

    A passage matches where any `window` consecutive characters of it are within the budget. If
    there is no window, or the passage is shorter, the whole passage must match. With `run_words`,
    it also matches where at least that many consecutive words of the text, spanning at least
    `run_chars` characters, appear in it verbatim.
    """

    def __init__(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        q: int,
        window: int | None = None,
        run_words: int | None = None,
        run_chars: int = 0,
    ):
        self.chars = chars
        self.starts = starts
        self.lengths = lengths
        self.budgets = budgets
        self.longest = lengths.max()
        self.run_words = run_words
        self.run_chars = max(run_chars, q)
        self.windows = np.minimum(lengths, window or self.longest)
        self.q, self.thresholds = q, self.windows + 1 - q * (budgets + 1)
        if run_words:
            self.thresholds = np.minimum(self.thresholds, self.run_chars + 1 - q)
        self.reach = int(max(self.windows.max() + budgets.max(), self.run_chars))

        n_grams = lengths - q + 1
        self.bits = min(int(n_grams.sum()).bit_length() + 4, 24)
        offsets = concat_ranges(np.zeros_like(n_grams), n_grams)
        passage_ids = np.repeat(np.arange(len(starts)), n_grams)
        slots = self._slots(chars)[starts[passage_ids] + offsets]
        # Adding a text position to a posting gives the passage id in the high 32 bits and the
        # diagonal in the low 32 bits.
        self.postings = ((passage_ids << 32) + self.longest - offsets)[
            np.argsort(slots)
        ]
        self.directory = np.zeros(2**self.bits + 1, dtype=np.int32)
        np.add.at(self.directory, slots + 1, 1)
        self.occupied = self.directory[1:] > 0
        np.cumsum(self.directory, out=self.directory)

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return matches as (passage, start, end, edits) rows.

        A single occurrence may produce several overlapping rows.
        """
        matches = [np.empty((0, 4), dtype=np.int64)]
        for passages, diagonals in self._bands(text):
            for batch in slices_by_size(self.lengths[passages], _SPAN):
                matches.append(self._slide(text, passages[batch], diagonals[batch]))
                if self.run_words:
                    matches.append(
                        self._word_runs(text, passages[batch], diagonals[batch])
                    )
        return np.concatenate(matches)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can add hits but never remove them."""
        low_bytes = np.append(
            chars.astype(np.uint8), np.zeros(self.q + 8, dtype=np.uint8)
        )
        n_grams = max(len(chars) - self.q + 1, 0)
        hashes = np.uint64(0)
        for offset in range(0, self.q, 8):
            chunks = np.ndarray(n_grams, "<u8", low_bytes, offset, (1,))
            hashes = (
                (chunks << np.uint64(8 * max(offset + 8 - self.q, 0))) + hashes
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage ids and lowest diagonals of the bands with enough hits.

        The text is scanned in spans that overlap by the maximum match length. Spans with too many
        hits are split in half, which bounds memory for long or repetitive texts.
        """
        spans = [(start, _SPAN) for start in range(0, len(text), _SPAN)]
        while spans:
            start, size = spans.pop()
            slots = self._slots(text[start : start + size + self.reach])
            positions = np.flatnonzero(self.occupied[slots])
            slots = slots[positions]
            posting_starts = self.directory[slots]
            n_hits = self.directory[slots + 1] - posting_starts
            if n_hits.sum() > _MAX_HITS and size > self.reach:
                spans += [(start, size // 2), (start + size // 2, size // 2)]
                continue
            hits = self.postings[concat_ranges(posting_starts, n_hits)] + np.repeat(
                positions, n_hits
            )
            hits.sort()
            candidates = np.unique(self._band_starts(hits))
            yield candidates >> 32, (candidates & 0xFFFFFFFF) - self.longest + start

    def _band_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return the hits that start a band meeting the passage's hit threshold t.

        `hits` is sorted, so a band qualifies if it contains the t-th hit counted from its start.
        """
        min_lookahead = int(self.thresholds.min()) - 1
        min_widths = hits[min_lookahead:] - hits[: max(len(hits) - min_lookahead, 0)]
        first_idx = np.flatnonzero(min_widths <= self.budgets.max())
        passages = hits[first_idx] >> 32
        last_idx = first_idx + self.thresholds[passages] - 1
        width = hits.take(last_idx, mode="clip") - hits[first_idx]
        return hits[
            first_idx[(last_idx < len(hits)) & (width <= self.budgets[passages])]
        ]

    def _slide(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Match every sliding window of each passage and merge overlapping matches.

        Adjacent windows share a common substring, which needs no more edits than any of them, so
        aligning that substring once can prune the whole group.
        """
        windows = self.windows[passages]
        n_windows = self.lengths[passages] - windows + 1
        step = windows // 3 + 1
        n_groups = -(-n_windows // step)
        band_ids = np.repeat(np.arange(len(passages)), n_groups)
        group_starts = concat_ranges(np.zeros_like(n_groups), n_groups) * step[band_ids]
        group_sizes = np.minimum(step[band_ids], n_windows[band_ids] - group_starts)

        def align_substrings(
            band_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
        ):
            budgets = self.budgets[passages[band_ids]]
            starts = self.starts[passages[band_ids]] + offsets
            matches = self._match(
                text, starts, lengths, diagonals[band_ids] + offsets, budgets
            )
            return matches, matches[:, 2] <= budgets

        _, in_budget = align_substrings(
            band_ids,
            group_starts + group_sizes - 1,
            windows[band_ids] - group_sizes + 1,
        )
        band_ids, offsets = np.repeat(
            band_ids[in_budget], group_sizes[in_budget]
        ), concat_ranges(group_starts[in_budget], group_sizes[in_budget])
        matches, in_budget = align_substrings(band_ids, offsets, windows[band_ids])
        # Separators keep matches from different texts disjoint, so all can be merged as one row.
        passage_ids = passages[band_ids[in_budget]]
        return np.column_stack(
            merge_overlaps(
                np.zeros_like(passage_ids), passage_ids, *matches[in_budget].T
            )[1:]
        )

    def _word_runs(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Find exact whole-word runs on each diagonal that meet `run_words` and `run_chars`."""
        lengths = self.lengths[passages]
        passage_ids = np.repeat(passages, lengths)
        offsets = concat_ranges(np.zeros_like(lengths), lengths)
        positions = np.repeat(diagonals, lengths) + offsets
        prev_chars, chars, next_chars = (
            _take_padded(text, positions + shift) for shift in (-1, 0, 1)
        )
        is_equal = chars == self.chars[self.starts[passage_ids] + offsets]
        run_ids = np.cumsum(~is_equal | (offsets == 0))
        in_word = is_equal & (chars > SPACE)
        word_starts, word_ends = (
            np.flatnonzero(in_word & (adjacent <= SPACE))
            for adjacent in (prev_chars, next_chars)
        )
        first_idx = word_starts[run_starts(run_ids[word_starts])]
        stop_idx = np.searchsorted(run_ids[word_ends], run_ids[first_idx], side="right")
        has_min_words = (
            stop_idx - np.searchsorted(word_ends, first_idx) >= self.run_words
        )
        first_idx = first_idx[has_min_words]
        last_idx = word_ends[stop_idx[has_min_words] - 1]
        columns = [
            passage_ids[first_idx],
            positions[first_idx],
            positions[last_idx] + 1,
            np.zeros_like(first_idx),
        ]
        return np.column_stack(columns)[last_idx + 1 - first_idx >= self.run_chars]

    def _match(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        budgets: np.ndarray,
    ) -> np.ndarray:
        """Return (start, end, edits) rows for the substrings of `chars` at `starts`, each matched
        near its expected position in the text. Exact matches at that position skip alignment.
        """
        matches = np.column_stack(
            [positions, positions + lengths, np.zeros_like(positions)]
        )
        for batch in slices_by_size(self.reach + 2 * budgets, _MAX_CELLS):
            radius = int(budgets[batch].max())
            offsets = np.arange(lengths[batch].max())[:, None]
            segments = _take_padded(
                text,
                positions[batch] + np.arange(-radius, len(offsets) + radius)[:, None],
            )
            patterns = self.chars.take(starts[batch] + offsets, mode="clip")
            has_mismatch = (
                (segments[radius : radius + len(offsets)] != patterns)
                & (offsets < lengths[batch])
            ).any(0)
            mismatch_idx = batch.start + np.flatnonzero(has_mismatch)
            segments = segments.compress(has_mismatch, axis=1)
            patterns = patterns.compress(has_mismatch, axis=1)
            matches[mismatch_idx] = _banded_edit_distance(
                segments,
                patterns,
                lengths[mismatch_idx],
                positions[mismatch_idx] - radius,
                2 * radius + 1,
            )
        return matches


def merge_overlaps(
    row: np.ndarray,
    item: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    edits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge overlapping matches of the same item in the same text, keeping the fewest edits."""
    order = np.lexsort([start, item, row])
    row, item, start, end, edits = (
        values[order] for values in (row, item, start, end, edits)
    )
    # Offset each (text, item) group into a disjoint range so one running maximum covers all groups.
    group_offset = np.unique((row << 32) + item, return_inverse=True)[1] << 32
    running_max_end = np.maximum.accumulate(end + group_offset)
    first_idx = run_starts(
        np.cumsum(start + group_offset > np.append(-1, running_max_end[:-1]))
    )
    merged_end = np.maximum.reduceat(end, first_idx)
    min_edits = np.minimum.reduceat(edits, first_idx)
    return row[first_idx], item[first_idx], start[first_idx], merged_end, min_edits


def _take_padded(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(
        (positions >= 0) & (positions < len(text)),
        text.take(positions, mode="clip"),
        SEPARATOR,
    )


def _banded_edit_distance(
    segments: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
    segment_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute the banded edit distance between each column of `patterns` and its text segment.

    An alignment may start and end anywhere in the band. Each cell stores
    edits * width + the start column of its path, so a single minimum tracks both.
    """
    cost = np.tile(np.arange(width, dtype=np.int32)[:, None], len(lengths))
    final_cost = np.empty_like(cost)
    for row in range(lengths.max(initial=0)):
        deletion_cost = cost[1:] + width
        cost += (segments[row : row + width] != patterns[row]) * np.int32(width)
        np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
        # Any number of insertions is a sum of powers of two, so doubling steps cover them all.
        for step in (2**power for power in range((width - 1).bit_length())):
            np.minimum(cost[step:], cost[:-step] + step * width, out=cost[step:])
        if (is_last_row := lengths == row + 1).any():
            np.copyto(final_cost, cost, where=is_last_row)
    edits, start_column = np.divmod(final_cost.min(axis=0), width)
    start = segment_starts + start_column
    end = segment_starts + lengths + final_cost.argmin(axis=0)
    return np.column_stack([start, end, edits])
