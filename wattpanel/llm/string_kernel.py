"""Support vector machine using the gap-weighted subsequence kernel (Lodhi et al. 2002).

String similarity is based on shared subsequences, each discounted by the number of characters it
skips, so inserting or deleting a letter only partly reduces similarity. The kernel uses a Nystroem
approximation over landmarks (Williams and Seeger 2001), which reduces training to a linear SVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattpanel.llm.text import iter_text_chunks, code_points, run_starts

_SLOT_BITS = 22
SLOTS = 2**_SLOT_BITS
_CHUNK_BYTES = 2**18


class SparseFeatures(NamedTuple):
    """L2-normalised feature vectors for a batch of strings, in COO format sorted by `rows`."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts subsequences of the given `lengths` that skip at most `max_gaps` characters, weighted
    by `decay` per skipped character. Strings are wrapped in the two boundary markers in `ends`.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.7
    ends: str = "^$"

    def occurrences(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the subsequences' row indices, hash slots and gap count for each gap layout."""
        joined = self.ends[::-1].join(strings.to_numpy(zero_copy_only=False))
        sizes = pc.utf8_length(strings).to_numpy() + 2
        rows = np.repeat(np.arange(len(strings)), sizes)
        remaining_chars = np.cumsum(sizes)[rows] - np.arange(len(rows))
        for span, layouts in groupby(self.layouts(joined), itemgetter(0)):
            valid_starts = np.flatnonzero(remaining_chars >= span)
            source_rows = rows[valid_starts]
            for _, slots, gaps in layouts:
                yield source_rows, slots.take(valid_starts), gaps

    def layouts(self, text: str) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each gap layout's span, per-position hash slots and gap count, shortest first."""
        max_length = max(self.lengths)
        size = len(text) + 2
        chars = code_points(text.join(self.ends) + "\0" * (max_length + self.max_gaps))
        char_hashes = [
            _mix_hash(chars + np.uint32(pos << 21)) for pos in range(max_length)
        ]
        for span in range(min(self.lengths), max_length + self.max_gaps + 1):
            for length in (n for n in self.lengths if 0 <= span - n <= self.max_gaps):
                for inner_offsets in combinations(range(1, span - 1), length - 2):
                    offsets = 0, *inner_offsets, span - 1
                    hash_sum = sum(
                        hashes[i : i + size] for hashes, i in zip(char_hashes, offsets)
                    )
                    yield span, hash_sum >> np.uint32(32 - _SLOT_BITS), span - length

    def features(self, strings: pa.Array) -> SparseFeatures:
        """Return each string's normalised feature vector. Sorts packed keys to group duplicates."""
        occurrences = self.occurrences(strings)
        keys = [
            (rows << _SLOT_BITS | slots) << 4 | gaps
            for rows, slots, gaps in occurrences
        ]
        keys = np.sort(np.concatenate(keys))
        group_starts = run_starts(keys >> 4)
        values = np.add.reduceat((self.decay ** np.arange(16))[keys & 15], group_starts)
        rows, slots = np.divmod(keys[group_starts] >> 4, SLOTS)
        return SparseFeatures(
            rows, slots, values / np.sqrt(np.bincount(rows, values**2))[rows]
        )

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the normalised kernel matrix between `strings` and `landmarks`."""
        basis = self.features(landmarks)
        inputs = self.features(strings)
        slots, indices = np.unique(basis.slots, return_inverse=True)
        dense = np.zeros((len(slots), len(landmarks)), dtype=np.float32)
        dense[indices, basis.rows] = basis.values
        mask = np.isin(inputs.slots, slots)
        indices, values = np.searchsorted(slots, inputs.slots[mask]), inputs.values[
            mask
        ].astype("f4")
        bounds = np.searchsorted(inputs.rows[mask], np.arange(len(strings) + 1))
        return np.array(
            [values[a:b] @ dense[indices[a:b]] for a, b in zip(bounds, bounds[1:])]
        )


class KernelSvm(NamedTuple):
    """A fitted kernel SVM. The weighted landmarks are summed into one weight per subsequence, so
    inference cost is independent of the number of landmarks."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        strings: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: pa.Array,
    ) -> KernelSvm:
        """Fit on `strings` and their +1/-1 `labels`, using a sample-weighted squared hinge loss."""
        eigvals, eigvecs = np.linalg.eigh(
            kernel.matrix(landmarks, landmarks).astype(np.float64)
        )
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        embeddings = kernel.matrix(strings, landmarks) @ whitening.astype(np.float32)
        *coef, bias = _fit_linear_svm(embeddings, labels, sample_weights)
        rows, slots, values = kernel.features(landmarks)
        used_slots, indices = np.unique(slots, return_inverse=True)
        return cls(
            kernel,
            used_slots,
            np.bincount(indices, values * (whitening @ coef)[rows]),
            bias,
        )

    def table(self) -> np.ndarray:
        """Return a dense lookup table of weights, indexed by hash slot."""
        table = np.zeros(SLOTS, dtype=np.float32)
        table[self.slots] = self.weights
        return table

    def substrings_above(
        self,
        text: str,
        starts: np.ndarray,
        ends: np.ndarray,
        table: np.ndarray,
        floor: float,
    ) -> Iterator[tuple[int, str, float]]:
        """Yield the index, text and decision value of each `text[start:end]` scoring above `floor`.

        Each substring must be delimited by the kernel's boundary markers in `text`. Prefix sums
        then give the bound used in `_margins` for all substrings in one pass, even if they overlap.
        """
        sizes = ends - starts + 2
        dots = np.zeros(len(starts))
        sq_norms = np.full(len(starts), 1e-12)
        for span, layouts in groupby(self.kernel.layouts(text), itemgetter(0)):
            values = np.zeros(len(text) + 3, dtype=np.float32)
            sq_weight = 0.0
            for _, slots, gaps in layouts:
                values[1:] += self.kernel.decay**gaps * table.take(slots)
                sq_weight += self.kernel.decay ** (2 * gaps)
            sums = np.cumsum(values, dtype=np.float64)
            count = np.maximum(sizes - span + 1, 0)
            dots += sums[starts + count] - sums[starts]
            sq_norms += sq_weight * count
        candidates = np.flatnonzero(
            np.maximum(dots, 0) / np.sqrt(sq_norms) + self.bias > floor
        )
        strings = [
            text[start:end] for start, end in zip(starts[candidates], ends[candidates])
        ]
        margins = self._margins(pa.array(strings), table, floor) if strings else []
        return (
            result for result in zip(candidates, strings, margins) if result[2] > floor
        )

    def margins(self, strings: pa.Array, floor: float = -1.0) -> np.ndarray:
        """Return each string's decision value, clipped to a minimum of `floor`."""
        table = self.table()
        parts = [
            self._margins(chunk, table, floor)
            for chunk in iter_text_chunks(strings, _CHUNK_BYTES)
        ]
        return np.concatenate([np.empty(0), *parts])

    def _margins(
        self, strings: pa.Array, table: np.ndarray, floor: float
    ) -> np.ndarray:
        """Score one chunk. Exact norms are expensive because duplicate subsequences must be merged.
        The unmerged norm is a lower bound, enough to prune nearly all strings as below `floor`.
        """
        dots = np.zeros(len(strings))
        sq_norms = np.full(len(strings), 1e-12)
        for rows, slots, gaps in self.kernel.occurrences(strings):
            dots += self.kernel.decay**gaps * np.bincount(
                rows, table.take(slots), len(strings)
            )
            sq_norms += self.kernel.decay ** (2 * gaps) * np.bincount(
                rows, minlength=len(strings)
            )
        candidates = np.flatnonzero(
            np.maximum(dots, 0) / np.sqrt(sq_norms) + self.bias > floor
        )
        rows, slots, values = self.kernel.features(strings.take(candidates))
        margins = np.full(len(strings), floor)
        margins[candidates] = (
            np.bincount(rows, values * table[slots], len(candidates)) + self.bias
        )
        return np.maximum(margins, floor)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return (values ^ values >> np.uint32(15)) * np.uint32(0x85EBCA6B)


def _fit_linear_svm(
    x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton steps on the margin violators and return its weights and bias."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.ones(x.shape[1] - 1), 1e-6)

    def loss(weights: np.ndarray) -> float:
        return (
            ridge @ weights**2
            + sample_weights @ np.maximum(1 - y * (x @ weights), 0) ** 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(30):
        violates_margin = y * (x @ weights) < 1
        row_scale = np.sqrt(sample_weights[violates_margin])
        x_scaled = x[violates_margin] * row_scale[:, None]
        hessian = x_scaled.T @ x_scaled + np.diag(ridge)
        newton_weights = np.linalg.solve(
            hessian, (y[violates_margin] * row_scale) @ x_scaled
        )
        previous_loss = loss(weights)
        weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(5)), key=loss
        )
        if loss(weights) > 0.999 * previous_loss:
            break
    return weights
