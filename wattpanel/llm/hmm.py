"""Hidden Markov model algorithms, vectorized over batches of sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wattpanel.llm.text import concat_ranges


class Hmm(NamedTuple):
    """HMM probabilities: `start[state]`, `transition[state, next]`, `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: float = 0.5) -> Hmm:
        """Estimate the parameters from the output of `expected_counts` (M-step).

        Each row is smoothed with `prior` pseudocounts. Emission pseudocounts are distributed in
        proportion to the state weights, which shrinks rare symbols toward their overall frequency.
        """
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + prior / n_states
        transitions /= transitions.sum(axis=1, keepdims=True)
        state_weights = counts[n_states + 1 :].sum(axis=0) + prior
        emission_counts = (
            counts[n_states + 1 :] + prior * state_weights / state_weights.sum()
        )
        return cls(
            transitions[0],
            transitions[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the exact log10 likelihood of each sequence with the scaled forward algorithm."""
        order, steps = _pack_sequences(lengths)
        symbols = symbols[order]
        scales = np.empty(len(order))
        ones = np.ones(len(self.start))
        predicted = np.tile(self.start, (len(lengths), 1))
        for step in steps:
            forward = self.emission.take(symbols[step], axis=0)
            forward *= predicted[: len(forward)]
            scales[step] = forward @ ones
            forward /= scales[step, None]
            predicted = forward @ self.transition
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)[order]
        return np.bincount(sequence_ids, np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (E-step).

        The result has one column per state. Its rows hold the start counts, then the transition
        counts from each state, then the emission counts of each symbol. Single precision is
        sufficient for these counts.
        """
        start, transition, emission = (table.astype(np.float32) for table in self)
        order, steps = _pack_sequences(lengths)
        symbols = symbols[order].astype(np.intp)
        # One row per state keeps every inner loop long and contiguous.
        evidence = np.ascontiguousarray(emission.T).take(symbols, axis=1)
        posterior = np.empty_like(evidence)
        predicted = np.tile(start[:, None], len(lengths))
        for step in steps:
            step_evidence = evidence[:, step]
            forward = step_evidence * predicted[:, : step_evidence.shape[1]]
            scale = 1 / forward.sum(axis=0)
            step_evidence *= scale
            forward *= scale
            posterior[:, step], predicted = forward, transition.T @ forward

        transition_weights = np.zeros(transition.shape)
        next_evidence = evidence[:, :0]
        for step in reversed(steps):
            continuing = slice(step.start, step.start + next_evidence.shape[1])
            transition_weights += posterior[:, continuing] @ next_evidence.T
            backward = transition @ next_evidence
            posterior[:, continuing] *= backward
            evidence[:, continuing] *= backward
            next_evidence = evidence[:, step]
        emission_counts = np.zeros_like(emission.T, order="C")
        for counts, state_posterior in zip(emission_counts, posterior):
            np.add.at(counts, symbols, state_posterior)
        start_counts = posterior[:, steps[0]].sum(axis=1, dtype=np.float64)
        return np.vstack(
            [start_counts, transition_weights * self.transition, emission_counts.T]
        )


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that put concatenated sequences in time-major order, and a slice per step.

    Each step is sorted by descending sequence length, so the sequences that continue form a prefix.
    """
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    order += np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    ends = np.cumsum(batch_sizes).tolist()
    return order, list(map(slice, [0, *ends], ends))
