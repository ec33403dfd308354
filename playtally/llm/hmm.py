"""A discrete hidden Markov model with scaled forward and backward recursions (Rabiner, 1989).

Sequences are processed in packed batches. They are sorted by descending length and interleaved: first every
sequence's first symbol, then every second one, and so on. ``batch_sizes`` counts the active sequences per time step.
Each step has a fixed Python overhead regardless of its size, so one very long sequence dominates its batch's runtime.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, ranges

# Pseudo-counts that keep every probability positive: per state for emissions, and per transition.
_EMISSION_PRIOR = 2000.0
_TRANSITION_PRIOR = 0.1
_INITIAL_SELF_TRANSITION_PROB = 0.9


def batch_sizes_per_step(lengths: np.ndarray) -> np.ndarray:
    """Return the number of active sequences at each time step, given the sequence lengths."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def sequence_indices(batch_sizes: np.ndarray) -> np.ndarray:
    """Return the sequence index of each interleaved symbol."""
    return ranges(0, batch_sizes)


class HiddenMarkovModel(NamedTuple):
    """HMM parameters, indexed as ``emission[symbol, state]`` and ``transition[from_state, to_state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model that favours self-transitions, with randomly perturbed symbol frequencies per state."""
        emission = frequencies[:, None] * np.random.default_rng(seed).exponential(
            size=(len(frequencies), num_states)
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            emission / emission.sum(axis=0),
        )

    @classmethod
    def estimate(cls, counts: np.ndarray, frequencies: np.ndarray) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step on summed ``expected_counts``."""
        emission = counts[: len(frequencies)] + _EMISSION_PRIOR * frequencies[:, None]
        transitions = counts[len(frequencies) :] + _TRANSITION_PRIOR
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[-1], transitions[:-1], emission / emission.sum(axis=0))

    def step_probabilities(
        self, symbols: np.ndarray, batch_sizes: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's probability given its prefix. Their product is the sequence's exact likelihood."""
        return self._forward(symbols, batch_sizes)[1][:, 0]

    def expected_counts(
        self, symbols: np.ndarray, batch_sizes: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run the E-step and return the expected counts and the total log10 likelihood of the sequences.

        The counts have one column per state. The rows hold emission counts (one row per symbol), then transition
        counts (one row per previous state), then start counts.
        """
        state_probs, scales = self._forward(symbols, batch_sizes)
        transition_weights = np.zeros_like(self.transition)
        weighted_beta = np.empty((0, len(self.start)))
        for end, begin in pairwise(reversed(lengths_to_offsets(batch_sizes).tolist())):
            active_probs = state_probs[begin : begin + len(weighted_beta)]
            beta = weighted_beta.dot(self.transition.T)
            transition_weights += active_probs.T.dot(weighted_beta)
            active_probs *= beta
            weighted_beta = self.emission.take(symbols[begin:end], axis=0)
            weighted_beta /= scales[begin:end]
            weighted_beta[: len(beta)] *= beta
        emission_counts = np.column_stack(
            [np.bincount(symbols, probs, len(self.emission)) for probs in state_probs.T]
        )
        return (
            np.vstack(
                [
                    emission_counts,
                    transition_weights * self.transition,
                    state_probs[: len(weighted_beta)].sum(axis=0),
                ]
            ),
            np.log10(scales).sum(),
        )

    def _forward(
        self, symbols: np.ndarray, batch_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised forward probabilities after each symbol, and their normalising constants."""
        alpha = self.emission.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        prior = self.start[None, :]
        ones = np.ones((len(self.start), 1))
        for begin, end in pairwise(lengths_to_offsets(batch_sizes).tolist()):
            step_alpha = alpha[begin:end]
            step_alpha *= prior[: end - begin]
            step_alpha /= step_alpha.dot(ones, out=scales[begin:end])
            prior = step_alpha.dot(self.transition)
        return alpha, scales
