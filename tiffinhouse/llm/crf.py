"""A linear-chain conditional random field (Lafferty et al., ICML 2001), batched over sequences.

Sequences are concatenated along the rows of a feature matrix, and `lengths` gives their lengths.
"""

from dataclasses import dataclass

import numpy as np

from tiffinhouse.llm.batches import lengths_to_offsets, concat_ranges
from tiffinhouse.llm.descent import Adam, parameter_views, allocate_parameters

_TRAINING_STEPS = 360
_CHAINS_PER_STEP = 96
_LEARNING_RATES = (0.1, 0.03, 0.01)
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class LinearChain:
    """A CRF with weights `emissions[feature, label]` and `transitions[label, next_label]`."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        n_labels: int = 2,
    ) -> "LinearChain":
        """Maximise the likelihood of `labels`. Empty input yields all-zero weights."""
        shapes = {
            "emissions": (features.shape[1], n_labels),
            "transitions": (n_labels, n_labels),
        }
        vector = allocate_parameters(shapes)
        lengths = lengths[lengths > 0]
        model = cls(**vars(parameter_views(vector, shapes)))
        starts = lengths_to_offsets(lengths)
        rng = np.random.default_rng(0)
        for learning_rate in _LEARNING_RATES if len(lengths) else ():
            optimiser = Adam(vector, learning_rate)
            for _ in range(_TRAINING_STEPS // len(_LEARNING_RATES)):
                seq_ids = rng.permutation(len(lengths))[:_CHAINS_PER_STEP]
                rows = concat_ranges(starts[seq_ids], lengths[seq_ids])
                grads = model.gradient(features[rows], labels[rows], lengths[seq_ids])
                optimiser.step(
                    np.concatenate(grads).ravel() / len(rows) + _WEIGHT_DECAY * vector
                )
        return model

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood: expected minus observed counts."""
        features = features.astype(self.emissions.dtype)
        scores = (features @ self.emissions).astype(np.float64)
        steps = _row_indices_by_position(lengths)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for rows in steps:
            forward[rows] += np.logaddexp.reduce(
                forward[rows - 1, :, None] + self.transitions, 1
            )
        for rows in reversed(steps):
            next_scores = (scores[rows] + backward[rows])[:, None, :]
            backward[rows - 1] = np.logaddexp.reduce(self.transitions + next_scores, 2)

        one_hot = np.eye(len(self.transitions))[labels]
        next_rows = np.concatenate([np.empty(0, np.int64), *steps])
        pair_scores = (
            forward[next_rows - 1, :, None]
            + self.transitions
            + (scores + backward)[next_rows, None, :]
        )
        d_scores = (_softmax(forward + backward, 1) - one_hot).astype(features.dtype)
        d_transitions = (
            _softmax(pair_scores, (1, 2)).sum(axis=0)
            - one_hot[next_rows - 1].T @ one_hot[next_rows]
        )
        return features.T @ d_scores, d_transitions

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties go to the lower label."""
        scores = (features.astype(self.emissions.dtype) @ self.emissions).astype(
            np.float64
        )
        steps = _row_indices_by_position(lengths)
        for rows in steps:
            scores[rows] += (scores[rows - 1, :, None] + self.transitions).max(axis=1)
        labels = scores.argmax(axis=1)
        for rows in reversed(steps):
            labels[rows - 1] = (
                scores[rows - 1] + self.transitions.T[labels[rows]]
            ).argmax(axis=1)
        return labels


def _row_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, starting from the second position."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    positions = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[longest_first], -positions)
    return [
        starts[:count] + position for position, count in zip(positions, active_counts)
    ]


def _softmax(scores: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)
