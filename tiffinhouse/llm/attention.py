"""A causal self-attention network in numpy, over overlapping windows of a sequence.

It has one single-head attention layer, a learned relative position bias, and a tanh layer before
the softmax. With one head, the key and value projections are absorbed into the adjacent matrices.
"""

import math
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from tiffinhouse.llm.batches import lengths_to_offsets, concat_ranges
from tiffinhouse.llm.descent import (
    ParameterShapes,
    parameter_views,
    allocate_parameters,
)

NO_INPUT = 0
NO_TARGET = -1

_SCORE_LIMIT = 20
_LOG2_E = 1 / math.log(2)
_WINDOWS_PER_STACK = 16


@dataclass(frozen=True)
class AttentionConfig:
    """Model dimensions. Of each `window` inputs, the first `overlap` are used only as context."""

    inputs: int = 2048
    classes: int = 96
    width: int = 16
    hidden: int = 32
    window: int = 24
    overlap: int = 8

    @property
    def stride(self) -> int:
        return self.window - self.overlap

    @property
    def weights(self) -> ParameterShapes:
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "distance": (self.window,),
            "direct": (self.width, self.hidden),
            "value": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
        }


class Windows(NamedTuple):
    """Sliding windows: row `i` predicts `targets[i]` from `inputs[i]` in sequence `owners[i]`."""

    inputs: np.ndarray
    targets: np.ndarray
    owners: np.ndarray

    @classmethod
    def over(
        cls,
        config: AttentionConfig,
        inputs: np.ndarray,
        targets: np.ndarray,
        lengths: np.ndarray,
    ) -> "Windows":
        """Build windows over concatenated sequences so each element is a target exactly once.

        Each element has an input id and a target id. It is predicted from at least `overlap` + 1
        preceding elements, with each sequence left-padded with `NO_INPUT`.
        """
        counts = -(-lengths // config.stride)
        target_offsets = lengths_to_offsets(counts) * config.stride
        input_offsets = target_offsets + (pad := config.overlap + 1) * np.arange(
            len(target_offsets)
        )
        padded_targets = np.full(target_offsets[-1], NO_TARGET, targets.dtype)
        padded_inputs = np.full(input_offsets[-1], NO_INPUT, inputs.dtype)
        spans = zip(
            lengths_to_offsets(lengths), lengths, target_offsets, input_offsets + pad
        )
        for start, length, target_start, input_start in spans:
            padded_targets[target_start : target_start + length] = targets[
                start : start + length
            ]
            padded_inputs[input_start : input_start + length] = inputs[
                start : start + length
            ]

        seq_ids = np.repeat(np.arange(len(lengths)), counts)
        starts = input_offsets[seq_ids] + config.stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            padded_inputs, config.window
        )[starts]
        return cls(windows, padded_targets.reshape(-1, config.stride), seq_ids)


class AttentionNetwork:
    """Per-position classifier over a batch of windows. Its weights are views into `vector`."""

    def __init__(self, config: AttentionConfig, vector: np.ndarray):
        self.shape, self.vector = config, vector
        self._weights = parameter_views(vector, config.weights)
        distances = np.arange(config.overlap, config.window)[:, None] - np.arange(
            config.window
        )
        self._visible = distances >= 0
        self._distances = np.abs(distances)
        # Viewing adjacent floats as one complex number halves the cost of the scatter-add.
        self._cell_type = (
            vector.dtype if config.width % 2 else np.result_type(vector, np.complex64)
        )
        embedding_view = self._weights.embedding.view(self._cell_type)
        self._embedding_cells = np.arange(embedding_view.size).reshape(
            embedding_view.shape
        )

    @staticmethod
    def initial_weights(
        config: AttentionConfig, class_priors: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return initial weights that favour nearby positions and predict the class priors."""
        vector = allocate_parameters(config.weights)
        vector[:] = np.random.default_rng(seed).normal(
            0, config.width**-0.5, len(vector)
        )
        weights = parameter_views(vector, config.weights)
        weights.distance[:] = -np.minimum(np.abs(np.arange(config.window) - 1), 5)
        weights.output[:-1], weights.output[-1] = 0, np.log(class_priors + 1e-9)
        return vector

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for `NO_TARGET`."""
        cache = self._forward(inputs)
        log_probs = np.log(
            cache.odds.ravel()[self._cells(targets)] / cache.totals.ravel()
        )
        return np.where(targets == NO_TARGET, 0, log_probs.reshape(targets.shape))

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets."""
        weights = self._weights
        cache = self._forward(inputs)
        gradient = np.zeros_like(self.vector)
        grads = parameter_views(gradient, self.shape.weights)
        query_shape = cache.queries.shape

        # The logit gradient is `odds * scale`; apply the scale to the narrower matrices instead.
        target_mask = (targets != NO_TARGET).reshape(cache.totals.shape)
        scale = (target_mask / (cache.totals * max(1, int(target_mask.sum()))))[
            ..., None
        ]
        cache.odds.ravel()[self._cells(targets)] -= cache.totals.ravel()
        scaled = cache.hidden * scale
        grads.output[:] = _sum_batched_matmul(scaled, cache.odds)
        scaled *= cache.hidden
        d_hidden = cache.odds @ weights.output.T.copy()
        d_hidden *= np.subtract(scale, scaled, out=scaled)
        grads.direct[:] = _sum_batched_matmul(cache.own, d_hidden)
        grads.value[:] = _sum_batched_matmul(cache.context, d_hidden)

        d_context = (d_hidden @ weights.value.T.copy()).reshape(query_shape)
        d_scores = d_context @ cache.keys
        d_scores -= np.einsum(
            "wij,wij->wi", d_context, cache.context.reshape(query_shape)
        )[..., None]
        d_scores *= cache.attention
        grads.distance[:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ cache.embedded).reshape(cache.own.shape)
        grads.query[:] = _sum_batched_matmul(cache.own, d_queries)

        d_query_inputs = d_hidden @ weights.direct.T.copy()
        d_query_inputs += d_queries @ weights.query.T.copy()
        d_embedded = cache.attention.mT @ d_context
        d_embedded += d_scores.mT @ cache.queries
        d_embedded[:, self.shape.overlap :] += d_query_inputs.reshape(query_shape)
        table, values = (
            x.ravel().view(self._cell_type) for x in (grads.embedding, d_embedded)
        )
        np.add.at(table, self._embedding_cells.take(inputs, axis=0).ravel(), values)
        return gradient

    def _forward(self, inputs: np.ndarray) -> SimpleNamespace:
        """Run the forward pass, a few windows per matmul to use BLAS's small-matrix fast path."""
        config = self.shape
        weights = self._weights
        cache = SimpleNamespace()
        stacked_shape = (
            -1,
            math.gcd(len(inputs), _WINDOWS_PER_STACK) * config.stride,
            config.width,
        )
        cache.embedded = weights.embedding.take(inputs, axis=0)
        cache.keys = cache.embedded.mT.copy()
        cache.own = cache.embedded[:, config.overlap :].reshape(stacked_shape)
        cache.queries = (cache.own @ weights.query).reshape(
            -1, config.stride, config.width
        )

        scores = cache.queries @ cache.keys
        cache.attention = np.exp(
            scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores), out=scores
        )
        cache.attention *= np.exp(weights.distance)[self._distances] * self._visible
        cache.attention /= _row_sums(cache.attention)[..., None]
        cache.context = (cache.attention @ cache.embedded).reshape(stacked_shape)

        # The last hidden unit is fixed at 1 to provide the output bias. The bounded activations
        # also keep the logits far from overflow.
        cache.hidden = cache.own @ weights.direct
        cache.hidden += cache.context @ weights.value
        np.tanh(cache.hidden, out=cache.hidden)[..., -1] = 1
        logits = cache.hidden @ (weights.output * _LOG2_E)
        cache.odds = np.exp2(logits, out=logits)
        cache.totals = _row_sums(cache.odds)
        return cache

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's flat index into `odds`, the unnormalised class probabilities."""
        return np.arange(targets.size) * self.shape.classes + np.maximum(
            targets.ravel(), 0
        )


def _sum_batched_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.mT @ right).sum(axis=0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matmul, which is several times faster than `sum` on a short axis."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        values.shape[:-1]
    )
