"""Gradient descent for models whose parameters are named views into one flat vector."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

ParameterShapes = Mapping[str, tuple[int, ...]]


def allocate_parameters(shapes: ParameterShapes) -> np.ndarray:
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def parameter_views(vector: np.ndarray, shapes: ParameterShapes) -> SimpleNamespace:
    """Split `vector` into consecutive views with the names and shapes given in `shapes`."""
    views, offset = {}, 0
    for name, shape in shapes.items():
        views[name] = vector[offset : (offset := offset + math.prod(shape))].reshape(
            shape
        )
    return SimpleNamespace(**views)


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates `vector` in place."""

    def __init__(self, vector: np.ndarray, rate: float):
        self.steps = 0
        self._vector, self._rate = vector, rate
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self._vector -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)
