"""Mini-batch gradient descent optimisers. They update weights in place and overwrite the gradient as scratch space."""

import math

import numpy as np

MOMENTUM = 0.9
SECOND_MOMENT_DECAY = 0.999


class Momentum:
    """Stochastic gradient descent with momentum."""

    def __init__(self, weights: np.ndarray, step: float):
        self.weights = weights
        self.step = step
        self.velocity = np.zeros_like(weights)

    def update(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step to the weights."""
        self.velocity *= MOMENTUM
        self.velocity += gradient
        self.weights -= np.multiply(
            self.velocity, self._step_sizes(gradient), out=gradient
        )

    def _step_sizes(self, gradient: np.ndarray) -> np.ndarray | float:
        return self.step


class Adam(Momentum):
    """Momentum with per-weight step sizes adapted to recent gradient magnitudes (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, step: float):
        super().__init__(weights, step)
        self.squares = np.zeros_like(weights)
        self.steps_done = 0

    def _step_sizes(self, gradient: np.ndarray) -> np.ndarray:
        self.steps_done += 1
        self.squares *= SECOND_MOMENT_DECAY
        self.squares += np.square(gradient, out=gradient)
        first_moment_scale = (1 - MOMENTUM) / (1 - MOMENTUM**self.steps_done)
        second_moment_scale = (1 - SECOND_MOMENT_DECAY) / (
            1 - SECOND_MOMENT_DECAY**self.steps_done
        )
        denominator = np.sqrt(self.squares, out=gradient)
        denominator += 1e-8
        return np.divide(
            self.step * first_moment_scale / math.sqrt(second_moment_scale),
            denominator,
            out=denominator,
        )


OPTIMISERS = {"sgd": Momentum, "adam": Adam}
