"""Network architecture, forward pass and backpropagation. All weights and biases are stored in one flat vector."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from acclaim.learning.storable import Storable
from acclaim.operators.metrics import EPSILON

# Activation name -> (function, derivative in terms of the function's output).
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0), lambda output: output > 0),
    "tanh": (np.tanh, lambda output: 1 - output * output),
    "sigmoid": (
        lambda z: (np.tanh(z / 2) + 1) / 2,
        lambda output: output * (1 - output),
    ),
}
HARD_SIGMOID_SLOPE = 0.2


@dataclass(frozen=True)
class Architecture(Storable):
    """A multilayer perceptron over `features` with one sigmoid output, or a hard sigmoid if `hard_output` is set."""

    features: tuple[str, ...]
    hidden: tuple[int, ...]
    activation: str = "relu"
    hard_output: bool = False

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"The activation must be one of {sorted(ACTIVATIONS)}, not {self.activation!r}"
            )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return a parameter vector with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
        rng, params = np.random.RandomState(seed), []
        for fan_in, fan_out in self._shapes:
            gain = 4 if self.activation == "sigmoid" and fan_out > 1 else 1
            weights = (
                rng.uniform(-1, 1, (fan_in, fan_out))
                * gain
                * np.sqrt(6 / (fan_in + fan_out))
            )
            # Centre the output weights: an output that starts in the clipped range would have zero gradient.
            params += [
                (weights - weights.mean() if fan_out == 1 else weights).ravel(),
                np.zeros(fan_out),
            ]
        return np.concatenate(params).astype(np.float32)

    def probabilities(self, params: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row."""
        return self._forward(self._layers(params), inputs)[1]

    def gradient(
        self, params: np.ndarray, inputs: np.ndarray, labels: np.ndarray, l2: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the batch loss and the predicted probabilities.

        The loss is (summed cross-entropy + l2 / 2 * |weights|^2) divided by the batch size.
        """
        layers = self._layers(params)
        gradient = np.empty_like(params)
        activations, probabilities = self._forward(layers, inputs)
        error = probabilities - labels
        if self.hard_output:
            variance = probabilities * (1 - probabilities)
            error = (
                error
                * HARD_SIGMOID_SLOPE
                * (variance > 0)
                / np.maximum(variance, EPSILON)
            )
        error = error[:, None] / len(labels)
        for layer_idx, (weight_grad, bias_grad) in reversed(
            list(enumerate(self._layers(gradient)))
        ):
            np.matmul(activations[layer_idx].T, error, out=weight_grad)
            weight_grad += l2 / len(labels) * layers[layer_idx][0]
            error.sum(axis=0, out=bias_grad)
            if layer_idx:
                error = (
                    error
                    @ layers[layer_idx][0].T
                    * ACTIVATIONS[self.activation][1](activations[layer_idx])
                )
        return gradient, probabilities

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return list(pairwise([len(self.features), *self.hidden, 1]))

    def _layers(self, params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        end_offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in self._shapes]
        )
        matrices = [
            chunk.reshape(-1, fan_out)
            for chunk, (_, fan_out) in zip(np.split(params, end_offsets), self._shapes)
        ]
        return [(matrix[:-1], matrix[-1]) for matrix in matrices]

    def _forward(
        self, layers: list, inputs: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        activations = [inputs]
        for weights, biases in layers[:-1]:
            activations.append(
                ACTIVATIONS[self.activation][0](activations[-1] @ weights + biases)
            )
        logits = activations[-1] @ layers[-1][0][:, 0] + layers[-1][1]
        if self.hard_output:
            return activations, np.clip(HARD_SIGMOID_SLOPE * logits + 0.5, 0, 1)
        return activations, ACTIVATIONS["sigmoid"][0](logits)
