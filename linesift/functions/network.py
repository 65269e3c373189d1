"""Multilayer perceptron forward and backward passes over a batch of message vectors."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place, since allocation costs more than the computation."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def weight_count(layers: tuple[int, ...]) -> int:
    """Return the total number of weights and biases for the given layer sizes."""
    return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layers))


@dataclass(frozen=True, eq=False)
class MultilayerPerceptron:
    """A feedforward network with sigmoid hidden layers and a softmax output.

    For each pair of adjacent ``layers``, ``weights`` stores an input-by-output matrix in row-major
    order followed by the biases. This matches the layout of Spark ML's perceptron.
    """

    layers: tuple[int, ...]
    weights: np.ndarray

    def __post_init__(self):
        if len(self.weights) != weight_count(self.layers):
            raise ValueError(
                f"{len(self.weights)} weights do not fit the layers {self.layers}"
            )

    @classmethod
    def random(cls, layers: tuple[int, ...], seed: int) -> Self:
        """Create a network with Xavier uniform initialization (Glorot and Bengio, 2010)."""
        network = cls(layers, np.zeros(weight_count(layers)))
        rng = np.random.default_rng(seed)
        for matrix, _ in network.parameters():
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / sum(matrix.shape)
            )
        return network

    def parameters(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and biases as views of ``weights``."""
        views, start = [], 0
        for fan_in, fan_out in pairwise(self.layers):
            layer = self.weights[start : start + (fan_in + 1) * fan_out].reshape(
                -1, fan_out
            )
            views.append((layer[:-1], layer[-1]))
            start += layer.size
        return views

    def project(self, features: np.ndarray) -> np.ndarray:
        """Multiply by the first weight matrix. This is linear, so it commutes with averaging."""
        return features @ self.parameters()[0][0]

    def probabilities(self, projected: np.ndarray) -> np.ndarray:
        """Return class probabilities for inputs already transformed by :meth:`project`."""
        return np.exp(self._forward(projected)[1])

    def assess(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, int, np.ndarray]:
        """Return a batch's summed cross-entropy loss, correct prediction count and gradient."""
        activations, log_probabilities = self._forward(self.project(features))
        label_indices = (np.arange(len(labels)), labels)
        delta = np.exp(log_probabilities)
        delta[label_indices] -= 1
        gradients = []
        for inputs, (matrix, _) in zip(
            [features, *activations][::-1], self.parameters()[::-1]
        ):
            gradients = [(inputs.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            if inputs is not features:
                delta = (delta @ matrix.T) * inputs * (1 - inputs)
        num_correct = (log_probabilities.argmax(axis=1) == labels).sum()
        return (
            float(-log_probabilities[label_indices].sum()),
            int(num_correct),
            np.concatenate(gradients),
        )

    def for_raw_features(self, center: np.ndarray, scale: np.ndarray) -> Self:
        """Return a copy with ``(x - center) / scale`` folded into the first layer."""
        network = type(self)(self.layers, self.weights.astype(np.float64))
        matrix, biases = network.parameters()[0]
        matrix /= scale[:, None]
        biases -= center @ matrix
        return network

    def _forward(self, projected: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        (_, first_biases), *remaining_layers = self.parameters()
        activations, logits = [], projected + first_biases
        for matrix, biases in remaining_layers:
            activations.append(sigmoid(logits))
            # Unlike BLAS matmul, einsum's rounding is independent of a row's position in the batch.
            logits = np.einsum("ij,kj->ik", activations[-1], matrix.T.copy()) + biases
        logits -= logits.max(axis=1, keepdims=True)
        return activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
