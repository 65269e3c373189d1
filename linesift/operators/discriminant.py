"""A linear classifier trained incrementally from running sums, in a single pass over the data."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from linesift.functions.network import MultilayerPerceptron
from linesift.operators.examples import Examples

# Fraction of the mean variance added to the covariance diagonal to keep the matrix invertible.
_SHRINKAGE = 0.01


@dataclass(frozen=True, eq=False)
class LinearDiscriminant:
    """Linear discriminant analysis of message vectors.

    ``moments`` is the sum over all lines seen of ``z zᵀ``, where ``z`` is a line's one-hot class
    followed by its vector. It holds the class counts, class sums and scatter matrix. Addition is
    commutative, so the classifier does not depend on how the lines were batched.
    """

    class_count: int
    moments: np.ndarray

    @classmethod
    def empty(cls, class_count: int, vector_size: int) -> Self:
        return cls(class_count, np.zeros((class_count + vector_size,) * 2))

    def updated(self, examples: Examples) -> Self:
        """Return the classifier updated with one pass over ``examples``."""
        one_hot = np.eye(self.class_count)

        def compute_moments(features: np.ndarray, classes: np.ndarray) -> np.ndarray:
            augmented = np.hstack([one_hot[classes], features])
            return (augmented.T @ augmented).ravel()

        delta = examples.sum_over_batches(compute_moments)
        if delta is None:
            return self
        return type(self)(
            self.class_count, self.moments + delta.reshape(self.moments.shape)
        )

    def network(self) -> MultilayerPerceptron:
        """Convert the classifier to a network with no hidden layers."""
        num_classes = self.class_count
        counts = self.moments.diagonal()[:num_classes]
        sums = self.moments[num_classes:, :num_classes]
        means = sums / np.maximum(counts, 1)
        covariance = (self.moments[num_classes:, num_classes:] - sums @ means.T) / max(
            counts.sum(), 1
        )
        ridge = _SHRINKAGE * covariance.diagonal().mean() + 1e-12
        weights = np.linalg.solve(covariance + ridge * np.eye(len(covariance)), means)
        biases = np.log(counts + 1e-300) - (means * weights).sum(axis=0) / 2
        return MultilayerPerceptron(weights.shape, np.append(weights, biases))
