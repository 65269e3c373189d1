import numpy as np
import pyarrow as pa
import pytest

from linesift.functions.network import MultilayerPerceptron, weight_count
from linesift.functions.vectors import WordMatrix, from_bytes, to_bytes


def predict_probabilities(
    network: MultilayerPerceptron, features: np.ndarray
) -> np.ndarray:
    return network.probabilities(network.project(features))


def test_weight_count_must_match_layer_sizes():
    assert weight_count((200, 80, 5, 2)) == 16_497
    with pytest.raises(ValueError, match="do not fit"):
        MultilayerPerceptron((3, 2), np.zeros(7))


@pytest.mark.parametrize("layers", [(4, 2), (4, 3, 2), (4, 5, 3, 2, 3)])
def test_gradient_matches_finite_differences(layers):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=weight_count(layers))
    features = rng.normal(size=(7, 4))
    classes = rng.integers(layers[-1], size=7)

    def compute_loss(delta: np.ndarray) -> float:
        return MultilayerPerceptron(layers, weights + delta).assess(features, classes)[
            0
        ]

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    gradient = MultilayerPerceptron(layers, weights).assess(features, classes)[2]
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_standardization_folds_into_the_first_layer():
    rng = np.random.default_rng(1)
    network = MultilayerPerceptron.random((4, 3, 2), seed=1)
    features = rng.normal(size=(5, 4))
    center = rng.normal(size=4)
    scale = rng.uniform(0.1, 2, size=4)
    np.testing.assert_allclose(
        predict_probabilities(network.for_raw_features(center, scale), features),
        predict_probabilities(network, (features - center) / scale),
    )


def test_large_weights_produce_finite_probabilities():
    network = MultilayerPerceptron((1, 1, 2), np.array([1e4, 0, 1e4, -1e4, 0, 0]))
    assert predict_probabilities(network, np.array([[1.0], [-1.0]])).tolist() == [
        [1, 0],
        [0.5, 0.5],
    ]


def test_mean_embedding_counts_unknown_tokens_as_zero_vectors():
    word_matrix = WordMatrix(["a", ""], np.array([[4.0, 8.0], [1.0, 1.0]], np.float32))
    messages = pa.array([["a", "unknown"], ["unknown"], [], None, [""], ["a"] * 5000])
    means = word_matrix.means(*word_matrix.locate(messages))
    assert means.tolist() == [[2, 4], [0, 0], [0, 0], [0, 0], [1, 1], [4, 8]]


def test_vector_serialization_round_trip():
    matrix = np.arange(12, dtype=np.float32).reshape(3, 4).T
    assert from_bytes(to_bytes(matrix)[1:], np.float32).tolist() == matrix[1:].tolist()
