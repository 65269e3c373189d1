"""A second-order factorization machine (Rendle, 2010) for binary classification."""

from dataclasses import dataclass, replace

import numpy as np

from linesift.llm.arrays import concat_ranges

_BATCH_ROWS = 256
_INIT_SCALE = 0.05
# The squared L2 norm at which a row's interaction term is scaled by 0.5.
_HALVING_SIZE = 50
# Adam's first and second moment decay rates (beta1, beta2), and epsilon to avoid division by zero.
_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for ``steps`` of Adam on 256-row mini-batches with learning rate decay.

    The L2 penalties are added to the summed loss, so their effect shrinks as the training set
    grows. Each step randomly drops a ``dropout`` fraction of the features. Otherwise, a feature
    that usually co-occurs with related features would never learn to be predictive on its own.

    ``sparsity`` is the corresponding L1 penalty. When features far outnumber rows, it keeps the
    model from overfitting to individual rows through their rare features.
    """

    rank: int = 8
    steps: int = 1000
    learning_rate: float = 0.1
    weight_penalty: float = 0.05
    factor_penalty: float = 5.0
    dropout: float = 0.5
    seed: int = 0
    sparsity: float = 0.5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with row indices in ``owners``."""

    owners: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __len__(self) -> int:
        return self.shape[0]

    def __pow__(self, exponent: int) -> "SparseRows":
        return replace(self, values=self.values**exponent)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(
                self.owners, self.values * dense[self.columns], len(self)
            )
        product = np.empty((len(self), dense.shape[1]), dense.dtype, order="F")
        for index, column in enumerate(dense.T):
            product[:, index] = self @ column
        return product

    def transpose(self) -> "SparseRows":
        return SparseRows(self.columns, self.owners, self.values, self.shape[::-1])


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a linear weight and a latent factor vector for each feature.

    The interaction weight of two features is the dot product of their factors, so it generalizes
    to unseen pairs. Interactions grow quadratically with a row's feature count and would dominate
    the linear term, so their sum is scaled down for rows with a large norm.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray | SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    def gradients(
        self, features: np.ndarray | SparseRows, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        probabilities, sums, scales = self._forward(features)
        errors = (probabilities - labels) / len(features)
        features_t = features.transpose()
        interaction_grads = features_t @ ((errors * scales)[:, None] * sums)
        diagonal_grads = (features_t**2 @ (errors * scales))[:, None] * self.factors
        return [
            errors.sum(keepdims=True),
            features_t @ errors,
            interaction_grads - diagonal_grads,
        ]

    def _forward(self, features: np.ndarray | SparseRows) -> tuple[np.ndarray, ...]:
        """Return each row's predicted probability, factor sums and interaction scale."""
        sums = features @ self.factors
        squares = features**2
        scales = 1 / (1 + squares @ np.ones_like(self.weights) / _HALVING_SIZE)
        diagonal_terms = squares @ np.square(self.factors).sum(axis=1)
        interactions = scales * (np.square(sums).sum(axis=1) - diagonal_terms) / 2
        return (
            (1 + np.tanh((self.bias + features @ self.weights + interactions) / 2)) / 2,
            sums,
            scales,
        )


def fit_factorization_machine(
    columns: np.ndarray,
    values: np.ndarray,
    row_offsets: np.ndarray,
    labels: np.ndarray,
    schedule: TrainingSchedule,
) -> FactorizationMachine:
    """Fit a model to 0/1 ``labels`` and a CSR matrix (``columns``, ``values``, ``row_offsets``).

    Column indices must be contiguous. Each step updates only the features active in its batch.
    If either class has no examples, the model predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(schedule.seed)
    num_rows = len(labels)
    num_positives = labels.sum()
    feature_counts = np.bincount(columns)
    bias = np.log([(num_positives + 1) / (num_rows - num_positives + 1)]).astype(
        np.float32
    )
    params = np.zeros((1 + schedule.rank, len(feature_counts)), np.float32)
    model = FactorizationMachine(bias, params[0], params[1:].T)
    if num_positives in (0, num_rows):
        return model
    # All-zero factors have zero gradient, so gradients are computed with decaying noise added.
    noise = rng.normal(0, _INIT_SCALE, params[1:].shape).astype(np.float32)
    # A feature is regularized only in steps where it is active, so rare ones get a larger penalty.
    active_prob = (
        1 - (1 - (1 - schedule.dropout) * feature_counts / num_rows) ** _BATCH_ROWS
    )
    reg_scales = (1 / (num_rows * active_prob)).astype(np.float32)
    l2_penalties = [schedule.weight_penalty] + [schedule.factor_penalty] * schedule.rank
    bias_optimizer = _Adam(bias)
    optimizers = list(map(_Adam, params))
    for step in range(1, schedule.steps + 1):
        batch = rng.integers(num_rows, size=_BATCH_ROWS)
        row_lengths = row_offsets[batch + 1] - row_offsets[batch]
        retained = np.flatnonzero(
            rng.random(row_lengths.sum(), np.float32) >= schedule.dropout
        )
        entries = concat_ranges(row_offsets[batch], row_lengths)[retained]
        row_ids = np.repeat(np.arange(_BATCH_ROWS), row_lengths)[retained]
        active_cols, col_ids = reindex_columns(columns[entries], len(feature_counts))
        features = SparseRows(
            row_ids, col_ids, values[entries], (_BATCH_ROWS, len(active_cols))
        )
        decay = 1 - (step - 1) / schedule.steps
        batch_params = params.take(active_cols, axis=1)
        reg_scale = reg_scales[active_cols]
        batch_params[1:] += decay * noise.take(active_cols, axis=1)
        grads = FactorizationMachine(
            bias, batch_params[0], batch_params[1:].T
        ).gradients(features, labels[batch])
        lr = (
            schedule.learning_rate
            * decay
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _DECAY**step)
        )
        bias_optimizer.step(np.arange(1), grads[0], lr, 0.0, 0.0)
        for optimizer, grad, l2 in zip(
            optimizers, [grads[1], *grads[2].T], l2_penalties
        ):
            optimizer.step(
                active_cols, grad, lr, schedule.sparsity * reg_scale, l2 * reg_scale
            )
    return model


def reindex_columns(
    columns: np.ndarray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``columns`` and the inverse indices, like ``np.unique``."""
    is_present = np.zeros(num_columns, bool)
    index_map = np.empty(num_columns, np.intp)
    is_present[columns] = True
    unique_columns = np.flatnonzero(is_present)
    index_map[unique_columns] = np.arange(len(unique_columns))
    return unique_columns, index_map[columns]


class _Adam:
    """Sparse Adam optimizer for ``values``. L1 and L2 penalties never shrink a value past zero."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.means = np.zeros_like(values)
        self.squares = np.zeros_like(values)

    def step(
        self,
        indices: np.ndarray,
        grad: np.ndarray,
        learning_rate: float,
        l1_penalty: np.ndarray | float,
        l2_penalty: np.ndarray | float,
    ) -> None:
        grad = grad.astype(np.float32)
        mean = self.means[indices]
        mean_sq = self.squares[indices]
        mean += (1 - _DECAY) * (grad - mean)
        mean_sq += (1 - _SQUARE_DECAY) * (np.square(grad) - mean_sq)
        self.means[indices], self.squares[indices] = mean, mean_sq
        step_size = learning_rate / (np.sqrt(mean_sq) + _EPSILON)
        updated = self.values[indices] - step_size * mean
        l1_threshold = step_size * l1_penalty
        updated -= np.minimum(np.maximum(updated, -l1_threshold), l1_threshold)
        self.values[indices] = updated / (1 + step_size * l2_penalty)
