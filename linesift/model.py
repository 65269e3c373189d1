"""The line classifier and its training configuration."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from linesift.functions.network import MultilayerPerceptron

# Labels for normal and abnormal lines in training files.
NORMAL = "ham"
ABNORMAL = "spam"
LABELS = (NORMAL, ABNORMAL)

# Hidden layer sizes for the deeper variant of the standard network.
DEEP_HIDDEN_LAYERS = (50, 20, 10)

VECTOR_SCHEMA = "word string, vector array<float>"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_millis(timestamp: datetime) -> int:
    """Return whole milliseconds since the epoch, as used in version tags and export names."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def version_tag(saved_at: datetime, job_id: int) -> str:
    """Build a version tag from the save time and training job id, e.g. ``1741500946334_101``."""
    return f"{epoch_millis(saved_at)}_{job_id}"


@dataclass(frozen=True)
class TrainingConfig:
    """Word vector and network hyperparameters. The defaults give the standard 200-80-5-2 model.

    A model depends on the input lines and these settings, not on the core or partition count.

    Word vectors are trained on shards of about ``tokens_per_shard`` tokens, in waves that each have
    ``wave_growth`` times as many shards as the previous one.

    The network is trained on shards of about ``lines_per_shard`` lines. An iteration makes
    ``epochs_per_iteration`` passes over every shard, in minibatches of ``block_size``, and
    minimizes cross-entropy plus ``weight_decay`` times half the squared weights. If an iteration
    fails to reduce the loss by ``tolerance``, ``step_size`` is multiplied by ``step_decay``.
    Training stops after ``patience`` such iterations in a row, as smaller steps no longer help.
    """

    vector_size: int = 200
    window: int = 5
    min_count: int = 1
    tokens_per_shard: int = 40_000
    wave_growth: int = 4
    hidden_layers: tuple[int, ...] = (80, 5)
    lines_per_shard: int = 10_000
    block_size: int = 512
    epochs_per_iteration: int = 4
    step_size: float = 0.02
    step_decay: float = 0.2
    weight_decay: float = 1e-3
    tolerance: float = 1e-4
    patience: int = 2
    max_iterations: int = 512
    seed: int = 1234
    test_percent: int = 10


@dataclass(frozen=True, eq=False)
class LineModel:
    """Word vectors, a network that takes their mean as input, and a label per network output.

    The vectors stay in a DataFrame of ``word`` and ``vector``, because a vocabulary of log tokens
    may not fit on a single machine. The last three fields are set once the model is saved.
    """

    labels: tuple[str, ...]
    network: MultilayerPerceptron
    vectors: DataFrame
    model_id: int | None = None
    job_id: int | None = None
    saved_at: datetime | None = None

    def __post_init__(self):
        if len(self.labels) != self.network.layers[-1]:
            raise ValueError(
                f"Labels {self.labels} do not fit the layers {self.network.layers}"
            )

    @property
    def vector_size(self) -> int:
        return self.network.layers[0]

    @property
    def version_tag(self) -> str:
        return version_tag(self.saved_at, self.job_id)
