"""Save and load models as self-contained directories of Parquet files."""

from collections.abc import Callable
from datetime import timedelta

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.measures import total
from linesift.functions.network import MultilayerPerceptron
from linesift.model import EPOCH, VECTOR_SCHEMA, LineModel
from linesift.session import (
    DEFAULT_BROADCAST_LIMIT,
    get_broadcast_limit,
    create_small_df,
)
from linesift.sources.folders import Version, VersionedDirectory

NETWORK_SCHEMA = (
    "model_id bigint, job_id bigint, saved_at timestamp, "
    "labels array<string>, layers array<int>, weights array<double>"
)
_SAVED_SCHEMA = f"{NETWORK_SCHEMA}, word_count bigint"


class ModelNotFound(FileNotFoundError):
    """Raised when a saved model is missing or incomplete."""


def read_models(
    networks_df: DataFrame, get_vectors: Callable[[int], DataFrame]
) -> list[LineModel]:
    """Build one model per row of ``networks_df``, collecting the weights but not the word vectors.

    The weights are sent to every scoring task, so their total size must fit the broadcast limit.
    """
    weight_bytes = networks_df.agg(total(8 * F.size("weights").cast("bigint"))).first()[
        0
    ]
    if weight_bytes > max(
        get_broadcast_limit(networks_df.sparkSession), DEFAULT_BROADCAST_LIMIT
    ):
        raise ValueError(
            f"The models have {weight_bytes} bytes of weights; ask for fewer of them"
        )
    return [
        LineModel(
            labels=tuple(row.labels),
            network=MultilayerPerceptron(tuple(row.layers), np.array(row.weights)),
            vectors=get_vectors(row.model_id),
            model_id=row.model_id,
            job_id=row.job_id,
            saved_at=(
                None
                if row.micros is None
                else EPOCH + timedelta(microseconds=row.micros)
            ),
        )
        for row in networks_df.withColumn("micros", F.unix_micros("saved_at")).collect()
    ]


class ModelStore:
    """A versioned store with a single current model.

    Saves are atomic: readers see either the old model or the new one, never a mixed or partially
    written model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = VersionedDirectory(spark, path)

    def current_version(self) -> Version:
        """Return the current version using a single directory listing, cheap enough to poll."""
        version = self._versions.latest()
        if version is None:
            raise ModelNotFound(f"There is no saved model at {self.path}")
        return version

    def save(self, model: LineModel) -> None:
        """Save ``model`` as the current version. Previously loaded models remain usable."""

        def write_model(model_dir: str) -> None:
            model.vectors.select("word", "vector").write.parquet(f"{model_dir}/vectors")
            network = model.network
            word_count = self._read_vectors(model_dir).count()
            metadata = (model.model_id, model.job_id, model.saved_at)
            row = (*metadata, model.labels, network.layers, network.weights, word_count)
            create_small_df(self.spark, [row], _SAVED_SCHEMA).write.parquet(
                f"{model_dir}/network"
            )

        self._versions.publish(self._versions.next_number(), "model", write_model)

    def overwrite(self, model: LineModel) -> None:
        """Save ``model`` and delete the versions previously saved by this instance."""
        self.save(model)
        self._versions.remove_own_superseded()

    def load(self, version: Version | None = None) -> LineModel:
        """Load the model at ``version``, defaulting to the current version.

        Raises :class:`ModelNotFound` if the model does not exist or has missing files.
        """
        model_dir = (version or self.current_version()).path
        try:
            networks_df = self.spark.read.schema(_SAVED_SCHEMA).parquet(
                f"{model_dir}/network"
            )
            vectors_df = self._read_vectors(model_dir)
        except AnalysisException as error:
            raise ModelNotFound(f"The model at {model_dir} is incomplete") from error
        valid_df = networks_df.filter(F.col("word_count") == vectors_df.count())
        models = read_models(valid_df, lambda _: vectors_df)
        if not models:
            raise ModelNotFound(f"The model at {model_dir} is incomplete")
        return models[0]

    def _read_vectors(self, model_dir: str) -> DataFrame:
        return self.spark.read.schema(VECTOR_SCHEMA).parquet(f"{model_dir}/vectors")


def save_version(spark: SparkSession, model: LineModel, root: str) -> ModelStore:
    """Save ``model`` in a subdirectory of ``root`` named by its tag, retaining earlier versions."""
    suffix = "" if model.model_id is None else f"-model{model.model_id}"
    store = ModelStore(spark, f"{root}/{model.version_tag}{suffix}")
    store.save(model)
    return store
