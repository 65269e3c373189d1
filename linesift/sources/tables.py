"""Read a deployment's Parquet tables: lines, word lists, saved models and job records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.model import LineModel
from linesift.operators.skew import repartition_small_scan
from linesift.sources.model_store import NETWORK_SCHEMA, ModelNotFound, read_models

SCHEMAS = {
    "log_lines": "line_id bigint, job_id bigint, logged_at timestamp, value string",
    "labeled_lines": "line_id bigint, job_id bigint, value string",
    "corpus_lines": "line_id bigint, value string",
    "stop_words": "word string",
    "lexicon": "word string, tag string, frequency bigint",
    "saved_models": NETWORK_SCHEMA,
    "word_vectors": "model_id bigint, word string, vector array<float>",
    "alerts": "job_id bigint, job_log_line string, time_stamp timestamp, feedback_status int",
    "output_manifests": "job_id bigint, output_path string",
    "train_jobs": "id bigint, name string, status string",
    "model_metrics": "job_id bigint, accuracy double, status string",
}


@dataclass(frozen=True)
class Tables:
    """Reads ``NAME.parquet`` from ``data_dir`` for the tables defined in ``SCHEMAS``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning small inputs so expensive per-row work uses all cores."""
        return repartition_small_scan(self.read(name))

    def models(self, newest: int | None = None) -> list[LineModel]:
        """Load saved models by ascending ``model_id``. ``newest`` limits them to the latest N.

        A standard network uses 130 kB of driver memory. Word vectors are not collected.
        """
        networks_df = self.read("saved_models")
        vectors_df = self.read("word_vectors")
        if newest is not None:
            networks_df = networks_df.orderBy(F.desc("model_id")).limit(newest)

        def get_vectors(model_id: int) -> DataFrame:
            return vectors_df.filter(F.col("model_id") == model_id).select(
                "word", "vector"
            )

        models = read_models(networks_df, get_vectors)
        if not models:
            raise ModelNotFound(f"There is no saved model in {self.data_dir}")
        return sorted(models, key=lambda model: model.model_id)

    def newest_model(self) -> LineModel:
        return self.models(newest=1)[0]
