"""Save and load per-job classifiers."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linesift.model import epoch_millis
from linesift.operators.naive_bayes import NaiveBayes
from linesift.sources.folders import VersionedDirectory
from linesift.sources.model_store import ModelNotFound


class JobModelStore:
    """Stores the models from every run, tagged by run time and job ID.

    A run's models share two tables sorted by job, which avoids creating a directory per job.
    Filter on ``version_tag`` to read a single job's model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = VersionedDirectory(spark, path)

    def save(self, models: NaiveBayes, run_time: datetime) -> None:
        """Save a run's models as a new version, retaining earlier versions."""
        run_time_ms = epoch_millis(run_time)
        if self._folder_of(run_time) is not None:
            raise FileExistsError(
                f"{self.path} already holds models saved at {run_time}"
            )
        version_tag = F.concat_ws("_", F.lit(run_time_ms), "job_id")

        def write_models(version_dir: str) -> None:
            for name, df in {
                "weights": models.weights,
                "summaries": models.summaries,
            }.items():
                tagged_df = df.withColumn("version_tag", version_tag)
                tagged_df.sortWithinPartitions("job_id").write.parquet(
                    f"{version_dir}/{name}"
                )

        self._versions.publish(run_time_ms, "models", write_models)

    def load(self, run_time: datetime) -> NaiveBayes:
        """Load the models saved for ``run_time``. The summaries include ``version_tag``."""
        version_dir = self._folder_of(run_time)
        if version_dir is None:
            raise ModelNotFound(f"{self.path} holds no models saved at {run_time}")
        weights = self.spark.read.parquet(f"{version_dir}/weights").drop("version_tag")
        return NaiveBayes(
            ["job_id"], weights, self.spark.read.parquet(f"{version_dir}/summaries")
        )

    def _folder_of(self, run_time: datetime) -> str | None:
        paths_by_version = {
            version.number: version.path for version in self._versions.complete()
        }
        return paths_by_version.get(epoch_millis(run_time))
