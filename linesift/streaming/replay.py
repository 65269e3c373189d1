"""Replay a stored table through a streaming job, for backfills or restart testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.operators.skew import repartition_small_scan
from linesift.session import get_shuffle_partitions
from linesift.sources.folders import Folder
from linesift.streaming.run import StreamRun


class Replay:
    """Replays a table as a file stream in several batches, delivering each row once, unchanged.

    Rows are assigned round-robin, so each batch spans the table's whole time range. This exposes
    the job to plenty of late data and to duplicates across batches.
    """

    def __init__(self, table: DataFrame, path: str, num_batches: int = 3):
        self.spark = table.sparkSession
        self.path = path
        # Each state partition adds a commit per batch, so use few partitions for a small table.
        self._partitions = min(
            2 * table.rdd.getNumPartitions(), get_shuffle_partitions(self.spark)
        )
        self._inbox = Folder(self.spark, f"{path}/inbox")
        self._inbox.create()
        reader = self.spark.readStream.schema(table.schema)
        self.stream = reader.parquet(self._inbox.path, recursiveFileLookup=True)

        pending_dir = Folder(self.spark, f"{path}/waiting")
        batched_df = repartition_small_scan(table).withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched_df.write.partitionBy("delivery").parquet(pending_dir.path)
        self._waiting = [
            pending_dir / f"delivery={index}" for index in reversed(range(num_batches))
        ]

    @property
    def remaining(self) -> int:
        return len(self._waiting)

    def deliver(self) -> None:
        """Move the next batch into the source directory of :attr:`stream`."""
        batch_dir = self._waiting.pop()
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / str(self.remaining))

    def new_run(self, interval: str | None = None) -> StreamRun:
        """Create a run that resumes from this replay's checkpoints."""
        return StreamRun(
            self.spark, f"{self.path}/progress", interval, self._partitions
        )

    def feed(self, job: Callable[[StreamRun, DataFrame], None]) -> None:
        """Run ``job`` over the whole table, stopping and restarting it between batches."""
        while self.remaining:
            self.deliver()
            with self.new_run() as run:
                job(run, self.stream)
