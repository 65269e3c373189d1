"""Start, await and stop the streaming queries of one job."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linesift.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    create_small_df,
    temporary_settings,
)
from linesift.sources.folders import Folder, ManagedDirectory
from linesift.sources.stored_table import StoredTable

_QUERY_DEFAULTS = {
    # Unlike Spark's default INT96 timestamps, this type has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use RocksDB because the state holds one ID per line, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """Context manager for one run of a streaming job, from start or restart to stop.

    Checkpoints and state are stored under ``path``, and a new run on the same path resumes from
    them. Without an ``interval``, the ``with`` block exits once all available input is processed.
    With one, such as ``"30 seconds"``, the queries poll for input until the block exits.

    The first run fixes the number of ``state_partitions`` and whether a ``max_delay`` watermark
    drops late log lines (see :func:`deliveries.deduplicate_stream`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        state_partitions: int | None = None,
        max_delay: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.interval = interval
        self.state_partitions = state_partitions or get_shuffle_partitions(spark)
        self.max_delay = max_delay
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        try:
            if exc_type is None:
                self.catch_up()
        finally:
            for query in self.queries:
                query.stop()

    def catch_up(self) -> None:
        """Block until all available input is processed. Raises if a query failed."""
        for query in self.queries:
            if self.interval is None:
                query.awaitTermination()
            else:
                # Wait twice: a trigger that began before the latest input arrived can end the
                # first wait early.
                query.processAllAvailable()
                query.processAllAvailable()

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query with its checkpoint in the ``name`` subdirectory of the run's path."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.path}/{name}").trigger(
            **trigger
        )
        partition_conf = {SHUFFLE_PARTITIONS: str(self.state_partitions)}
        # A query copies the session configuration when it starts.
        with temporary_settings(self.spark, _QUERY_DEFAULTS, overrides=partition_conf):
            self.queries.append(writer.start())

    def append(self, name: str, stream_df: DataFrame, path: str) -> None:
        """Append a stream to the Parquet directory ``path`` with exactly-once semantics."""
        self.start(name, stream_df.writeStream.format("parquet").option("path", path))

    def upsert(self, name: str, aggregated_df: DataFrame, table: StoredTable) -> None:
        """Upsert the changed rows of a streaming aggregation into ``table``."""
        self.start(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(table.merge),
        )

    def apply(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply a row-wise ``transform`` that uses a model or a lexicon.

        The transform runs per micro-batch in a separate query, and its staged output is returned
        as a new stream. Only a batch can be joined with a lookup table too large to broadcast, so
        this keeps the checkpoints under ``path`` valid when the model size changes between runs.
        """
        staging_dir = Folder(self.spark, f"{self.path}/{name}-rows")
        committed_dir = staging_dir / "finished"
        committed_dir.create()

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not (committed_dir / str(batch_id)).exists():
                attempt_dir = ManagedDirectory(staging_dir, "attempt")
                transform(batch_df).write.mode("append").parquet(attempt_dir.path)
                attempt_dir.move_to(committed_dir / str(batch_id))

        self.start(name, stream_df.writeStream.foreachBatch(stage_batch))
        if self.interval is None:
            self.catch_up()
        schema = transform(
            create_small_df(self.spark, [], stream_df.schema.toDDL())
        ).schema
        return self.spark.readStream.schema(schema).parquet(
            committed_dir.path, recursiveFileLookup=True
        )
