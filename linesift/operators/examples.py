"""Labeled message vectors, stored compactly so that repeated passes over them are cheap."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.functions.vectors import WordMatrix, from_bytes, to_bytes
from linesift.operators.embedding import Embedder, VectorReader
from linesift.operators.labels import encode_label
from linesift.operators.shards import assign_shards, task_count
from linesift.session import get_core_count

# Tree aggregation limits: partial sums merged per task, and partial sums collected to the driver.
FAN_IN = 256
_FETCHED_SUMS = 8

# Approximate maximum number of cached examples per task. The task count scales with the data.
LINES_PER_TASK = 100_000

_QUANTIZATION_STEP = 2.0**-42
_SHARD_SCHEMA = "shard bigint, class_number int, features binary"

Batch = tuple[np.ndarray, np.ndarray]


class Examples:
    """Message vectors and class indices for lines with ``message`` and ``label`` columns.

    ``features`` holds each message in its portable form, usually far smaller than a vector.
    The rows are cached inside a ``with`` block; a lost partition is recomputed from ``lines``.
    """

    def __init__(self, lines: DataFrame, embedder: Embedder, labels: Sequence[str]):
        class_number = encode_label(F.col("label"), labels).cast("int")
        encoded_df = lines.withColumn("class_number", class_number)
        self.rows, self._read_vectors = self._embed(encoded_df, embedder)
        self.vector_size = embedder.vector_size
        self.class_count = len(labels)

    def _embed(
        self, lines: DataFrame, embedder: Embedder
    ) -> tuple[DataFrame, VectorReader]:
        portable_df = embedder.portable(lines.select("message", "class_number"))
        return (
            portable_df.withColumnRenamed("message", "features"),
            embedder.vector_reader(),
        )

    def __enter__(self) -> Self:
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    @cached_property
    def partition_count(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def sum_over_batches(
        self, func: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Sum ``func(features, classes)`` over all batches, or return None for empty input."""
        read_vectors = self._read_vectors
        return self._sum(
            lambda batches: (
                func(*_unpack_batch(batch, read_vectors)) for batch in batches
            )
        )

    def _sum(
        self, func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
    ) -> np.ndarray | None:
        """Sum the 1-D arrays that ``func`` yields for each partition's batches.

        Uses tree aggregation, with at most about ``FAN_IN`` arrays per task. Only a few are
        collected to the driver, which would otherwise receive one per task on every pass.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = sum(func(batches))
            if isinstance(subtotal, np.ndarray):
                yield from _subtotal_to_table(subtotal).to_batches()

        def sum_group(group: pa.Table) -> pa.Table:
            return _subtotal_to_table(_sum_subtotals(group))

        subtotals_df = self.rows.mapInArrow(sum_partition, "subtotal binary")
        num_groups = self.partition_count
        while num_groups > min(FAN_IN, _FETCHED_SUMS):
            num_groups = -(-num_groups // FAN_IN)
            group_key = F.pmod(F.xxhash64("subtotal"), num_groups)
            subtotals_df = subtotals_df.groupBy(group_key).applyInArrow(
                sum_group, "subtotal binary"
            )
        subtotals = subtotals_df.toArrow()
        return _sum_subtotals(subtotals) if len(subtotals) else None


class ShardedExamples(Examples):
    """Examples for lines with a ``line_id``, split into shards of about ``lines_per_shard`` rows.

    Lines are embedded by the task that owns their shard, so Spark never shuffles or sorts vectors.
    Each vector is an opaque binary value, which the JVM caches and transfers without decoding.
    """

    def __init__(
        self,
        lines: DataFrame,
        embedder: Embedder,
        labels: Sequence[str],
        lines_per_shard: int,
        seed: int,
    ):
        self.count = lines.count()
        self.shards = -(-self.count // lines_per_shard)
        super().__init__(assign_shards(lines, self.shards, seed), embedder, labels)

    def _embed(
        self, lines: DataFrame, embedder: Embedder
    ) -> tuple[DataFrame, VectorReader]:
        num_tasks = task_count(
            lines.sparkSession, self.shards, -(-self.count // LINES_PER_TASK)
        )
        sharded_df = lines.select("shard", "place", "class_number", "message")
        embedded_df = embedder.map_groups(
            sharded_df, F.col("shard"), num_tasks, _embed_shards, _SHARD_SCHEMA
        )
        return embedded_df, partial(from_bytes, dtype=np.float32)

    def mean_over_shards(
        self, func: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Average ``func(features, classes)`` over whole shards, weighted by row count.

        Each term is quantized to a fixed power-of-two step. Quantized terms sum exactly, so the
        result does not depend on how shards are assigned to tasks.
        """
        total_rows = self.count
        read_vectors = self._read_vectors

        def compute_weighted_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for _, chunks in groupby(
                _split_batches_by_shard(batches), key=itemgetter(0)
            ):
                shard = pa.concat_batches([chunk for _, chunk in chunks])
                term = func(*_unpack_batch(shard, read_vectors)).astype(np.float64)
                yield np.round(
                    term * (len(shard) / total_rows / _QUANTIZATION_STEP)
                ) * _QUANTIZATION_STEP

        return self._sum(compute_weighted_terms)


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition evenly across all cores, with at most about ``LINES_PER_TASK`` rows per task."""
    num_cores = get_core_count(lines.sparkSession)
    return lines.repartition(
        num_cores * max(1, -(-lines.count() // (num_cores * LINES_PER_TASK)))
    )


def _embed_shards(words: WordMatrix, lines: pa.Table) -> Iterator[pa.RecordBatch]:
    """Embed ``lines`` one shard at a time, sorting rows so that shuffle order has no effect."""
    sort_keys = [(name, "ascending") for name in ("place", "class_number", "features")]
    for shard in np.unique(lines["shard"]):
        shard_rows = lines.filter(pc.equal(lines["shard"], shard))
        vectors = words.means(
            *words.locate(shard_rows["message"].combine_chunks())
        ).astype(np.float32)
        embedded = shard_rows.drop_columns("message").append_column(
            "features", to_bytes(vectors)
        )
        sorted_rows = embedded.sort_by(sort_keys).select(
            ["shard", "class_number", "features"]
        )
        yield from sorted_rows.to_batches()


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        spans = np.unique(batch["shard"], return_index=True, return_counts=True)
        yield from (
            (shard, batch.slice(start, length)) for shard, start, length in zip(*spans)
        )


def _unpack_batch(batch: pa.RecordBatch, read_vectors: VectorReader) -> Batch:
    return read_vectors(batch["features"]), batch["class_number"].to_numpy()


def _subtotal_to_table(subtotal: np.ndarray) -> pa.Table:
    return pa.table({"subtotal": to_bytes(subtotal.astype(np.float64)[None])})


def _sum_subtotals(subtotals: pa.Table) -> np.ndarray:
    """Sum subtotals in sorted order, so rounding does not depend on task completion order."""
    return from_bytes(subtotals.sort_by("subtotal")["subtotal"]).sum(axis=0)
