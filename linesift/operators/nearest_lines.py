"""Approximate nearest neighbor search over labeled lines, using an inverted file (IVF) index.

Both sides grow with the data, so neither is broadcast. K-means centroids partition the labeled
lines into cells, and each query probes the cells of its nearest centroids. The number of probes is
calibrated on every run with a brute-force search for a small sample of queries, so it adapts to
the data.

A vector is many times larger than its text, so lines are stored and shuffled in their portable
form, and each task computes the vectors it needs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.functions.vectors import from_bytes, to_bytes, to_lists, normalize_rows
from linesift.operators.embedding import Embedder, VectorReader
from linesift.operators.lines import drop_duplicate_deliveries
from linesift.operators.skew import join_skewed, repartition_small_scan
from linesift.session import checkpoint

_MATMUL_BLOCK_ROWS = 256

# Upper bound on the float32 rounding error in the difference of two cosine similarities.
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the approximate nearest neighbor search.

    ``recall`` is the target fraction of matches with a cosine similarity within ``tolerance`` of
    the true nearest neighbor's. Each query probes as many cells as are needed to reach that target
    on ``calibration_lines`` random queries, with a minimum of ``probes``.

    The number of cells is roughly the square root of the example count, capped at ``max_cells`` to
    limit the broadcast centroids (52 MB at 200 dimensions). K-means is fitted on a sample of about
    ``sample_per_cell`` examples per cell, and at least ``min_sample`` in total. Every example is
    then assigned to a cell. Cells with more than ``rows_per_task`` rows are split.
    """

    tolerance: float = 0.05
    recall: float = 0.99
    calibration_lines: int = 256
    probes: int = 4
    max_cells: int = 65_536
    k_means_steps: int = 5
    rows_per_task: int = 20_000
    seed: int = 1234
    sample_per_cell: int = 40
    min_sample: int = 65_536


def find_nearest_examples(
    lines: DataFrame,
    labeled: DataFrame,
    embedder: Embedder,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each raw line's approximate nearest neighbor in ``labeled`` by cosine similarity.

    Lines with a zero vector are excluded because their similarity is undefined. The returned
    ``cosine`` is exact for the matched pair. Both sides are deduplicated by text for the search.
    """
    read_vectors = embedder.vector_reader()

    def read_unit_vectors(messages: pa.Array) -> np.ndarray:
        return normalize_rows(read_vectors(messages))

    example = F.min(F.struct("line_id", "label")).alias("example")
    distinct_texts = labeled.groupBy(F.col("text").alias("message")).agg(example)
    examples = checkpoint(_filter_nonzero_vectors(distinct_texts, embedder))
    centroids = _fit_centroids(
        examples, read_unit_vectors, embedder.vector_size, config
    )
    centroids_bc = lines.sparkSession.sparkContext.broadcast(centroids)
    index = checkpoint(
        _assign_cells(
            repartition_small_scan(examples), read_unit_vectors, centroids_bc, 1
        )
    )

    deduped_lines = checkpoint(
        drop_duplicate_deliveries(lines.select("line_id", "value"))
    )
    distinct_values = (
        deduped_lines.select("value").distinct().withColumn("message", F.col("value"))
    )
    queries = checkpoint(_filter_nonzero_vectors(distinct_values, embedder))
    probes = max(
        config.probes,
        _calibrate_num_probes(queries, index, read_unit_vectors, centroids_bc, config),
    )
    query_cells = checkpoint(
        _assign_cells(queries, read_unit_vectors, centroids_bc, probes)
    )

    matches = _match_within_cells(
        query_cells, index, read_unit_vectors, config.rows_per_task
    )
    sort_key = F.struct(-F.col("cosine"), "example_id", "example_label", "cosine")
    best_matches = matches.groupBy("value").agg(F.min(sort_key).alias("best"))
    return join_skewed(deduped_lines, best_matches, ["value"], "inner").select(
        "line_id", "best.example_id", "best.example_label", "best.cosine"
    )


def _filter_nonzero_vectors(lines: DataFrame, embedder: Embedder) -> DataFrame:
    """Return the lines that have a nonzero vector, with ``message`` in portable form."""
    read_vectors = embedder.vector_reader()

    @F.arrow_udf("boolean")
    def has_nonzero_vector(messages: pa.Array) -> pa.Array:
        return pa.array(read_vectors(messages).any(axis=1))

    return embedder.portable(lines).filter(
        has_nonzero_vector.asNondeterministic()("message")
    )


def _fit_centroids(
    examples: DataFrame,
    read_unit_vectors: VectorReader,
    vector_size: int,
    config: SearchConfig,
) -> np.ndarray:
    num_examples = examples.count()
    num_cells = min(ceil(sqrt(num_examples)), config.max_cells)
    if num_cells < 2:
        return np.zeros((1, vector_size), np.float32)

    @F.arrow_udf("binary")
    def pack(messages: pa.Array) -> pa.Array:
        return to_bytes(read_unit_vectors(messages))

    @F.arrow_udf("array<double>")
    def unpack(packed: pa.Array) -> pa.Array:
        return to_lists(from_bytes(packed))

    bucket = F.pmod(F.xxhash64("example", F.lit(config.seed)), F.lit(num_examples))
    sample = examples.filter(
        bucket < max(config.min_sample, config.sample_per_cell * num_cells)
    )
    train_df = repartition_small_scan(
        checkpoint(sample.select(pack("message").alias("direction")))
    )
    # The block solver fails if two initial centroids are equal.
    k_means = KMeans(
        k=num_cells,
        seed=config.seed,
        initMode="random",
        maxIter=config.k_means_steps,
        solver="row",
    )
    model = k_means.fit(
        train_df.select(array_to_vector(unpack("direction")).alias("features"))
    )
    return normalize_rows(np.array(model.clusterCenters())).astype(np.float32)


def _assign_cells(
    df: DataFrame, read_unit_vectors: VectorReader, centroids_bc: Broadcast, probes: int
) -> DataFrame:
    probes = min(probes, len(centroids_bc.value))

    def get_top_k_indices(cosines: np.ndarray) -> np.ndarray:
        if probes == 1:
            return cosines.argmax(axis=1, keepdims=True)
        return np.argpartition(cosines, -probes)[:, -probes:]

    @F.arrow_udf("array<int>")
    def find_nearest_cells(messages: pa.Array) -> pa.Array:
        cell_ids = [
            get_top_k_indices(block @ centroids_bc.value.T).astype(np.int32)
            for block in _split_row_blocks(
                read_unit_vectors(messages).astype(np.float32)
            )
        ]
        return to_lists(np.vstack(cell_ids))

    return df.withColumn("cells", find_nearest_cells.asNondeterministic()("message"))


def _calibrate_num_probes(
    queries: DataFrame,
    index: DataFrame,
    read_unit_vectors: VectorReader,
    centroids_bc: Broadcast,
    config: SearchConfig,
) -> int:
    """Return the number of probes needed to reach ``config.recall`` on a sample of queries.

    The first pass over the examples finds each query's maximum cosine similarity. The second finds
    the rank of its nearest cell containing an example within the tolerance of that maximum.
    """
    sample = (
        queries.orderBy(F.xxhash64("value")).limit(config.calibration_lines).toArrow()
    )
    if not len(sample):
        return 1
    query_vectors = read_unit_vectors(sample["message"].combine_chunks())

    def compute_min(
        metric: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return each query's minimum ``metric(cosines, cell_ranks)`` over all examples."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell_ranks = (-centroids_bc.value @ query_vectors.T).argsort(
                axis=0
            ).argsort(axis=0) + 1
            minima = np.full(len(query_vectors), np.inf)
            for batch in batches:
                columns = (
                    read_unit_vectors(batch["message"]),
                    batch["cells"].flatten().to_numpy(),
                )
                for block, cells in zip(*map(_split_row_blocks, columns)):
                    minima = np.minimum(
                        minima,
                        metric(block @ query_vectors.T, cell_ranks[cells]).min(axis=0),
                    )
            yield pa.record_batch(
                {"line": np.arange(len(query_vectors)), "lowest": minima}
            )

        partials = index.select("message", "cells").mapInArrow(
            scan_partition, "line bigint, lowest double"
        )
        return (
            partials.groupBy("line")
            .min("lowest")
            .toArrow()
            .sort_by("line")[1]
            .to_numpy()
        )

    thresholds = -compute_min(lambda cosines, _: -cosines) - config.tolerance
    if not np.isfinite(thresholds).any():
        return 1
    min_probes = compute_min(
        lambda cosines, ranks: np.where(cosines >= thresholds, ranks, np.inf)
    )
    return int(np.quantile(min_probes, config.recall, method="higher"))


def _match_within_cells(
    query_cells: DataFrame,
    index: DataFrame,
    read_unit_vectors: VectorReader,
    rows_per_task: int,
) -> DataFrame:
    """Return each query's best match in every salted group of the cells it probes.

    Oversized cells are salted into a grid of query buckets by example buckets. This bounds both
    inputs of a task while still comparing each query with every example in the cell.
    """
    query_cells, index = (
        df.withColumn("cell", F.explode("cells")) for df in (query_cells, index)
    )

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_task).alias(output_col)
        )

    def assign_salt(count_col: str, key_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col), F.col(count_col))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def match_group(lines: pa.Table, examples: pa.Table) -> pa.Table:
        return _find_best_matches(lines, examples, read_unit_vectors)

    bucket_counts = F.broadcast(
        count_buckets(query_cells, "line_parts").join(
            count_buckets(index, "example_parts"), "cell"
        )
    )
    lines = query_cells.join(bucket_counts, "cell").select(
        "cell",
        assign_salt("line_parts", "value").alias("line_part"),
        explode_salts("example_parts").alias("example_part"),
        "value",
        "message",
    )
    examples = index.join(bucket_counts, "cell").select(
        "cell",
        explode_salts("line_parts").alias("line_part"),
        assign_salt("example_parts", "example").alias("example_part"),
        "example.*",
        "message",
    )
    group_keys = ["cell", "line_part", "example_part"]
    schema = "value string, example_id bigint, example_label string, cosine double"
    return (
        lines.groupBy(*group_keys)
        .cogroup(examples.groupBy(*group_keys))
        .applyInArrow(match_group, schema)
    )


def _find_best_matches(
    lines: pa.Table, examples: pa.Table, read_unit_vectors: VectorReader
) -> pa.Table:
    if not len(lines) or not len(examples):
        return pa.table({})
    examples = examples.sort_by("line_id")
    queries, candidates = (
        read_unit_vectors(table["message"].combine_chunks())
        for table in (lines, examples)
    )
    candidates_f32 = candidates.astype(np.float32)

    def find_best_indices(block: np.ndarray) -> np.ndarray:
        """Prune most candidates in float32 at half the cost, then rerank the rest in float64."""
        cosines_f32 = block.astype(np.float32) @ candidates_f32.T
        is_pruned = (
            cosines_f32 < cosines_f32.max(axis=1, keepdims=True) - _ROUNDING_MARGIN
        )
        shortlist = np.flatnonzero(~is_pruned.all(axis=0))
        return shortlist[(block @ candidates[shortlist].T).argmax(axis=1)]

    best_indices = np.concatenate(
        [find_best_indices(block) for block in _split_row_blocks(queries)]
    )
    return pa.table(
        {
            "value": lines["value"],
            "example_id": examples["line_id"].take(best_indices),
            "example_label": examples["label"].take(best_indices),
            "cosine": np.einsum("ij,ij->i", queries, candidates[best_indices]),
        }
    )


def _split_row_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, ceil(len(matrix) / _MATMUL_BLOCK_ROWS))
