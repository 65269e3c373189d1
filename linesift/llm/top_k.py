"""Exact top-k maximum inner product search over vectors bucketed by norm.

A vector ``p`` can reach the threshold ``t`` of a query ``q`` only if their cosine similarity is at
least ``t / (|q| |p|)``. Substituting a bucket's maximum norm gives a local threshold, which is used
to skip the bucket or choose a pruning strategy for it (Teflioudi et al., 2015). The remaining
candidates are verified with exact integer inner products.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.llm.arrays import flatten_values, concat_ranges, runs
from linesift.llm.frames import stage
from linesift.operators.skew import add_global_row_number, top_k_per_group

_MATCH_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_MAX_NORM = 2**31
_EXACT_FLOAT_LIMIT = 2**52
_BUCKET_SIZES = (32, 1024)
_BUCKET_LENGTH_RATIO = 0.9
_QUERIES_PER_STEP = 128
_MIN_COSINE_FOR_COORDINATES = 0.3
# Fraction of a query's coordinates, largest magnitude first, used for coordinate-based pruning.
_FOCUS_FRACTION = 0.5
# Relative slack added to upper bounds so that rounding errors never prune a tie.
_TOLERANCE = 1e-6


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``.

    Returns null if the vector is null or any component is null, non-finite or out of range.
    """

    def is_valid(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double") * scale) < _MAX_NORM, F.lit(False))

    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(embedding, is_valid), scaled)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = 2**14,
    candidates_per_slab: int = 2**14,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates
    with the query's own id are skipped, ties go to the smaller id, and rows are not deduplicated.
    Shorter vectors are zero-padded. A row is dropped if its id, vector or any component is null,
    or if its norm is at least 2**31, which could overflow a score.

    Neither side is broadcast. Candidates are partitioned into slabs by descending norm, and queries
    into blocks. Searching the first slab sets a score threshold for each query. Each block is then
    joined only to the slabs whose maximum norm is large enough for at least one of its queries.
    """
    slabs = _cut(candidates, candidates_per_slab, "slab")
    blocks = _cut(queries, queries_per_block, "block").withColumnRenamed(
        "number", "query"
    )
    order = [F.desc("score"), F.asc("vec_id")]

    def search(tiles: DataFrame, query_blocks: DataFrame) -> DataFrame:
        left = query_blocks.join(tiles, "block").groupBy("block", "slab")
        right = slabs.join(tiles.toDF(*tiles.columns), "slab").groupBy("block", "slab")
        return left.cogroup(right).applyInArrow(
            lambda q, p: _search_tile(q, p, k), _MATCH_SCHEMA
        )

    seed_tiles = blocks.select(
        "block", F.lit(0).cast("bigint").alias("slab")
    ).distinct()
    unbounded = blocks.withColumn("threshold", F.lit(-np.inf))
    seed_matches = stage(
        top_k_per_group(search(seed_tiles, unbounded), ["query"], order, k)
    )
    thresholds = seed_matches.filter(F.col("place") == k).select(
        "query", F.col("score").alias("threshold")
    )
    bounded = blocks.join(thresholds, "query", "left").withColumn(
        "threshold", F.coalesce(F.col("threshold").cast("double"), F.lit(-np.inf))
    )
    slab_count = -(-slabs.count() // candidates_per_slab)
    new_matches = search(
        stage(_find_candidate_tiles(bounded, slabs, slab_count)), bounded
    )
    top_k = top_k_per_group(
        seed_matches.drop("place").unionByName(new_matches), ["query"], order, k
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _cut(vectors: DataFrame, group_size: int, group_col: str) -> DataFrame:
    """Drop invalid vectors, then add ``norm``, a row number by descending norm, and a group id."""
    squares = F.transform("vector", lambda x: x.cast("double") * x)
    norm = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    valid = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        norm.alias("norm"),
    ).filter(F.col("vec_id").isNotNull() & (F.col("norm") < _MAX_NORM))
    downcast = valid.withColumn("vector", F.col("vector").cast("array<int>"))
    numbered = add_global_row_number(
        downcast, [F.desc("norm"), F.asc("vec_id")], "number"
    )
    return numbered.withColumn(group_col, F.floor(F.col("number") / group_size))


def _find_candidate_tiles(
    queries: DataFrame, slabs: DataFrame, slab_count: int
) -> DataFrame:
    """Return the (block, slab) pairs that pass norm-based pruning, excluding the first slab."""
    threshold = F.col("threshold")
    required_norm = F.when(threshold > 0, F.try_divide(threshold, "norm")).otherwise(
        0.0
    )
    slab = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slab_count)))
    return (
        queries.groupBy("block")
        .agg(F.min(required_norm).alias("needed"))
        .select("block", "needed", slab.alias("slab"))
        .join(slabs.groupBy("slab").agg(F.max("norm").alias("longest")), "slab")
        .filter(
            (F.col("slab") > 0)
            & (F.col("longest") * (1 + _TOLERANCE) >= F.col("needed"))
        )
        .select("block", "slab")
    )


def _search_tile(queries: pa.Table, slab: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in the slab that score at least its ``threshold``."""
    slab = slab.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    query_vectors, vectors = _to_matrices(queries["vector"], slab["vector"])
    query_ids = queries["vec_id"].to_numpy()
    ids = slab["vec_id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    norms = slab["norm"].to_numpy()
    thresholds = queries["threshold"].to_numpy().copy()
    buckets = bucket_by_norm(norms)
    matches = []
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        rows = np.arange(start, min(start + _QUERIES_PER_STEP, len(queries)))
        top_k = np.zeros((3, 0), np.int64)
        for bucket in buckets:
            rows = rows[
                query_norms[rows] * norms[bucket.start] * (1 + _TOLERANCE)
                >= thresholds[rows]
            ]
            if not len(rows):
                break
            mask = prune_candidates(
                query_vectors[rows], thresholds[rows], vectors[bucket], norms[bucket]
            )
            mask &= query_ids[rows, None] != ids[bucket]
            row, column, score = _verify_candidates(
                query_vectors[rows], thresholds[rows], vectors[bucket], mask, k
            )
            top_k = _keep_top_k(
                np.hstack([top_k, [rows[row], ids[bucket][column], score]]), k
            )
            starts, counts = runs(top_k[0])
            kth_indices = starts[counts == k] + k - 1
            thresholds[top_k[0, kth_indices]] = top_k[2, kth_indices]
        matches.append(top_k)
    row, vec_id, score = np.hstack(matches)
    query = queries["query"].take(row)
    return pa.table(
        {"query": query, "query_id": query_ids[row], "vec_id": vec_id, "score": score}
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flattened = [flatten_values(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width))
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix)
    return matrices


def bucket_by_norm(norms: np.ndarray) -> list[slice]:
    """Split descending ``norms`` into buckets of similar norm, sized to fit in the CPU cache."""
    buckets, start = [], 0
    while start < len(norms):
        num_similar = (
            np.searchsorted(-norms, -_BUCKET_LENGTH_RATIO * norms[start], "right")
            - start
        )
        buckets.append(slice(start, start + int(np.clip(num_similar, *_BUCKET_SIZES))))
        start = buckets[-1].stop
    return buckets


def prune_candidates(
    queries: np.ndarray, thresholds: np.ndarray, bucket: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return a mask of the bucket's vectors that could reach each query's threshold.

    When the local cosine threshold is low, direction is not selective and pruning uses norms only.
    When it is high, a partial inner product is computed on the query's largest coordinates, and the
    remainder is bounded by the residual norms (Cauchy-Schwarz).
    """
    query_norms = np.linalg.norm(queries, axis=1)
    upper_bounds = np.outer(query_norms, norms)
    tolerance = _TOLERANCE * upper_bounds
    selective = np.flatnonzero(
        thresholds > _MIN_COSINE_FOR_COORDINATES * upper_bounds[:, 0]
    )
    magnitudes = np.abs(queries[selective])
    cutoff_index = int(magnitudes.shape[1] * (1 - _FOCUS_FRACTION))
    focus_mask = magnitudes >= np.sort(magnitudes, axis=1)[:, cutoff_index, None]
    query_residual_sq = np.square(magnitudes * ~focus_mask).sum(axis=1, keepdims=True)
    bucket_residual_sq = ~focus_mask @ np.square(bucket).T
    upper_bounds[selective] = (queries[selective] * focus_mask) @ bucket.T + np.sqrt(
        query_residual_sq * bucket_residual_sq
    )
    return upper_bounds + tolerance >= thresholds[:, None]


def _verify_candidates(
    queries: np.ndarray,
    thresholds: np.ndarray,
    bucket: np.ndarray,
    mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and exact score of each pair in ``mask`` that could make the top k."""
    columns = np.flatnonzero(mask.any(axis=0))
    candidates = bucket[columns]
    mask = mask[:, columns]
    score_bound = np.abs(queries).sum(axis=1).max() * np.abs(candidates).max(initial=0)
    exact_dtype = np.float64 if score_bound < _EXACT_FLOAT_LIMIT else np.int64
    scores = (queries.astype(exact_dtype) @ candidates.astype(exact_dtype).T).astype(
        np.int64
    )
    mask &= scores >= thresholds[:, None]
    rows_over_k = np.flatnonzero(mask.sum(axis=1) > k)
    if len(rows_over_k):
        masked_scores = np.where(
            mask[rows_over_k], scores[rows_over_k], np.iinfo(np.int64).min
        )
        mask[rows_over_k] &= (
            masked_scores >= np.partition(masked_scores, -k, axis=1)[:, -k, None]
        )
    rows, candidate_indices = np.nonzero(mask)
    return rows, columns[candidate_indices], scores[rows, candidate_indices]


def _keep_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top ``k`` matches in rank order. Each column is (query row, id, score)."""
    row, vec_id, score = matches
    matches = matches[:, np.lexsort([vec_id, -score, row])]
    starts, counts = runs(matches[0])
    return matches[:, concat_ranges(starts, np.minimum(counts, k))]
