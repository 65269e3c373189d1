"""Exact nearest-neighbor search and clustering of a model's words by cosine similarity.

Words are sorted by vector direction and partitioned into tiles, and each task multiplies two tiles.
A tile pair is pruned if the angle between their centroids, minus both radii, is too large to yield
a match. The savings depend on how clustered the vectors are; the results do not. Word pairs are
never fully materialized as rows: a task emits only a few neighbors or a single edge per word.
"""

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linesift.functions.vectors import to_lists, to_matrix, normalize_rows
from linesift.operators.components import connected_components, merge_roots, star_edges
from linesift.operators.skew import join_skewed, add_global_row_number, top_k_per_group
from linesift.session import checkpoint, get_core_count

WORDS_PER_TILE = 32_768

_MATMUL_BLOCK_ROWS = 256
_LANDMARKS_PER_TILE = 4
_ROUNDING_MARGIN = 1e-6


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors, len(vectors[0])))


def _split_row_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, ceil(len(matrix) / _MATMUL_BLOCK_ROWS))


def _order_by_nearest_neighbor(vectors: pa.ChunkedArray) -> np.ndarray:
    """Normalize a small set of vectors and order them by greedy nearest-neighbor traversal."""
    unit_vectors = _to_unit_vectors(vectors) if len(vectors) else np.zeros((0, 0))
    for i in range(1, len(unit_vectors)):
        nearest = i + (unit_vectors[i:] @ unit_vectors[i - 1]).argmax()
        unit_vectors[[i, nearest]] = unit_vectors[[nearest, i]]
    return unit_vectors


def _assign_tiles(vectors: DataFrame, words_per_tile: int) -> DataFrame:
    """Sort non-zero vectors by nearest randomly sampled landmark and split into equal tiles."""
    words = vectors.filter((F.array_min("vector") != 0) | (F.array_max("vector") != 0))
    count = words.count()
    num_tiles = max(
        ceil(count / words_per_tile), ceil(sqrt(get_core_count(vectors.sparkSession)))
    )
    sample = (
        words.orderBy(F.hash("word"))
        .limit(_LANDMARKS_PER_TILE * num_tiles)
        .toArrow()["vector"]
    )
    landmarks = vectors.sparkSession.sparkContext.broadcast(
        _order_by_nearest_neighbor(sample)
    )

    @F.arrow_udf("bigint")
    def find_nearest_landmark(batch: pa.Array) -> pa.Array:
        blocks = _split_row_blocks(_to_unit_vectors(batch))
        return pa.array(
            np.concatenate([(block @ landmarks.value.T).argmax(1) for block in blocks])
        )

    with_landmark = words.select(
        "word", "vector", find_nearest_landmark("vector").alias("landmark")
    )
    numbered = add_global_row_number(
        with_landmark, [F.asc("landmark"), F.asc("word")], "number"
    )
    tile = F.floor(F.col("number") / max(1, ceil(count / num_tiles)))
    return numbered.select("word", "vector", tile.alias("tile"))


def _group_tile_pairs(
    vectors: DataFrame,
    words_per_tile: int,
    threshold_fn: Callable[[np.ndarray], float],
    both_ways: bool,
) -> GroupedData:
    """Group vectors by candidate tile pair, flagging each with ``is_row`` and ``is_column``.

    ``threshold_fn`` maps a tile's unit vectors to the cosine below which pairs can be pruned. With
    ``both_ways``, two distinct tiles form two groups, so that each tile serves as the row side.
    """

    def compute_tile_bounds(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(tile["vector"])
        centroid = normalize_rows(unit_vectors.sum(axis=0, keepdims=True))
        radius = np.arccos((unit_vectors @ centroid[0]).min().clip(-1, 1))
        stats = {
            "center": to_lists(centroid),
            "radius": [radius],
            "floor": [threshold_fn(unit_vectors)],
        }
        return pa.table({"tile": tile["tile"][:1], **stats})

    tiled = _assign_tiles(vectors, words_per_tile)
    spark = vectors.sparkSession
    schema = "tile bigint, center array<double>, radius double, floor double"
    bounds = (
        tiled.groupBy("tile")
        .applyInArrow(compute_tile_bounds, schema)
        .toArrow()
        .sort_by("tile")
    )
    bounds_bc = spark.sparkContext.broadcast(bounds)
    num_tiles = len(bounds)

    @F.arrow_udf("array<bigint>")
    def find_candidate_tiles(row_tiles: pa.Array) -> pa.Array:
        centroids = _to_unit_vectors(bounds_bc.value["center"])
        candidates = []
        radii, thresholds = (
            bounds_bc.value[name].to_numpy() for name in ("radius", "floor")
        )
        for row in row_tiles.to_pylist():
            min_angles = (
                np.arccos((centroids @ centroids[row]).clip(-1, 1)) - radii - radii[row]
            )
            tile_ids = np.flatnonzero(
                np.cos(min_angles.clip(0)) >= thresholds[row] - _ROUNDING_MARGIN
            )
            candidates.append(tile_ids if both_ways else tile_ids[tile_ids >= row])
        return pa.array(candidates, pa.list_(pa.int64()))

    row = F.col("id")
    column = F.col("column")
    tile = F.col("tile")
    pairs = (
        spark.range(num_tiles)
        .withColumn("column", F.explode(find_candidate_tiles(row)))
        .withColumn("tile", F.explode(F.array_distinct(F.array(row, column))))
    )
    pair_vectors = tiled.join(pairs, "tile").select(
        "word",
        "vector",
        (row * num_tiles + column).alias("pair_number"),
        (row == tile).alias("is_row"),
        (column == tile).alias("is_column"),
    )
    num_partitions = max(1, min(num_tiles**2, 16 * get_core_count(spark)))
    return pair_vectors.repartition(num_partitions, "pair_number").groupBy(
        "pair_number"
    )


def _iter_cosine_blocks(
    pair: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and cosines per block, masking self-pairs with ``-inf``."""
    unit_vectors = _to_unit_vectors(pair["vector"])
    all_rows, columns = (
        np.flatnonzero(pair[side].to_numpy()) for side in ("is_row", "is_column")
    )
    column_vectors = unit_vectors[columns].T
    for start in range(0, len(all_rows), _MATMUL_BLOCK_ROWS):
        rows = all_rows[start : start + _MATMUL_BLOCK_ROWS]
        cosines = unit_vectors[rows] @ column_vectors
        cosines[np.intersect1d(rows, columns, return_indices=True)[1:]] = -np.inf
        yield rows, columns, cosines


def find_nearest_words(
    vectors: DataFrame, k: int = 5, words_per_tile: int = WORDS_PER_TILE
) -> DataFrame:
    """Find each word's ``k`` nearest neighbors, breaking cosine ties (9 decimals) by code point."""

    def find_pair_neighbors(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("word")
        neighbors = np.zeros((len(pair), k), np.intp)
        top_cosines = np.full((len(pair), k), -np.inf)
        for rows, columns, cosines in _iter_cosine_blocks(pair):
            rounded = cosines.round(9)
            for rank in range(min(k, len(columns))):
                top = (np.arange(len(rows)), rounded.argmax(axis=1))
                neighbors[rows, rank], top_cosines[rows, rank] = (
                    columns[top[1]],
                    cosines[top],
                )
                rounded[top] = cosines[top] = -np.inf
        has_neighbor = np.isfinite(top_cosines)
        return pa.table(
            {
                "word": pair["word"].take(has_neighbor.nonzero()[0]),
                "neighbor": pair["word"].take(neighbors[has_neighbor]),
                "cosine": top_cosines[has_neighbor],
                "rounded": top_cosines[has_neighbor].round(9),
            }
        )

    def compute_threshold(unit_vectors: np.ndarray) -> float:
        """Return the lowest cosine between any word and its k-th nearest neighbor in the tile."""
        if len(unit_vectors) <= k:
            return -1.0
        cosines = (block @ unit_vectors.T for block in _split_row_blocks(unit_vectors))
        return min(np.partition(block, -k - 1)[:, -k - 1].min() for block in cosines)

    candidates = _group_tile_pairs(
        vectors, words_per_tile, compute_threshold, both_ways=True
    ).applyInArrow(
        find_pair_neighbors,
        "word string, neighbor string, cosine double, rounded double",
    )
    nearest = top_k_per_group(
        candidates, ["word"], [F.desc("rounded"), F.asc("neighbor")], k
    )
    return nearest.select("word", "place", "neighbor", "cosine")


def group_similar_words(
    vectors: DataFrame, min_cosine: float = 0.8, words_per_tile: int = WORDS_PER_TILE
) -> DataFrame:
    """Label each word with the first word and size of its similarity-graph connected component."""

    def find_pair_edges(pair: pa.Table) -> pa.Table:
        roots = np.arange(len(pair))
        for rows, columns, cosines in _iter_cosine_blocks(pair):
            left, right = np.nonzero(cosines >= min_cosine)
            merge_roots(roots, rows[left], columns[right])
        return star_edges(pair["word"], roots)

    pairs = _group_tile_pairs(
        vectors, words_per_tile, lambda _: float(min_cosine), both_ways=False
    )
    edges = pairs.applyInArrow(find_pair_edges, "node string, other string")
    members = checkpoint(
        connected_components(vectors.select(F.col("word").alias("node")), edges)
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("group_word"), F.count("*").alias("group_size")
    )
    return join_skewed(members, components, ["component"], "inner").select(
        F.col("node").alias("word"), "group_word", "group_size"
    )
