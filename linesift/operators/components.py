"""Connected components of a graph represented as a DataFrame of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.operators.skew import join_skewed
from linesift.session import checkpoint

MAX_EDGES_PER_TASK = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left``-``right`` edges in place, rooting each component at its smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def star_edges(nodes: pa.Array, roots: np.ndarray) -> pa.Table:
    """Link each non-root node to its root, giving the fewest edges that preserve the components."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
    )


def _compute_local_components(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["node"].chunks, *edges["other"].chunks]
    ).dictionary_encode()
    roots = np.arange(len(endpoints.dictionary))
    merge_roots(roots, *np.split(endpoints.indices.to_numpy(), 2))
    return star_edges(endpoints.dictionary, roots)


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to the lowest-hash node among itself and its neighbors."""
    endpoints = [F.col("node"), F.col("other")]
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(node, F.lit(seed)), node.alias("target"))
            for node in endpoints
        )
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), F.explode(F.array(*endpoints)).alias("end")
    )
    return candidates.groupBy("end").agg(F.min("offer")["target"])


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each value of ``column`` with its target node in ``mapping``, if it has one."""
    joined = join_skewed(df, mapping.toDF(column, "_target"), [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign each ``node`` a ``component`` representative based on the ``node``-``other`` edges.

    Each step reseeds the hash and contracts every node into the lowest-hash node in its
    neighborhood. This shrinks any graph, including long chains, by a constant factor
    (Bögeholz et al., 2020). Contraction stops once the remaining edges fit in a single task.
    """
    components = nodes.select("node", F.col("node").alias("component"))
    edges = checkpoint(edges.select("node", "other"))
    step = 0
    while edges.count() > max_edges_per_task:
        step += 1
        mapping = checkpoint(_find_min_hash_neighbors(edges, seed=step))
        components = checkpoint(_remap_nodes(components, "component", mapping))
        contracted = _remap_nodes(
            _remap_nodes(edges, "node", mapping), "other", mapping
        )
        edges = checkpoint(
            contracted.filter(F.col("node") != F.col("other")).distinct()
        )
    return _remap_nodes(
        components,
        "component",
        edges.groupBy().applyInArrow(_compute_local_components, edges.schema),
    )
