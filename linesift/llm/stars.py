"""Connected components of a document graph, computed using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.llm.frames import stage
from linesift.operators.skew import join_skewed


def assign_component_ids(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``component_id``, the smallest id in its connected component.

    ``pairs`` is an edge list with two id columns. The smallest id of a component gets no output
    row. Two edge rewrites alternate until every component is a star centered on its smallest id
    (Kiveris et al., 2014), which takes few iterations even for long chains. No task has to hold an
    entire component, or even all edges of one document.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = stage(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_shortcut_edges(_link_to_min_neighbor(edges)).distinct())
    return edges.toDF("doc_id", "component_id")


def _find_min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _link_to_min_neighbor(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = join_skewed(edges, _find_min_neighbors(edges, "high"), ["high"], "inner")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbor, if it is smaller."""
    joined = join_skewed(edges, _find_min_neighbors(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as a ``high`` endpoint has degree one."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0
