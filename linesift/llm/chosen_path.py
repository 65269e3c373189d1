"""Candidate generation for a Chosen Path set similarity join (Christiani et al., 2018).

All sets start at the root of a tree. Each node samples a few token positions based on its hash and
partitions its sets by their MinHash tokens at those positions, so similar sets tend to share a
child. Small nodes become leaves and are compared by brute force. A large node is dense if its sets
are so similar that splitting would not even halve the number of pairs, and is emitted as a single
group. Multiple independent trees increase recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.llm.arrays import lengths_to_offsets
from linesift.llm.frames import stage
from linesift.llm.shingles import NUM_PERMUTATIONS, find_component_roots
from linesift.operators.skew import join_skewed

# Each branch samples as many tokens as possible while a pair at the threshold still has at least
# this probability of sharing a child node.
_BRANCH_PROBABILITY = 0.4
_MAX_TOKENS_PER_STEP = 8
_MAX_TREES = 1000
_SKETCH_MISS_FRACTION = 0.1
_DENSITY_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class Forest:
    """Search parameters: the number of trees, their branching, and the filter for leaf pairs.

    Each node draws ``branches`` samples of ``tokens`` positions each. That is enough for a pair
    with ``min_agreement`` matching tokens to share one child in expectation, so a more similar pair
    can survive to any depth.
    """

    threshold: float
    trees: int
    branches: int
    tokens: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs at ``threshold``.

        This assumes the worst case, a pair that never reaches a leaf. More similar pairs, and
        those in a leaf near the root, are missed far less often.
        """
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )
        widths = range(1, _MAX_TOKENS_PER_STEP + 1)
        num_tokens = max(
            width for width in widths if threshold**width >= _BRANCH_PROBABILITY
        )
        match_counts = np.arange(NUM_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_PERMUTATIONS, k) for k in match_counts], float
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** match_counts[::-1]
        )
        sketch_miss_rate = _SKETCH_MISS_FRACTION * (1 - recall)
        min_agreement = int(np.searchsorted(np.cumsum(pmf), sketch_miss_rate))
        collision_prob = (match_counts / NUM_PERMUTATIONS) ** num_tokens
        num_branches = math.ceil(1 / collision_prob[min_agreement])
        survival_prob = 1.0
        for _ in range(1000):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** num_branches
        miss_prob = 1 - collision_prob * survival_prob * (match_counts >= min_agreement)
        for num_trees in range(1, _MAX_TREES + 1):
            if pmf @ miss_prob**num_trees <= 1 - recall:
                return cls(
                    threshold, num_trees, num_branches, num_tokens, min_agreement
                )
        raise ValueError(
            f"A recall of {recall} is out of reach at a threshold of {threshold}"
        )


def find_candidate_groups(
    sketches: DataFrame, forest: Forest, leaf_size: int
) -> DataFrame:
    """Return ``anchor`` and ``doc_id`` rows in which similar sets share an anchor.

    ``sketches`` has ``doc_id``, ``n_shingles`` and ``tokens``. An anchor belongs to its own group.
    A set may be in several groups, and member pairs are never enumerated.
    """
    members = sketches.withColumn("node", F.lit(0))
    num_branches = forest.trees
    leaf_dfs, dense_dfs = [], []
    while True:
        nodes = stage(_expand_nodes(members, num_branches, forest.tokens))
        leaf_dfs.append(nodes.filter(F.col("size") <= leaf_size))
        large_nodes = nodes.filter(F.col("size") > leaf_size)
        if large_nodes.isEmpty():
            break
        large_nodes = stage(_flag_dense_nodes(large_nodes, sketches, forest))
        dense_dfs.append(large_nodes.filter("dense"))
        sparse_nodes = large_nodes.filter(~F.col("dense"))
        if sparse_nodes.isEmpty():
            break
        members = sparse_nodes.distinct().join(sketches, "doc_id")
        num_branches = forest.branches
    groups = _compare_leaves(reduce(DataFrame.union, leaf_dfs), sketches, forest)
    if dense_dfs:
        groups = groups.union(_anchor_dense_nodes(reduce(DataFrame.union, dense_dfs)))
    return groups.distinct()


def _expand_nodes(members: DataFrame, num_branches: int, num_tokens: int) -> DataFrame:
    """Assign members to child nodes, add each node's ``size``, and drop singleton nodes."""
    sampled_tokens = [
        F.col("tokens")[
            F.pmod(F.hash("node", "branch", F.lit(seed)), F.lit(NUM_PERMUTATIONS))
        ]
        for seed in range(num_tokens)
    ]
    assignments = members.withColumn(
        "branch", F.explode(F.lit(list(range(num_branches))))
    ).select(F.xxhash64("node", "branch", *sampled_tokens).alias("node"), "doc_id")
    sizes = (
        assignments.groupBy("node")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return join_skewed(assignments, sizes, ["node"], "inner")


def _flag_dense_nodes(
    members: DataFrame, sketches: DataFrame, forest: Forest
) -> DataFrame:
    """Add a ``dense`` flag per node, estimated from a random sample of its members' sketches.

    The node is fully searched either way, so the sample only affects cost.
    """
    sort_keys = (
        F.hash("doc_id", "node", F.lit(seed)) for seed in range(_DENSITY_SAMPLE_SIZE)
    )
    sampled_tokens = F.array(*(F.min_by("tokens", key) for key in sort_keys))

    def add_collision_prob(acc: Column, index: Column) -> Column:
        equal = F.zip_with(
            F.col("drawn")[index], F.col("drawn")[index + 1], lambda a, b: a == b
        )
        return (
            acc
            + (F.size(F.array_remove(equal, False)) / NUM_PERMUTATIONS) ** forest.tokens
        )

    pairs = list(range(_DENSITY_SAMPLE_SIZE - 1))
    mean_collision_prob = F.aggregate(
        F.lit(pairs), F.lit(0.0), add_collision_prob
    ) / len(pairs)
    is_dense = forest.branches * mean_collision_prob > 0.5
    samples = (
        members.join(sketches, "doc_id")
        .groupBy("node")
        .agg(sampled_tokens.alias("drawn"))
    )
    dense_flags = samples.select("node", is_dense.alias("dense"))
    return join_skewed(members, dense_flags, ["node"], "inner")


def _compare_leaves(
    members: DataFrame, sketches: DataFrame, forest: Forest
) -> DataFrame:
    """Compare all sketches within each leaf and group candidate pairs into connected components.

    Many trees produce identical leaves, so leaves are deduplicated before comparison.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, tokens = batch["sets"].flatten().flatten()
            ids, sizes = ids.to_numpy(), sizes.to_numpy()
            tokens = tokens.flatten().to_numpy().reshape(-1, NUM_PERMUTATIONS)
            offsets = lengths_to_offsets(
                batch["sets"].value_lengths().to_numpy()
            ).tolist()
            roots = np.empty(len(ids), np.int64)
            for leaf in map(slice, offsets, offsets[1:]):
                pair_mask = _candidate_pair_mask(sizes[leaf], tokens[leaf], forest)
                roots[leaf] = leaf.start + find_component_roots(pair_mask)
            has_match = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {"anchor": ids[roots[has_match]], "doc_id": ids[has_match]}
            )

    leaves = members.groupBy("node").agg(
        F.sort_array(F.collect_set("doc_id")).alias("ids")
    )
    leaf_sketches = F.collect_list(F.struct("doc_id", "n_shingles", "tokens"))
    return (
        leaves.select(F.xxhash64("ids").alias("leaf"), F.explode("ids").alias("doc_id"))
        .repartition("doc_id")
        .distinct()
        .join(sketches, "doc_id")
        .groupBy("leaf")
        .agg(F.sort_array(leaf_sketches).alias("sets"))
        .mapInArrow(compare_batches, "anchor bigint, doc_id bigint")
    )


def _candidate_pair_mask(
    sizes: np.ndarray, tokens: np.ndarray, forest: Forest
) -> np.ndarray:
    agreement = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8)
    size_mask = sizes[:, None] + 1 > forest.threshold * sizes
    return (agreement >= forest.min_agreement) & size_mask & size_mask.T


def _anchor_dense_nodes(members: DataFrame) -> DataFrame:
    """Anchor each dense node at the member that appears in the most dense nodes.

    That member is near the center of its cluster, so most other members match it directly, and
    nodes from different trees that cover the same cluster tend to merge into one group.
    """
    centrality = F.count("*").over(Window.partitionBy("doc_id"))
    anchors = (
        members.withColumn("central", centrality)
        .groupBy("node")
        .agg(F.max(F.struct("central", "doc_id"))["doc_id"].alias("anchor"))
    )
    return join_skewed(members, anchors, ["node"], "inner").select("anchor", "doc_id")
