"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. A chosen-path search over MinHash signatures assigns
the rest to candidate groups, within which every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.llm.arrays import list_array
from linesift.llm.chosen_path import Forest, find_candidate_groups
from linesift.llm.frames import select_id_and_text, join_with_auto_broadcast, stage
from linesift.llm.shingles import (
    NUM_PERMUTATIONS,
    cluster_by_similarity,
    minhash_signature,
    shingle_sets,
)
from linesift.llm.stars import assign_component_ids
from linesift.operators.skew import join_skewed

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RECALL = 0.9999

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, tokens array<smallint>"
)
_BYTES_PER_MEMBER = 2**14


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    leaf_size: int = 256,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents match if the Jaccard similarity of their ``shingle_sets`` is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is kept. There
    are no false positives, and a pair exactly at the threshold is found with probability at least
    ``recall``. ``leaf_size`` sketches and about ``block_size`` full sets are compared at a time;
    neither limits the size of a group.

    Text that is null or has no words never matches. Neither does a row with a null ``doc_id``,
    which is kept and has no component. Rows that share a ``doc_id`` share their matches and their
    component. Other columns are ignored.
    """
    forest = Forest.for_recall(threshold, recall)
    texts = select_id_and_text(documents)
    sketches = stage(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, shingle_words), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "tokens")]
    distinct_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    canonical_ids = distinct_sketches.select("digest", F.col("doc_id").alias("other"))
    exact_edges = join_skewed(
        valid_sketches, canonical_ids, ["digest"], "inner"
    ).select("doc_id", "other")

    groups = stage(
        find_candidate_groups(distinct_sketches.drop("digest"), forest, leaf_size)
    )
    verifier = _CandidateVerifier(
        texts, groups, Fraction(str(threshold)), shingle_words, block_size
    )
    components = assign_component_ids(exact_edges.unionByName(verifier.links()))
    component_id = F.coalesce("component_id", "doc_id")
    return join_skewed(sketches, components, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to a single row.
    """
    groups = find_near_duplicate_groups(documents, **settings)
    keep_flags = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids = stage(
        keep_flags.filter(~F.col("kept") | (F.col("n") > 1)).select(
            F.struct("doc_id").alias("id"), "kept"
        )
    )
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    keyed_docs = documents.select(
        F.struct(doc_id).alias("id"), "text", F.struct("*").alias("document")
    )
    deduplicated = join_with_auto_broadcast(
        keyed_docs, affected_ids, ["id"], "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        duplicate_groups = join_with_auto_broadcast(
            keyed_docs, duplicate_ids, ["id"], "left_semi"
        ).groupBy("id", "text")
        deduplicated = deduplicated.unionByName(
            duplicate_groups.agg(F.first("document").alias("document"))
        )
    return deduplicated.select("document.*")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_counts = np.empty(len(batch), np.int64)
        digests = []
        signatures = np.empty((len(batch), NUM_PERMUTATIONS), np.int16)
        for row, shingles in enumerate(shingle_sets(batch["text"], shingle_words)):
            shingle_counts[row], signatures[row] = len(shingles), minhash_signature(
                shingles
            )
            digests.append(xxhash.xxh3_128_digest(shingles))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_counts,
                "digest": pa.array(digests, pa.binary()),
                "tokens": list_array(
                    signatures.ravel(), np.arange(len(batch) + 1) * NUM_PERMUTATIONS
                ),
            }
        )


class _CandidateVerifier:
    """Verifies matches within candidate groups of any size, using full shingle sets.

    Large groups are split into blocks, and each block is compared along with the group's anchor.
    Members connected to the anchor need no comparison across blocks, so a large cluster of near
    duplicates takes linear time. Unanchored members are then compared with every block in the group.
    """

    def __init__(
        self,
        documents: DataFrame,
        groups: DataFrame,
        threshold: Fraction,
        shingle_words: int,
        block_size: int,
    ):
        candidates = join_with_auto_broadcast(
            documents, groups.select("doc_id"), ["doc_id"], "left_semi"
        )
        self._texts = stage(
            candidates.distinct().withColumn("bytes", F.octet_length("text"))
        )
        self._groups = groups
        self._threshold = threshold.limit_denominator()
        self._shingle_words = shingle_words
        self._block_size = block_size

    def links(self) -> DataFrame:
        """Return enough ``(doc_id, other)`` edges to connect all matches within each group."""
        members = stage(self._in_blocks(self._groups))
        is_anchor = F.col("doc_id") == F.col("anchor")
        anchor_tiles = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1))
        with_anchor = members.withColumn(
            "tile", F.explode(anchor_tiles.otherwise(F.array("block")))
        )
        edges = stage(self._compare(with_anchor))
        unanchored = edges.filter((F.col("blocks") > 1) & ~F.col("anchored"))
        if not unanchored.isEmpty():
            cross_tiles = self._against_all_blocks(
                stage(self._in_blocks(unanchored)), members
            )
            edges = edges.unionByName(self._compare(cross_tiles))
        return edges.select("doc_id", "other")

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` out of its group's ``blocks``, weighting by text size."""
        weight = F.greatest(F.lit(1), F.col("bytes") / _BYTES_PER_MEMBER)
        members = members.select("anchor", "doc_id")
        block_counts = (
            members.join(self._texts, "doc_id")
            .groupBy("anchor")
            .agg(F.ceil(F.sum(weight) / self._block_size).alias("blocks"))
        )
        block = F.pmod(F.xxhash64("doc_id"), "blocks")
        return join_skewed(members, block_counts, ["anchor"], "inner").withColumn(
            "block", block
        )

    @staticmethod
    def _against_all_blocks(unanchored: DataFrame, members: DataFrame) -> DataFrame:
        """Build one ``tile`` for each (unanchored block, member block) pair within a group."""

        def replicate_per_block(df: DataFrame, other: DataFrame) -> DataFrame:
            last_blocks = other.groupBy("anchor").agg(
                (F.max("blocks") - 1).alias("last")
            )
            other_block = F.explode(F.sequence(F.lit(0), "last"))
            return join_skewed(df, last_blocks, ["anchor"], "inner").withColumn(
                "facing", other_block
            )

        left = replicate_per_block(unanchored, members).withColumn(
            "tile", F.array("block", "facing")
        )
        right = replicate_per_block(members, unanchored).withColumn(
            "tile", F.array("facing", "block")
        )
        return left.unionByName(right)

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Return each member's smallest connected id (``other``) and ``anchored`` flag per tile."""
        threshold = self._threshold
        shingle_words = self._shingle_words

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            sets = list(shingle_sets(tile["text"].combine_chunks(), shingle_words))
            component_ids = ids[cluster_by_similarity(sets, threshold)]
            is_anchored = np.isin(
                component_ids, component_ids[ids == tile["anchor"].to_numpy()]
            )
            passthrough = {name: tile[name] for name in ("anchor", "blocks", "doc_id")}
            return pa.table(
                passthrough | {"other": component_ids, "anchored": is_anchored}
            )

        schema = "anchor bigint, blocks bigint, doc_id bigint, other bigint, anchored boolean"
        with_texts = join_skewed(tiles, self._texts, ["doc_id"], "inner")
        return with_texts.groupBy("anchor", "tile").applyInArrow(compare_tile, schema)
