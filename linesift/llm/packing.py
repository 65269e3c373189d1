"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts the open sequences with each remaining capacity, and
places each chunk so as to minimize the sum of the squared counts. This keeps gaps of all sizes
available, so later chunks are likely to find an exact fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from linesift.llm.frames import select_id_and_text, stage, unwrap_documents
from linesift.llm.tokenizing import BATCH_BYTES, BroadcastEncoder

CAPACITY = 2048
PIECES_PER_POOL = 2**15

_NO_GAP_SENTINEL = 2**40


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize every row, append ``end_id``, and split only documents longer than ``capacity``.

    All chunks of a long document are full length, except possibly the first. Each chunk has a
    ``doc_id``, a zero-based ``piece`` index, a ``start`` offset in the document, a ``length`` and
    token ``ids`` as little-endian uint32. Null text is treated as empty, so it yields one token.
    Null and duplicate ``doc_id`` values are passed through, and other columns are ignored.
    """
    encoder = BroadcastEncoder(documents.sparkSession, tokenizer_file, specials_as_text)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            extra_chunks, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            row_indices = np.repeat(np.arange(len(batch)), extra_chunks + 1)
            chunk_indices = concat_ranges(0, extra_chunks + 1)
            ends = remainders[row_indices] + 1 + chunk_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        token_ids.astype("<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(documents).mapInArrow(chunk_batches, schema)


def pack_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Chunks are hash-partitioned into pools of about ``pieces_per_pool``, which are packed
    independently using only the lengths. Duplicate rows are separate chunks, and existing columns
    with the output names are overwritten. Rows whose length is null or outside 1 to ``capacity``
    cannot be packed and get nulls.
    """
    indexed_chunks = stage(
        chunks.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("length").cast("bigint"),
            F.struct("*").alias("document"),
        )
    )
    valid_chunks = indexed_chunks.select("number", "length").filter(
        F.col("length").between(1, capacity)
    )
    num_pools = max(1, -(-indexed_chunks.count() // pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
        sequence_indices, offsets = pack_sum_of_squares(
            pool["length"].to_numpy(), capacity
        )
        sequence_ids = sequence_indices * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        valid_chunks.withColumn("pool", F.pmod(F.xxhash64("number"), F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, "number bigint, sequence_id bigint, offset bigint")
    )
    packed = indexed_chunks.join(assignments, "number", "left")
    return unwrap_documents(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return the sequence index and offset of each.

    Ties go to the smallest gap. A new sequence is opened only if no open one has room, because
    the input is finite and any gaps left at the end become padding.
    """
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding one sequence, indexed by gap size.
    removal_cost = np.full(capacity + 1, _NO_GAP_SENTINEL)
    removal_cost[capacity] = _NO_GAP_SENTINEL // 2
    insertion_cost = np.ones(capacity + 1, np.int64)
    insertion_cost[0] = 0
    sequence_indices = []
    offsets = []
    num_sequences = 0
    for length in lengths.tolist():
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequences_by_gap[gap].append(num_sequences)
            num_sequences += 1
        sequence_indices.append(sequences_by_gap[gap].pop())
        offsets.append(capacity - gap)
        sequences_by_gap[new_gap].append(sequence_indices[-1])
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            removal_cost[changed_gap] = 1 - 2 * count if count else _NO_GAP_SENTINEL
            insertion_cost[changed_gap] = 1 + 2 * count
    return np.array(sequence_indices, np.int64), np.array(offsets, np.int64)
