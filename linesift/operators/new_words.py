"""Infer vectors for out-of-vocabulary tokens from the known tokens in their context window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.functions.measures import total
from linesift.functions.vectors import (
    UNKNOWN,
    WordMatrix,
    from_bytes,
    list_lengths,
    owners,
    split_by_lengths,
    to_bytes,
    to_lists,
)
from linesift.operators.embedding import Embedder
from linesift.operators.lines import tokenize

# Each new word's context words are summed in hash buckets of at most about this size.
WORDS_PER_SLICE = 20_000

_COUNT_COLUMNS = ("occurrences", "context_tokens")
_TERMS_PER_BATCH = 4096


def infer_vectors_from_context(
    lines: DataFrame, embedder: Embedder, window: int = 5
) -> DataFrame:
    """Infer a vector for each unknown ``word`` that has known tokens within ``window`` positions.

    Returns its total ``occurrences`` in the raw lines, its ``context_tokens`` count (including
    repeats), and the mean context ``vector``. Duplicate lines are processed once, and word
    co-occurrence counts are shuffled instead of vectors.
    """

    def is_known(words: WordMatrix, messages: pa.ListArray) -> pa.Array:
        token_ids, lengths = words.locate(messages)
        return split_by_lengths(pa.array(token_ids != UNKNOWN), lengths)

    texts_df = tokenize(lines.groupBy("value").agg(F.count("*").alias("copies")))
    annotated_df = embedder.map_messages(texts_df, "known", is_known, "array<boolean>")
    window_start = F.greatest(F.col("place") - window, F.lit(0))
    context_window = F.slice(
        "contexts", window_start + 1, F.col("place") + window + 1 - window_start
    )
    # Pair each occurrence with a null sentinel context, so the same aggregation counts occurrences.
    window_with_sentinel = F.concat(F.array(F.lit(None)), context_window)
    cooccurrences_df = (
        annotated_df.withColumn(
            "contexts", F.zip_with("known", "message", lambda k, t: F.when(k, t))
        )
        .select("copies", "contexts", F.posexplode("message").alias("place", "word"))
        .filter(F.col("contexts")[F.col("place")].isNull())
        .select(
            "copies",
            "word",
            F.posexplode(window_with_sentinel).alias("number", "context"),
        )
        .filter((F.col("number") == 0) | F.col("context").isNotNull())
        .groupBy("word", "context")
        .agg(F.sum("copies").alias("weight"))
    )
    num_buckets = embedder.vectors.count() // WORDS_PER_SLICE + 1
    is_context = F.col("context").isNotNull()
    weighted_context = F.when(is_context, F.struct("context", "weight"))
    bucketed_df = cooccurrences_df.groupBy(
        "word", F.pmod(F.hash("context"), F.lit(num_buckets))
    ).agg(
        total(F.when(~is_context, F.col("weight"))).alias("occurrences"),
        total(F.when(is_context, F.col("weight"))).alias("context_tokens"),
        F.sort_array(F.collect_list(weighted_context)).alias("own"),
    )
    contexts_df = bucketed_df.select(
        "word", *_COUNT_COLUMNS, F.col("own.context").alias("message"), "own.weight"
    )
    partial_sums_df = embedder.map_messages(
        contexts_df, "sum", _compute_weighted_sums, "binary", F.col("weight")
    )

    @F.arrow_udf("array<float>")
    def compute_mean(sums: pa.Array, counts: pa.Array) -> pa.Array:
        offsets = np.cumsum(list_lengths(sums)) - list_lengths(sums)
        totals = np.add.reduceat(from_bytes(sums.flatten()), offsets)
        return to_lists((totals / counts.to_numpy()[:, None]).astype(np.float32))

    return (
        partial_sums_df.groupBy("word")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.collect_list("sum").alias("sums"),
        )
        .filter(F.col("context_tokens") > 0)
        .select(
            "word",
            *_COUNT_COLUMNS,
            compute_mean(F.sort_array("sums"), "context_tokens").alias("vector"),
        )
    )


def _compute_weighted_sums(
    words: WordMatrix, messages: pa.ListArray, weights: pa.ListArray
) -> pa.Array:
    token_ids, lengths = words.locate(messages)
    flat_weights = weights.flatten().to_numpy().astype(np.float64)
    row_indices = owners(lengths)
    sums = np.zeros((len(lengths), words.rows.shape[1]))
    for start in range(0, len(token_ids), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        rows, offsets = np.unique(row_indices[batch], return_index=True)
        sums[rows] += np.add.reduceat(
            words.rows[token_ids[batch]] * flat_weights[batch, None], offsets
        )
    return to_bytes(sums)
