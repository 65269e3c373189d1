"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model cannot capture feature interactions, such as an insult that is toxic only when a
group is also mentioned. A factorization machine does so by modeling every pair of terms in a text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.llm.arrays import (
    lengths_to_offsets,
    find_words,
    flatten_bytes,
    flatten_values,
    hash_byte_ranges,
    list_array,
    runs,
    slices_by_size,
)
from linesift.llm.factorization import (
    FactorizationMachine,
    TrainingSchedule,
    SparseRows,
    fit_factorization_machine,
    reindex_columns,
)
from linesift.llm.frames import stage

DEFAULT_SCHEDULE = TrainingSchedule()

_STEM_BYTES = 6
_TERM_BITS = 20
_BATCH_BYTES = 2**20
_BYTES_PER_ROW = 2**10
_TYPICAL_WORDS = 200
_IS_WORD_BYTE = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])
# UTF-8 lead bytes of the symbols and East Asian characters from U+2000 to U+9FFF.
_SINGLE_CHAR_WORD_LEAD_BYTES = range(0xE2, 0xEA)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its sorted term hashes. Terms fitted to zero are omitted."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> ToxicityModel:
    """Train on the ``text`` of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses a hash-based sample of at most ``max_examples`` labeled documents. Every term is
    a feature, since one that is uninformative alone may matter in an interaction. Terms are hashed
    into about a million buckets, which bounds the model size.

    Null ids and labels are dropped, an id or text with conflicting labels counts as toxic, texts
    are deduplicated, and null text is treated as empty. With no examples, every score is 0.5.
    """
    toxic = F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(toxic)
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = stage(
        texts.join(F.broadcast(stage(sampled_labels)), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), toxic)
        .groupBy("text")
        .agg(toxic)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _batch_slices(batch["text"]):
                row_ids, columns, values = _extract_features(batch["text"][rows])
                offsets = lengths_to_offsets(
                    np.bincount(row_ids, minlength=rows.stop - rows.start)
                )
                sparse = [
                    list_array(columns.astype(np.int32), offsets),
                    list_array(values, offsets),
                ]
                metadata = batch.select(["order", "toxic"])[rows]
                yield pa.record_batch(
                    [*metadata, *sparse], ["order", "toxic", "columns", "values"]
                )

    sample = (
        examples.withColumn("order", F.xxhash64("text"))
        .mapInArrow(
            featurize,
            "order bigint, toxic int, columns array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("order")
    )
    columns, offsets = flatten_values(sample["columns"].combine_chunks())
    values, _ = flatten_values(sample["values"].combine_chunks())
    terms, columns = reindex_columns(columns, 2**_TERM_BITS)
    fitted = fit_factorization_machine(
        columns, values, offsets, sample["toxic"].to_numpy(), schedule
    )
    # Prune all-zero terms: they do not affect scores, so there is no need to send them to tasks.
    nonzero = (fitted.weights != 0) | fitted.factors.any(axis=1)
    machine = FactorizationMachine(
        fitted.bias, fitted.weights[nonzero], fitted.factors[nonzero]
    )
    return ToxicityModel(terms[nonzero], machine)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``: the probability that a row's whole ``text`` is toxic.

    The score depends only on the text. Null text is treated as empty and scored by the bias alone.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in _batch_slices(texts):
            row_ids, hashes, values = _extract_features(texts[rows])
            columns = (
                pc.index_in(hashes, pa.array(model.terms)).fill_null(-1).to_numpy()
            )
            known = columns >= 0
            shape = (rows.stop - rows.start, len(model.terms))
            features = SparseRows(row_ids[known], columns[known], values[known], shape)
            scores[rows] = model.machine.probabilities(features)
        return pa.array(scores)

    return documents.withColumn("score", predict_probability("text"))


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_size(sizes + _BYTES_PER_ROW, _BATCH_BYTES)


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and count of each distinct term, plus each text's word count.

    Terms are the lowercased words and the fixed-length stems of longer words.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    single_char_starts = np.flatnonzero(
        (data >= _SINGLE_CHAR_WORD_LEAD_BYTES.start)
        & (data < _SINGLE_CHAR_WORD_LEAD_BYTES.stop)
    )
    starts, lengths, _ = find_words(
        _IS_WORD_BYTE[data],
        np.concatenate([offsets, single_char_starts, single_char_starts + 3]),
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
    long_words = np.flatnonzero(lengths > _STEM_BYTES)
    stems = ~hash_byte_ranges(
        data, starts[long_words], np.full(len(long_words), _STEM_BYTES)
    )
    hashes = np.concatenate([hash_byte_ranges(data, starts, lengths), stems]) >> (
        64 - _TERM_BITS
    )
    keys = np.sort(
        np.concatenate([row_ids, row_ids[long_words]]) << _TERM_BITS | hashes
    ).view(np.int64)
    run_starts, counts = runs(keys)
    return (
        keys[run_starts] >> _TERM_BITS,
        keys[run_starts] & (2**_TERM_BITS - 1),
        counts,
        word_counts,
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and value of each nonzero feature.

    Values are log-scaled term frequencies with mild length normalization, because longer texts
    contain more terms by chance.
    """
    row_ids, hashes, term_counts, word_counts = _count_terms(texts)
    values = (
        np.log2(1 + term_counts) / ((1 + word_counts / _TYPICAL_WORDS) ** 0.25)[row_ids]
    )
    return row_ids, hashes, values.astype(np.float32)
