"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. The predicted language is the one whose
dictionary compresses the text best. It is rejected if the margin over the runner-up is too small.
"""

from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.llm.arrays import flatten_bytes, slices_by_bytes
from linesift.llm.frames import (
    KEY_COLUMNS,
    select_id_and_text,
    join_with_auto_broadcast,
    wrap_documents,
    stage,
    unwrap_documents,
)
from linesift.operators.skew import top_k_per_group
from linesift.session import create_small_df

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_CHARS = 256
_CHUNK_BYTES = 2048
_BATCH_BYTES = 2**21
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4
# Zstandard stores barely compressible blocks uncompressed, which would hide a dictionary's savings
# on short texts. This padding makes every block compressible.
_PADDING = bytes(32)
_IS_LETTER_BYTE = np.array(
    [code >= 128 or chr(code) in ascii_lowercase for code in range(256)]
)


def fit_dictionaries(
    labeled_df: DataFrame,
    sample_documents: int = 1000,
    max_passages: int = 448,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from its ``text``.

    Samples about ``sample_documents`` documents per language and keeps ``max_passages`` distinct
    passages of up to 256 characters. More than ``max_languages`` labels raises ``ValueError``, so
    the result size is bounded. Rows with a null language or no letters are ignored.
    """
    valid_df = labeled_df.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    counts = valid_df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    counts_df = create_small_df(
        labeled_df.sparkSession, counts, "lang string, count bigint"
    )
    passages = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), F.lit(0)
    )
    sample_df = (
        valid_df.select("doc_id", "lang", "text")
        .join(F.broadcast(counts_df), "lang")
        .filter(F.pmod(F.xxhash64("doc_id", "text"), "count") < sample_documents)
        .select("lang", F.explode(passages).alias("passage"))
        .distinct()
    )
    selected_df = top_k_per_group(
        sample_df, ["lang"], [F.xxhash64("passage"), F.col("passage")], max_passages
    )
    content = F.array_join(F.sort_array(F.collect_list("passage")), " ")
    contents = selected_df.groupBy("lang").agg(content).collect()
    return {
        lang: _normalize_texts(pa.array([text]))[0] for lang, text in sorted(contents)
    }


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, based on its full ``text``.

    The score is the margin: the best dictionary's reduction in compressed size relative to the
    runner-up. With only one language, an empty dictionary is the runner-up. Rows scoring below
    ``min_margin`` are rejected, but ``lang_pred`` still holds the top prediction. Ties go to the
    language name that sorts first.

    Text that is null or has no letters is labeled ``und``, scored 0 and rejected, as is all text
    if there are no dictionaries. Existing columns with the output names are overwritten.
    """
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf("lang string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array(list(broadcast_dicts.value), pa.string())
        contents = [*broadcast_dicts.value.values(), b""][: max(2, len(languages))]
        compressors = [_build_compressor(content) for content in contents]
        for texts in batches:
            sizes = _compressed_sizes(texts, compressors)
            best_indices = sizes[:, : len(languages)].argmin(axis=1)
            is_best = np.arange(len(compressors)) == best_indices[:, None]
            runner_up = np.where(is_best, np.inf, sizes).min(axis=1)
            margins = np.maximum(runner_up - sizes[is_best], 0) / np.maximum(
                runner_up, 1
            )
            fields = [languages.take(best_indices), pa.array(margins)]
            yield pa.StructArray.from_arrays(
                fields, ["lang", "margin"], mask=texts.is_null()
            )

    text = F.col("text")
    prediction = F.lit(None).cast("struct<lang: string, margin: double>")
    if dictionaries:
        prediction = predict_language(F.when(_has_letter(text), text))
    margin = F.col("verdict.margin")
    return unwrap_documents(
        documents.select(F.struct("*").alias("document"), prediction.alias("verdict")),
        lang_pred=F.coalesce("verdict.lang", F.lit(UNDETERMINED)),
        score=F.coalesce(margin, F.lit(0.0)),
        rejected=F.coalesce(margin < min_margin, F.lit(True)),
    )


def drop_unidentified(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the columns unchanged."""
    predictions = identify_language(
        select_id_and_text(documents), dictionaries, min_margin
    )
    rejected_keys = stage(
        wrap_documents(predictions.filter("rejected")).select(*KEY_COLUMNS).distinct()
    )
    return unwrap_documents(
        join_with_auto_broadcast(
            wrap_documents(documents), rejected_keys, KEY_COLUMNS, "left_anti"
        )
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(_LETTER_PATTERN)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse each run of non-letter ASCII characters into one space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = _IS_LETTER_BYTE[data]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))
    return [
        b" %b " % normalized[start:stop][keep_mask[start:stop]].tobytes().strip(b" ")
        for start, stop in zip(offsets, offsets[1:])
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each text under each compressor.

    Texts are compressed in chunks. Otherwise, a long text would mostly match its own earlier
    content instead of the dictionary, and its margin would shrink with its length.
    """
    sizes = np.zeros((len(texts), len(compressors)))
    for batch_slice in slices_by_bytes(texts, _BATCH_BYTES):
        row_ids, chunks = [], []
        for row_id, text in enumerate(_normalize_texts(texts[batch_slice])):
            for start in range(0, len(text), _CHUNK_BYTES):
                row_ids.append(row_id)
                chunks.append(text[start : start + _CHUNK_BYTES] + _PADDING)
        for column, compressor in enumerate(compressors):
            lengths = [len(compressor.compress(chunk)) for chunk in chunks]
            sizes[batch_slice, column] = np.bincount(row_ids, lengths)
    return sizes
