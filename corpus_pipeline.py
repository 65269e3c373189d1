"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the Parquet table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
The operators in ``linesift.llm`` define how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.decontamination import MatchConfig, drop_contaminated
from linesift.llm.frames import ensure_parallelism, stage, unwrap_documents
from linesift.llm.language import drop_unidentified
from linesift.llm.line_dedup import dedup_lines
from linesift.llm.near_duplicates import drop_near_duplicates
from linesift.llm.queries import (
    build_packing_plan,
    read_table,
    fit_training_dictionaries,
)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    Languages are learned from the input's ``lang`` labels. If there are none, all rows are dropped.
    """
    return drop_unidentified(ensure_parallelism(docs), fit_training_dictionaries(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and update ``n_chars``.

    All documents are retained, even those with no remaining lines.
    """
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        deduped_length = F.when(F.col("n_dropped") > 0, F.length("text"))
        updated_columns["n_chars"] = deduped_length.otherwise(F.col("document.n_chars"))
    # Wrap the input columns in a struct so the operator's output columns cannot overwrite them.
    wrapped_df = ensure_parallelism(docs).select(
        "doc_id", "text", F.struct("*").alias("document")
    )
    return unwrap_documents(dedup_lines(wrapped_df), **updated_columns)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(ensure_parallelism(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a full item or a passage from the ``benchmark`` table.

    Line deduplication may have removed part of an item, so 13 consecutive words count as a match.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        ensure_parallelism(docs), benchmark_df, MatchConfig(passage_words=13)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
