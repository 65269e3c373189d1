"""Run the corpus operators with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and reports on every row of its table. Text and token id
outputs are replaced with checksums, which are sufficient to compare two runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.decontamination import mark_contaminated
from linesift.llm.frames import select_id_and_text, is_held_out, ensure_parallelism
from linesift.llm.language import fit_dictionaries, identify_language
from linesift.llm.line_dedup import dedup_lines
from linesift.llm.near_duplicates import find_near_duplicate_groups
from linesift.llm.packing import tokenize_and_chunk, pack_sequences
from linesift.llm.repeated_passages import remove_repeated_passages
from linesift.llm.token_files import read_token_files, write_token_files
from linesift.llm.tokenizing import tokenizer_path
from linesift.llm.top_k import quantize, top_inner_products
from linesift.llm.toxicity import fit_toxicity, score_toxicity
from linesift.sources.folders import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return find_near_duplicate_groups(_texts(spark, data_dir), threshold=0.85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbors of each vector whose id is divisible by 50."""
    vector = quantize(F.col("embedding"), scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's offset, length and checksum."""
    path = f"{new_scratch_path(spark, 'tokens')}/corpus"
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    documents = _texts(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and best match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contaminated(_texts(spark, data_dir), benchmark).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token training sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with dictionaries trained without the held-out third."""
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        _texts(spark, data_dir), fit_training_dictionaries(documents)
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in an earlier document."""
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return dedup_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", checksum
    )


def fit_training_dictionaries(documents: DataFrame) -> dict[str, bytes]:
    """Fit language dictionaries on the ``lang`` and ``text`` columns of the training split."""
    return fit_dictionaries(documents.filter(~is_held_out(F.col("doc_id"))))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's sequence assignment, with a checksum instead of token ids."""
    texts = ensure_parallelism(select_id_and_text(documents))
    chunks = tokenize_and_chunk(texts, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
