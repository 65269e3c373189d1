"""Queries that read, validate and transform raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions import text
from linesift.operators import labels, lines
from linesift.operators.stopwords import remove_words
from linesift.plans.inputs import read_log_messages
from linesift.plans.workspace import Workspace
from linesift.sources import text_files
from linesift.sources.tables import Tables


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log lines to text files and read them back. Nulls become empty lines."""
    path = Workspace(Tables(spark, data_dir)).as_text_files("log_lines")
    return text_files.read_lines(spark, path)


def scan_labeled_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and text of each well-formed line after a round trip through TSV files."""
    path = Workspace(Tables(spark, data_dir)).as_text_files("labeled_lines")
    return text_files.read_labeled(spark, path).select("label", "text")


def normalize_halfwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full-width letters, digits, symbols and spaces in the corpus to ASCII."""
    corpus = Tables(spark, data_dir).read("corpus_lines")
    return corpus.withColumn("value", text.to_halfwidth(F.col("value")))


def normalize_fullwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert spaces and printable ASCII characters in the corpus to their full-width forms."""
    corpus = Tables(spark, data_dir).read("corpus_lines")
    return corpus.withColumn("value", text.to_fullwidth(F.col("value")))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each log line with the same tokenizer used for training and scoring."""
    return read_log_messages(Tables(spark, data_dir)).withColumn(
        "token_count", F.size("message")
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each log line's tokens into space-separated and comma-separated (export) strings."""
    return read_log_messages(Tables(spark, data_dir)).select(
        "line_id",
        text.join_tokens(F.col("message")).alias("spaced"),
        text.join_tokens(F.col("message"), ", ").alias("listed"),
    )


def project_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every raw log line to the training schema with a placeholder label."""
    raw_lines = Tables(spark, data_dir).read("log_lines").select("line_id", "value")
    return lines.project_messages(raw_lines)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stop words from a text file and remove them from each log line's tokens."""
    tables = Tables(spark, data_dir)
    path = Workspace(tables).as_text_files("stop_words", "word")
    stop_words = text_files.read_stop_words(spark, path)
    messages = read_log_messages(tables).withColumn("length", F.size("message"))
    return remove_words(messages, "message", stop_words).select(
        "line_id",
        "message",
        (F.col("length") - F.size("message")).alias("removed_count"),
    )


def parse_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed training line into its label, text and tokens."""
    return lines.parse_labeled(Tables(spark, data_dir).read("labeled_lines"))


def validate_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine training lines invalid for binary classification and return them with reasons."""
    tables = Tables(spark, data_dir)
    quarantine_path = Workspace(tables).path("quarantine")
    return text_files.quarantine_invalid_lines(
        tables.read("labeled_lines"), quarantine_path
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all distinct labels by descending frequency."""
    return labels.index_labels(parse_labeled_lines(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a deterministic 90/10 train/test split to the well-formed training lines."""
    return lines.assign_split(
        parse_labeled_lines(spark, data_dir).select("line_id", "label")
    )
