"""Queries that segment the corpus and evaluate the lexicon and stop words against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.jobs.segment import content_words
from linesift.operators import lexicon as lexicons
from linesift.operators import stopwords
from linesift.operators.segmentation import (
    MinCostSegmenter,
    LongestMatchSegmenter,
    find_ambiguous_runs,
)
from linesift.operators.vocabulary import count_words
from linesift.plans.workspace import Workspace
from linesift.sources.tables import Tables


def _read_corpus_and_lexicon(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read_spread("corpus_lines"), tables.read("lexicon")


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each corpus line into words by longest lexicon match."""
    corpus, lexicon = _read_corpus_and_lexicon(Tables(spark, data_dir))
    segmented = LongestMatchSegmenter(lexicon).segment(corpus)
    return segmented.select("line_id", "words", F.size("words").alias("word_count"))


def segment_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most probable segmentation of each line's Han text using lexicon frequencies."""
    corpus, lexicon = _read_corpus_and_lexicon(Tables(spark, data_dir))
    segmenter = MinCostSegmenter.from_frequencies(
        lexicons.sum_word_frequencies(lexicon)
    )
    return segmenter.cut_han(corpus, F.col("value"), "cut").select("line_id", "cut.*")


def segment_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each line with a corpus-trained model that also detects out-of-lexicon words."""
    segmented = lexicons.segment_statistically(
        *_read_corpus_and_lexicon(Tables(spark, data_dir))
    )
    return segmented.select(
        "line_id", "words", F.size("words").alias("word_count"), "new_words"
    )


def segment_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of Han characters that forward and backward matching segment differently."""
    return find_ambiguous_runs(*_read_corpus_and_lexicon(Tables(spark, data_dir)))


def segment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the cleaned corpus to identify lexicon gaps and stop word candidates."""
    tables = Tables(spark, data_dir)
    corpus, lexicon = _read_corpus_and_lexicon(tables)
    segmented = content_words(corpus, lexicon, tables.read("stop_words"))
    return lexicons.count_corpus_words(segmented, lexicon)


def stopword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stop word's matches, both as listed and after width normalization and trimming."""
    tables = Tables(spark, data_dir)
    corpus, lexicon = _read_corpus_and_lexicon(tables)
    word_counts = count_words(LongestMatchSegmenter(lexicon).segment(corpus), "words")
    return stopwords.stopword_usage(word_counts, tables.read("stop_words"))


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lexicon additions from sequences repeatedly segmented into single characters."""
    return lexicons.find_new_word_candidates(
        *_read_corpus_and_lexicon(Tables(spark, data_dir))
    )


def relearn_lexicon_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate word frequencies from the segmented corpus and return the persisted table."""
    tables = Tables(spark, data_dir)
    path = Workspace(tables).path("lexicon")
    lexicons.relearn_frequencies(*_read_corpus_and_lexicon(tables)).write.parquet(path)
    return spark.read.parquet(path)
