"""Queries that analyze the latest model's embedding space."""

from pyspark.sql import DataFrame, SparkSession

from linesift.operators import triage, word_similarity
from linesift.operators.embedding import Embedder
from linesift.operators.nearest_lines import find_nearest_examples
from linesift.operators.scoring import Scorer
from linesift.plans.inputs import read_valid_labeled_lines
from linesift.sources.tables import Tables


def explain_flagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged line's most influential token and the score without that token."""
    tables = Tables(spark, data_dir)
    return triage.explain_flagged(
        tables.read_spread("log_lines"), tables.newest_model()
    )


def outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's top ten unflagged outliers, which may indicate new failure modes."""
    tables = Tables(spark, data_dir)
    labeled = read_valid_labeled_lines(tables)
    return triage.find_outlier_lines(
        tables.read_spread("log_lines"), labeled, tables.newest_model()
    )


def cluster_flagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged lines into at most 20 clusters by semantic similarity."""
    tables = Tables(spark, data_dir)
    model = tables.newest_model()
    flagged = Scorer(model).flagged(tables.read_spread("log_lines"))
    return triage.cluster_lines(flagged, Embedder.of(model))


def approx_nearest_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged line's approximate nearest labeled neighbor and its label."""
    tables = Tables(spark, data_dir)
    model = tables.newest_model()
    flagged = Scorer(model).flagged(tables.read_spread("log_lines"))
    return find_nearest_examples(
        flagged, read_valid_labeled_lines(tables), Embedder.of(model)
    )


def word_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each word in the latest model's vocabulary."""
    return word_similarity.find_nearest_words(
        Tables(spark, data_dir).newest_model().vectors
    )


def word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar words in the latest model, such as near-synonyms and variable values."""
    return word_similarity.group_similar_words(
        Tables(spark, data_dir).newest_model().vectors
    )
