"""Token statistics queries for model sizing, vocabulary coverage and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from linesift.model import TrainingConfig
from linesift.operators import vocabulary
from linesift.operators.lines import parse_labeled, drop_nulls, tokenize
from linesift.plans.inputs import read_log_messages, read_valid_labeled_lines
from linesift.sources.tables import Tables

MIN_COUNTS = (1, 2, 5, 10, 50, 100)


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary for word vector training, ranked by frequency."""
    lines = parse_labeled(Tables(spark, data_dir).read_spread("labeled_lines"))
    return vocabulary.rank_vocabulary(lines)


def vocabulary_size_by_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word vector table size and token coverage for each minimum count threshold."""
    lines = parse_labeled(Tables(spark, data_dir).read_spread("labeled_lines"))
    return vocabulary.size_by_min_count(lines, MIN_COUNTS, TrainingConfig().vector_size)


def flag_indicator_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormal-to-normal odds ratio of each token found in at least ten lines."""
    return vocabulary.compute_token_odds_ratios(
        read_valid_labeled_lines(Tables(spark, data_dir))
    )


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring job's out-of-vocabulary rate against the latest model."""
    tables = Tables(spark, data_dir)
    lines = read_log_messages(tables, "value", "job_id")
    return vocabulary.unknown_rate_by_job(lines, tables.newest_model().vectors)


def top_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 most frequent out-of-vocabulary tokens for the latest model."""
    tables = Tables(spark, data_dir)
    lines = read_log_messages(tables, "value", "job_id", "logged_at")
    return vocabulary.top_unknown_by_day(lines, tables.newest_model().vectors)


def token_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily token distribution drift from the training data to signal when to retrain."""
    tables = Tables(spark, data_dir)
    lines = read_log_messages(tables, "value", "logged_at")
    return vocabulary.drift_by_day(lines, read_valid_labeled_lines(tables))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and total distinct log token counts to forecast model growth."""
    lines = drop_nulls(
        Tables(spark, data_dir).read_spread("log_lines"), "value", "logged_at"
    )
    return vocabulary.estimate_growth_by_day(tokenize(lines))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log tokens with at least 0.1% of all occurrences, without counting one-off IDs."""
    lines = drop_nulls(Tables(spark, data_dir).read_spread("log_lines"), "value")
    return vocabulary.estimate_frequent_tokens(tokenize(lines))
