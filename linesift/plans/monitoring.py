"""Queries that summarize the lines flagged by the latest model, by job, hour and pattern."""

from pyspark.sql import DataFrame, SparkSession

from linesift.operators import monitoring, sequences, successions, templates
from linesift.plans.inputs import get_flagged_log_lines, score_log_lines
from linesift.sources.tables import Tables

SCORE_PERCENTS = (50, 90, 99)


def flag_rate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scoring job's raw and deduplicated line counts, null lines and flag rate."""
    tables = Tables(spark, data_dir)
    return monitoring.flag_rate_by_job(
        tables.read("log_lines"), get_flagged_log_lines(tables)
    )


def flag_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged lines per hour and detect flag rate spikes against the previous 24 hours."""
    return monitoring.flag_rate_spikes(
        score_log_lines(Tables(spark, data_dir), "logged_at")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's score percentiles, for tuning thresholds to a team's review capacity."""
    scored = score_log_lines(Tables(spark, data_dir))
    return monitoring.estimate_score_quantiles(scored, SCORE_PERCENTS)


def flagged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive flagged lines into runs, so a burst is reviewed only once."""
    tables = Tables(spark, data_dir)
    bounds = sequences.compute_chunk_bounds(tables.read("log_lines"))
    return sequences.find_flagged_runs(score_log_lines(tables), bounds)


def flagged_line_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged line with the two lines before and after it in the same job."""
    tables = Tables(spark, data_dir)
    bounds = sequences.compute_chunk_bounds(tables.read("log_lines"))
    return sequences.get_flagged_with_context(score_log_lines(tables), bounds)


def flagged_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recurring patterns in flagged lines, masking tokens that contain digits."""
    return templates.summarize_patterns(get_flagged_log_lines(Tables(spark, data_dir)))


def mine_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each flagged line's log template, masking variable tokens with or without digits."""
    return templates.mine_templates(get_flagged_log_lines(Tables(spark, data_dir)))


def fault_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of flagged line patterns that repeatedly occur in sequence within five minutes."""
    return successions.find_pattern_sequences(
        get_flagged_log_lines(Tables(spark, data_dir))
    )
