"""Streaming metrics for monitoring the performance of deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.operators.evaluation import confusion_counts
from linesift.operators.lines import (
    find_invalid_lines,
    is_well_formed,
    parse_labeled,
    drop_nulls,
    tokenize,
)
from linesift.operators.scoring import Scorer
from linesift.operators.stopwords import remove_words
from linesift.sources.stored_table import StoredTable
from linesift.streaming.deliveries import deduplicate_stream
from linesift.streaming.run import StreamRun


def flag_window_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table for :func:`count_flag_windows`."""
    schema = (
        "job_id bigint, window_start timestamp, "
        "line_count bigint, flagged_lines bigint, flag_rate double"
    )
    return StoredTable(spark, path, schema, keys=["job_id", "window_start"])


def count_flag_windows(
    run: StreamRun,
    lines: DataFrame,
    scorer: Scorer,
    table: StoredTable,
    length: str = "60 minutes",
    slide: str = "30 minutes",
) -> None:
    """Count each job's distinct lines and flagged lines in sliding windows over ``logged_at``."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return scorer.score(batch_df).select(
            "line_id", "job_id", "logged_at", "flagged"
        )

    counts_df = (
        deduplicate_stream(
            run.apply("scoring", drop_nulls(lines, "logged_at"), score_batch),
            run.max_delay,
        )
        .groupBy("job_id", F.window("logged_at", length, slide))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("flagged").alias("flagged_lines"),
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn("flag_rate", F.col("flagged_lines") / F.col("line_count"))
    )
    run.upsert("flag-windows", counts_df, table)


def open_unknown_token_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table for :func:`count_unknown_tokens`."""
    schema = (
        "token string, occurrences bigint, first_seen timestamp, last_seen timestamp"
    )
    return StoredTable(spark, path, schema, keys=["token"])


def count_unknown_tokens(
    run: StreamRun, lines: DataFrame, vocabulary: DataFrame, table: StoredTable
) -> None:
    """Count out-of-vocabulary tokens and track when each was first and last seen.

    Tokens are matched against the ``word`` column of ``vocabulary``. Lines are not deduplicated.
    """

    def remove_known_tokens(batch_df: DataFrame) -> DataFrame:
        return remove_words(tokenize(batch_df), "message", vocabulary).select(
            "logged_at", "message"
        )

    counts_df = (
        run.apply("filtering", lines, remove_known_tokens)
        .select("logged_at", F.explode("message").alias("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    run.upsert("unknown-tokens", counts_df, table)


def open_confusion_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table for :func:`count_confusions`."""
    schema = "model_id bigint, label string, predicted_label string, line_count bigint"
    return StoredTable(
        spark, path, schema, keys=["model_id", "label", "predicted_label"]
    )


def count_confusions(
    run: StreamRun,
    raw_lines: DataFrame,
    scorer: Scorer,
    table: StoredTable,
    quarantine_path: str,
) -> None:
    """Maintain a confusion matrix for each of the scorer's models on ``label<TAB>text`` lines.

    Malformed lines go to the Parquet directory ``quarantine_path`` and do not stop the stream.
    """
    malformed_df = find_invalid_lines(raw_lines.filter(~is_well_formed(F.col("value"))))
    run.append("quarantine", malformed_df, quarantine_path)

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        return scorer.predict_with_each(batch_df).select(
            "model_id", "label", "predicted_label"
        )

    predictions_df = run.apply("scoring", parse_labeled(raw_lines), predict_batch)
    run.upsert("confusions", confusion_counts(predictions_df), table)
