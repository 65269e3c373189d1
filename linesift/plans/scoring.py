"""Queries that apply saved models to log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.operators.alerts import build_alerts
from linesift.operators.comparison import compare_width_normalized, compare_models
from linesift.operators.embedding import Embedder
from linesift.operators.evaluation import count_by_class
from linesift.operators.lines import (
    drop_duplicate_deliveries,
    first_lines,
    drop_nulls,
    tokenize,
)
from linesift.operators.scoring import Scorer
from linesift.plans.inputs import (
    get_flagged_log_lines,
    read_log_messages,
    score_log_lines,
)
from linesift.plans.workspace import RUN_TIME
from linesift.sources.tables import Tables


def embed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each log line as the mean of its word vectors from the latest model."""
    tables = Tables(spark, data_dir)
    return (
        Embedder.of(tables.newest_model())
        .embed(read_log_messages(tables))
        .select(
            "line_id", F.size("message").alias("token_count"), "known_count", "features"
        )
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each log line's class, label and abnormal-class probability with the latest model."""
    scored = score_log_lines(Tables(spark, data_dir))
    return drop_duplicate_deliveries(
        scored.select("line_id", "job_id", "prediction", "predicted_label", "score")
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each model's class indices to labels and count lines per class, including duplicates."""
    tables = Tables(spark, data_dir)
    lines = drop_nulls(tables.read_spread("log_lines"), "value")
    models = tables.models()
    return count_by_class(Scorer(*models).predict_with_each(lines, "value"), models)


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each log line flagged by the latest model, including duplicates."""
    flagged = get_flagged_log_lines(Tables(spark, data_dir))
    return tokenize(flagged).select("line_id", "job_id", "message")


def build_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows that a scoring run would append to the review table, without writing them."""
    return build_alerts(get_flagged_log_lines(Tables(spark, data_dir)), RUN_TIME)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the first 30 log lines and return their tokens and predicted labels."""
    tables = Tables(spark, data_dir)
    preview = first_lines(
        drop_nulls(tables.read("log_lines"), "value").select("line_id", "value")
    )
    predictions = Scorer(tables.newest_model()).predict(tokenize(preview))
    return predictions.select("line_id", "message", "predicted_label")


def score_as_of_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each log line with the model that was active when the line was logged."""
    tables = Tables(spark, data_dir)
    lines = drop_nulls(tables.read_spread("log_lines"), "value")
    predictions = Scorer(*tables.models()).predict_as_of(
        lines, F.col("logged_at"), "value"
    )
    return drop_duplicate_deliveries(
        predictions.select("line_id", "model_id", "predicted_label", "score")
    )


def score_folded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's predictions before and after normalizing full-width characters."""
    tables = Tables(spark, data_dir)
    lines = tables.read("log_lines").select("line_id", "value")
    return compare_width_normalized(lines, Scorer(tables.newest_model()))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines where the two latest models disagree, which a rollout would relabel."""
    tables = Tables(spark, data_dir)
    models = tables.models(newest=2)
    lines = tables.read_spread("log_lines").select("line_id", "job_id", "value")
    return compare_models(lines, old=Scorer(models[0]), new=Scorer(models[-1]))
