"""Evaluate models against labeled lines.

``predictions`` is a DataFrame of lines with their true ``label`` and a prediction from
:class:`linesift.operators.scoring.Scorer`. Every metric aggregates it to counts before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.functions.measures import format_percent, total
from linesift.model import ABNORMAL, LineModel
from linesift.operators.skew import top_k_per_group
from linesift.session import create_small_df

# Initial status of every new row in the metric table.
NEW_METRIC_STATUS = "0"


def is_correct() -> Column:
    """Return whether a line's predicted label matches its true label."""
    return F.col("predicted_label") == F.col("label")


def _is_abnormal() -> Column:
    return F.col("label") == ABNORMAL


def _line_counts() -> list[Column]:
    return [
        F.count("label").alias("line_count"),
        F.count_if(is_correct()).alias("correct_lines"),
    ]


def _with_accuracy(counts: DataFrame) -> DataFrame:
    correct = F.col("correct_lines")
    line_count = F.col("line_count")
    return counts.withColumns(
        {
            "accuracy": F.try_divide(correct, line_count),
            "accuracy_pct": format_percent(correct, line_count),
        }
    )


def _with_empty_groups(df: DataFrame, groups: list[tuple], schema: str) -> DataFrame:
    """Add a null-filled placeholder row per group, so that empty groups are also reported."""
    return df.unionByName(create_small_df(df.sparkSession, groups, schema), True)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``line_count``, ``correct_lines``, ``accuracy`` and ``accuracy_pct``."""
    return _with_accuracy(predictions.agg(*_line_counts()))


def accuracy_by_model(predictions: DataFrame, models: Sequence[LineModel]) -> DataFrame:
    """Compute the :func:`accuracy` of each model, with the ``job_id`` that trained it."""
    model_jobs = [(model.model_id, model.job_id) for model in models]
    padded = _with_empty_groups(
        predictions, model_jobs, "model_id bigint, _trainer bigint"
    )
    counts = padded.groupBy("model_id").agg(
        F.max("_trainer").alias("job_id"), *_line_counts()
    )
    return _with_accuracy(counts)


def count_by_class(predictions: DataFrame, models: Sequence[LineModel]) -> DataFrame:
    """Return the label and ``row_count`` for every class of every model, including zero counts."""
    classes = [
        (model.model_id, float(class_index), label)
        for model in models
        for class_index, label in enumerate(model.labels)
    ]
    schema = "model_id bigint, prediction double, predicted_label string"
    padded = _with_empty_groups(predictions, classes, schema)
    by_class = padded.groupBy("model_id", "prediction", "predicted_label")
    return by_class.agg(F.count("score").alias("row_count"))


def build_metric_records(accuracies: DataFrame) -> DataFrame:
    """Build metric table records from rows with ``job_id`` and ``accuracy``."""
    return accuracies.select(
        "job_id", "accuracy", F.lit(NEW_METRIC_STATUS).alias("status")
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count lines by model, true label and predicted label. Supports streaming DataFrames."""
    grouped = predictions.groupBy("model_id", "label", "predicted_label")
    return grouped.agg(F.count("*").alias("line_count"))


def class_metrics(predictions: DataFrame, models: Sequence[LineModel]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for every label of every model."""

    def count_lines_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("line_count")))

    class_label = F.explode(F.array_distinct(F.array("label", "predicted_label")))
    counts = _with_empty_groups(
        confusion_counts(predictions).withColumn("subject", class_label),
        [(model.model_id, label) for model in models for label in model.labels],
        "model_id bigint, subject string",
    )
    tp = count_lines_where(is_correct())
    fp = count_lines_where(F.col("label") != F.col("subject"))
    fn = count_lines_where(F.col("predicted_label") != F.col("subject"))
    return (
        counts.groupBy("model_id", "subject")
        .agg(
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            fn.alias("false_negatives"),
            F.try_divide(tp, tp + fp).alias("precision_rate"),
            F.try_divide(tp, tp + fn).alias("recall_rate"),
            F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        )
        .withColumnRenamed("subject", "label")
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall at score thresholds of 1%, 2%, ... 99%."""
    score = F.col("score")
    nearest_pct = F.rint(score * 100).cast("int")
    max_threshold = F.when(score >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    histogram = predictions.groupBy(max_threshold.alias("passed")).agg(
        F.count("*").alias("lines"), F.count_if(_is_abnormal()).alias("abnormal")
    )
    is_selected = F.col("passed") >= F.col("threshold_pct")
    selected_count = total(F.when(is_selected, F.col("lines")))
    tp = total(F.when(is_selected, F.col("abnormal")))
    return (
        _with_empty_groups(histogram, [(0,)], "passed int")
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_pct")
        .agg(
            selected_count.alias("selected_lines"),
            tp.alias("true_positives"),
            F.try_divide(tp, selected_count).alias("precision_rate"),
            F.try_divide(tp, F.sum("abnormal")).alias("recall_rate"),
        )
    )


def ranking_quality(predictions: DataFrame, models: Sequence[LineModel]) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision on scores rounded to six decimals.

    To avoid pairwise comparisons, the window runs over a histogram of the rounded scores, which has
    at most 1,000,001 rows per model regardless of input size.
    """
    spam, ham = F.col("spam"), F.col("ham")
    cumulative_window = Window.partitionBy("model_id").orderBy(F.desc("level"))
    histogram = (
        predictions.groupBy("model_id", F.round("score", 6).alias("level"))
        .agg(
            F.count_if(_is_abnormal()).alias("spam"),
            F.count_if(~_is_abnormal()).alias("ham"),
        )
        .withColumn("spam_so_far", F.sum(spam).over(cumulative_window))
        .withColumn("lines_so_far", F.sum(spam + ham).over(cumulative_window))
    )
    u_statistic = F.sum(ham * (F.col("spam_so_far") - spam / 2))
    precision_sum = F.sum(spam * (F.col("spam_so_far") / F.col("lines_so_far")))
    return (
        _with_empty_groups(
            histogram, [(model.model_id,) for model in models], "model_id bigint"
        )
        .groupBy("model_id")
        .agg(
            total(spam).alias("spam_lines"),
            total(ham).alias("ham_lines"),
            F.try_divide(u_statistic, F.sum(spam).cast("double") * F.sum(ham)).alias(
                "roc_auc"
            ),
            F.try_divide(precision_sum, F.sum(spam)).alias("average_precision"),
        )
    )


def score_calibration(predictions: DataFrame) -> DataFrame:
    """Compute mean score, observed spam rate and Brier score per model and 0.1-wide score bin."""
    score = F.col("score")
    outcome = _is_abnormal().cast("double")
    score_bin = F.least(F.floor(score * 10), F.lit(9)).cast("int")
    return predictions.groupBy("model_id", score_bin.alias("score_bin")).agg(
        F.count("*").alias("line_count"),
        F.avg(score).alias("mean_score"),
        F.avg(outcome).alias("spam_share"),
        F.avg((score - outcome) * (score - outcome)).alias("brier"),
    )


def find_confident_errors(predictions: DataFrame, per_label: int = 50) -> DataFrame:
    """Return the highest-confidence errors per true label. These are often mislabeled lines."""
    errors = predictions.filter(~is_correct()).select(
        "line_id", "label", "text", "confidence"
    )
    order = [F.round("confidence", 9).desc(), F.asc("line_id")]
    return top_k_per_group(errors, ["label"], order, per_label)


def _aggregate_recorded_accuracies(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("job_id").agg(
        F.count("*").alias("runs"),
        F.min("accuracy").alias("worst_accuracy"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.max("accuracy").alias("best_accuracy"),
    )


def _select_job_details(train_jobs: DataFrame) -> DataFrame:
    column_mapping = {"id": "job_id", "name": "job_name", "status": "job_status"}
    return train_jobs.select(*column_mapping).withColumnsRenamed(column_mapping)


def accuracy_by_train_job(
    predictions: DataFrame, train_jobs: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Compare a model's accuracy on each training job's lines with the job's recorded best."""
    job_stats = predictions.groupBy("job_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(_is_abnormal() & ~is_correct()).alias("missed_spam"),
        F.count_if(~_is_abnormal() & ~is_correct()).alias("false_alarms"),
        F.avg(is_correct().cast("int")).alias("accuracy"),
    )
    best_recorded = F.col("best_accuracy").alias("best_recorded")
    return (
        job_stats.join(_select_job_details(train_jobs), "job_id", "left")
        .join(_aggregate_recorded_accuracies(metrics), "job_id", "left")
        .select("job_id", "job_name", *job_stats.columns[1:], best_recorded)
    )


def train_job_report(train_jobs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Full outer join training jobs with recorded accuracies to expose gaps on either side."""
    listed_jobs = _select_job_details(train_jobs).select(
        "job_id", F.lit(True).alias("is_listed"), "job_name", "job_status"
    )
    reconciled = listed_jobs.join(
        _aggregate_recorded_accuracies(metrics), "job_id", "full"
    )
    return reconciled.fillna({"is_listed": False, "runs": 0})
