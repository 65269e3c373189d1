"""Queries that evaluate the saved models on the labeled lines."""

from pyspark.sql import DataFrame, SparkSession

from linesift.jobs.train import record_accuracies
from linesift.model import LineModel
from linesift.operators import evaluation
from linesift.operators.scoring import Scorer
from linesift.plans.inputs import read_valid_labeled_lines
from linesift.plans.workspace import Workspace
from linesift.sources.database import MODEL_METRICS
from linesift.sources.tables import Tables


def _predict(tables: Tables, models: list[LineModel]) -> DataFrame:
    return Scorer(*models).predict_with_each(read_valid_labeled_lines(tables), "text")


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's accuracy and append it to the metrics table."""
    tables = Tables(spark, data_dir)
    models = tables.models()
    report = evaluation.accuracy_by_model(_predict(tables, models), models)
    return record_accuracies(report, Workspace(tables).database_with(MODEL_METRICS))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and label, as accuracy hides rare-class errors."""
    tables = Tables(spark, data_dir)
    models = tables.models()
    return evaluation.class_metrics(_predict(tables, models), models)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's alert volume, precision and recall at each score threshold."""
    tables = Tables(spark, data_dir)
    return evaluation.threshold_sweep(_predict(tables, tables.models(newest=1)))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and average precision, with abnormal as the positive class."""
    tables = Tables(spark, data_dir)
    models = tables.models()
    return evaluation.ranking_quality(_predict(tables, models), models)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rate of abnormal lines."""
    tables = Tables(spark, data_dir)
    return evaluation.score_calibration(_predict(tables, tables.models()))


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's 50 highest-confidence misclassifications per label."""
    tables = Tables(spark, data_dir)
    return evaluation.find_confident_errors(_predict(tables, tables.models(newest=1)))


def accuracy_by_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's accuracy on each training job's lines with its recorded best."""
    tables = Tables(spark, data_dir)
    predictions = _predict(tables, tables.models(newest=1))
    return evaluation.accuracy_by_train_job(
        predictions, tables.read("train_jobs"), tables.read("model_metrics")
    )


def train_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the training job list with the recorded accuracies."""
    tables = Tables(spark, data_dir)
    return evaluation.train_job_report(
        tables.read("train_jobs"), tables.read("model_metrics")
    )
