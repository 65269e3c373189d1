"""Queries that replay a table through a streaming job, with restarts, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linesift.operators.embedding import Embedder
from linesift.operators.scoring import Scorer
from linesift.plans.workspace import Workspace
from linesift.sources.model_store import ModelStore
from linesift.sources.tables import SCHEMAS, Tables
from linesift.streaming import alerting, monitoring
from linesift.streaming.learning import OnlineClassifier
from linesift.streaming.replay import Replay
from linesift.streaming.segmenting import store_clean_lines


def _create_replay(tables: Tables, table_name: str) -> tuple[Replay, str]:
    """Return a replay of ``table_name`` and an output path for the job."""
    workspace = Workspace(tables)
    return Replay(tables.read(table_name), workspace.path("replay")), workspace.path(
        "output"
    )


def stream_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream and emit one alert per flagged line across redeliveries and restarts."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "log_lines")
    replay.feed(
        partial(
            alerting.store_alerts, scorer=Scorer(tables.newest_model()), path=output
        )
    )
    return spark.read.schema(alerting.ALERT_SCHEMA).parquet(output)


def stream_suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts by job, message and hour, and count the suppressed duplicates."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "log_lines")
    scorer = Scorer(tables.newest_model())
    table = alerting.hourly_alert_table(spark, output)
    replay.feed(partial(alerting.suppress_repeats, scorer=scorer, table=table))
    return table.read()


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each job's flagged lines into incidents, allowing gaps of up to five minutes."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "log_lines")
    scorer = Scorer(tables.newest_model())
    table = alerting.incident_table(spark, output)
    replay.feed(partial(alerting.track_incidents, scorer=scorer, table=table))
    return table.read()


def stream_flag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and flagged lines per job in one-hour windows sliding every 30 minutes."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "log_lines")
    scorer = Scorer(tables.newest_model())
    table = monitoring.flag_window_table(spark, output)
    replay.feed(partial(monitoring.count_flag_windows, scorer=scorer, table=table))
    return table.read()


def stream_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of out-of-vocabulary tokens for the latest model."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "log_lines")
    vocabulary = tables.newest_model().vectors
    table = monitoring.open_unknown_token_table(spark, output)
    replay.feed(
        partial(monitoring.count_unknown_tokens, vocabulary=vocabulary, table=table)
    )
    return table.read()


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running confusion matrix for each saved model as labeled lines arrive."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "labeled_lines")
    table = monitoring.open_confusion_table(spark, f"{output}/counts")
    job = partial(
        monitoring.count_confusions,
        scorer=Scorer(*tables.models()),
        table=table,
        quarantine_path=f"{output}/quarantine",
    )
    replay.feed(job)
    return table.read()


def stream_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize streamed corpus lines to half-width, segment them and remove stop words."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "corpus_lines")
    lexicon = tables.read("lexicon")
    stop_words = tables.read("stop_words")
    replay.feed(
        partial(store_clean_lines, lexicon=lexicon, stop_words=stop_words, path=output)
    )
    return spark.read.schema(SCHEMAS["corpus_lines"]).parquet(output)


def stream_update_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an online classifier exactly once per micro-batch and return held-out predictions."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "labeled_lines")
    classifier = OnlineClassifier(Embedder.of(tables.newest_model()), output)
    replay.feed(classifier.learn_from)
    predictions = Scorer(classifier.model()).predict(classifier.held_out.read())
    return predictions.select("line_id", "label", "predicted_label")


def stream_score_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each log line's label, hot-reloading the model while the stream is running."""
    tables = Tables(spark, data_dir)
    replay, output = _create_replay(tables, "log_lines")
    models = tables.models()
    store = ModelStore(spark, f"{output}/model")
    table = alerting.open_prediction_table(spark, f"{output}/verdicts")
    store.save(models[0])
    replay.deliver()
    with replay.new_run(interval="100 milliseconds") as run:
        alerting.score_with_current_model(run, replay.stream, store, table)
        run.catch_up()
        store.save(models[-1])
        while replay.remaining:
            replay.deliver()
            run.catch_up()
    return table.read()
