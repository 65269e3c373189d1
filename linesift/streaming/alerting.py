"""Generate alerts from a stream of log lines.

``lines`` is a stream with ``line_id``, ``job_id``, ``logged_at`` and ``value``. Redelivered lines
are deduplicated, and late data is always processed unless the run sets a ``max_delay``.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.measures import MICROS_PER_SECOND
from linesift.operators.alerts import NO_FEEDBACK, with_alert_text
from linesift.operators.lines import drop_nulls
from linesift.operators.scoring import Scorer
from linesift.operators.sequences import build_incident_fragments, merge_incidents
from linesift.session import checkpoint
from linesift.sources.folders import Version
from linesift.sources.model_store import ModelStore
from linesift.sources.stored_table import DELETED, StoredTable
from linesift.streaming.deliveries import deduplicate_stream
from linesift.streaming.run import StreamRun

ALERT_SCHEMA = "line_id bigint, job_id bigint, job_log_line string, logged_at timestamp, feedback_status int"


def _score_and_deduplicate_flagged(
    run: StreamRun, lines: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score before deduplicating, so only flagged line IDs are shuffled and kept in state."""
    return deduplicate_stream(
        run.apply("flagging", lines, scorer.flagged), run.max_delay
    )


def store_alerts(run: StreamRun, lines: DataFrame, scorer: Scorer, path: str) -> None:
    """Append one alert per flagged line to the Parquet directory ``path``."""
    flagged_df = with_alert_text(_score_and_deduplicate_flagged(run, lines, scorer))
    alerts_df = flagged_df.select("line_id", "job_id", "job_log_line", "logged_at")
    run.append(
        "alerts", alerts_df.withColumn("feedback_status", F.lit(NO_FEEDBACK)), path
    )


def hourly_alert_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table for :func:`suppress_repeats`."""
    schema = (
        "job_id bigint, hour_start timestamp, job_log_line string, "
        "line_id bigint, logged_at timestamp, suppressed bigint"
    )
    return StoredTable(
        spark, path, schema, keys=["job_id", "hour_start", "job_log_line"]
    )


def suppress_repeats(
    run: StreamRun, lines: DataFrame, scorer: Scorer, table: StoredTable
) -> None:
    """Keep the earliest alert per job, text and UTC hour, and count the suppressed repeats."""
    flagged_df = with_alert_text(
        _score_and_deduplicate_flagged(run, drop_nulls(lines, "logged_at"), scorer)
    )
    hourly_df = flagged_df.groupBy(
        "job_id", F.window("logged_at", "1 hour"), "job_log_line"
    ).agg(
        F.min(F.struct("logged_at", "line_id")).alias("earliest"),
        (F.count("*") - 1).alias("suppressed"),
    )
    alerts_df = hourly_df.select(
        "*", F.col("window.start").alias("hour_start"), "earliest.*"
    )
    run.upsert("hourly-alerts", alerts_df.select(*table.columns), table)


def incident_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table for :func:`track_incidents`."""
    schema = (
        "job_id bigint, started_at timestamp, ended_at timestamp, "
        "flagged_lines bigint, peak_score double"
    )
    return StoredTable(spark, path, schema, keys=["started_at", "job_id"])


def track_incidents(
    run: StreamRun,
    lines: DataFrame,
    scorer: Scorer,
    table: StoredTable,
    quiet_seconds: int = 300,
) -> None:
    """Sessionize each job's flagged lines into incidents, with a session gap of ``quiet_seconds``.

    Without a watermark, Spark's session windows would rewrite all incidents in every batch.
    Instead, each batch reads the stored incidents for its jobs and time range, and writes only the
    changes. A late line can move an incident's start or merge two incidents, so the changes can
    include deletes.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments_df = checkpoint(build_incident_fragments(batch_df, quiet_seconds))
        candidates_df = table.read(
            _overlaps_fragment_time_range(fragments_df, quiet_seconds)
        )
        existing_df = candidates_df.join(fragments_df, "job_id", "left_semi")
        merged_df = merge_incidents(
            existing_df.unionByName(fragments_df), quiet_seconds
        )
        old_values_df = existing_df.select(
            *table.keys, F.struct("flagged_lines", "ended_at").alias("old")
        )
        changes_df = (
            merged_df.join(old_values_df, table.keys, "full")
            .filter(~F.col("flagged_lines").eqNullSafe(F.col("old.flagged_lines")))
            .withColumn(DELETED, F.isnull("flagged_lines"))
            .withColumn("ended_at", F.coalesce("ended_at", "old.ended_at"))
        )
        table.merge(changes_df, batch_id)

    flagged_df = _score_and_deduplicate_flagged(
        run, drop_nulls(lines, "logged_at"), scorer
    )
    events_df = flagged_df.select("job_id", "logged_at", "score")
    run.start("incidents", events_df.writeStream.foreachBatch(merge_batch))


def _overlaps_fragment_time_range(
    fragments_df: DataFrame, quiet_seconds: int
) -> Column:
    """Build a predicate for stored incidents within ``quiet_seconds`` of the fragments' time range.

    An incident's ``ended_at`` never decreases and is preserved in its tombstone, so a predicate
    that matches one version of an incident also matches every later version.
    """
    gap_micros = quiet_seconds * MICROS_PER_SECOND
    start_micros, end_micros = fragments_df.agg(
        F.unix_micros(F.min("started_at")) - gap_micros,
        F.unix_micros(F.max("ended_at")) + gap_micros,
    ).first()
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(micros).cast("bigint"))
        for micros in (start_micros, end_micros)
    )
    return (F.col("ended_at") >= lower_bound) & (F.col("started_at") <= upper_bound)


def open_prediction_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that :func:`score_with_current_model` appends to."""
    schema = (
        "line_id bigint, batch_number bigint, model_id bigint, predicted_label string"
    )
    return StoredTable(spark, path, schema)


def score_with_current_model(
    run: StreamRun, lines: DataFrame, model_store: ModelStore, table: StoredTable
) -> None:
    """Score every input row with the current model in ``model_store`` at the start of its batch."""

    @lru_cache(maxsize=1)
    def load_scorer(version: Version) -> Scorer:
        return Scorer(model_store.load(version))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = load_scorer(model_store.current_version()).score(batch_df)
        table.merge(
            scored_df.withColumn("batch_number", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    run.start("verdicts", lines.writeStream.foreachBatch(score_batch))
