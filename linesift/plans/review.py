"""Queries that maintain, export and analyze the review table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.text import format_message, strip_brackets
from linesift.jobs import review
from linesift.model import epoch_millis
from linesift.operators import alerts
from linesift.operators.scoring import Scorer
from linesift.plans.inputs import get_flagged_log_lines
from linesift.plans.workspace import RUN_TIME, Workspace
from linesift.sources.csv_files import OUTPUT_NAME, read_messages, write_messages
from linesift.sources.database import ALERTS, read_alerts
from linesift.sources.stored_table import StoredTable
from linesift.sources.tables import SCHEMAS, Tables


def _create_alerts_table(tables: Tables) -> StoredTable:
    table = StoredTable(
        tables.spark, Workspace(tables).path("alerts"), SCHEMAS["alerts"]
    )
    table.replace(tables.read("alerts"))
    return table


def _round_trip_csv(
    tables: Tables, messages: DataFrame, single_file: bool
) -> DataFrame:
    path = Workspace(tables).path(OUTPUT_NAME % epoch_millis(datetime.now(UTC)))
    write_messages(messages, path, single_file=single_file)
    return read_messages(tables.spark, path)


def merge_missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing alerts, rerun to exercise idempotency, and return the review table."""
    tables = Tables(spark, data_dir)
    table = _create_alerts_table(tables)
    lines = tables.read_spread("log_lines")
    scorer = Scorer(tables.newest_model())
    review.insert_missing_alerts(table, lines, scorer, RUN_TIME)
    review.insert_missing_alerts(table, lines, scorer, RUN_TIME)
    return table.read()


def resync_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the review table with the latest model and report kept, removed and added alerts."""
    tables = Tables(spark, data_dir)
    lines = tables.read_spread("log_lines")
    scorer = Scorer(tables.newest_model())
    return review.resync(_create_alerts_table(tables), lines, scorer, RUN_TIME)


def compact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the review table to one row per job and text, write it and read it back."""
    tables = Tables(spark, data_dir)
    return review.compact(tables.read("alerts"), Workspace(tables).path("compacted"))


def export_alerts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all alert messages to a single timestamped CSV file and read them back."""
    tables = Tables(spark, data_dir)
    message = strip_brackets(F.col("job_log_line")).alias("message")
    return _round_trip_csv(
        tables, tables.read_spread("alerts").select(message), single_file=True
    )


def sink_flagged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagged messages from all jobs to CSV files in parallel and read them back."""
    tables = Tables(spark, data_dir)
    message = format_message(F.col("value")).alias("message")
    return _round_trip_csv(
        tables, get_flagged_log_lines(tables).select(message), single_file=False
    )


def sink_alerts_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review table into a database and read it back."""
    return read_alerts(Workspace(Tables(spark, data_dir)).database_with(ALERTS))


def alert_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts in the review table by job, day and feedback status."""
    return alerts.status_summary(Tables(spark, data_dir).read("alerts"))


def trace_alerts_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored alert to its source log lines by joining on job and text."""
    tables = Tables(spark, data_dir)
    return alerts.trace_to_lines(tables.read("alerts"), tables.read("log_lines"))
