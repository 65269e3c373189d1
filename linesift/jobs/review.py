"""Maintenance jobs for the review table. Each job updates a table atomically."""

from datetime import datetime

from pyspark.sql import DataFrame

from linesift.jobs.score import jobs_of
from linesift.operators import alerts
from linesift.operators.scoring import Scorer
from linesift.session import checkpoint
from linesift.sources.stored_table import StoredTable


def insert_missing_alerts(
    table: StoredTable, lines_df: DataFrame, scorer: Scorer, run_time: datetime
) -> None:
    """Score ``lines_df`` and idempotently insert the alerts missing from ``table``."""
    table.merge(alerts.missing_alerts(table.read(), scorer.flagged(lines_df), run_time))


def resync(
    table: StoredTable, lines_df: DataFrame, scorer: Scorer, run_time: datetime
) -> DataFrame:
    """Reconcile alerts for the jobs in ``lines_df`` with the model's output and return the changes.

    Alerts the model still raises, and alerts for other jobs, keep their timestamp and feedback.
    """
    existing_df = table.read()
    jobs_df = checkpoint(jobs_of(lines_df))
    plan_df = checkpoint(
        alerts.plan_resync(existing_df, scorer.flagged(lines_df), jobs_df)
    )
    table.replace(alerts.apply_resync(existing_df, plan_df, run_time))
    return plan_df


def compact(existing_df: DataFrame, path: str) -> DataFrame:
    """Deduplicate alerts by job and text, overwrite the table at ``path`` and return the result."""
    compacted_df = alerts.compact(existing_df)
    table = StoredTable(
        existing_df.sparkSession, path, compacted_df.schema.toNullable().toDDL()
    )
    table.replace(compacted_df)
    return table.read()
