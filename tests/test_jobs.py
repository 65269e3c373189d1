"""Tests for the batch jobs and their CLI. All log lines are synthetic."""

import re
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from linesift.jobs import review
from linesift.operators import new_words
from linesift.operators.scoring import Scorer
from linesift.plans.evaluation import evaluate_accuracy
from linesift.plans.review import export_alerts_csv
from linesift.sources.database import ParquetDatabase
from linesift.sources.model_store import ModelStore
from linesift.sources.stored_table import StoredTable
from linesift.sources.tables import SCHEMAS
from tests.helpers import tuples

NOW = datetime(2025, 4, 1, tzinfo=UTC)


@pytest.fixture
def database(spark, tmp_path):
    return ParquetDatabase(spark, f"{tmp_path}/db")


@pytest.fixture
def inputs(spark, odd, tmp_path) -> list[str]:
    """Save a model and return CLI arguments for job 1 (two error lines) and job 2 (none)."""
    ModelStore(spark, f"{tmp_path}/model").save(odd.newest_model())
    (tmp_path / "1.log").write_text('INFO ok\nERROR "disk" full \nERROR\n')
    (tmp_path / "2.log").write_text("INFO ok\n")
    return [
        f"--input={tmp_path}/1.log",
        "--job-id=1",
        f"--input={tmp_path}/2.log",
        "--job-id=2",
    ]


def test_evaluation_appends_one_metric_row_per_model(spark, odd, workspaces):
    report_df = evaluate_accuracy(spark, odd.data_dir).withColumn("status", F.lit("0"))
    expected_df = odd.read("model_metrics").union(
        report_df.select("job_id", "accuracy", "status")
    )
    assert tuples(workspaces[0].database.read("model_metrics")) == tuples(expected_df)


def test_full_alert_export_writes_single_timestamped_file(spark, odd, workspaces):
    start = time.time()
    export_alerts_csv(spark, odd.data_dir)
    [file] = Path(workspaces[0].root.removeprefix("file:")).glob("*/[!.]*")
    millis = re.fullmatch(r"test(\d+)\.csv", file.parent.name)[1]
    assert start - 0.001 <= int(millis) / 1000 <= time.time()
    assert file.read_text().startswith("message\n")


def read_exported_files(tmp_path) -> dict[str, list[str]]:
    files = (tmp_path / "out").glob("*/[!.]*")
    return {
        str(f.relative_to(tmp_path / "out")): sorted(f.read_text().splitlines())
        for f in files
    }


def test_resync_applies_only_reported_changes_and_is_idempotent(spark, odd, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMAS["alerts"])
    table.replace(odd.read("alerts"))
    lines_df = odd.read("log_lines")
    scorer = Scorer(odd.newest_model())

    outcomes = {
        row[:2]: row[2] for row in tuples(review.resync(table, lines_df, scorer, NOW))
    }
    retained = [
        row for row in tuples(odd.read("alerts")) if outcomes.get(row[:2]) != "removed"
    ]
    added = [(*key, NOW, 0) for key, outcome in outcomes.items() if outcome == "added"]
    resynced = tuples(table.read())
    assert set(outcomes.values()) == {"kept", "removed", "added"}
    assert sorted(resynced, key=repr) == sorted(retained + added, key=repr)

    rerun_df = review.resync(table, lines_df, scorer, NOW + timedelta(days=1))
    assert set(tuples(rerun_df, "outcome")) == {("kept",)}
    assert tuples(table.read()) == resynced
