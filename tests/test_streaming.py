"""Tests for stream restarts and late data. Full-table results are checked against SQL elsewhere."""

from datetime import timedelta
from functools import partial
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from linesift.operators.embedding import Embedder
from linesift.operators.lines import parse_valid_lines
from linesift.operators.scoring import Scorer
from linesift.plans import streams as plans
from linesift.session import create_small_df
from linesift.sources.tables import SCHEMAS
from linesift.streaming import alerting, monitoring
from linesift.streaming.learning import OnlineClassifier
from linesift.streaming.run import StreamRun
from tests import brute_force
from tests.helpers import (
    NO_BROADCASTS,
    assert_complete_and_consistent,
    assert_beats_baseline,
    get_physical_plan,
    settings,
    tuples,
)
from tests.odd_tables import START_TIME


def timestamp_at(seconds: float):
    return START_TIME + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def scorer(odd):
    return Scorer(odd.newest_model())


@pytest.fixture
def process(spark, tmp_path):
    """Return a helper that writes anomalous lines for ``job_id`` 1 and restarts a streaming job.

    Lines are given as a mapping from ``line_id`` to an offset in seconds from ``START_TIME``.
    """
    input_dir = f"{tmp_path}/inbox"
    batch_numbers = count()

    def write_batch_and_run(
        job, seconds_by_line_id: dict[int, float], **options
    ) -> StreamRun:
        rows = [
            (line_id, 1, timestamp_at(seconds), "ERROR disk")
            for line_id, seconds in seconds_by_line_id.items()
        ]
        create_small_df(spark, rows, SCHEMAS["log_lines"]).write.parquet(
            f"{input_dir}/{next(batch_numbers)}"
        )
        lines_df = spark.readStream.schema(SCHEMAS["log_lines"]).parquet(
            f"{input_dir}/*"
        )
        with StreamRun(
            spark, f"{tmp_path}/progress", state_partitions=2, **options
        ) as run:
            job(run, lines_df)
        return run

    return write_batch_and_run


def test_late_lines_extend_and_merge_incidents(spark, scorer, process, tmp_path):
    table = alerting.incident_table(spark, f"{tmp_path}/incidents")
    job = partial(alerting.track_incidents, scorer=scorer, table=table)

    def collect_incidents():
        return tuples(table.read(), "started_at", "ended_at", "flagged_lines")

    process(job, {1: 0, 2: 600, 3: 900.000001})
    last_incident = (timestamp_at(900.000001), timestamp_at(900.000001), 1)
    assert collect_incidents() == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(600), timestamp_at(600), 1),
        last_incident,
    ]
    process(job, {4: 300, 5: -10, 1: 0})
    assert collect_incidents() == [
        (timestamp_at(-10), timestamp_at(600), 4),
        last_incident,
    ]


def test_late_line_can_replace_hourly_alert(spark, scorer, process, tmp_path):
    table = alerting.hourly_alert_table(spark, f"{tmp_path}/alerts")
    job = partial(alerting.suppress_repeats, scorer=scorer, table=table)
    process(job, {5: 100, 6: 100, 7: 900_000})
    process(job, {9: 50, 5: 100})
    assert tuples(table.read(), "line_id", "suppressed") == [(7, 0), (9, 2)]


@pytest.mark.parametrize(
    ("job", "open_table", "stored_rows"),
    [
        (alerting.track_incidents, alerting.incident_table, 1),
        (monitoring.count_flag_windows, monitoring.flag_window_table, 2),
    ],
)
def test_batch_is_applied_exactly_once_after_failure_between_write_and_commit(
    spark, scorer, process, tmp_path, job, open_table, stored_rows
):
    table, failing_table = (open_table(spark, f"{tmp_path}/table") for _ in range(2))

    def merge_and_fail(batch_df, batch_id):
        table.merge(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    failing_table.merge = merge_and_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        process(partial(job, scorer=scorer, table=failing_table), {1: 0, 2: 10})
    process(partial(job, scorer=scorer, table=table), {2: 10, 3: 20})
    assert tuples(table.read(), "flagged_lines") == [(3,)] * stored_rows


@pytest.mark.parametrize(
    ("job", "open_table", "column", "counts"),
    [
        (
            monitoring.count_flag_windows,
            monitoring.flag_window_table,
            "line_count",
            [1, 1, 2, 2],
        ),
        (alerting.suppress_repeats, alerting.hourly_alert_table, "suppressed", [0, 1]),
        (alerting.track_incidents, alerting.incident_table, "flagged_lines", [1, 2]),
    ],
)
def test_watermark_bounds_state_and_drops_late_lines(
    spark, scorer, process, tmp_path, job, open_table, column, counts
):
    table = open_table(spark, f"{tmp_path}/table")
    next_day = 86_400
    process_with_watermark = partial(
        process, partial(job, scorer=scorer, table=table), max_delay="2 hours"
    )
    process_with_watermark({1: 0, 2: next_day})
    *_, query = process_with_watermark({3: 1, 2: next_day, 4: next_day - 1}).queries
    assert tuples(table.read(), column) == list(zip(counts))
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2


def test_stream_resumes_when_vocabulary_becomes_broadcastable(
    spark, odd, process, tmp_path
):
    table = monitoring.open_unknown_token_table(spark, f"{tmp_path}/tokens")
    job = partial(
        monitoring.count_unknown_tokens, vocabulary=odd.read("stop_words"), table=table
    )
    with settings(spark, NO_BROADCASTS):
        process(job, {1: 0})
    process(job, {2: 0})
    assert tuples(table.read(), "token", "occurrences") == [("ERROR", 2), ("disk", 2)]


def test_stream_resumes_when_model_exceeds_broadcast_threshold(
    spark, odd, process, tmp_path
):
    def start_alert_job(run, lines_df):
        alerting.store_alerts(
            run, lines_df, Scorer(odd.newest_model()), f"{tmp_path}/alerts"
        )

    process(start_alert_job, {1: 0})
    with settings(spark, NO_BROADCASTS):
        process(start_alert_job, {1: 0, 2: 0})
    assert tuples(spark.read.parquet(f"{tmp_path}/alerts"), "line_id") == [(1,), (2,)]


def test_stream_quarantines_malformed_lines(spark, odd, workspaces):
    plans.stream_confusion_matrix(spark, odd.data_dir)
    all_line_ids = {
        line_id for (line_id,) in tuples(odd.read("labeled_lines"), "line_id")
    }
    malformed_ids = sorted(
        zip(all_line_ids - set(brute_force.labeled(odd.data_dir, None)))
    )
    quarantine_df = spark.read.parquet(workspaces[0].path("output/quarantine"))
    assert tuples(quarantine_df, "line_id") == malformed_ids != []


def test_batch_reads_only_incidents_near_its_time_range(
    spark, scorer, process, tmp_path
):
    table = alerting.incident_table(spark, f"{tmp_path}/incidents")
    captured_reads = []
    job = partial(alerting.track_incidents, scorer=scorer, table=table)
    original_read = table.read
    process(job, {1: 0, 2: 5000, 3: 5500, 4: 9000})
    process(job, {5: 5250})
    table.read = (
        lambda condition: captured_reads.append(original_read(condition))
        or captured_reads[-1]
    )
    process(job, {6: 5800})
    assert tuples(captured_reads[0], "started_at", "flagged_lines") == [
        (timestamp_at(5000), 3)
    ]
    assert "GreaterThanOrEqual(ended_at" in get_physical_plan(captured_reads[0])
    assert tuples(original_read(), "flagged_lines") == [(1,), (1,), (4,)]


def test_stream_run_leaves_session_unchanged(spark, scorer, process, tmp_path):
    original_conf = spark.conf.getAll
    process(
        partial(alerting.store_alerts, scorer=scorer, path=f"{tmp_path}/alerts"), {1: 0}
    )
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []


def test_running_stream_reloads_model_between_batches(spark, odd):
    predictions = plans.stream_score_model_reload(spark, odd.data_dir).collect()
    oldest_model, *_, latest_model = odd.models()
    lines_df = odd.read("log_lines").dropna(subset="value")
    assert sorted((row.line_id,) for row in predictions) == tuples(lines_df, "line_id")
    assert sorted({(row.batch_number, row.model_id) for row in predictions}) == [
        (0, oldest_model.model_id),
        (1, latest_model.model_id),
        (2, latest_model.model_id),
    ]
    per_model_df = Scorer(oldest_model, latest_model).predict_with_each(
        lines_df, "value"
    )
    valid_predictions = set(
        tuples(per_model_df, "line_id", "model_id", "predicted_label")
    )
    assert {
        (row.line_id, row.model_id, row.predicted_label) for row in predictions
    } <= valid_predictions


def test_online_learning_is_invariant_to_batching_and_replays(odd, tmp_path):
    embedder = Embedder.of(odd.newest_model())
    lines_df = parse_valid_lines(odd.read("labeled_lines"))
    single_batch_classifier = OnlineClassifier(embedder, f"{tmp_path}/at_once")
    single_batch_classifier.learn_batch(lines_df, 0)
    for batch_id in (0, 1, 1):
        restarted_classifier = OnlineClassifier(embedder, f"{tmp_path}/in_batches")
        restarted_classifier.learn_batch(
            lines_df.filter(f"line_id % 2 = {batch_id}"), batch_id
        )
    np.testing.assert_allclose(
        restarted_classifier.model().network.weights,
        single_batch_classifier.model().network.weights,
        atol=1e-6,
    )
    assert tuples(restarted_classifier.held_out.read()) == tuples(
        single_batch_classifier.held_out.read()
    )


def test_online_classifier_beats_baseline_on_held_out_lines(spark, medium_dir):
    predictions = plans.stream_update_classifier(spark, medium_dir).collect()
    assert_complete_and_consistent(predictions, brute_force.held_out(medium_dir))
    assert_beats_baseline(predictions)


@pytest.mark.parametrize(
    "query", [plans.stream_update_classifier, plans.stream_score_model_reload]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
