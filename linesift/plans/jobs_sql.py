"""DuckDB reference SQL for the queries in :mod:`linesift.plans.jobs`."""

from linesift.plans.scoring_sql import BUILD_ALERT_RECORDS
from linesift.plans.shared_sql import (
    ALL_MODELS,
    DELIVERED,
    LABELED,
    LATEST_MODEL,
    SCORED,
    SEGMENTED,
    VOCABULARY,
    alert_text,
    message_text,
    verdicts,
)

SCORE_JOB = BUILD_ALERT_RECORDS

SEGMENT_JOB = f"WITH RECURSIVE {SEGMENTED} SELECT value FROM cleaned"

SCORE_EXPORT_JOB = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, 'test' || job_id || '.csv' AS output_name, message
FROM (SELECT DISTINCT job_id FROM log_lines)
LEFT JOIN (SELECT job_id, {message_text("value")} AS message FROM scored_rows WHERE flagged)
USING (job_id)"""

SCORE_RESUME_JOB = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, count(value) AS scored_lines, count(*) FILTER (flagged) AS stored_messages,
    1::BIGINT AS manifest_rows
FROM log_lines LEFT JOIN verdicts ON value = text
WHERE job_id NOT IN (SELECT job_id FROM output_manifests) GROUP BY job_id"""

SCAN_TRAIN_JOBS = "SELECT id::VARCHAR AS id, name, status FROM train_jobs"

MODEL_SAVE_LOAD = f"""
WITH RECURSIVE {verdicts("SELECT value FROM log_lines", ALL_MODELS)},
flags AS (
    SELECT model_id, count(*) AS flagged_rows
    FROM log_lines JOIN verdicts ON value = text WHERE flagged GROUP BY model_id
)
SELECT model_id, (epoch_us(saved_at) // 1000) || '_' || job_id AS version_tag, labels, layers,
    (SELECT count(*) FROM word_vectors v WHERE v.model_id = m.model_id) AS word_count,
    len(weights) AS weight_count, coalesce(flagged_rows, 0) AS flagged_rows,
    model_id = {LATEST_MODEL} AS is_current
FROM saved_models m LEFT JOIN flags USING (model_id)"""

EXTEND_VOCABULARY_JOB = f"""
WITH {DELIVERED}, {VOCABULARY},
placed AS (
    SELECT line_id, unnest(message) AS word, unnest(range(len(message))) AS place FROM lines
),
unknown AS (SELECT * FROM placed ANTI JOIN vocabulary USING (word)),
contexts AS (
    SELECT u.word, list(vector::DOUBLE[]) AS vectors
    FROM (SELECT *, place + unnest(range(-5, 6)) AS nearby FROM unknown) u
    JOIN placed p ON p.line_id = u.line_id AND p.place = nearby JOIN vocabulary v ON v.word = p.word
    GROUP BY u.word
)
SELECT word, occurrences, len(vectors) AS context_tokens, list_transform(
    list_reduce(vectors, lambda a, b: [p[1] + p[2] FOR p IN list_zip(a, b)]),
    lambda total: total / len(vectors)
)::FLOAT[] AS vector
FROM contexts JOIN (SELECT word, count(*) AS occurrences FROM unknown GROUP BY word) USING (word)"""

APPEND_EXISTING_TABLES = f"""
WITH RECURSIVE {LABELED}, {verdicts("SELECT value FROM log_lines UNION SELECT text FROM usable")},
stored(table_name, job_id, is_old, job_log_line, accuracy) AS (
    SELECT 'review', job_id, true, job_log_line, NULL::DOUBLE FROM alerts
    UNION ALL SELECT 'review', job_id, false, {alert_text("value")}, NULL
    FROM log_lines JOIN verdicts ON value = text WHERE flagged
    UNION ALL SELECT 'metric', job_id, true, NULL, accuracy FROM model_metrics
    UNION ALL SELECT 'metric', job_id, false, NULL,
        (SELECT avg((label = predicted_label)::INT) FROM usable JOIN verdicts USING (text))
    FROM saved_models WHERE model_id = {LATEST_MODEL}
)
SELECT table_name, job_id, count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after,
    sum(length(job_log_line))::BIGINT AS text_length, avg(accuracy) AS mean_accuracy
FROM stored GROUP BY table_name, job_id"""
