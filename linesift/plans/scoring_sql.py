"""DuckDB reference SQL for the queries in :mod:`linesift.plans.scoring`."""

from linesift.plans.shared_sql import (
    ALL_MODELS,
    DELIVERED,
    RUN_TIME,
    SCORED,
    alert_text,
    embedded,
    halfwidth,
    tokens,
    verdicts,
)

_VALUES = "SELECT value FROM log_lines"

EMBED_MESSAGES = f"""
WITH {DELIVERED}, {embedded(_VALUES)}
SELECT line_id, len(lines.message)::INT AS token_count, known_count::INT AS known_count, features
FROM lines JOIN embedded ON value IS NOT DISTINCT FROM text"""

PREDICT_CLASS = f"""
WITH RECURSIVE {SCORED} SELECT line_id, job_id, prediction, predicted_label, score FROM scored"""

DECODE_LABELS = f"""
WITH RECURSIVE {verdicts(_VALUES, ALL_MODELS)}
SELECT model_id, prediction, predicted_label, count(line_id) AS row_count
FROM (
    SELECT model_id, unnest(range(len(labels)))::DOUBLE AS prediction,
        unnest(labels) AS predicted_label
    FROM saved_models
)
LEFT JOIN (SELECT * FROM log_lines JOIN verdicts ON value = text)
USING (model_id, prediction, predicted_label)
GROUP BY ALL"""

FILTER_FLAGGED = f"""
WITH RECURSIVE {SCORED}
SELECT line_id, job_id, {tokens("value")} AS message FROM scored_rows WHERE flagged"""

BUILD_ALERT_RECORDS = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, {alert_text("value")} AS job_log_line, {RUN_TIME} AS time_stamp, 0 AS feedback_status
FROM scored_rows WHERE flagged"""

PREVIEW_PREDICTIONS = f"""
WITH RECURSIVE {DELIVERED},
first_lines AS (SELECT * FROM lines WHERE value IS NOT NULL ORDER BY line_id LIMIT 30),
{verdicts("SELECT value FROM first_lines")}
SELECT line_id, message, predicted_label FROM first_lines JOIN verdicts ON value = text"""

SCORE_AS_OF_MODEL = f"""
WITH RECURSIVE {verdicts(_VALUES, ALL_MODELS)},
dated AS (
    SELECT DISTINCT line_id, value AS text, (
        SELECT model_id FROM saved_models WHERE saved_at <= logged_at
        ORDER BY saved_at DESC, model_id DESC LIMIT 1
    ) AS model_id
    FROM log_lines WHERE value IS NOT NULL
)
SELECT line_id, model_id, predicted_label, score
FROM dated LEFT JOIN verdicts USING (model_id, text)"""

SCORE_FOLDED_LINES = f"""
WITH RECURSIVE {DELIVERED},
changed AS (SELECT line_id, value, {halfwidth("value")} AS folded FROM lines WHERE folded <> value),
{verdicts("SELECT unnest([value, folded]) FROM changed")}
SELECT line_id, r.predicted_label AS raw_label, r.score AS raw_score,
    f.predicted_label AS folded_label, f.score AS folded_score
FROM changed JOIN verdicts r ON r.text = value JOIN verdicts f ON f.text = folded"""

MODEL_DISAGREEMENT = f"""
WITH RECURSIVE {DELIVERED},
{verdicts(_VALUES, "(SELECT model_id FROM saved_models ORDER BY model_id DESC LIMIT 2)")}
SELECT line_id, job_id, o.predicted_label AS old_label, o.score AS old_score,
    n.predicted_label AS new_label, n.score AS new_score
FROM lines JOIN verdicts o ON o.text = value JOIN verdicts n ON n.text = value
WHERE o.model_id < n.model_id AND o.predicted_label <> n.predicted_label"""
