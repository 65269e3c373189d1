"""DuckDB reference SQL for the final results of the queries in :mod:`linesift.plans.streams`."""

from linesift.plans.shared_sql import (
    ALL_MODELS,
    DELIVERED,
    SCORED,
    SEGMENTED,
    VOCABULARY,
    alert_text,
    predicted,
    tokens,
)

STREAM_SCORE_JOB = f"""
WITH RECURSIVE {SCORED}
SELECT line_id, job_id, {alert_text("value")} AS job_log_line, logged_at, 0 AS feedback_status
FROM scored WHERE flagged"""

STREAM_SUPPRESS_REPEATS = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, date_trunc('hour', logged_at) AS hour_start, {alert_text("value")} AS job_log_line,
    first(line_id ORDER BY logged_at, line_id) AS line_id, min(logged_at) AS logged_at,
    count(*) - 1 AS suppressed
FROM scored WHERE flagged AND logged_at IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_INCIDENTS = f"""
WITH RECURSIVE {SCORED},
gaps AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY job_id ORDER BY logged_at) AS gap
    FROM scored WHERE flagged AND logged_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS)
        OVER (PARTITION BY job_id ORDER BY logged_at) AS incident
    FROM gaps
)
SELECT job_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS flagged_lines,
    max(score) AS peak_score
FROM numbered GROUP BY job_id, incident"""

STREAM_FLAG_WINDOWS = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, time_bucket(INTERVAL 30 MINUTES, logged_at) - to_minutes(earlier) AS window_start,
    count(*) AS line_count, count(*) FILTER (flagged) AS flagged_lines,
    avg(flagged::INT) AS flag_rate
FROM scored, unnest([0, 30]) AS shifts(earlier) WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

STREAM_UNKNOWN_TOKENS = f"""
WITH {DELIVERED}, {VOCABULARY}
SELECT token, count(*) AS occurrences, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT logged_at, unnest({tokens("value")}) AS token FROM delivered)
ANTI JOIN vocabulary ON word = token GROUP BY token"""

STREAM_CONFUSION_MATRIX = f"""
WITH RECURSIVE {predicted(ALL_MODELS, "labeled")}
SELECT model_id, label, predicted_label, count(*) AS line_count FROM predicted GROUP BY ALL"""

STREAM_SEGMENT_JOB = f"WITH RECURSIVE {SEGMENTED} SELECT line_id, value FROM cleaned"
