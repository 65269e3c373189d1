"""DuckDB reference SQL for the queries in :mod:`linesift.plans.review`."""

from linesift.plans.shared_sql import (
    DELIVERED,
    RUN_TIME,
    SCORED,
    alert_text,
    message_text,
    utc,
)

_STORED_ALERTS = (
    f"stored AS (SELECT * REPLACE ({utc('time_stamp')} AS time_stamp) FROM alerts)"
)

_RAISED_ALERTS = f"""{SCORED}, {_STORED_ALERTS},
raised AS (SELECT job_id, {alert_text("value")} AS job_log_line FROM scored_rows WHERE flagged)"""

MERGE_MISSING_ALERTS = f"""
WITH RECURSIVE {_RAISED_ALERTS}
SELECT * FROM stored
UNION ALL
SELECT *, {RUN_TIME}, 0 FROM (FROM raised EXCEPT ALL SELECT job_id, job_log_line FROM stored)"""

RESYNC_ALERTS = f"""
WITH RECURSIVE {_RAISED_ALERTS},
earlier AS (
    SELECT job_id, job_log_line, count(*) AS copies
    FROM stored WHERE job_id IN (SELECT job_id FROM log_lines) GROUP BY ALL
)
SELECT job_id, job_log_line,
    CASE WHEN copies IS NULL THEN 'added' WHEN is_raised THEN 'kept' ELSE 'removed' END AS outcome,
    coalesce(copies, 0) AS rows_before,
    CASE outcome WHEN 'added' THEN 1 WHEN 'kept' THEN copies ELSE 0 END AS rows_after
FROM earlier FULL JOIN (SELECT DISTINCT *, true AS is_raised FROM raised)
USING (job_id, job_log_line)"""

COMPACT_ALERTS = f"""
WITH {_STORED_ALERTS}
SELECT job_id, job_log_line, count(*) AS copies, min(time_stamp) AS first_seen,
    max(time_stamp) AS last_seen,
    coalesce(
        last(feedback_status ORDER BY time_stamp, feedback_status) FILTER (feedback_status <> 0), 0
    ) AS feedback_status
FROM stored GROUP BY job_id, job_log_line"""

EXPORT_ALERTS_CSV = """
SELECT CASE WHEN job_log_line LIKE '[%]' THEN job_log_line[2:-2] ELSE job_log_line END AS message
FROM alerts"""

SINK_FLAGGED_CSV = f"""
WITH RECURSIVE {SCORED} SELECT {message_text("value")} AS message FROM scored_rows WHERE flagged"""

SINK_ALERTS_JDBC = f"WITH {_STORED_ALERTS} SELECT * FROM stored"

ALERT_STATUS_SUMMARY = f"""
WITH {_STORED_ALERTS}
SELECT job_id, time_stamp::DATE AS alert_day, feedback_status, count(*) AS alert_rows,
    count(DISTINCT job_log_line) AS distinct_texts,
    count(*) / sum(count(*)) OVER (PARTITION BY job_id) AS job_share
FROM stored GROUP BY 1, 2, 3"""

TRACE_ALERTS_TO_LINES = f"""
WITH {DELIVERED}
SELECT job_id, job_log_line, alert_rows, count(line_id) AS source_lines,
    min(line_id) AS first_line_id, min(logged_at) AS first_logged_at
FROM (SELECT job_id, job_log_line, count(*) AS alert_rows FROM alerts GROUP BY ALL)
LEFT JOIN (SELECT *, {alert_text("value")} AS job_log_line FROM lines WHERE value IS NOT NULL)
USING (job_id, job_log_line)
GROUP BY ALL"""
