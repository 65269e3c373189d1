"""DuckDB reference SQL for the exact queries in :mod:`linesift.plans.monitoring`."""

from linesift.plans.shared_sql import SCORED

FLAG_RATE_BY_JOB = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, count(*) AS row_count, count(DISTINCT line_id) AS line_count,
    count(DISTINCT line_id) FILTER (value IS NULL) AS null_lines,
    count(DISTINCT line_id) FILTER (flagged) AS flagged_lines,
    count(DISTINCT value) FILTER (flagged) AS flagged_texts,
    flagged_lines / nullif(line_count - null_lines, 0) AS flag_rate
FROM log_lines LEFT JOIN verdicts ON value = text GROUP BY job_id"""

FLAG_RATE_SPIKES = f"""
WITH RECURSIVE {SCORED},
hourly AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS line_count,
        count(*) FILTER (flagged) AS flagged_lines
    FROM scored WHERE logged_at IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(sum(line_count) OVER day_before, 0)::BIGINT AS prior_lines,
    coalesce(sum(flagged_lines) OVER day_before, 0)::BIGINT AS prior_flagged,
    flagged_lines >= 5 AND flagged_lines * prior_lines > 3 * prior_flagged * line_count AS is_spike
FROM hourly
WINDOW day_before AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)"""

FLAGGED_RUNS = f"""
WITH RECURSIVE {SCORED}
SELECT job_id, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS line_count,
    max(score) AS peak_score
FROM (
    SELECT *, count(*) FILTER (NOT flagged) OVER (PARTITION BY job_id ORDER BY line_id) AS run
    FROM scored
)
WHERE flagged GROUP BY job_id, run"""

FLAGGED_LINE_CONTEXT = f"""
WITH RECURSIVE {SCORED}
SELECT line_id, job_id, value,
    coalesce(list(value) OVER (job ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), []) AS lines_before,
    coalesce(list(value) OVER (job ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), []) AS lines_after
FROM scored WINDOW job AS (PARTITION BY job_id ORDER BY line_id) QUALIFY flagged"""

_PATTERN = """coalesce(array_to_string(
    [CASE WHEN regexp_matches(t, '[0-9]') THEN '*' ELSE t END FOR t IN message IF t <> ''], ' '
), '')"""

FLAGGED_PATTERNS = f"""
WITH RECURSIVE {SCORED}
SELECT {_PATTERN} AS pattern,
    count(*) AS line_count, count(DISTINCT job_id) AS job_count, min(logged_at) AS first_seen,
    max(logged_at) AS last_seen, min(line_id) AS example_id
FROM scored WHERE flagged GROUP BY 1"""

FAULT_SEQUENCES = f"""
WITH RECURSIVE {SCORED},
taken AS (
    SELECT line_id, job_id, epoch_us(logged_at) AS micros, {_PATTERN} AS pattern
    FROM scored WHERE flagged AND logged_at IS NOT NULL
),
followed AS (
    SELECT a.line_id, a.job_id, a.pattern AS first_pattern, b.pattern AS next_pattern,
        min(b.micros - a.micros) / 1e6 AS delay
    FROM taken a JOIN taken b ON a.job_id = b.job_id AND a.pattern <> b.pattern
        AND b.micros > a.micros AND b.micros <= a.micros + 300000000
    GROUP BY ALL
)
SELECT first_pattern, next_pattern, count(*) AS followed_lines, count(DISTINCT job_id) AS job_count,
    count(*) / (SELECT count(*) FROM taken WHERE pattern = first_pattern) AS follow_rate,
    avg(delay) AS mean_delay
FROM followed GROUP BY first_pattern, next_pattern HAVING count(*) >= 2"""
