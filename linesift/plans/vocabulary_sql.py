"""DuckDB reference SQL for the exact queries in :mod:`linesift.plans.vocabulary`."""

from linesift.plans.shared_sql import DELIVERED, LABELED, VOCABULARY

_LABELED_TOKENS = (
    f"{LABELED}, uses AS (SELECT line_id, label, unnest(message) AS token FROM labeled)"
)

_LOG_TOKENS = f"""{DELIVERED},
logged AS (SELECT line_id, job_id, logged_at::DATE AS log_day, unnest(message) AS token FROM lines)
"""

VOCABULARY_COUNTS = f"""
WITH {_LABELED_TOKENS}
SELECT token AS word, count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
    row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS word_index
FROM uses GROUP BY token"""

VOCABULARY_SIZE_BY_MIN_COUNT = f"""
WITH {_LABELED_TOKENS}
SELECT min_count, count(DISTINCT token) FILTER (n >= min_count) AS word_count,
    800 * word_count AS vector_bytes, avg((n >= min_count)::INT) AS covered_share,
    count(DISTINCT line_id) FILTER (n < min_count) AS affected_lines
FROM unnest([1, 2, 5, 10, 50, 100]) AS limits(min_count)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY token) AS n FROM uses) ON true
GROUP BY min_count"""

FLAG_INDICATOR_TOKENS = f"""
WITH {_LABELED_TOKENS},
counts AS (
    SELECT token, count(DISTINCT line_id) FILTER (label = 'spam') AS s,
        count(DISTINCT line_id) FILTER (label = 'ham') AS h
    FROM uses GROUP BY token
),
totals(all_s, all_h) AS (
    SELECT count(*) FILTER (label = 'spam'), count(*) FILTER (label = 'ham') FROM usable
)
SELECT token, s AS spam_lines, h AS ham_lines,
    (s + 0.5e0) * (all_h - h + 0.5e0) / ((h + 0.5e0) * (all_s - s + 0.5e0)) AS odds_ratio
FROM counts, totals WHERE s + h >= 10"""

UNKNOWN_TOKEN_RATE = f"""
WITH {_LOG_TOKENS}, {VOCABULARY}
SELECT job_id, count(DISTINCT line_id) AS line_count, count(token) AS token_count,
    count(token) FILTER (word IS NULL) AS unknown_tokens,
    count(DISTINCT token) FILTER (word IS NULL) AS distinct_unknown,
    unknown_tokens / nullif(token_count, 0) AS unknown_share,
    line_count - count(DISTINCT line_id) FILTER (word IS NOT NULL) AS blind_lines
FROM (SELECT line_id, job_id FROM lines WHERE value IS NOT NULL)
LEFT JOIN logged USING (line_id, job_id) LEFT JOIN vocabulary ON word = token
GROUP BY job_id"""

TOP_UNKNOWN_TOKENS = f"""
WITH {_LOG_TOKENS}, {VOCABULARY}
SELECT log_day,
    row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, token)::INT AS place,
    token, count(*) AS occurrences, count(DISTINCT job_id) AS job_count
FROM logged ANTI JOIN vocabulary ON word = token
WHERE log_day IS NOT NULL GROUP BY log_day, token QUALIFY place <= 20"""

TOKEN_DRIFT_DAILY = f"""
WITH {_LOG_TOKENS}, {_LABELED_TOKENS},
daily AS (
    SELECT log_day, token, count(*) AS n, n / sum(n) OVER (PARTITION BY log_day) AS p
    FROM logged WHERE log_day IS NOT NULL GROUP BY log_day, token
),
trained AS (
    SELECT token, count(*) / sum(count(*)) OVER () AS q
    FROM uses WHERE label IN ('ham', 'spam') GROUP BY token
)
SELECT log_day, sum(n)::BIGINT AS token_count,
    coalesce(sum(n) FILTER (q IS NULL), 0)::BIGINT AS unseen_tokens,
    1 - sum(least(p, coalesce(q, 0))) AS drift
FROM daily LEFT JOIN trained USING (token) GROUP BY log_day"""
