"""DuckDB reference SQL for the queries in :mod:`linesift.plans.text`."""

from linesift.plans.shared_sql import (
    DELIVERED,
    LABELED,
    SPLIT_BUCKET,
    fullwidth,
    halfwidth,
    tokens,
)

SCAN_TEXT_LINES = "SELECT coalesce(value, '') AS value FROM log_lines"

SCAN_LABELED_TSV = f"WITH {LABELED} SELECT label, text FROM labeled"

NORMALIZE_HALFWIDTH = f"SELECT line_id, {halfwidth('value')} AS value FROM corpus_lines"

NORMALIZE_FULLWIDTH = f"SELECT line_id, {fullwidth('value')} AS value FROM corpus_lines"

TOKENIZE_SPACE = f"""
WITH {DELIVERED} SELECT line_id, message, len(message)::INT AS token_count FROM lines"""

JOIN_TOKENS = f"""
WITH {DELIVERED}
SELECT line_id, coalesce(array_to_string(message, ' '), '') AS spaced,
    coalesce(array_to_string(message, ', '), '') AS listed
FROM lines"""

PROJECT_MESSAGES = (
    f"SELECT line_id, 'ham' AS label, {tokens('value')} AS message FROM log_lines"
)

REMOVE_STOPWORDS = f"""
WITH {DELIVERED},
kept AS (
    SELECT line_id, list(word ORDER BY place) AS words
    FROM (SELECT line_id, unnest(message) AS word, unnest(range(len(message))) AS place FROM lines)
    ANTI JOIN stop_words USING (word)
    GROUP BY line_id
)
SELECT line_id, coalesce(words, []) AS message,
    (len(lines.message) - coalesce(len(words), 0))::INT AS removed_count
FROM lines LEFT JOIN kept USING (line_id)"""

PARSE_LABELED_LINES = f"WITH {LABELED} SELECT * FROM labeled"

VALIDATE_LABELED_LINES = f"""
WITH {LABELED}
SELECT line_id, raw.job_id, value, CASE
    WHEN value IS NULL THEN 'null_line'
    WHEN value = '' THEN 'empty_line'
    WHEN NOT contains(value, chr(9)) THEN 'no_tab'
    WHEN label IS NULL THEN 'no_text'
    WHEN label NOT IN ('ham', 'spam') THEN 'unknown_label'
END AS reason
FROM labeled_lines raw LEFT JOIN labeled USING (line_id)
WHERE reason IS NOT NULL"""

INDEX_LABELS = f"""
WITH {LABELED}
SELECT label, count(*) AS line_count,
    (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS indexed_label
FROM labeled GROUP BY label"""

SPLIT_TRAIN_TEST = f"""
WITH {LABELED}
SELECT line_id, label, {SPLIT_BUCKET} AS split_bucket,
    CASE WHEN split_bucket < 90 THEN 'train' ELSE 'test' END AS split_name
FROM labeled"""
