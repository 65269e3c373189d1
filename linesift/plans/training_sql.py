"""DuckDB reference SQL for the only exact query in :mod:`linesift.plans.training`."""

from linesift.plans.shared_sql import LABELED, SPLIT_BUCKET

NAIVE_BAYES_BASELINE = f"""
WITH {LABELED},
train AS (SELECT * FROM usable WHERE {SPLIT_BUCKET} < 90),
test AS (SELECT * FROM usable WHERE {SPLIT_BUCKET} >= 90),
counts AS (
    SELECT token, count(*) FILTER (label = 'spam') AS s, count(*) FILTER (label = 'ham') AS h
    FROM (SELECT label, unnest(message) AS token FROM train) GROUP BY token
),
likelihoods AS (
    SELECT token, (s + 1) / (sum(s) OVER () + count(*) OVER ()) AS if_spam,
        (h + 1) / (sum(h) OVER () + count(*) OVER ()) AS if_ham
    FROM counts
),
evidence AS (
    SELECT line_id, sum(ln(if_spam / if_ham)) AS from_tokens
    FROM (SELECT line_id, unnest(message) AS token FROM test) JOIN likelihoods USING (token)
    GROUP BY line_id
)
SELECT line_id, label,
    coalesce(from_tokens, 0) + from_prior AS log_odds,
    CASE WHEN log_odds > 0 THEN 'spam' ELSE 'ham' END AS predicted_label
FROM test LEFT JOIN evidence USING (line_id), (
    SELECT ln((count(*) FILTER (label = 'spam') + 1) / (count(*) FILTER (label = 'ham') + 1))
    FROM train
) AS odds(from_prior)"""
