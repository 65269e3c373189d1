"""DuckDB reference SQL for the queries in :mod:`linesift.plans.evaluation`."""

from linesift.plans.shared_sql import ALL_MODELS, LATEST_MODEL, predicted

EVALUATE_ACCURACY = f"""
WITH RECURSIVE {predicted(ALL_MODELS)},
counts AS (
    SELECT model_id, m.job_id, count(label) AS line_count,
        count(*) FILTER (label = predicted_label) AS correct_lines,
        (2000000 * correct_lines + line_count) // nullif(2 * line_count, 0) AS millionths
    FROM saved_models m LEFT JOIN predicted USING (model_id) GROUP BY model_id, m.job_id
)
SELECT * EXCLUDE (millionths), correct_lines / nullif(line_count, 0) AS accuracy,
    printf('%d.%04d%%', millionths // 10000, millionths % 10000) AS accuracy_pct
FROM counts"""

CLASS_METRICS = f"""
WITH RECURSIVE {predicted(ALL_MODELS)},
counts AS (
    SELECT model_id, subject,
        count(*) FILTER (label = subject AND predicted_label = subject) AS t,
        count(*) FILTER (label <> subject AND predicted_label = subject) AS p,
        count(*) FILTER (label = subject AND predicted_label <> subject) AS n
    FROM (SELECT model_id, unnest(['ham', 'spam']) AS subject FROM saved_models)
    LEFT JOIN predicted USING (model_id) GROUP BY ALL
)
SELECT model_id, subject AS label, t AS true_positives, p AS false_positives, n AS false_negatives,
    t / nullif(t + p, 0) AS precision_rate, t / nullif(t + n, 0) AS recall_rate,
    2 * t / nullif(2 * t + p + n, 0) AS f1
FROM counts"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {predicted(LATEST_MODEL)}
SELECT pct::INT AS threshold_pct, count(*) FILTER (score >= pct / 100) AS selected_lines,
    count(*) FILTER (score >= pct / 100 AND label = 'spam') AS true_positives,
    true_positives / nullif(selected_lines, 0) AS precision_rate,
    true_positives / nullif(count(*) FILTER (label = 'spam'), 0) AS recall_rate
FROM range(1, 100) AS thresholds(pct) LEFT JOIN predicted ON true GROUP BY pct"""

RANKING_QUALITY = f"""
WITH RECURSIVE {predicted(ALL_MODELS)},
ranked AS (
    SELECT model_id, label,
        count(*) FILTER (label = 'ham') OVER rising
            - count(*) FILTER (label = 'ham') OVER (PARTITION BY model_id, level) / 2 AS wins,
        avg((label = 'spam')::INT) OVER falling AS spam_share
    FROM (SELECT *, round(score, 6) AS level FROM predicted)
    WINDOW rising AS (PARTITION BY model_id ORDER BY level),
        falling AS (PARTITION BY model_id ORDER BY level DESC)
)
SELECT model_id, count(*) FILTER (label = 'spam') AS spam_lines,
    count(*) FILTER (label = 'ham') AS ham_lines,
    sum(wins) FILTER (label = 'spam') / nullif(spam_lines * ham_lines, 0) AS roc_auc,
    avg(spam_share) FILTER (label = 'spam') AS average_precision
FROM saved_models LEFT JOIN ranked USING (model_id) GROUP BY model_id"""

SCORE_CALIBRATION = f"""
WITH RECURSIVE {predicted(ALL_MODELS)}
SELECT model_id, least(floor(10 * score), 9)::INT AS score_bin, count(*) AS line_count,
    avg(score) AS mean_score, avg((label = 'spam')::INT) AS spam_share,
    avg((score - (label = 'spam')::INT) ** 2) AS brier
FROM predicted GROUP BY ALL"""

CONFIDENT_ERRORS = f"""
WITH RECURSIVE {predicted(LATEST_MODEL)}
SELECT line_id, label, text, confidence,
    row_number() OVER (PARTITION BY label ORDER BY round(confidence, 9) DESC, line_id)::INT AS place
FROM predicted WHERE label <> predicted_label QUALIFY place <= 50"""

ACCURACY_BY_TRAIN_JOB = f"""
WITH RECURSIVE {predicted(LATEST_MODEL)}
SELECT job_id, (SELECT name FROM train_jobs WHERE id = p.job_id) AS job_name,
    count(*) AS line_count,
    count(*) FILTER (label = 'spam' AND NOT flagged) AS missed_spam,
    count(*) FILTER (label = 'ham' AND flagged) AS false_alarms,
    avg((label = predicted_label)::INT) AS accuracy,
    (SELECT max(m.accuracy) FROM model_metrics m WHERE m.job_id = p.job_id) AS best_recorded
FROM predicted p GROUP BY job_id"""

TRAIN_JOB_REPORT = """
SELECT coalesce(j.id, m.job_id) AS job_id, j.id IS NOT NULL AS is_listed, j.name AS job_name,
    j.status AS job_status, count(m.job_id) AS runs, min(accuracy) AS worst_accuracy,
    avg(accuracy) AS mean_accuracy, max(accuracy) AS best_accuracy
FROM train_jobs j FULL JOIN model_metrics m ON j.id = m.job_id GROUP BY 1, 2, 3, 4"""
