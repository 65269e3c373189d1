"""DuckDB reference SQL for the exact queries in :mod:`linesift.plans.similarity`."""

from linesift.plans.shared_sql import (
    DELIVERED,
    LABELED,
    SCORED,
    VOCABULARY,
    forward_pass,
    verdicts,
)

EXPLAIN_FLAGGED_LINES = f"""
WITH RECURSIVE {SCORED}, {VOCABULARY},
trials AS MATERIALIZED (
    SELECT row_number() OVER () AS item, model_id, text, word AS token, list_transform(
        list_zip(features, vector), lambda p: p[1] - p[2]::DOUBLE * repeats / len(message)
    ) AS features
    FROM (
        SELECT text, word, count(*) AS repeats
        FROM (SELECT text, unnest(message) AS word FROM messages)
        WHERE text IN (SELECT text FROM verdicts WHERE flagged) GROUP BY ALL
    )
    JOIN vocabulary USING (word) JOIN embedded USING (text)
),
lowest AS (
    WITH RECURSIVE {forward_pass("trials")}
    SELECT text, token, score AS score_without FROM trials JOIN outputs USING (item)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY round(score, 9), token) = 1
)
SELECT line_id, score, token, score_without FROM scored JOIN lowest USING (text)"""

OUTLIER_LINES = f"""
WITH RECURSIVE {DELIVERED}, {LABELED},
{verdicts("SELECT value FROM log_lines UNION SELECT text FROM usable")},
coordinates AS (SELECT item, unnest(features) AS x, unnest(range(200)) AS dimension FROM embedded),
normal AS (
    SELECT dimension, avg(x) AS mean, var_pop(x) AS variance
    FROM usable JOIN messages USING (text) JOIN coordinates USING (item)
    WHERE label = 'ham' GROUP BY dimension
),
distances AS (
    SELECT item,
        sum(CASE WHEN variance > 1e-12 THEN (x - mean) ** 2 / variance ELSE 0 END) AS distance
    FROM coordinates JOIN normal USING (dimension) GROUP BY item
)
SELECT job_id,
    row_number() OVER (PARTITION BY job_id ORDER BY round(distance, 6) DESC, line_id)::INT AS place,
    line_id, distance
FROM lines JOIN verdicts ON value = text JOIN messages USING (text) JOIN distances USING (item)
WHERE NOT flagged QUALIFY place <= 10"""

_COSINES = f"""{VOCABULARY},
directions AS (
    SELECT word, vector::DOUBLE[200] AS v FROM vocabulary
    WHERE list_min(vector) <> 0 OR list_max(vector) <> 0
),
cosines AS NOT MATERIALIZED (
    SELECT a.word, b.word AS neighbor, array_cosine_similarity(a.v, b.v) AS cosine
    FROM directions a, directions b
)"""

WORD_NEIGHBORS = f"""
WITH {_COSINES},
nearest AS (
    SELECT word, min((word = neighbor, -round(cosine, 9), neighbor, cosine), 5) AS best
    FROM cosines GROUP BY word
)
SELECT word, place::INT AS place, best[place][3] AS neighbor, best[place][4] AS cosine
FROM nearest, range(1, 6) AS places(place) WHERE NOT best[place][1]"""

WORD_GROUPS = f"""
WITH RECURSIVE {_COSINES},
links AS MATERIALIZED (SELECT word, neighbor FROM cosines WHERE cosine >= 0.8),
reached(word, source) AS (
    SELECT word, word FROM vocabulary
    WHERE word NOT IN (SELECT word FROM links WHERE neighbor < word)
    UNION
    SELECT neighbor, source FROM reached JOIN links USING (word) WHERE source < neighbor
)
SELECT word, min(source) AS group_word, count(*) OVER (PARTITION BY min(source)) AS group_size
FROM reached GROUP BY word"""
