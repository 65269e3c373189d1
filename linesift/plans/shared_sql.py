"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Tokenization, message embedding, the forward pass and segmentation are implemented naively,
without the library's optimizations, so that they provide an independent check of its results.
"""

from linesift.functions.text import FULL_WIDTH, HALF_WIDTH


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def tokens(expr: str) -> str:
    return (
        f"CASE WHEN {expr} = '' OR rtrim({expr}, ' ') <> '' "
        f"THEN string_split(rtrim({expr}, ' '), ' ') ELSE [] END"
    )


def message_text(expr: str) -> str:
    return f"coalesce(array_to_string({tokens(expr)}, ', '), '')"


def alert_text(expr: str) -> str:
    return f"'[' || {message_text(expr)} || ']'"


def halfwidth(expr: str) -> str:
    return f"translate({expr}, {_quoted(FULL_WIDTH)}, {_quoted(HALF_WIDTH)})"


def fullwidth(expr: str) -> str:
    return f"translate({expr}, {_quoted(HALF_WIDTH)}, {_quoted(FULL_WIDTH)})"


def utc(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


RUN_TIME = "TIMESTAMP '2025-04-01 00:00:00'"

SPLIT_BUCKET = "(('0x' || substr(md5('1234:' || line_id), 1, 8))::BIGINT % 100)::INT"

LATEST_MODEL = "(SELECT max(model_id) FROM saved_models)"
ALL_MODELS = "(SELECT model_id FROM saved_models)"

VOCABULARY = f"""
vocabulary AS (SELECT word, vector FROM word_vectors WHERE model_id = {LATEST_MODEL})"""

DELIVERED = f"""
delivered AS (SELECT line_id, job_id, {utc("logged_at")} AS logged_at, value FROM log_lines),
lines AS (SELECT *, {tokens("value")} AS message FROM (SELECT DISTINCT * FROM delivered))"""

LABELED = f"""
labeled AS (
    SELECT line_id, job_id, fields[1] AS label, fields[2] AS text, {tokens("fields[2]")} AS message
    FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS fields FROM labeled_lines)
    WHERE len(fields) >= 2
),
usable AS (SELECT * FROM labeled WHERE label IN ('ham', 'spam'))"""


def embedded(texts_sql: str, models_sql: str = LATEST_MODEL) -> str:
    """Build the ``embedded`` CTE: one embedding per model and distinct value of ``texts_sql``."""
    return f"""
messages AS (
    SELECT model_id, text, {tokens("text")} AS message, row_number() OVER () AS item
    FROM (SELECT DISTINCT * FROM ({texts_sql})) AS texts(text), {models_sql} AS models(model_id)
),
known AS (
    SELECT item, list(vector::DOUBLE[]) AS vectors
    FROM (SELECT item, model_id, unnest(message) AS word FROM messages)
    JOIN word_vectors USING (model_id, word)
    GROUP BY item
),
embedded AS (
    SELECT messages.*, coalesce(len(vectors), 0) AS known_count, coalesce(
        list_transform(
            list_reduce(vectors, lambda a, b: [p[1] + p[2] FOR p IN list_zip(a, b)]),
            lambda total: total / len(message)
        ),
        repeat([0::DOUBLE], 200)
    ) AS features
    FROM messages LEFT JOIN known USING (item)
)"""


def forward_pass(source: str) -> str:
    """Build the ``outputs`` prediction CTE from ``source(item, model_id, features)``."""
    return f"""
shapes AS (
    SELECT model_id, layer, layers[layer] AS m, layers[layer + 1] AS n,
        layer = len(layers) - 1 AS is_output,
        (sum((m + 1) * n) OVER (PARTITION BY model_id ORDER BY layer) - (m + 1) * n)::INT AS skipped
    FROM saved_models, unnest(range(1, len(layers))) AS numbers(layer)
),
numbered_weights AS (
    SELECT model_id, unnest(weights) AS weight, unnest(range(len(weights))) AS place
    FROM saved_models
),
neurons AS (
    SELECT model_id, layer, is_output, (place - skipped) % n AS neuron,
        list(weight ORDER BY place) FILTER (place < skipped + m * n) AS incoming,
        max(weight) FILTER (place >= skipped + m * n) AS bias
    FROM shapes JOIN numbered_weights USING (model_id)
    WHERE place >= skipped AND place < skipped + (m + 1) * n
    GROUP BY ALL
),
activations(item, model_id, layer, is_output, x) AS (
    SELECT item, model_id, 0::BIGINT, false, features FROM {source}
    UNION ALL
    SELECT item, model_id, layer, is_output,
        list(CASE WHEN is_output THEN z ELSE 1 / (1 + exp(-z)) END ORDER BY neuron)
    FROM (
        SELECT a.item, n.model_id, n.layer, n.is_output, n.neuron,
            list_dot_product(a.x, n.incoming) + n.bias AS z
        FROM activations a JOIN neurons n ON n.model_id = a.model_id AND n.layer = a.layer + 1
    )
    GROUP BY item, model_id, layer, is_output
),
outputs AS (
    SELECT item, model_id, (x[2] > x[1])::DOUBLE AS prediction,
        labels[prediction::INT + 1] AS predicted_label,
        1 / (1 + exp(x[list_position(labels, 'ham')] - x[list_position(labels, 'spam')])) AS score,
        1 / (1 + exp(-abs(x[1] - x[2]))) AS confidence
    FROM activations JOIN saved_models USING (model_id)
    WHERE is_output
)"""


def verdicts(texts_sql: str, models_sql: str = LATEST_MODEL) -> str:
    """Build the ``verdicts`` CTE: one prediction per model and distinct non-null text."""
    return f"""{embedded(texts_sql, models_sql)}, {forward_pass("embedded")},
verdicts AS (
    SELECT text, outputs.* EXCLUDE (item), predicted_label = 'spam' AS flagged
    FROM outputs JOIN messages USING (item, model_id)
    WHERE text IS NOT NULL
)"""


SCORED = f"""{DELIVERED}, {verdicts("SELECT value FROM log_lines")},
scored_rows AS (SELECT * FROM delivered JOIN verdicts ON value = text),
scored AS (SELECT * FROM lines JOIN verdicts ON value = text)"""


def predicted(models_sql: str, source: str = "usable") -> str:
    """Build the ``predicted`` CTE: labeled lines from ``source`` with each model's prediction."""
    return f"""{LABELED}, {verdicts(f"SELECT text FROM {source}", models_sql)},
predicted AS (SELECT * FROM {source} JOIN verdicts USING (text))"""


HAN_RUNS = r"""
line_runs AS (
    SELECT line_id, unnest(found) AS han_run, unnest(range(len(found))) AS run_number
    FROM (SELECT line_id, regexp_extract_all(value, '\p{Han}+') AS found FROM corpus_lines)
),
runs AS (
    SELECT han_run, count(*) AS occurrences, length(han_run) AS size, row_number() OVER () AS run
    FROM line_runs GROUP BY han_run
),
tails AS (
    SELECT run, size, start, substr(han_run, start + 1, longest) AS tail
    FROM (SELECT *, unnest(range(size)) AS start FROM runs),
        (SELECT greatest(max(length(word)), 1) AS longest FROM lexicon)
),
pieces AS (
    SELECT run, start, start + width AS stop, left(tail, width) AS word
    FROM (SELECT *, unnest(range(1, length(tail) + 1)) AS width FROM tails)
    WHERE width = 1 OR left(tail, width) IN (SELECT word FROM lexicon)
)"""

FORWARD_MATCHES = f"""{HAN_RUNS},
longest_from AS (
    SELECT run, start, max(stop) AS stop, arg_max(word, stop) AS word
    FROM pieces GROUP BY run, start
),
forward_steps AS (
    SELECT * FROM longest_from WHERE start = 0
    UNION ALL
    SELECT n.* FROM forward_steps s JOIN longest_from n ON n.run = s.run AND n.start = s.stop
),
forward_cuts AS (
    SELECT han_run, words
    FROM runs JOIN (SELECT run, list(word ORDER BY start) AS words FROM forward_steps GROUP BY run)
    USING (run)
)"""

SEGMENTED = rf"""{FORWARD_MATCHES},
parts AS (
    SELECT line_id, unnest(found) AS part, unnest(range(len(found))) AS part_number
    FROM (
        SELECT line_id, regexp_extract_all(
            {halfwidth("value")}, '\p{{Han}}+|\p{{Latin}}+|[0-9]+|[^ \t\r\n]'
        ) AS found
        FROM corpus_lines
    )
),
segmented AS (
    SELECT line_id, coalesce(words, []) AS words
    FROM corpus_lines LEFT JOIN (
        SELECT line_id, flatten(list(coalesce(words, [part]) ORDER BY part_number)) AS words
        FROM parts LEFT JOIN forward_cuts ON part = han_run
        GROUP BY line_id
    ) USING (line_id)
),
content AS (
    SELECT line_id, list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS words
    FROM segmented, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
),
cleaned AS (SELECT line_id, coalesce(array_to_string(words, ' '), '') AS value FROM content)"""
