"""DuckDB reference SQL for the longest-match queries in :mod:`linesift.plans.segmentation`."""

from linesift.plans.shared_sql import FORWARD_MATCHES, SEGMENTED, halfwidth

SEGMENT_WORDS = f"""
WITH RECURSIVE {SEGMENTED} SELECT line_id, words, len(words)::INT AS word_count FROM segmented"""

SEGMENT_AMBIGUITY = f"""
WITH RECURSIVE {FORWARD_MATCHES},
longest_to AS (
    SELECT run, stop, min(start) AS start, arg_min(word, start) AS word
    FROM pieces GROUP BY run, stop
),
backward_steps AS (
    SELECT longest_to.* FROM longest_to JOIN runs USING (run) WHERE stop = size
    UNION ALL
    SELECT n.* FROM backward_steps s JOIN longest_to n ON n.run = s.run AND n.stop = s.start
)
SELECT han_run, occurrences, words AS forward_words, backward_words
FROM runs JOIN forward_cuts USING (han_run)
JOIN (SELECT run, list(word ORDER BY start) AS backward_words FROM backward_steps GROUP BY run)
USING (run)
WHERE words <> backward_words"""

SEGMENT_WORD_COUNTS = f"""
WITH RECURSIVE {SEGMENTED}
SELECT word, count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
    line_count / (SELECT count(*) FROM corpus_lines) AS line_share,
    word IN (SELECT word FROM lexicon) AS in_lexicon
FROM (SELECT line_id, unnest(words) AS word FROM content) GROUP BY word"""

STOPWORD_USAGE = f"""
WITH RECURSIVE {SEGMENTED},
uses AS (
    SELECT used, count(*) AS n FROM (SELECT unnest(words) AS used FROM segmented) GROUP BY used
)
SELECT word, count(*) AS listed_times, coalesce(max(exact.n), 0) AS removed_words,
    coalesce(max(tidy.n), 0) AS removed_if_cleaned
FROM stop_words
LEFT JOIN uses exact ON exact.used = word
LEFT JOIN uses tidy ON tidy.used = trim({halfwidth("word")}, ' ' || chr(9))
GROUP BY word"""

NEW_WORD_CANDIDATES = f"""
WITH RECURSIVE {FORWARD_MATCHES},
singles AS (
    SELECT *, start - row_number() OVER (PARTITION BY run ORDER BY start) AS stretch
    FROM forward_steps WHERE length(word) = 1
),
stretches AS (
    SELECT run, string_agg(word, '' ORDER BY start) AS candidate
    FROM singles GROUP BY run, stretch HAVING count(*) BETWEEN 2 AND 4
)
SELECT candidate, count(*) AS occurrences, count(DISTINCT line_id) AS line_count
FROM stretches JOIN runs USING (run) JOIN line_runs USING (han_run)
GROUP BY candidate HAVING count(*) >= 3"""
