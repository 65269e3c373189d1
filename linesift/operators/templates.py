"""Group log lines into patterns and templates, so each type of fault is reviewed only once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.functions.text import WILDCARD, join_tokens, masked_text, to_halfwidth
from linesift.operators.lines import drop_duplicate_deliveries
from linesift.operators.skew import join_skewed
from linesift.session import checkpoint

_HAN_RUN_OR_ADJACENT_PUNCTUATION = r"\p{IsHan}++|(?<=\p{IsHan})\p{P}|\p{P}(?=\p{IsHan})"
_HAN_CHARACTERS_PER_WORD = 2
_MIN_SUPPORT_TO_SPLIT = 3


def summarize_patterns(lines: DataFrame) -> DataFrame:
    """Return counts, time range and an example per pattern (text with digit-bearing tokens masked)."""
    pattern = masked_text(F.col("value")).alias("pattern")
    return (
        drop_duplicate_deliveries(
            lines.select("line_id", "job_id", "logged_at", pattern)
        )
        .groupBy("pattern")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("job_id").alias("job_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min("line_id").alias("example_id"),
        )
    )


def mine_templates(lines: DataFrame) -> DataFrame:
    """Extract each line's ``template`` and the ``parameters`` that fill the template's wildcards.

    Text is normalized to half-width, and each Han run becomes a separate token. Distinct patterns
    are first grouped by layout: token count, punctuation and positions of numbers. A group whose
    members share fewer than half of their words is split on the most frequent word that they do
    not all share, until no group can be split. A template keeps only a group's constant tokens, so
    names and other variable words are masked even though they contain no digits.

    Groups exist only as aggregation keys. No task materializes a group or compares two patterns.
    """
    text = F.regexp_replace(
        to_halfwidth(F.col("value")), _HAN_RUN_OR_ADJACENT_PUNCTUATION, " $0 "
    )
    pattern = masked_text(text)
    distinct_lines = drop_duplicate_deliveries(
        lines.select("line_id", "job_id", "value")
    )
    with_pattern_ids = checkpoint(
        distinct_lines.withColumn("pattern_id", F.md5(pattern))
    )

    layout = F.regexp_replace("pattern", r"[\p{L}\p{M}_]++", "")
    patterns = (
        with_pattern_ids.select("pattern_id", pattern.alias("pattern"))
        .distinct()
        .select(
            "pattern_id",
            F.md5(layout).alias("group"),
            F.split("pattern", " ").alias("tokens"),
        )
    )
    templates = _refine_groups(checkpoint(patterns))

    tokens = F.array_remove(F.split(text, " "), "")
    parameters = F.filter(tokens, lambda _, index: F.get("slots", index) == WILDCARD)
    return join_skewed(with_pattern_ids, templates, ["pattern_id"], "inner").select(
        "line_id",
        "job_id",
        join_tokens(F.col("slots")).alias("template"),
        parameters.alias("parameters"),
    )


def _refine_groups(patterns: DataFrame) -> DataFrame:
    """Split groups until convergence and return each pattern's template tokens as ``slots``.

    Each iteration recounts support only for the groups that were just split.
    """
    converged_dfs, was_split = [], F.col("was_split")
    while True:
        with_anchors = checkpoint(
            _count_support(patterns).withColumn("anchor", _choose_split_token())
        )
        split_groups = with_anchors.dropna(subset="anchor").select(
            "group", F.lit(True).alias("was_split")
        )
        if split_groups.isEmpty():
            all_patterns = reduce(DataFrame.unionByName, converged_dfs, with_anchors)
            return all_patterns.select(
                "pattern_id", _build_template_tokens().alias("slots")
            )
        with_split_flags = join_skewed(
            with_anchors, split_groups.distinct(), ["group"], "left"
        )
        converged_dfs.append(
            with_split_flags.filter(was_split.isNull()).drop(was_split)
        )
        subgroup_key = F.md5(F.concat_ws(" ", "group", "anchor")).alias("group")
        tokens = F.col("cells.token").alias("tokens")
        patterns = with_split_flags.filter(was_split).select(
            "pattern_id", subgroup_key, tokens
        )


def _count_support(patterns: DataFrame) -> DataFrame:
    """Compute each pattern's ``group_size`` and ``cells``: its tokens with their in-group support.

    An empty sentinel token is prepended to every pattern, so that its support is the group size.
    """
    keys = ["group", "place", "token"]
    exploded_tokens = F.posexplode(F.array_prepend("tokens", "")).alias(
        "place", "token"
    )
    cells = patterns.select("pattern_id", "group", exploded_tokens)
    support = cells.groupBy(*keys).agg(F.count("*").alias("support"))
    cell = F.when(F.col("place") > 0, F.struct("place", "token", "support"))
    sorted_cells = F.sort_array(F.collect_list(cell))
    return (
        join_skewed(cells, support, keys, "inner")
        .groupBy("pattern_id", "group")
        .agg(F.max("support").alias("group_size"), sorted_cells.alias("cells"))
    )


def _is_constant_token(cell: Column) -> Column:
    return cell.support == F.col("group_size")


def _words() -> Column:
    return F.filter("cells", lambda cell: cell.token != WILDCARD)


def _estimate_word_count(cell: Column) -> Column:
    han_word_count = F.ceil(F.length(cell.token) / _HAN_CHARACTERS_PER_WORD)
    return F.when(cell.token.rlike(r"^\p{IsHan}"), han_word_count).otherwise(1)


def _choose_split_token() -> Column:
    """Return a pattern's split key, or null if at least half its words are constant or none qualify.

    Patterns that differ only in rare words stay grouped, since those words are parameter values.
    """

    def count_words(cells: Column) -> Column:
        return F.aggregate(
            cells,
            F.lit(0).cast("bigint"),
            lambda acc, cell: acc + _estimate_word_count(cell),
        )

    variable_cells = F.filter(_words(), lambda cell: ~_is_constant_token(cell))
    candidates = F.filter(
        variable_cells, lambda cell: cell.support >= _MIN_SUPPORT_TO_SPLIT
    )
    sort_keys = F.transform(
        candidates, lambda cell: F.struct(cell.support, -cell.place, cell.token)
    )
    return F.when(
        2 * count_words(variable_cells) > count_words(_words()),
        F.to_json(F.array_max(sort_keys)),
    )


def _build_template_tokens() -> Column:
    """Return the group's template tokens, or the pattern's own if no word is constant."""
    template_tokens = F.transform(
        "cells", lambda c: F.when(_is_constant_token(c), c.token).otherwise(WILDCARD)
    )
    return F.when(F.exists(_words(), _is_constant_token), template_tokens).otherwise(
        F.col("cells.token")
    )
