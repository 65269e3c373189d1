"""Token statistics: corpus vocabulary counts and out-of-vocabulary (OOV) metrics.

Inputs must have a ``message`` column. Token counts are heavily skewed, so they are partially
aggregated in each task before any shuffle, and token tables are joined only after aggregation.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.functions.measures import total, utc_day
from linesift.model import ABNORMAL
from linesift.operators.skew import join_skewed, add_global_row_number, top_k_per_group
from linesift.operators.stopwords import remove_words
from linesift.session import checkpoint

# These limits cap the broadcast list of common tokens at about 13 MB.
_COMMON_TOKENS = 50_000
_COMMON_TOKEN_BYTES = 256

_SKETCH_MERGE_GROUPS = 1024


def _explode_tokens_by_day(lines: DataFrame, *columns: str) -> DataFrame:
    with_day = lines.withColumn("log_day", utc_day(F.col("logged_at")))
    return with_day.select("log_day", *columns, F.explode("message").alias("token"))


def count_words(lines: DataFrame, column: str = "message") -> DataFrame:
    """Return ``occurrences`` and ``line_count`` for each ``word`` in the array ``column``.

    Each array is concatenated with its distinct words, so both counts need only one aggregation.
    """
    is_occurrence = F.col("position") < F.col("length")
    exploded = lines.select(F.size(column).alias("length"), column).select(
        "length",
        F.posexplode(F.concat(column, F.array_distinct(column))).alias(
            "position", "word"
        ),
    )
    return exploded.groupBy("word").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("line_count"),
    )


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Add ``word_index`` to :func:`count_words`, by descending occurrences, then by code point."""
    return add_global_row_number(
        count_words(lines), [F.desc("occurrences"), F.asc("word")], "word_index"
    )


def size_by_min_count(
    lines: DataFrame, min_counts: Sequence[int], vector_size: int
) -> DataFrame:
    """Report vocabulary size, vector bytes, token coverage and affected lines per minimum count."""
    occurrences = F.col("occurrences")
    tokens = lines.select("line_id", F.explode("message").alias("token"))
    counts = checkpoint(tokens.groupBy("token").agg(F.count("*").alias("occurrences")))
    is_rare = occurrences < max(min_counts)
    # Only rare tokens matter. Filtering out the most frequent first avoids most of the shuffle.
    common = counts.filter(~is_rare & (F.octet_length("token") <= _COMMON_TOKEN_BYTES))
    most_common = (
        common.orderBy(occurrences.desc()).limit(_COMMON_TOKENS).select("token")
    )
    remaining_tokens = tokens.join(F.broadcast(most_common), "token", "left_anti")
    rarest_per_line = (
        join_skewed(remaining_tokens, counts.filter(is_rare), ["token"], "inner")
        .groupBy("line_id")
        .agg(F.min(occurrences).alias("rarest"))
    )

    def build_report(min_count: int) -> Column:
        meets_min_count = occurrences >= min_count
        coverage = F.try_divide(
            total(F.when(meets_min_count, occurrences)), F.sum(occurrences)
        )
        return F.struct(
            F.lit(min_count).alias("min_count"),
            F.count_if(meets_min_count).alias("word_count"),
            (F.count_if(meets_min_count) * (4 * vector_size)).alias("vector_bytes"),
            coverage.alias("covered_share"),
            F.count_if(F.col("rarest") < min_count).alias("affected_lines"),
        )

    words_and_lines = counts.unionByName(rarest_per_line, allowMissingColumns=True)
    reports = words_and_lines.agg(
        F.array(*map(build_report, min_counts)).alias("reports")
    )
    return reports.select(F.inline("reports"))


def compute_token_odds_ratios(lines: DataFrame, min_lines: int = 10) -> DataFrame:
    """Return each token's abnormal and normal line counts and its smoothed odds ratio."""
    is_abnormal = F.col("label") == ABNORMAL
    label_counts = [
        F.count_if(is_abnormal).alias("spam_lines"),
        F.count_if(~is_abnormal).alias("ham_lines"),
    ]
    spam = F.col("spam_lines")
    ham = F.col("ham_lines")
    other_spam = F.col("all.spam_lines") - spam
    other_ham = F.col("all.ham_lines") - ham
    odds_ratio = (spam + 0.5) * (other_ham + 0.5) / ((ham + 0.5) * (other_spam + 0.5))
    return (
        lines.select("label", F.explode(F.array_distinct("message")).alias("token"))
        .groupBy("token")
        .agg(*label_counts)
        .filter(spam + ham >= min_lines)
        .withColumn("all", lines.agg(F.struct(*label_counts)).scalar())
        .select("token", spam, ham, odds_ratio.alias("odds_ratio"))
    )


def unknown_tokens(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add an ``unknown`` column with the ``message`` tokens missing from ``vocabulary.word``."""
    return remove_words(
        lines.withColumn("unknown", F.col("message")), "unknown", vocabulary
    )


def unknown_rate_by_job(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each job's OOV token counts, OOV rate and number of lines with no known token."""
    per_line = unknown_tokens(lines, vocabulary).select(
        "job_id",
        F.size("message").alias("length"),
        (F.size("message") == F.size("unknown")).alias("is_blind"),
        "unknown",
    )
    # A line explodes to one row per OOV token, or one row if it has none. Count it on the first.
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    token_count = total(F.when(is_first_row, F.col("length")))
    return (
        per_line.select("*", F.posexplode_outer("unknown").alias("position", "token"))
        .groupBy("job_id")
        .agg(
            F.count_if(is_first_row).alias("line_count"),
            token_count.alias("token_count"),
            F.count("token").alias("unknown_tokens"),
            F.count_distinct("token").alias("distinct_unknown"),
            F.try_divide(F.count("token"), token_count).alias("unknown_share"),
            F.count_if(is_first_row & F.col("is_blind")).alias("blind_lines"),
        )
    )


def top_unknown_by_day(
    lines: DataFrame, vocabulary: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent OOV tokens per UTC day, with their distinct job counts."""
    oov_tokens = _explode_tokens_by_day(
        remove_words(lines, "message", vocabulary), "job_id"
    )
    counts = oov_tokens.groupBy("log_day", "token").agg(
        F.count("*").alias("occurrences"), F.count_distinct("job_id").alias("job_count")
    )
    top_tokens = top_k_per_group(
        counts, ["log_day"], [F.desc("occurrences"), F.asc("token")], k
    )
    return top_tokens.select("log_day", "place", "token", "occurrences", "job_count")


def drift_by_day(lines: DataFrame, training_lines: DataFrame) -> DataFrame:
    """Compute each UTC day's total variation distance from the training token distribution."""
    daily_counts = checkpoint(
        _explode_tokens_by_day(lines)
        .groupBy("log_day", "token")
        .agg(F.count("*").alias("logged"))
    )
    daily_totals = daily_counts.groupBy("log_day").agg(
        F.sum("logged").alias("token_count")
    )
    baseline = (
        training_lines.select(F.explode("message").alias("token"))
        .groupBy("token")
        .count()
    )
    baseline_total = training_lines.agg(F.sum(F.size("message"))).scalar()
    expected = baseline.select(
        "token", (F.col("count") / baseline_total).alias("expected")
    )

    observed = F.col("logged") / F.col("token_count")
    overlap = F.sum(F.least(observed, F.coalesce("expected", F.lit(0.0))))
    # The totals are safe to broadcast: one row per calendar day, regardless of log volume.
    return (
        daily_counts.join(F.broadcast(daily_totals), "log_day")
        .join(expected, "token", "left")
        .groupBy("log_day", "token_count")
        .agg(
            total(F.when(F.col("expected").isNull(), F.col("logged"))).alias(
                "unseen_tokens"
            ),
            F.greatest(1 - overlap, F.lit(0.0)).alias("drift"),
        )
    )


def _merge_group() -> Column:
    """Return the key for a two-stage merge, so no single task merges every partition's sketch."""
    return (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")


def estimate_growth_by_day(lines: DataFrame) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct tokens, with a standard error of about 0.6%.

    Only HyperLogLog sketches are shuffled, and the window runs over one sketch per calendar day.
    """
    # Hash the tokens first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("token"), lgConfigK=15)
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("log_day"))
    return (
        _explode_tokens_by_day(lines)
        .groupBy("log_day", _merge_group())
        .agg(sketch.alias("sketch"))
        .groupBy("log_day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "log_day",
            F.hll_sketch_estimate("sketch").alias("day_words"),
            F.hll_sketch_estimate(cumulative_sketch).alias("total_words"),
        )
    )


def estimate_frequent_tokens(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every token with at least ``min_share`` of all occurrences, and none below half that.

    Each task keeps a fixed-size frequent-items sketch. Its error is at most 3.5 divided by its
    capacity, which is chosen to keep the error under a quarter of ``min_share``.
    """
    capacity = ceil(16 / min_share)
    k = ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(token, {capacity})")
    top_tokens = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    )
    return (
        lines.select(F.explode("message").alias("token"))
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("tokens"))
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(top_tokens.alias("top"), F.sum("tokens").alias("total_tokens"))
        .select(F.inline("top").alias("token", "estimated_count"), "total_tokens")
        .filter(F.col("estimated_count") >= F.col("total_tokens") * (0.75 * min_share))
    )
