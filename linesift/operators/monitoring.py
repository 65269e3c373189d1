"""Aggregate metrics for scored log lines by job and by hour.

``scored_df`` is the output of :meth:`linesift.operators.scoring.Scorer.score`. Lines are scored
map-side and deduplicated afterwards, so only a few numeric values per line are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.functions.measures import SECONDS_PER_HOUR, period_index, total
from linesift.operators.lines import drop_duplicate_deliveries


def flag_rate_by_job(lines: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Return each job's flag rate and counts of rows, distinct lines, null lines and flags.

    ``flagged_df`` is the subset of ``lines`` that a model predicts as abnormal. Flags are counted
    both by line and by distinct text.
    """
    deliveries_df = lines.groupBy(
        "job_id", "line_id", F.isnull("value").alias("is_null")
    ).count()
    job_counts_df = deliveries_df.groupBy("job_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("line_count"),
        F.count_if("is_null").alias("null_lines"),
    )
    flag_counts_df = (
        drop_duplicate_deliveries(flagged_df.select("job_id", "line_id", "value"))
        .groupBy("job_id")
        .agg(
            F.count("*").alias("flagged_lines"),
            F.count_distinct("value").alias("flagged_texts"),
        )
    )
    flag_rate = F.try_divide("flagged_lines", F.col("line_count") - F.col("null_lines"))
    return (
        job_counts_df.join(flag_counts_df, "job_id", "left")
        .fillna(0)
        .withColumn("flag_rate", flag_rate)
    )


def flag_rate_spikes(
    scored_df: DataFrame,
    lookback_hours: int = 24,
    spike_factor: int = 3,
    min_flagged: int = 5,
) -> DataFrame:
    """Mark each UTC hour whose flag rate exceeds ``spike_factor`` times the lookback period's.

    Each hour's counts are exploded into the following hours, which avoids a global window.
    """
    hour = period_index(F.col("logged_at"), SECONDS_PER_HOUR).alias("hour")
    hourly_df = (
        drop_duplicate_deliveries(scored_df.select("line_id", hour, "flagged"))
        .groupBy("hour")
        .agg(F.count("*").alias("lines"), F.count_if("flagged").alias("flags"))
    )
    is_current_hour = F.col("hours_later") == 0

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    is_spike = (F.col("flagged_lines") >= min_flagged) & (
        to_decimal("flagged_lines") * to_decimal("prior_lines")
        > to_decimal("prior_flagged") * to_decimal("line_count") * spike_factor
    )
    hour_start = F.timestamp_seconds(
        (F.col("hour") + F.col("hours_later")) * SECONDS_PER_HOUR
    )
    return (
        hourly_df.withColumn(
            "hours_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_hours)))
        )
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            total(F.when(is_current_hour, F.col("lines"))).alias("line_count"),
            total(F.when(is_current_hour, F.col("flags"))).alias("flagged_lines"),
            total(F.when(~is_current_hour, F.col("lines"))).alias("prior_lines"),
            total(F.when(~is_current_hour, F.col("flags"))).alias("prior_flagged"),
        )
        .filter(F.col("hour_start").isNotNull() & (F.col("line_count") > 0))
        .withColumn("is_spike", is_spike)
    )


def estimate_score_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate score ``percentiles`` per job using mergeable sketches, within 0.1% rank error."""
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        drop_duplicate_deliveries(scored_df.select("job_id", "line_id", "score"))
        .groupBy("job_id")
        .agg(F.count("*").alias("line_count"), quantiles.alias("quantiles"))
        .select(
            "job_id",
            "line_count",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "score"
            ),
        )
        .select("job_id", "pct", "line_count", "score")
    )
