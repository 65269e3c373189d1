"""Find log patterns that follow one another within a job.

Line pairs are never materialized. A line is its pattern's earliest successor to exactly the lines
in its lookback span, which extends to the previous line of that pattern or to the maximum delay.
Counts and delays are additive over spans, so a burst of any size can be partitioned into tiles
(blocks of the cross product of lines and spans).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from linesift.functions.measures import MICROS_PER_SECOND, period_index
from linesift.functions.text import masked_text
from linesift.operators.lines import drop_duplicate_deliveries, drop_nulls
from linesift.operators.skew import join_skewed
from linesift.session import checkpoint, get_core_count, get_shuffle_partitions

EVENTS_PER_TILE = 20_000

_PERIOD_KEYS = ["job_id", "period"]
_TILE_SUMS_SCHEMA = "job_id bigint, first_pattern string, next_pattern string, lines bigint, delay double"


def find_pattern_sequences(
    lines: DataFrame,
    max_delay_seconds: int = 300,
    min_lines: int = 2,
    moments_per_tile: int = EVENTS_PER_TILE,
) -> DataFrame:
    """Find each ``next_pattern`` following at least ``min_lines`` lines of another ``first_pattern``.

    A line follows another if it is logged strictly later in the same job, by at most
    ``max_delay_seconds``. Returns ``followed_lines``, their ``job_count``, their ``follow_rate``
    among all lines of the first pattern, and the ``mean_delay`` in seconds to the earliest successor.
    """
    pattern = masked_text(F.col("value")).alias("pattern")
    timestamped = drop_nulls(lines, "logged_at").select(
        "line_id", "job_id", "logged_at", pattern
    )
    events = checkpoint(
        drop_duplicate_deliveries(timestamped)
        .groupBy(
            "job_id",
            period_index(F.col("logged_at"), max_delay_seconds).alias("period"),
            "pattern",
            F.unix_micros("logged_at").alias("time"),
        )
        .agg(F.count("*").alias("lines"))
    )
    tile_sums = _group_into_tiles(
        events, _build_spans(events, max_delay_seconds), moments_per_tile
    ).applyInArrow(_aggregate_tile, _TILE_SUMS_SCHEMA)
    followed_lines = F.col("followed_lines")
    pairs = tile_sums.groupBy("first_pattern", "next_pattern").agg(
        F.sum("lines").alias("followed_lines"),
        F.count_distinct("job_id").alias("job_count"),
        F.sum("delay").alias("delay"),
    )
    by_pattern = events.groupBy(F.col("pattern").alias("first_pattern"))
    pattern_totals = by_pattern.agg(F.sum("lines").alias("all_lines"))
    frequent_pairs = pairs.filter(followed_lines >= min_lines)
    return join_skewed(
        frequent_pairs, pattern_totals, ["first_pattern"], "inner"
    ).select(
        *pairs.drop("delay").columns,
        (followed_lines / F.col("all_lines")).alias("follow_rate"),
        (F.col("delay") / followed_lines / MICROS_PER_SECOND).alias("mean_delay"),
    )


def _build_spans(events: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Build each event's lookback span, ``[since, time)``, for its own and the previous period."""
    pattern_window = Window.partitionBy(*_PERIOD_KEYS, "pattern").orderBy("time")
    earliest_time = F.col("time") - max_delay_seconds * MICROS_PER_SECOND
    replicated = events.withColumn(
        "period", F.explode(F.array("period", F.col("period") - 1))
    )
    return replicated.withColumn(
        "since", F.greatest(earliest_time, F.lag("time").over(pattern_window))
    ).drop("lines")


def _group_into_tiles(
    events: DataFrame, spans: DataFrame, moments_per_tile: int
) -> GroupedData:
    """Group rows so that each (event, span) pair within a period occurs in exactly one tile."""
    combined = events.unionByName(spans, allowMissingColumns=True)
    is_event = F.col("lines").isNotNull()
    has_pairs = F.bool_or(is_event) & (F.min("pattern") != F.max("pattern"))
    num_buckets = F.when(has_pairs, F.ceil(F.count("*") / moments_per_tile)).alias(
        "parts"
    )
    grid_sizes = combined.groupBy(*_PERIOD_KEYS).agg(num_buckets).dropna(subset="parts")
    bucket = F.pmod(F.xxhash64("pattern", "time"), "parts")
    other_bucket = F.col("other")
    tiled = (
        join_skewed(combined, grid_sizes, _PERIOD_KEYS, "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "tile",
            F.when(is_event, F.array(bucket, other_bucket)).otherwise(
                F.array(other_bucket, bucket)
            ),
        )
    )
    num_partitions = max(
        get_core_count(combined.sparkSession),
        get_shuffle_partitions(combined.sparkSession),
    )
    return tiled.repartition(num_partitions, *_PERIOD_KEYS, "tile").groupBy(
        *_PERIOD_KEYS, "tile"
    )


def _aggregate_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("time")
    patterns = tile["pattern"].combine_chunks().dictionary_encode()
    pattern_ids = patterns.indices.to_numpy()
    counts = tile["lines"].fill_null(0).to_numpy()
    base_time = tile["time"][0].as_py()
    times = tile["time"].to_numpy() - base_time
    span_pattern_ids = pattern_ids[counts == 0]
    span_ends = times[counts == 0]
    span_bounds = np.array(
        [tile["since"].drop_null().to_numpy() - base_time, span_ends]
    )
    results = [np.zeros((4, 0))]
    for first_id in np.unique(pattern_ids[counts > 0]):
        event_indices = np.flatnonzero((pattern_ids == first_id) & (counts > 0))
        bound_indices = np.searchsorted(times[event_indices], span_bounds)
        line_counts, time_sums = (
            np.diff(
                np.append(0, np.cumsum(values, dtype=np.float64))[bound_indices], axis=0
            )[0]
            for values in (
                counts[event_indices],
                counts[event_indices] * times[event_indices],
            )
        )
        followed_lines = np.bincount(
            span_pattern_ids, line_counts * (span_pattern_ids != first_id)
        )
        delays = np.bincount(span_pattern_ids, line_counts * span_ends - time_sums)
        next_ids = followed_lines.nonzero()[0]
        results.append(
            [
                np.full(len(next_ids), first_id),
                next_ids,
                followed_lines[next_ids],
                delays[next_ids],
            ]
        )
    first_id, next_ids, line_counts, delays = np.hstack(results)
    return pa.table(
        {
            "job_id": pa.repeat(tile["job_id"][0], len(line_counts)),
            "first_pattern": patterns.dictionary.take(first_id.astype(np.int64)),
            "next_pattern": patterns.dictionary.take(next_ids.astype(np.int64)),
            "lines": line_counts.astype(np.int64),
            "delay": delays,
        }
    )
