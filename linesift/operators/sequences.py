"""Sequence analysis of flagged lines: consecutive runs, context lines and incidents.

One job can hold a third of all lines, so no window here spans all of a job's lines. Each job is
split into chunks that are processed in parallel, and a second window merges only the boundary rows.
"""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linesift.functions.measures import MICROS_PER_SECOND, period_index
from linesift.operators.lines import drop_duplicate_deliveries
from linesift.session import get_shuffle_partitions

_CHUNKS_PER_PARTITION = 4


def compute_chunk_bounds(lines: DataFrame) -> list[float]:
    """Return ``line_id`` bounds that split the lines into a few equal chunks per shuffle partition.

    The bounds are quantiles, so both chunk size and chunk count are bounded regardless of how the
    ids are distributed. Only the id column is read.
    """
    num_chunks = _CHUNKS_PER_PARTITION * get_shuffle_partitions(lines.sparkSession)
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    return lines.approxQuantile(
        "line_id", probabilities, relativeError=0.5 / num_chunks
    )


def _assign_chunks(lines: DataFrame, bounds: list[float]) -> DataFrame:
    splits = sorted({-inf, 0.0, *bounds, inf})
    bucketizer = Bucketizer(splits=splits, inputCol="line_id", outputCol="chunk")
    return bucketizer.transform(drop_duplicate_deliveries(lines))


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("job_id", "chunk").orderBy("line_id")


def _group_boundary_rows(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Move the boundary rows of a job's chunks into one extra chunk, where they are adjacent."""
    return df.withColumn("chunk", F.when(is_boundary, -1).otherwise(F.col("chunk")))


def find_flagged_runs(scored: DataFrame, bounds: list[float]) -> DataFrame:
    """Find each job's maximal runs of flagged lines that are consecutive in ``line_id`` order.

    This is a gaps-and-islands query in which a ``stretch`` is an unflagged line plus the flagged
    lines that follow it. Only a chunk's first stretch can lack that start line, in which case it
    continues the last stretch of the previous chunk.
    """
    flagged = F.col("flagged")
    line_id = F.col("line_id")
    partial_runs = (
        _assign_chunks(scored.select("job_id", "line_id", "flagged", "score"), bounds)
        .withColumn("stretch", F.count(F.when(~flagged, 1)).over(_chunk_window()))
        .withColumn("is_last", F.lead(line_id).over(_chunk_window()).isNull())
        .groupBy("job_id", "chunk", "stretch")
        .agg(
            F.min(line_id).alias("line_id"),
            F.min(F.when(flagged, line_id)).alias("first_line_id"),
            F.max(F.when(flagged, line_id)).alias("last_line_id"),
            F.count_if(flagged).alias("line_count"),
            F.max(F.when(flagged, F.col("score"))).alias("peak_score"),
            F.max("is_last").alias("is_last"),
        )
    )
    is_run_start = F.col("stretch") > 0
    has_flags = F.col("line_count") > 0
    return (
        _group_boundary_rows(
            partial_runs.filter(has_flags | F.col("is_last")),
            ~is_run_start | F.col("is_last"),
        )
        .withColumn("run", F.count(F.when(is_run_start, 1)).over(_chunk_window()))
        .filter(has_flags)
        .groupBy("job_id", "chunk", "run")
        .agg(
            F.min("first_line_id").alias("first_line_id"),
            F.max("last_line_id").alias("last_line_id"),
            F.sum("line_count").alias("line_count"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("chunk", "run")
    )


def get_flagged_with_context(
    scored: DataFrame, bounds: list[float], context_size: int = 2
) -> DataFrame:
    """Return each flagged line with up to ``context_size`` lines before and after it in its job.

    A line with incomplete context in its own chunk is a boundary row, as are the lines it lacks.
    """

    def collect_context(offsets: range) -> Column:
        values = [F.lead("value", offset).over(_chunk_window()) for offset in offsets]
        return F.array_compact(F.array(*values))

    offsets_by_col = {
        "lines_before": range(-context_size, 0),
        "lines_after": range(1, context_size + 1),
    }
    is_boundary = (F.size("lines_before") < context_size) | (
        F.size("lines_after") < context_size
    )
    with_chunk_context = (
        _assign_chunks(scored.select("line_id", "job_id", "value", "flagged"), bounds)
        .withColumns(
            {
                column: collect_context(offsets)
                for column, offsets in offsets_by_col.items()
            }
        )
        .filter(F.col("flagged") | is_boundary)
    )
    full_context_cols = {
        column: F.when(
            F.size(column) < context_size, collect_context(offsets)
        ).otherwise(F.col(column))
        for column, offsets in offsets_by_col.items()
    }
    with_full_context = _group_boundary_rows(
        with_chunk_context, is_boundary
    ).withColumns(full_context_cols)
    return with_full_context.filter("flagged").select(
        "line_id", "job_id", "value", *offsets_by_col
    )


def _combine_spans(spans: DataFrame, group_key: Column | str) -> DataFrame:
    combined = spans.groupBy("job_id", group_key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("flagged_lines").alias("flagged_lines"),
        F.max("peak_score").alias("peak_score"),
    )
    return combined.select(
        "job_id", "started_at", "ended_at", "flagged_lines", "peak_score"
    )


def build_incident_fragments(flagged: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each job's flagged lines into tumbling windows of ``gap_seconds``.

    Lines in the same window always belong to the same incident. The number of rows a job passes to
    :func:`merge_incidents` is therefore bounded by its time range, regardless of its line count.
    """
    spans = flagged.select(
        "job_id",
        F.col("logged_at").alias("started_at"),
        F.col("logged_at").alias("ended_at"),
        F.lit(1).alias("flagged_lines"),
        F.col("score").alias("peak_score"),
    )
    return _combine_spans(spans, period_index(F.col("started_at"), gap_seconds))


def merge_incidents(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each job's fragments or incidents that are at most ``gap_seconds`` apart."""
    job_window = Window.partitionBy("job_id").orderBy("started_at", "ended_at")
    preceding_window = job_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.max("ended_at").over(preceding_window)
    )
    with_start_flags = spans.withColumn(
        "is_new", gap_micros > gap_seconds * MICROS_PER_SECOND
    )
    with_incident_ids = with_start_flags.withColumn(
        "incident", F.count(F.when(F.col("is_new"), 1)).over(job_window)
    )
    return _combine_spans(with_incident_ids, "incident")
