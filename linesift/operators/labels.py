"""Encode labels as class indices for the network, and decode its predictions back to labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.model import LABELS
from linesift.operators.skew import add_global_row_number

MAX_LABELS = 100_000


def _label_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("label").agg(F.count("*").alias("line_count"))


def _sort_by_count_desc(counts: dict[str, int]) -> tuple[str, ...]:
    return tuple(sorted(counts, key=lambda label: (-counts[label], label)))


def _to_array_literal(labels: Sequence[str]) -> Column:
    return F.lit(list(labels)).cast("array<string>")


def index_labels(lines: DataFrame) -> DataFrame:
    """Return each label with its ``line_count`` and ``indexed_label`` (0.0 for the most frequent).

    Ties are broken by code point order. Dirty input can have unbounded label cardinality, so
    labels are not collected to the driver.
    """
    sort_keys = [F.desc("line_count"), F.asc("label")]
    indexed_df = add_global_row_number(_label_counts(lines), sort_keys, "indexed_label")
    return indexed_df.withColumn("indexed_label", F.col("indexed_label").cast("double"))


def count_labels(
    lines: DataFrame, labels: Sequence[str] | None = LABELS
) -> dict[str, int]:
    """Count the lines for each of ``labels``, most frequent first, including zero counts.

    If ``labels`` is None, count every label found. Finding more than ``MAX_LABELS`` raises an
    error, as it indicates that the first field of the lines is not a label.
    """
    filtered_df = (
        lines if labels is None else lines.filter(F.col("label").isin(*labels))
    )
    count_rows = _label_counts(filtered_df).limit(MAX_LABELS + 1).collect()
    if len(count_rows) > MAX_LABELS:
        raise ValueError(f"The lines have more than {MAX_LABELS} different labels")
    counts = dict.fromkeys(labels or (), 0) | dict(count_rows)
    return {label: counts[label] for label in _sort_by_count_desc(counts)}


def order_labels(lines: DataFrame, labels: Sequence[str] = LABELS) -> tuple[str, ...]:
    """Sort ``labels`` by descending frequency in ``lines``, including those that never occur."""
    return tuple(count_labels(lines, labels))


def find_common_labels(lines: DataFrame, min_percent: int = 1) -> tuple[str, ...]:
    """Return labels on at least ``min_percent`` of the lines, most frequent first (100 at most)."""
    if min_percent < 1:
        raise ValueError("min_percent must be at least 1")
    counts_df = _label_counts(lines)
    total_lines = counts_df.agg(F.sum("line_count")).scalar()
    common_df = counts_df.filter(F.col("line_count") * 100 >= total_lines * min_percent)
    return _sort_by_count_desc(dict(common_df.collect()))


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``labels`` as a double, or null if not found."""
    position = F.array_position(_to_array_literal(labels), label)
    return F.when(position > 0, position - 1).cast("double")


def decode_label(prediction: Column, labels: Sequence[str]) -> Column:
    """Return the label at index ``prediction`` in ``labels``."""
    return F.get(_to_array_literal(labels), prediction.cast("int"))
