"""Preprocess raw lines for training and scoring.

Raw lines are in the ``value`` column. Labeled lines have the format ``label<TAB>text``, unquoted.
Models read the ``message`` column, an array of the line's tokens. Other columns pass through.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from linesift.functions.measures import hash_bucket
from linesift.functions.text import tokens
from linesift.model import LABELS, NORMAL, TrainingConfig
from linesift.operators.skew import repeat_rows

PREVIEW_ROWS = 30


def tokenize(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add a ``message`` column with the space-separated tokens of ``text_col``."""
    return lines.withColumn("message", tokens(F.col(text_col)))


def get_tokens(lines: DataFrame, column: str) -> Column:
    """Return ``column`` as a token array, tokenizing it if it is a string column."""
    is_string = isinstance(lines.schema[column].dataType, StringType)
    return tokens(F.col(column)) if is_string else F.col(column)


def pack_messages(lines: DataFrame) -> DataFrame:
    """Move the tokens in ``message`` into a single ``packed`` string to reduce shuffle size.

    Arrays that would not round-trip through joining and splitting on spaces stay in ``message``.
    """
    tokens_df = lines.withColumn("message", get_tokens(lines, "message"))
    tokens_df = tokens_df.withColumn("packed", F.array_join("message", " "))
    is_lossless = F.split("packed", " ") == F.col("message")
    packed_df = tokens_df.withColumn("packed", F.when(is_lossless, F.col("packed")))
    fallback_tokens = F.when(F.col("packed").isNull(), F.col("message")).otherwise(
        F.array()
    )
    return packed_df.withColumn("message", fallback_tokens)


def unpack_messages(lines: pa.Table) -> pa.Table:
    """Reverse :func:`pack_messages` on an Arrow table inside a task."""
    split_tokens = pc.split_pattern(lines["packed"], " ")
    messages = pc.coalesce(split_tokens, lines["message"].cast(split_tokens.type))
    return lines.drop_columns(["packed", "message"]).append_column("message", messages)


def drop_nulls(lines: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that allow predicate pushdown."""
    for column in columns:
        lines = lines.filter(F.col(column).isNotNull())
    return lines


def drop_duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``, assuming that rows with the same id are identical.

    Select the required columns first, so that only those are shuffled. The deduplication key
    includes every column except doubles (computed values), which lets Spark use a hash aggregate
    and drop duplicates before the shuffle.
    """
    key_cols = [field.name for field in lines.schema if field.dataType != DoubleType()]
    return lines.dropDuplicates(key_cols)


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Add a deterministic ``line_id`` that is independent of row order and file layout.

    Duplicate lines get distinct ids, so a split by id assigns each of them independently.
    """
    expanded_df = repeat_rows(lines.groupBy(*lines.columns).count(), "count")
    return expanded_df.select(
        F.xxhash64(*expanded_df.columns).alias("line_id"), *lines.columns
    )


def is_well_formed(value: Column) -> Column:
    """Check whether a labeled line has at least two fields, ignoring trailing empty fields."""
    return value.isNotNull() & F.rtrim(value, F.lit("\t")).contains("\t")


def _label(value: Column) -> Column:
    return F.substring_index(value, "\t", 1)


def parse_labeled(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with ``label``, ``text`` and ``message``, dropping malformed lines."""
    value = F.col("value")
    fields = {
        "label": _label(value),
        "text": F.split_part(value, F.lit("\t"), F.lit(2)),
    }
    return tokenize(
        lines.filter(is_well_formed(value)).withColumns(fields).drop("value"), "text"
    )


def _is_allowed_label(label: Column, labels: Sequence[str] | None) -> Column:
    return F.lit(True) if labels is None else label.isin(*labels)


def parse_valid_lines(
    lines: DataFrame, labels: Sequence[str] | None = LABELS
) -> DataFrame:
    """Parse lines with :func:`parse_labeled` and filter to ``labels``. None allows any label."""
    return parse_labeled(lines).filter(_is_allowed_label(F.col("label"), labels))


def find_invalid_lines(
    lines: DataFrame, labels: Sequence[str] | None = LABELS
) -> DataFrame:
    """Return the lines :func:`parse_valid_lines` rejects, with the first applicable ``reason``."""
    value = F.col("value")
    reason = (
        F.when(value.isNull(), "null_line")
        .when(value == "", "empty_line")
        .when(~value.contains("\t"), "no_tab")
        .when(~is_well_formed(value), "no_text")
        .when(~_is_allowed_label(_label(value), labels), "unknown_label")
    )
    return drop_nulls(lines.withColumn("reason", reason), "reason")


def project_messages(lines: DataFrame, default_label: str = NORMAL) -> DataFrame:
    """Convert unlabeled lines to the labeled schema: ``message`` and a constant ``label``."""
    return tokenize(lines.withColumn("label", F.lit(default_label))).drop("value")


def assign_split(
    lines: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Add ``split_bucket`` (0 to 99) and ``split_name`` (train or test) by hashing ``line_id``."""
    is_test = F.col("split_bucket") >= 100 - config.test_percent
    bucketed_df = lines.withColumn(
        "split_bucket", hash_bucket(F.col("line_id"), 100, config.seed)
    )
    return bucketed_df.withColumn(
        "split_name", F.when(is_test, "test").otherwise("train")
    )


def split_train_test(
    lines: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[DataFrame, DataFrame]:
    """Deterministically split all lines into disjoint training and test sets."""
    split_df = assign_split(lines, config)
    is_test = F.col("split_name") == "test"
    return (
        split_df.filter(~is_test).select(*lines.columns),
        split_df.filter(is_test).select(*lines.columns),
    )


def first_lines(lines: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``limit`` lines with the smallest ``line_id``, to preview a large input.

    The first scan reads only ids and keeps the smallest in each partition. The second scan fetches
    the text and can skip nearly every row group.
    """

    def find_smallest_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        smallest_ids = np.array([], np.int64)
        for batch in batches:
            smallest_ids = np.union1d(smallest_ids, batch["line_id"])[:limit]
        yield pa.record_batch([smallest_ids], ["line_id"])

    ids_df = lines.select("line_id").mapInArrow(find_smallest_ids, "line_id bigint")
    max_id = (
        ids_df.distinct()
        .orderBy("line_id")
        .limit(limit)
        .agg(F.max("line_id"))
        .first()[0]
    )
    return drop_duplicate_deliveries(lines.filter(F.col("line_id") <= F.lit(max_id)))
