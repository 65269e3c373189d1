"""Read and write UTF-8 text files with one record per line."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.model import LABELS
from linesift.operators.lines import find_invalid_lines, parse_labeled
from linesift.sources.folders import Folder, limit_listing_parallelism
from linesift.sources.job_files import BYTE_ORDER_MARK, write_job_files

_IDS_PER_PARTITION = 2**33


class InvalidTrainingLine(ValueError):
    """Raised when a training file contains an invalid line."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line, including blank lines, into the ``value`` column."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one line per row, with nulls as blank lines. Fails if ``path`` exists."""
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend an extra one when
    # the first line's own text starts with a BOM.
    line = F.col(column)
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = F.when(
        is_first_row & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    escaped_df = lines.select(F.concat_ws("", bom_prefix, line))
    escaped_df.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed ``label<TAB>text`` lines into ``label``, ``text`` and ``message`` columns.

    Quotes are ordinary text in these files and often unbalanced, so the CSV reader is not used.
    """
    return parse_labeled(read_lines(spark, path))


def require_valid_lines(
    lines: DataFrame, labels: Sequence[str] | None = LABELS
) -> None:
    """Raise :class:`InvalidTrainingLine` if any raw labeled line is invalid for training."""
    invalid_row = find_invalid_lines(lines, labels).first()
    if invalid_row is not None:
        raise InvalidTrainingLine(
            f"Cannot train on the line {invalid_row.value!r}: {invalid_row.reason}"
        )


def quarantine_invalid_lines(
    lines: DataFrame, path: str, labels: Sequence[str] | None = LABELS
) -> DataFrame:
    """Write invalid raw labeled lines to ``path`` and return them with their rejection reasons."""
    invalid_df = find_invalid_lines(lines, labels)
    invalid_df.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.schema(invalid_df.schema).parquet(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct lines into the ``word`` column without trimming whitespace."""
    return read_lines(spark, path).select(F.col("value").alias("word")).distinct()


def read_job_inputs(
    spark: SparkSession, inputs: Sequence[tuple[str, int]]
) -> DataFrame:
    """Read the lines of each ``(path, job_id)`` input into ``job_id`` and ``value`` columns."""
    job_dfs = [
        read_lines(spark, path).select(
            F.lit(job_id).cast("bigint").alias("job_id"), "value"
        )
        for path, job_id in inputs
    ]
    return reduce(DataFrame.union, job_dfs)


def read_job_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``job_id`` and ``value`` of every line under ``root/job_id=N`` in a single scan."""
    with limit_listing_parallelism(spark):
        lines = read_lines(spark, root)
    if "job_id" not in lines.columns and not lines.inputFiles():
        lines = lines.withColumn("job_id", F.lit(0))
    if dict(lines.dtypes).get("job_id") not in ("int", "bigint"):
        raise ValueError(
            f"The files under {root} are not all in folders named job_id=<integer>"
        )
    return lines.select(F.col("job_id").cast("bigint"), "value")


def write_job_folders(lines: DataFrame, root: str) -> None:
    """Write each job's lines under ``root/job_id=N``. Fails if ``root`` exists.

    Rebalancing keeps a small job in one file and splits a large one across several tasks.
    """
    if Folder(lines.sparkSession, root).exists():
        raise FileExistsError(f"{root} exists already")
    text = F.concat_ws("", "value", F.lit("\n")).alias("text")
    rebalanced_df = (
        lines.select("job_id", text)
        .hint("rebalance", "job_id")
        .sortWithinPartitions("job_id")
    )
    write_job_files(rebalanced_df, root, "job_id=%s", "part-{partition:05d}.txt")
