"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.operators.skew import join_skewed
from linesift.session import get_broadcast_limit, temporary_settings
from linesift.sources.folders import new_scratch_path

KEY_COLUMNS = ["id", "variant"]

_STAGE_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is copied several times in the JVM and in Python, and neither
    # releases the memory promptly.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_BYTES_PER_ROW = 96
# Building a broadcast holds the collected rows, the hash table and its serialized form in memory.
_COPIES_IN_MEMORY = 4


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    Like a checkpoint, the table survives executor loss. It is also compressed, and downstream steps
    read only the columns and row groups they need. The upstream shuffle files are no longer needed,
    so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = f"{new_scratch_path(spark, 'stage')}/rows"
    with temporary_settings(spark, _STAGE_DEFAULTS):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few row groups to keep the cores busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    num_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if 2 * num_nonempty_partitions > num_cores else df.repartition(num_cores)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``text`` and the original row as a ``document`` struct.

    The join key is never null, and two rows share it only if they have the same ``doc_id`` and
    ``text``, so results can be joined back even with null or duplicate ids. The struct prevents
    name collisions between the caller's columns and intermediate columns.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return documents.select(
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64("text", doc_id).alias("variant"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").alias("document"),
    )


def unwrap_documents(df: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_documents``, adding or replacing ``output_columns``."""
    document = F.col("document")
    for name, value in output_columns.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


def join_with_auto_broadcast(
    df: DataFrame,
    staged_df: DataFrame,
    keys: list[str],
    how: str,
    payload_bytes: Column | None = None,
) -> DataFrame:
    """Broadcast join a staged table if its estimated size allows, otherwise use a shuffle join.

    ``payload_bytes`` is the per-row size of its variable-length columns.
    """
    row_bytes = F.lit(_BYTES_PER_ROW) + (0 if payload_bytes is None else payload_bytes)
    estimated_bytes = staged_df.agg(F.sum(row_bytes)).first()[0] or 0
    if _COPIES_IN_MEMORY * estimated_bytes < get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(staged_df), keys, how)
    return join_skewed(df, staged_df, keys, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)
