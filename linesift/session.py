"""Helpers for working with the caller's Spark session and its configuration."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT = "spark.linesift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 2**20

_MAX_CONCURRENT_STEPS = 4
_SETTINGS_LOCK = RLock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently.

    With dynamic allocation, few executors may have started yet, so the shuffle partition count
    is used to estimate the eventual cluster size.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, get_shuffle_partitions(spark))
    return cores


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a word list or vector table."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))


@contextmanager
def temporary_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply ``overrides``, plus ``defaults`` for any unset config keys.

    A lock is held for the duration of the block, so keep it short.
    """
    with _SETTINGS_LOCK:
        values = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        values.update(overrides or {})
        previous_values = {key: spark.conf.get(key, None) for key in values}
        try:
            _apply_settings(spark, values)
            yield
        finally:
            _apply_settings(spark, previous_values)


def _apply_settings(spark: SparkSession, values: Mapping[str, str | None]) -> None:
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="linesift-")
        _delete_on_exit(spark, f"file:{shared_dir}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so executor loss cannot change the result.

    This checkpoint's files are deleted when the application exits.
    """
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _delete_on_exit(rows.sparkSession, checkpoint_path.get())
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block and unpersist on exit.

    Unlike with a checkpoint, lost partitions are recomputed, so ``rows`` must be deterministic.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _delete_on_exit(spark: SparkSession, own_path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(own_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent sequences of Spark jobs concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be read without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
