"""DataFrame utilities that preserve parallelism under data skew."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.session import (
    get_broadcast_limit,
    checkpoint,
    get_core_count,
    get_shuffle_partitions,
    create_small_df,
)

COPIES_PER_ROW = 100_000

_BYTES_PER_ID = 64


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores. A large scan is returned unshuffled.

    A split without its own Parquet row group is empty, so a scan with about one split per core is
    checked for skew by counting the rows per partition, which reads no columns.
    """
    num_cores = get_core_count(df.sparkSession)
    num_splits = df.rdd.getNumPartitions()
    if num_splits > 2 * num_cores:
        return df
    if 2 * num_splits > num_cores:
        row_counts = (
            df.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()
        )
        if max(row_counts, default=0) * num_cores <= 2 * sum(row_counts):
            return df
    return df.repartition(num_cores)


def semi_join_ids(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join to ``lookup_df`` on an integer ``key``, avoiding a shuffle if the id list is small."""
    ids = lookup_df.select(key)
    if ids.count() * _BYTES_PER_ID <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(ids), key, "left_semi")
    return join_skewed(df, ids, [key], "left_semi")


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution broadcasts ``lookup_df`` if it turns out small, and otherwise splits
    the skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle.
    A side aggregated on the join keys does not, so ``lookup_df`` is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit before the shuffle too, so a task sends at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a 0-based ``copy`` index.

    Large counts are first split into ranges distributed across tasks. Other rows are not shuffled.
    """
    count = F.col(count_col)
    range_start = F.col("_first")
    small_counts = df.filter(count.between(1, COPIES_PER_ROW)).withColumn(
        "_first", F.lit(0)
    )
    ranges = df.filter(count > COPIES_PER_ROW).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_ROW)))
    )
    large_counts = ranges.repartition(
        get_shuffle_partitions(df.sparkSession), *ranges.columns
    )
    copy_indices = F.sequence(
        range_start, F.least(count, range_start + COPIES_PER_ROW) - 1
    )
    return (
        small_counts.union(large_counts)
        .withColumn("copy", F.explode(copy_indices))
        .drop("_first", count_col)
    )


def add_global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 0-based global row number by ``order``, avoiding a single-partition sort.

    The rows are range-partitioned and numbered within each partition. Per-partition row counts
    then give the offsets that convert local row numbers to global ones.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition")
        .agg(F.min(name), F.count("*").alias("size"))
        .collect()
    )
    starts = accumulate((partition.size for partition in partition_stats), initial=0)
    offsets_df = create_small_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ],
        "_partition int, _shift bigint",
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), "_partition")
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_partition", "_shift")
    )
