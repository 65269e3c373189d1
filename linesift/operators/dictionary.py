"""Distributed word lookups in a table of any size, such as word vectors or a stop word list."""

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property
from math import inf
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linesift.functions.measures import total
from linesift.functions.vectors import list_lengths, owners
from linesift.session import get_broadcast_limit, checkpoint

# Larger blocks share more words, so they shuffle fewer entries but use more memory per task.
BLOCK_ROWS = 50_000

# Memory overhead of a Python string and its dict slot, excluding the characters themselves.
_ENTRY_OVERHEAD_BYTES = 128

# When rows are shuffled anyway, broadcasting is only worthwhile up to this fraction of the limit.
_SMALL_FRACTION = 1 / 8

_FILTER_BITS_PER_WORD = 1024
_MAX_FILTER_BITS = 2**29


class Dictionary:
    """A DataFrame keyed by ``word`` that serves as a lookup table for Arrow functions.

    A dictionary within the broadcast limit is broadcast, which avoids shuffling the rows. For a
    larger one, only the most frequently used entries are broadcast, and these often cover all rows.
    Rows that need other entries are split into blocks, and each block is cogrouped with the entries
    it uses. A word is shuffled once per block, so frequent words do not cause skew.

    ``prepare`` converts an Arrow table of entries into the lookup structure the function expects.
    ``value_bytes`` is that structure's memory usage per entry, excluding the word.
    """

    def __init__(
        self,
        entries: DataFrame,
        prepare: Callable[[pa.Table], Any],
        value_bytes: int = 0,
    ):
        self.entries = entries
        self.prepare = prepare
        self.value_bytes = value_bytes

    @cached_property
    def size_bytes(self) -> int:
        """The estimated in-memory size of all entries in a task, computed by a Spark job."""
        return self.entries.agg(self._total_bytes()).first()[0]

    @property
    def can_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_limit(self.entries.sparkSession)

    def with_column(
        self,
        df: DataFrame,
        name: str,
        func: Callable[..., pa.Array],
        return_type: str,
        arguments: list[Column],
        words: Column,
    ) -> DataFrame:
        """Set the column ``name`` to ``func(prepared entries, *arguments)``.

        ``words`` is an array of all the words that the function may look up for a row.
        """
        if self.can_broadcast:
            return df.withColumn(name, self._in_place(func, return_type)(*arguments))
        if df.isStreaming:
            raise ValueError(
                "A stream must consult a dictionary of this size batch by batch"
            )
        used_entries = select_used_entries(self.entries, df, words)
        frequent, rare = self._split_by_use(used_entries)
        broadcast_result = frequent._in_place(func, return_type)(*arguments)
        if rare.isEmpty():
            return df.withColumn(name, broadcast_result)
        needs_shuffle = _might_contain_any(words, rare)
        mapped = self._map_blocks(
            df.where(needs_shuffle),
            used_entries.drop("_tier"),
            func,
            return_type,
            arguments,
            words,
        )
        shuffled = mapped.withColumn(name, F.col("_result")).drop("_result")
        return (
            df.where(~needs_shuffle)
            .withColumn(name, broadcast_result)
            .unionByName(shuffled)
        )

    def map_groups(
        self,
        df: DataFrame,
        key: Column,
        num_groups: int,
        func: Callable[[Any, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
        words: Column,
        pack: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``func(prepared entries, rows)`` to each group, using one partition per group.

        Rows are grouped by ``key`` modulo ``num_groups``, and each group must fit in a task. Unless
        the dictionary is small, each group receives only the entries for its ``words``. Rows are
        shuffled and passed to the function in the format produced by ``pack``.
        """
        df = df.withColumn("_group", F.pmod(key, F.lit(num_groups)).cast("int"))
        payload = pack(df)
        if self.size_bytes <= _SMALL_FRACTION * get_broadcast_limit(df.sparkSession):
            apply_lookup = self.bind(func)
        else:
            group_words = df.select("_group", F.explode(words).alias("word")).distinct()
            entry = F.struct(*self.entries.columns).alias("_entry")
            prepare = self.prepare
            used_entries = group_words.join(self.entries, "word").select(
                "_group", entry
            )
            payload = payload.unionByName(used_entries, allowMissingColumns=True)

            def apply_lookup(group: pa.Table) -> Iterator[pa.RecordBatch]:
                entries = pa.Table.from_struct_array(
                    group["_entry"].drop_null().combine_chunks()
                )
                data_rows = group.drop_columns("_entry").filter(
                    group["_entry"].is_null()
                )
                return func(prepare(entries), data_rows)

        def map_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from apply_lookup(pa.Table.from_batches(list(batches)))

        partitioned = payload.repartitionById(num_groups, "_group")
        return partitioned.groupBy("_group").applyInArrow(map_group, schema)

    def bind[T](self, func: Callable[..., T]) -> Callable[..., T]:
        """Bind all prepared entries as ``func``'s first argument. They must fit in a broadcast."""
        broadcast = self._broadcast
        return lambda *arguments: func(broadcast.value, *arguments)

    def _in_place(self, func: Callable[..., pa.Array], return_type: str) -> Callable:
        bound_func = self.bind(func)

        def apply_lookup(*arrays: pa.Array) -> pa.Array:
            return bound_func(*arrays)

        # Mark as nondeterministic, or Catalyst inlines the UDF into filters and evaluates it twice.
        return F.arrow_udf(apply_lookup, return_type).asNondeterministic()

    def _split_by_use(self, entries: DataFrame) -> tuple[Self, DataFrame]:
        """Split entries into the highest ``_tier`` values that fit in a broadcast, and the rest."""
        remaining_bytes = get_broadcast_limit(entries.sparkSession)
        min_tier = inf
        tier_sizes = entries.groupBy("_tier").agg(self._total_bytes()).collect()
        for tier, size in sorted(tier_sizes, reverse=True):
            remaining_bytes -= size
            if remaining_bytes >= 0:
                min_tier = tier
        is_frequent = F.col("_tier") >= min_tier
        frequent = type(self)(
            entries.where(is_frequent).drop("_tier"), self.prepare, self.value_bytes
        )
        return frequent, entries.where(~is_frequent)

    def _total_bytes(self) -> Column:
        return total(
            F.octet_length("word") + (self.value_bytes + _ENTRY_OVERHEAD_BYTES)
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        prepared = self.prepare(self.entries.toArrow())
        return self.entries.sparkSession.sparkContext.broadcast(
            _PickleByValue(prepared)
        )

    def _map_blocks(
        self,
        df: DataFrame,
        entries: DataFrame,
        func: Callable[..., pa.Array],
        return_type: str,
        arguments: list[Column],
        words: Column,
    ) -> DataFrame:
        schema = df.withColumn("_result", F.lit(None).cast(return_type)).schema
        prepare = self.prepare
        columns = df.columns
        arrow_schema = to_arrow_schema(schema)

        def apply_lookup(block: pa.Table, entries: pa.Table) -> pa.Table:
            arrays = block["_arguments"].combine_chunks().flatten()
            result = func(prepare(entries), *arrays)
            return (
                block.select(columns)
                .append_column("_result", result)
                .cast(arrow_schema)
            )

        # Checkpoint so both sides of the cogroup see the same block ids, even after executor loss.
        block_id = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
        blocks = checkpoint(df.withColumn("_block", block_id))
        used_entries = (
            blocks.select(
                F.col("_block").alias("_user"), F.explode(words).alias("word")
            )
            .distinct()
            .join(entries, "word")
        )
        return (
            blocks.withColumn("_arguments", F.struct(*arguments))
            .groupBy("_block")
            .cogroup(used_entries.groupBy("_user"))
            .applyInArrow(apply_lookup, schema)
        )


def select_used_entries(entries: DataFrame, df: DataFrame, words: Column) -> DataFrame:
    """Return the entries for the ``words`` in ``df``, each with a log-frequency ``_tier``.

    If the distinct words fit within the broadcast limit, a broadcast join avoids shuffling entries.
    """
    tier = F.floor(F.log2(F.count("*"))).alias("_tier")
    word_tiers = checkpoint(
        df.select(F.explode(words).alias("word")).groupBy("word").agg(tier)
    )
    size_bytes = word_tiers.agg(
        total(F.octet_length("word") + _ENTRY_OVERHEAD_BYTES)
    ).first()[0]
    can_broadcast = size_bytes <= get_broadcast_limit(df.sparkSession)
    return checkpoint(
        entries.join(F.broadcast(word_tiers) if can_broadcast else word_tiers, "word")
    )


def _might_contain_any(words: Column, entries: DataFrame) -> Column:
    """Test whether ``words`` contains any ``word`` in ``entries``, with rare false positives.

    Uses a single-hash Bloom filter of at most 64 MiB, so there are no false negatives.
    """
    num_bits = min(_FILTER_BITS_PER_WORD * entries.count(), _MAX_FILTER_BITS)

    def hash_to_bit(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(num_bits))

    bit = hash_to_bit(F.col("word"))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64))
    indices, masks = entries.groupBy(F.shiftright(bit, 6)).agg(mask).toArrow().columns
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[indices.to_numpy()] = masks.to_numpy()
    broadcast = entries.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def any_bit_set(bit_lists: pa.Array) -> pa.Array:
        bits = bit_lists.flatten().to_numpy()
        is_set = broadcast.value[bits >> 6] >> (bits & 63) & 1
        return pa.array(
            np.bincount(owners(list_lengths(bit_lists)), is_set, len(bit_lists)) > 0
        )

    return any_bit_set(F.transform(words, hash_to_bit))


class _PickleByValue:
    """Unpickles as the wrapped value, even on an executor that cannot import the value's class."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
