"""Deduplicate lines across documents using only built-in DataFrame functions.

Only line hashes are shuffled. They are range-partitioned, sorted by document and position, and
compared with their first occurrence. The result is joined to each document as a compressed bitmap.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesift.llm.frames import (
    KEY_COLUMNS,
    join_with_auto_broadcast,
    wrap_documents,
    let,
    stage,
    unwrap_documents,
)
from linesift.session import get_shuffle_partitions

MIN_KEY_LENGTH = 10

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["high", "low"]
_WORD_BITS = 64
_BYTES_PER_BITMAP_RUN = 32
_SAMPLED_LINES_PER_PARTITION = 500
_SPLIT_KEYS_PER_PARTITION = 4


def line_key(line: Column) -> Column:
    """Normalize a line by trimming ASCII whitespace and lowercasing ASCII letters."""
    stripped = F.btrim(line, F.lit(_WHITESPACE))
    is_ascii = F.octet_length(line) == F.length(line)
    lowercased = F.translate(stripped, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(stripped)).otherwise(lowercased)


def build_keep_bitmaps(
    documents: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and a ``keep`` bitmap for each document with lines to drop.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. All-ones words are run-length
    encoded: each element of ``keep`` represents ``skip`` such words followed by ``bits``. All
    lines after the last element are kept.
    """
    lines = stage(_hash_lines(documents, min_key_length))
    position = F.col("position")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % _WORD_BITS)
    words = (
        _find_duplicate_lines(lines)
        .groupBy(
            *KEY_COLUMNS, F.floor(position / _WORD_BITS).cast("int").alias("number")
        )
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    )

    def run_length_encode(sorted_words: Column) -> Column:
        def encode_run(word: Column, index: Column) -> Column:
            previous = F.coalesce(F.get(sorted_words, index - 1)["number"], F.lit(-1))
            return F.struct(
                (word["number"] - previous - 1).alias("skip"),
                word["bits"].alias("bits"),
            )

        return F.transform(sorted_words, encode_run)

    sorted_words = F.sort_array(F.collect_list(F.struct("number", "bits")))
    return words.groupBy(*KEY_COLUMNS).agg(
        let(sorted_words, run_length_encode).alias("keep")
    )


def apply_keep_bitmap(lines: Column, keep: Column) -> Column:
    """Filter ``lines`` by a bitmap from ``build_keep_bitmaps``. A null bitmap keeps all lines."""
    all_ones = F.lit(-1).cast("bigint")

    def decode_run(run: Column) -> Column:
        return F.concat(F.array_repeat(all_ones, run["skip"]), F.array(run["bits"]))

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            word = F.coalesce(
                F.get(words, F.floor(position / _WORD_BITS).cast("int")), all_ones
            )
            return F.getbit(word, position % _WORD_BITS) == 1

        return F.filter(lines, is_kept)

    words = F.flatten(F.transform(keep, decode_run))
    return F.when(keep.isNull(), lines).otherwise(let(words, filter_lines))


def dedup_lines(
    documents: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Keep each duplicate line only in the document with the smallest ``doc_id`` containing it.

    Lines are compared by ``line_key``. Those with keys shorter than ``min_key_length`` code points
    are always kept, as are duplicates within the first document. Every row is returned with its
    deduplicated ``text``, original line count ``n_lines`` and ``n_dropped``; these overwrite
    existing columns of the same names.

    Null or empty text counts as one empty line and is unchanged. Rows that share a ``doc_id`` count
    as one document. Rows with a null ``doc_id`` keep all their lines and do not affect other rows.
    """
    bitmaps = stage(build_keep_bitmaps(documents, min_key_length))
    payload_bytes = F.size("keep") * _BYTES_PER_BITMAP_RUN
    joined = (
        join_with_auto_broadcast(
            wrap_documents(documents), bitmaps, KEY_COLUMNS, "left", payload_bytes
        )
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", apply_keep_bitmap(F.col("lines"), F.col("keep")))
    )
    unchanged_text = F.when(F.col("keep").isNull(), F.col("document.text"))
    return unwrap_documents(
        joined,
        text=unchanged_text.otherwise(F.array_join("kept", "\n")),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=(F.size("lines") - F.size("kept")).cast("bigint"),
    )


def _hash_lines(documents: DataFrame, min_key_length: int) -> DataFrame:
    """Hash line keys that meet the minimum length, using 128 bits to avoid collisions at scale."""
    return (
        wrap_documents(documents.filter(F.col("doc_id").isNotNull()))
        .select(
            *KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .filter(F.length(F.btrim("line", F.lit(_WHITESPACE))) >= min_key_length)
        .withColumn("key", line_key(F.col("line")))
        .select(
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
            *KEY_COLUMNS,
            "position",
        )
    )


def _find_hot_keys(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Return the most frequent hashes, a few per partition, each with its exact ``first_id``.

    Any other hash takes up at most a small fraction of a partition. Hot keys are detected by
    sampling, which affects only the partitioning, not the result.
    """
    fraction = min(
        1.0, _SAMPLED_LINES_PER_PARTITION * num_partitions / max(1, lines.count())
    )
    counts = (
        lines.sample(fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
    )
    hot_keys = counts.orderBy(F.desc("count"), *_HASH_COLUMNS).limit(
        _SPLIT_KEYS_PER_PARTITION * num_partitions
    )
    return (
        lines.join(F.broadcast(hot_keys), _HASH_COLUMNS, "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("id").alias("first_id"))
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs in another document.

    Hot keys are salted to spread them across range partitions. Their global ``first_id`` is
    broadcast so that every salt bucket compares against the same first document.
    """
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    hot_keys = F.broadcast(stage(_find_hot_keys(lines, num_partitions)))
    salt = F.pmod(F.hash(*KEY_COLUMNS, "position"), F.lit(num_partitions))
    window_spec = (
        Window.partitionBy(*_HASH_COLUMNS, "slice")
        .orderBy("id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lines.join(hot_keys, _HASH_COLUMNS, "left")
        .withColumn("slice", F.when(F.col("first_id").isNull(), 0).otherwise(salt))
        .repartitionByRange(*_HASH_COLUMNS, "slice")
        .withColumn("first_id", F.coalesce("first_id", F.first("id").over(window_spec)))
        .filter(F.col("id") != F.col("first_id"))
    )
