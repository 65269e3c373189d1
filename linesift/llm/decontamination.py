"""Detect benchmark items in documents using only built-in DataFrame functions.

An item's anchors are its highest-weight shingles, chosen so that the remaining shingles alone
cannot reach the threshold. Every match therefore contains an anchor and is found by an equi-join
against all of a document's shingles. The spans around each anchor are then verified against the
full item by exact weighted shingle containment. Optionally, candidates can be generated from the
SimHash of sliding windows instead.

Shingles and windows are many times larger than the corpus, so they are never shuffled or stored.
Instead, the index is broadcast in bounded-size partitions, with one corpus scan per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain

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
from linesift.llm.simhash import (
    NUM_BLOCKS,
    fingerprint_windows,
    count_probes,
    join_within_hamming_radius,
)
from linesift.operators.skew import join_skewed

# A word is a run of letters and digits, or a single character from the main Han blocks.
_WORD_PATTERN = r"\p{LD}++"
_HAN_PATTERN = r"[\u3400-\u9FFF]"
_WINDOW_SIZES = (3, 7, 11, 15, 23, 31, 47, 63)
_MAX_ITEM_FRACTION = 0.85
_EXTRA_WORDS_FRACTION = 0.25
_SHORT_WORD_BYTES = 3
_WEIGHT_SCALE = 1000
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document span to a benchmark item.

    Similarity is the weighted fraction of the item's distinct shingles that the span contains.
    Shingles are weighted by inverse frequency across items, which downweights benchmark
    boilerplate. A span is as long as the item, plus 25% on each side.

    Without a ``radius``, every span that reaches ``min_similarity`` is found. With one, only
    windows whose SimHash is within that Hamming distance of the item's are compared, which can
    miss edited copies.

    With ``passage_words``, passages of an item are also matched and are reported as that item.
    A passage starts at each line and covers the fewest whole lines that reach that word count.

    ``index_entries`` limits how many index entries are broadcast at a time, at under 100 bytes
    each. It affects the number of corpus scans but never the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    index_entries: int = 700_000
    passage_words: int | None = None


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``item_id`` and the best ``similarity`` per document-item match.

    Case, punctuation and whitespace are ignored.
    """
    items = stage(_prepare_items(benchmark, config))
    weighted_items = stage(_add_shingle_weights(items, config.shingle_words))
    docs = wrap_documents(documents).select(*KEY_COLUMNS, "text")
    if config.radius is None:
        hits = _find_anchor_candidates(docs, weighted_items, config)
    else:
        hits = _find_simhash_candidates(docs, items, config)
    # Bucket candidates into span-length blocks and verify each block once. Any span that overlaps
    # a block lies within that block and its two neighbors.
    span = F.col("length") + 2 * F.ceil(F.col("length") * _EXTRA_WORDS_FRACTION).cast(
        "int"
    )
    context_start = (
        F.greatest(F.floor(F.col("start") / span) - 1, F.lit(0)) * span
    ).cast("int")
    candidate = F.struct("item", span.alias("span"), context_start.alias("first"))
    candidates = stage(
        hits.groupBy(*KEY_COLUMNS).agg(F.collect_set(candidate).alias("candidates"))
    )
    context_words = F.slice("words", F.col("first") + 1, 3 * F.col("span"))
    contexts = (
        join_with_auto_broadcast(
            docs,
            candidates,
            KEY_COLUMNS,
            "inner",
            F.size("candidates") * _BYTES_PER_ENTRY,
        )
        .withColumn("words", _words(F.col("text")))
        .select(*KEY_COLUMNS, "words", F.inline("candidates"))
        .select(*KEY_COLUMNS, "item", "span", context_words.alias("nearby"))
    )
    matched_weight = _max_window_weight(
        F.col("nearby"), F.col("span"), config.shingle_words
    )
    return (
        join_skewed(contexts, weighted_items, ["item"], "inner")
        .groupBy(*KEY_COLUMNS, "item_id")
        .agg(F.max(matched_weight / F.col("total_weight")).alias("similarity"))
        .filter(F.col("similarity") >= config.min_similarity)
    )


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``best_item`` and its ``similarity`` (0 if no match).

    ``benchmark`` has ``item_id`` and ``text``. Items with identical words are deduplicated to the
    smallest id, and similarity ties also go to the smallest id. Items shorter than a shingle or
    than four words are too short to indicate contamination and never match. Null text is treated
    as empty. Each row is evaluated on its own text, regardless of ``doc_id``. Existing columns with
    the output names are overwritten.
    """
    best_item = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    match_stats = stage(
        find_benchmark_items(documents, benchmark, config)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            best_item.alias("best"),
            F.max("similarity").alias("similarity"),
        )
    )
    return unwrap_documents(
        join_with_auto_broadcast(
            wrap_documents(documents), match_stats, KEY_COLUMNS, "left"
        ),
        contaminated=F.col("n").isNotNull(),
        n_items=F.coalesce("n", F.lit(0)),
        best_item=F.col("best"),
        similarity=F.coalesce("similarity", F.lit(0.0)),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, leaving the columns unchanged."""
    matched_keys = stage(
        find_benchmark_items(documents, benchmark, config).select(*KEY_COLUMNS)
    )
    return unwrap_documents(
        join_with_auto_broadcast(
            wrap_documents(documents), matched_keys, KEY_COLUMNS, "left_anti"
        )
    )


def _words(text: Column) -> Column:
    normalized = F.regexp_replace(F.lower(text), _HAN_PATTERN, " $0 ")
    return F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), F.lit(0))


def _hash_word_features(words: Column) -> Column:
    """Hash every word except the last, combining short words with the next word as a bigram.

    As unigrams, the most frequent words would dominate the SimHash and make all windows similar.
    """

    def hash_feature(word: Column, next_word: Column) -> Column:
        return F.xxhash64(
            word, F.when(F.octet_length(word) <= _SHORT_WORD_BYTES, next_word)
        )

    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), hash_feature)


def _build_shingles(words: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, size), " ")
    )


def _extract_passages(text: Column, min_words: int) -> Column:
    """For each starting line, return the words of the fewest whole lines reaching ``min_words``."""

    def append_line(acc: Column, line: Column) -> Column:
        return F.when(F.size(acc) < min_words, F.concat(acc, line)).otherwise(acc)

    def build_passages(lines: Column) -> Column:
        def build_passage(line: Column, index: Column) -> Column:
            return F.aggregate(F.slice(lines, index + 2, min_words), line, append_line)

        return F.transform(lines, build_passage)

    lines = F.filter(
        F.transform(F.split(text, "\n"), _words), lambda words: F.size(words) > 0
    )
    return F.filter(
        let(lines, build_passages), lambda words: F.size(words) >= min_words
    )


def _prepare_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Tokenize and deduplicate items, adding a surrogate key, ``length`` and window ``size``.

    If ``config`` enables passages, they are included with ``whole`` set to false.
    """
    text, length = F.col("text"), F.size("words")
    items = benchmark.select(
        "item_id", _words(text).alias("words"), F.lit(True).alias("whole")
    )
    if config.passage_words is not None:
        passage_col = F.explode(_extract_passages(text, config.passage_words))
        items = items.union(benchmark.select("item_id", passage_col, F.lit(False)))
    item_id = F.coalesce(
        F.min(F.when(F.col("whole"), F.col("item_id"))), F.min("item_id")
    )
    valid_sizes = F.filter(
        F.lit(list(_WINDOW_SIZES)), lambda n: n <= length * _MAX_ITEM_FRACTION
    )
    return (
        items.groupBy("words")
        .agg(item_id.alias("item_id"), F.max("whole").alias("whole"))
        .filter(length >= max(config.shingle_words, _WINDOW_SIZES[0] + 1))
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("length", length)
        .withColumn(
            "size", F.coalesce(F.array_max(valid_sizes), F.lit(_WINDOW_SIZES[0]))
        )
    )


def _add_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's distinct ``shingles`` and IDF ``weights`` (integers, for exact sums)."""
    distinct_shingles = F.array_distinct(_build_shingles(F.col("words"), shingle_words))
    shingle_col = F.explode(distinct_shingles).alias("shingle")
    full_items = items.filter("whole")
    shingles = items.select("item", "item_id", "length", shingle_col)
    weight = F.ceil(_WEIGHT_SCALE * F.log1p(full_items.count() / F.count("*")))
    weights = (
        full_items.select(shingle_col).groupBy("shingle").agg(weight.alias("weight"))
    )
    entries = F.collect_list(F.struct("shingle", "weight"))
    return (
        join_skewed(shingles, weights, ["shingle"], "inner")
        .groupBy("item", "item_id", "length")
        .agg(entries.alias("entries"), F.sum("weight").alias("total_weight"))
        .withColumns(
            {"shingles": F.col("entries.shingle"), "weights": F.col("entries.weight")}
        )
        .drop("entries")
    )


def _max_window_weight(words: Column, span: Column, shingle_words: int) -> Column:
    """Return the maximum weight of a row's ``shingles`` found in any window of ``span`` words."""

    def get_max_weight(shingle_ids: Column) -> Column:
        def get_window_weight(shingle_id: Column, start: Column) -> Column:
            window = F.slice(shingle_ids, start + 1, span - (shingle_words - 1))
            matched_ids = F.array_distinct(F.array_remove(window, 0))
            weights = F.transform(
                matched_ids, lambda i: F.element_at("weights", i.cast("int"))
            )
            weight = F.aggregate(
                weights, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )
            return F.when(shingle_id > 0, weight).otherwise(0)

        return F.array_max(F.transform(shingle_ids, get_window_weight))

    shingles = _build_shingles(words, shingle_words)
    return let(
        F.transform(shingles, lambda x: F.array_position("shingles", x)), get_max_weight
    )


def _find_anchor_candidates(
    docs: DataFrame, weighted_items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the word offset ``start`` of each anchor match, with its ``item`` and ``length``."""

    def hash_shingle(words: Column, start: Column) -> Column:
        word_cols = (
            F.get(words, start + offset) for offset in range(config.shingle_words)
        )
        return F.xxhash64(*word_cols).alias("anchor")

    # Break weight ties in favor of longer shingles, which are less likely to occur by chance.
    weight_window = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    entries = F.inline(F.arrays_zip("shingles", "weights")).alias("shingle", "weight")
    anchors = stage(
        weighted_items.select("item", "length", "total_weight", entries)
        .withColumn(
            "share", F.sum("weight").over(weight_window) / F.col("total_weight")
        )
        .filter(F.col("share") >= config.min_similarity)
        .select("item", "length", hash_shingle(F.split("shingle", " "), F.lit(0)))
    )
    last_start = F.size("words") - config.shingle_words
    shingles = (
        docs.select(*KEY_COLUMNS, _words(F.col("text")).alias("words"))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .select(*KEY_COLUMNS, "start", hash_shingle(F.col("words"), F.col("start")))
    )
    num_partitions = anchors.count() // max(1, config.index_entries) + 1

    def match_partition(partition_id: int) -> DataFrame:
        index = (
            anchors.select("anchor")
            .filter(F.pmod("anchor", F.lit(num_partitions)) == partition_id)
            .distinct()
        )
        return stage(shingles.join(F.broadcast(index), "anchor", "left_semi"))

    matches = reduce(DataFrame.union, map(match_partition, range(num_partitions)))
    return join_skewed(matches, anchors, ["anchor"], "inner").drop("anchor")


def _find_simhash_candidates(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the estimated word offset ``start`` of each candidate ``item``, with its ``length``.

    Every window of an item is indexed. For each window size, the document stride can therefore be
    as large as the shortest item's length minus that size, and one window still falls in the item.
    """
    size = F.col("size")
    hashes = _hash_word_features(F.col("words")).alias("hashes")
    strides = dict(
        items.groupBy("size").agg(F.least(F.min("length") - size, size)).collect()
    )
    strides = strides or {_WINDOW_SIZES[0]: 1}
    item_hashes = items.select(
        "item", "length", "size", F.lit(1).alias("stride"), hashes
    )
    item_windows = stage(_build_window_fingerprints(item_hashes, max(strides)))
    doc_hashes = docs.withColumn("words", _words(F.col("text"))).select(
        *KEY_COLUMNS, hashes
    )
    is_small_index = (
        item_windows.count() * count_probes(config.radius) <= config.index_entries
    )

    def match_partition(sizes: list[int], index: DataFrame) -> DataFrame:
        size_strides = F.explode(_to_map_literal({n: strides[n] for n in sizes}))
        doc_windows = _build_window_fingerprints(
            doc_hashes.select("*", size_strides.alias("size", "stride")), max(sizes)
        )
        return stage(
            join_within_hamming_radius(
                doc_windows, index, config.radius, widen_stored=is_small_index
            )
        )

    partitions = _partition_index(
        item_windows, sorted(strides), max(1, config.index_entries // NUM_BLOCKS)
    )
    matches = reduce(
        DataFrame.union, (match_partition(*partition) for partition in partitions)
    )
    item_offsets = item_windows.withColumnsRenamed(
        {"start": "offset", "fingerprint": "wanted"}
    )
    return join_skewed(matches, item_offsets, ["size", "wanted"], "inner").select(
        *KEY_COLUMNS,
        "item",
        "length",
        (F.col("start") - F.col("offset")).alias("start"),
    )


def _build_window_fingerprints(df: DataFrame, max_size: int) -> DataFrame:
    """Compute ``start`` and ``fingerprint`` for windows of ``size`` hashes, ``stride`` apart."""
    last_start = F.size("hashes") - F.col("size")
    starts = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.col("stride")))
    )
    return fingerprint_windows(df.withColumn("start", starts).drop("stride"), max_size)


def _partition_index(
    windows: DataFrame, sizes: list[int], rows_per_partition: int
) -> Iterator[tuple[list[int], DataFrame]]:
    """Yield the window sizes and distinct fingerprints of each index partition.

    Partitions have about ``rows_per_partition`` rows. The index is range-partitioned by window
    size, so each corpus scan only computes windows for a few sizes.
    """
    fingerprints = windows.select("size", "fingerprint").distinct()
    counts = dict.fromkeys(sizes, 1) | dict(
        fingerprints.groupBy("size").count().collect()
    )
    ends = dict(zip(counts, accumulate(counts.values())))
    size = F.col("size")
    position = (
        _to_map_literal(ends)[size]
        - 1
        - F.pmod(F.xxhash64("fingerprint"), _to_map_literal(counts)[size])
    )
    for lower in range(0, sum(counts.values()), rows_per_partition):
        upper = lower + rows_per_partition - 1
        included_sizes = [
            n for n in sizes if ends[n] > lower and ends[n] - counts[n] <= upper
        ]
        yield included_sizes, fingerprints.filter(position.between(lower, upper))


def _to_map_literal(mapping: dict[int, int]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
