"""Exact substring deduplication across a corpus using sharded suffix arrays.

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate, which
   filters out most of the text. See ``repeat_kernels`` for definitions of both terms.
2. Partition the remaining passages into shards, co-locating duplicates. Each shard's suffix and
   LCP arrays give its local duplicates and its distinct windows in sorted order.
3. Partition those sorted runs by anchor to co-locate equal windows from all shards, then merge
   them using binary search.

Hashes are used only to route the work. Duplicates are always confirmed by comparing bytes.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.llm import repeat_kernels as kernels
from linesift.llm.frames import KEY_COLUMNS, wrap_documents, stage, unwrap_documents
from linesift.llm.suffix_arrays import MAX_SHARD_BYTES
from linesift.operators.skew import join_skewed

MIN_BYTES = 200

_LOCATION_SCHEMA = "id bigint, variant bigint, start bigint"
_SPAN_SCHEMA = f"{_LOCATION_SCHEMA}, stop bigint"
_ANCHOR_SCHEMA = f"{_LOCATION_SCHEMA}, anchor bigint, windows bigint, places bigint"
_PASSAGE_SCHEMA = (
    f"{_LOCATION_SCHEMA}, bytes binary, anchors array<bigint>, totals array<bigint>, home bigint,"
    " home_places bigint"
)
_SHARD_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, bytes binary, ranks array<int>, lead int, bucket bigint, total bigint, shard bigint"
_SEGMENTS_PER_SHARD = 4
_COPIES_PER_HOME = 128


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = 2**19,
    windows_per_merge: int = 2**16,
) -> DataFrame:
    """Add each row's ``kept`` UTF-8 bytes and its ``removed`` spans (``start``, ``stop``).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in
    the input, including in the same document and overlapping itself. All occurrences are removed,
    and matches never cross document boundaries. ``kept`` is binary because a span may split a
    multibyte character. ``shard_bytes`` and ``windows_per_merge`` bound per-task memory and do not
    affect the result.

    Null text is treated as empty. Each row is a separate document regardless of ``doc_id``, so
    duplicate rows match each other. Existing columns with the output names are overwritten.
    """
    if min_bytes < kernels.MIN_WINDOW or shard_bytes + 2 * min_bytes > MAX_SHARD_BYTES:
        raise ValueError("min_bytes is too small, or shard_bytes too large")
    keyed_docs = wrap_documents(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    passages = _find_candidate_passages(
        keyed_docs, min_bytes, max(1, shard_bytes // _SEGMENTS_PER_SHARD)
    )
    salt = F.pmod(
        F.xxhash64(*KEY_COLUMNS, "start"),
        F.ceil(F.col("home_places") / _COPIES_PER_HOME),
    )
    search = partial(kernels.search_shards, window=min_bytes, shard_bytes=shard_bytes)
    shard_results = stage(
        passages.repartition("home", salt)
        .sortWithinPartitions("home")
        .mapInArrow(search, _SHARD_RESULT_SCHEMA)
    )
    local_spans = shard_results.filter(F.col("stop").isNotNull()).select(
        *KEY_COLUMNS, "start", "stop"
    )
    pieces = shard_results.filter(F.col("stop").isNull()).drop("stop")
    spans = local_spans.unionByName(_merge_shards(pieces, min_bytes, windows_per_merge))
    return _apply_span_removal(keyed_docs, spans)


def _find_candidate_passages(
    keyed_docs: DataFrame, window: int, windows_per_segment: int
) -> DataFrame:
    """Return the passages made up of windows whose anchor occurs more than once.

    Texts are split into overlapping segments so that each window belongs to exactly one segment.
    """
    last_start = F.length("text").cast("bigint") - window
    segment = F.substring("text", F.col("start") + 1, windows_per_segment + window - 1)
    segments = (
        keyed_docs.filter(last_start >= 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), last_start, F.lit(windows_per_segment))),
        )
        .select(*KEY_COLUMNS, "start", segment.alias("bytes"))
    )
    anchors = stage(
        segments.mapInArrow(
            partial(kernels.list_anchors, window=window), _ANCHOR_SCHEMA
        )
    )
    duplicate_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("windows").alias("total"), F.sum("places").alias("places"))
        .filter(F.col("places") > 1)
    )
    candidate = F.struct("start", "windows", "anchor", "total", "places")
    candidates = stage(
        join_skewed(anchors.drop("places"), duplicate_anchors, ["anchor"], "inner")
        .withColumn("suspect", candidate)
        .withColumn("start", F.col("start") - F.col("start") % windows_per_segment)
        .groupBy(*KEY_COLUMNS, "start")
        .agg(F.sort_array(F.collect_set("suspect")).alias("suspects"))
    )
    candidate_segments = join_skewed(
        segments, candidates, [*KEY_COLUMNS, "start"], "inner"
    )
    return candidate_segments.mapInArrow(
        partial(kernels.cut_passages, window=window), _PASSAGE_SCHEMA
    )


def _merge_shards(pieces: DataFrame, window: int, windows_per_merge: int) -> DataFrame:
    """Return the spans of windows that occur in more than one shard.

    Pieces are grouped by ``bucket``, initially their anchor. Oversized buckets are split on longer
    substrings of their windows, and finally on whole windows. A bucket that is still oversized
    contains only identical windows, so these are reported as duplicates without merging.
    """
    num_windows = pieces.agg(F.sum(F.size("ranks"))).first()[0] or 0
    is_oversized = F.coalesce(F.col("total") > windows_per_merge, F.lit(False))
    mergeable = pieces.filter(~is_oversized)
    oversized = pieces.filter(is_oversized)
    for step in (math.isqrt(window), 1):
        if oversized.isEmpty():
            break
        subpieces = _split_pieces(oversized, window, step)
        totals = subpieces.groupBy("core").agg(F.sum(F.size("ranks")).alias("total"))
        with_totals = join_skewed(
            subpieces, totals.filter(is_oversized), ["core"], "left"
        )
        with_totals = stage(
            with_totals.withColumn("bucket", F.xxhash64("core")).drop("core")
        )
        mergeable = mergeable.unionByName(with_totals.filter(~is_oversized))
        oversized = with_totals.filter(is_oversized)
    num_merge_groups = num_windows // windows_per_merge + 1
    merged_spans = (
        mergeable.withColumn("merge", F.pmod("bucket", F.lit(num_merge_groups)))
        .groupBy("merge")
        .applyInArrow(lambda group: kernels.merge_pieces(group, window), _SPAN_SCHEMA)
    )
    known_duplicates = oversized.select(
        *KEY_COLUMNS, "start", (F.col("start") + window).alias("stop")
    )
    return merged_spans.unionByName(known_duplicates)


def _split_pieces(pieces: DataFrame, window: int, step: int) -> DataFrame:
    """Split pieces into at most ``step`` windows each, with their common substring as ``core``.

    ``lead`` is the offset from a piece's start to its anchor. Split points are relative to the
    anchor, so equal windows get the same ``core``.
    """
    anchor_offset = F.col("lead")
    num_windows = F.size("ranks")
    min_distance = anchor_offset - num_windows + 1
    core_start = anchor_offset - F.col("distance")
    split_start = F.greatest(core_start - (step - 1), F.lit(0))
    split_size = F.least(core_start, num_windows - 1) - split_start + 1
    distances = F.sequence(
        min_distance - min_distance % step, anchor_offset, F.lit(step)
    )
    return pieces.withColumn("distance", F.explode(distances)).select(
        *KEY_COLUMNS,
        (F.col("start") + split_start).alias("start"),
        F.substring("bytes", split_start + 1, split_size + (window - 1)).alias("bytes"),
        F.slice("ranks", split_start + 1, split_size).alias("ranks"),
        (anchor_offset - split_start).alias("lead"),
        "shard",
        F.substring("bytes", core_start + 1, window - step + 1).alias("core"),
    )


def _apply_span_removal(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    @F.arrow_udf("kept binary, removed array<struct<start: bigint, stop: bigint>>")
    def remove_spans_udf(texts: pa.Array, doc_spans: pa.Array) -> pa.Array:
        return kernels.remove_spans(texts, doc_spans)

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
    spans_by_document = stage(
        spans.groupBy(*KEY_COLUMNS).agg(sorted_spans.alias("spans"))
    )
    with_spans = join_skewed(keyed_docs, spans_by_document, KEY_COLUMNS, "left")
    text = F.col("text")
    has_spans = F.col("spans").isNotNull()
    return unwrap_documents(
        with_spans.withColumn(
            "cut", remove_spans_udf(F.when(has_spans, text), "spans")
        ),
        kept=F.when(has_spans, F.col("cut.kept")).otherwise(text),
        removed=F.col("cut.removed"),
    )
