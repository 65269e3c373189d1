"""Executor-side Arrow batch kernels for ``repeated_passages``.

A window is a substring of the minimum match length, identified by its start offset. Its anchor is
a minimizer: the substring within it, a third as long, whose first eight bytes have the lowest hash.
Equal windows have equal anchors, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from linesift.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    mark_run_starts,
    sliding_uint64,
    flatten_bytes,
    flatten_values,
    hash_byte_ranges,
    list_array,
    concat_ranges,
    runs,
    split_batches,
)
from linesift.llm.frames import KEY_COLUMNS
from linesift.llm.suffix_arrays import (
    build_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)

MIN_WINDOW = 8

_BATCH_BYTES = 2**17
_POSITION_MASK = 2**32 - 1


def list_anchors(
    segments: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per run of ``windows`` sharing an ``anchor``, which occurs ``places`` times."""
    for batch in split_batches(segments, "bytes", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        row_indices, starts, counts, _, anchors = _find_anchor_runs(
            data, offsets, window
        )
        run_starts, occurrences = runs(row_indices, anchors)
        columns = {
            "anchor": anchors[run_starts],
            "windows": np.add.reduceat(counts, run_starts),
            "places": occurrences,
        }
        yield pa.record_batch(
            _locate_positions(batch, offsets, starts[run_starts]) | columns
        )


def cut_passages(
    segments: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by adjacent ``suspects`` runs, with their anchors and totals.

    All passages of a segment use its minimum anchor as the partition key ``home``, so duplicate
    segments get the same key.
    """
    for batch in split_batches(segments, "bytes", 8 * _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        fields = batch["suspects"].flatten().flatten()
        starts, counts, anchors, totals, occurrences = (
            field.to_numpy() for field in fields
        )
        row_indices = np.repeat(
            np.arange(len(batch)), batch["suspects"].value_lengths()
        )
        starts = starts + (offsets[:-1] - batch["start"].to_numpy())[row_indices]
        run_starts, _ = runs(starts - lengths_to_offsets(counts)[:-1])
        lengths = np.add.reduceat(counts, run_starts) + window - 1
        min_anchor_indices = np.lexsort([anchors, row_indices])[
            mark_run_starts(row_indices)
        ][row_indices[run_starts]]
        run_offsets = np.append(run_starts, len(starts))
        columns = {
            "bytes": binary_array(
                data[concat_ranges(starts[run_starts], lengths)],
                lengths_to_offsets(lengths),
            ),
            "anchors": list_array(anchors, run_offsets),
            "totals": list_array(totals, run_offsets),
            "home": anchors[min_anchor_indices],
            "home_places": occurrences[min_anchor_indices],
        }
        yield pa.record_batch(
            _locate_positions(batch, offsets, starts[run_starts]) | columns
        )


def search_shards(
    passages: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build each shard's suffix array and yield its duplicate spans and merge pieces.

    Rows with a non-null ``stop`` are spans of windows duplicated within the shard. The rest are
    merge pieces: the bytes and suffix ``ranks`` of distinct windows whose anchor also occurs in
    other shards.
    """
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, shard in enumerate(
        split_batches(passages, "bytes", shard_bytes), first_shard_id
    ):
        data, offsets = flatten_bytes(shard["bytes"])
        is_duplicate, ranks = _rank_windows(data, offsets, window)
        pieces = _build_merge_pieces(shard, data, offsets, ranks, window)
        pieces["shard"] = np.full(len(pieces["start"]), shard_id)
        spans = _windows_to_spans(shard, offsets, np.flatnonzero(is_duplicate), window)
        combined = pa.concat_tables(
            [pa.table(spans), pa.table(pieces)], promote_options="default"
        )
        yield from combined.to_batches()


def merge_pieces(pieces: pa.Table, window: int) -> pa.Table:
    """Merge the pieces and return the spans of windows that occur in more than one shard."""
    data, offsets = flatten_bytes(pieces["bytes"].combine_chunks())
    ranks, rank_offsets = flatten_values(pieces["ranks"].combine_chunks())
    counts = np.diff(rank_offsets)
    shards = np.repeat(
        np.unique(pieces["shard"].to_numpy(), return_inverse=True)[1], counts
    )
    order = np.argsort(shards << 32 | ranks)
    starts = concat_ranges(offsets[:-1], counts)[order]
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    duplicates = find_duplicates_across_runs(windows[starts], runs(shards[order])[0])
    return pa.table(
        _windows_to_spans(pieces, offsets, np.sort(starts[duplicates]), window)
    )


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's ``kept`` bytes and merged ``removed`` spans. Spans must be sorted."""
    data, offsets = flatten_bytes(texts)
    row_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts, stops = (
        field.to_numpy() + offsets[row_indices] for field in spans.flatten().flatten()
    )
    max_stops = np.maximum.accumulate(stops)
    run_starts = np.flatnonzero(
        mark_run_starts(row_indices) | (starts > np.roll(max_stops, 1))
    )
    row_indices, starts, stops = (
        row_indices[run_starts],
        starts[run_starts],
        np.maximum.reduceat(stops, run_starts),
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    is_kept = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    run_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    kept_bytes = binary_array(
        data[is_kept], offsets - lengths_to_offsets(stops - starts)[run_offsets]
    )
    endpoints = [starts - offsets[row_indices], stops - offsets[row_indices]]
    removed_spans = list_array(
        pa.StructArray.from_arrays(endpoints, ["start", "stop"]), run_offsets
    )
    return pa.StructArray.from_arrays([kept_bytes, removed_spans], ["kept", "removed"])


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor run's row index, start, window count, anchor position and anchor hash."""
    anchor_length = max(MIN_WINDOW, window // 3)
    num_candidates = window - anchor_length + 1
    num_covered = 1
    minimizers = sliding_uint64(data) * GOLDEN_GAMMA >> 32 << 32 | np.arange(
        len(data) + 1, dtype=np.uint64
    )
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    ends = offsets[1:] - window + 1
    is_run_start = mark_run_starts(minimizers[: ends[-1]])
    is_run_start[offsets[:-1]] = is_run_start[ends[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=ends[-1])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < ends[row_indices]
    anchor_starts = (minimizers[starts[in_bounds]] & _POSITION_MASK).astype(np.int64)
    hashes = hash_byte_ranges(
        data, anchor_starts, np.full(len(anchor_starts), anchor_length)
    ).view(np.int64)
    return (
        row_indices[in_bounds],
        starts[in_bounds],
        counts[in_bounds],
        anchor_starts,
        hashes,
    )


def _rank_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return a duplicate mask and ranks by window start. Rank is -1 except at first occurrences."""
    suffix_array = build_suffix_array(data, window)
    group_ids = np.cumsum(
        build_lcp_array(data, suffix_array, window) < window, dtype=np.int32
    )
    is_window = np.ones(len(data), bool)
    is_window[
        concat_ranges(offsets[1:] - window + 1, np.full(len(offsets) - 1, window - 1))
    ] = False
    in_bounds = is_window[suffix_array]
    suffix_array = suffix_array[in_bounds]
    run_starts, run_lengths = runs(group_ids[in_bounds])
    is_duplicate = np.zeros(len(data), bool)
    ranks = np.full(len(data), -1, np.int32)
    is_duplicate[suffix_array] = np.repeat(run_lengths > 1, run_lengths)
    ranks[suffix_array[run_starts]] = np.arange(len(run_starts))
    return is_duplicate, ranks


def _build_merge_pieces(
    shard: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    window: int,
) -> dict:
    _, starts, counts, anchor_starts, anchors = _find_anchor_runs(data, offsets, window)
    unique_anchors, anchor_indices = np.unique(anchors, return_inverse=True)
    totals = np.zeros(len(unique_anchors), np.int64)
    totals[np.searchsorted(unique_anchors, shard["anchors"].flatten())] = shard[
        "totals"
    ].flatten()
    shared_runs = np.flatnonzero(
        (np.bincount(anchor_indices, counts) < totals)[anchor_indices]
    )
    run_ids = np.repeat(shared_runs, counts[shared_runs])
    starts = concat_ranges(starts[shared_runs], counts[shared_runs])
    run_ids = run_ids[ranks[starts] >= 0]
    starts = starts[ranks[starts] >= 0]
    first_indices, window_counts = runs(run_ids, starts - np.arange(len(starts)))
    lengths = window_counts + window - 1
    return _locate_positions(shard, offsets, starts[first_indices]) | {
        "bytes": binary_array(
            data[concat_ranges(starts[first_indices], lengths)],
            lengths_to_offsets(lengths),
        ),
        "ranks": list_array(ranks[starts], lengths_to_offsets(window_counts)),
        "lead": (anchor_starts[run_ids[first_indices]] - starts[first_indices]).astype(
            np.int32
        ),
        "bucket": anchors[run_ids[first_indices]],
        "total": totals[anchor_indices[run_ids[first_indices]]],
    }


def _windows_to_spans(
    batch: pa.RecordBatch | pa.Table,
    offsets: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> dict:
    """Return the document-relative ``start`` and ``stop`` of each run of consecutive windows."""
    run_starts, counts = runs(starts - np.arange(len(starts)))
    spans = _locate_positions(batch, offsets, starts[run_starts])
    return spans | {"stop": spans["start"] + counts + window - 1}


def _locate_positions(
    batch: pa.RecordBatch | pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    """Map positions in the flattened bytes of ``batch`` to document keys and ``start`` offsets."""
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    start = batch["start"].to_numpy()[row_indices] + positions - offsets[row_indices]
    return {name: batch[name].take(row_indices) for name in KEY_COLUMNS} | {
        "start": start
    }
