"""Build suffix and LCP arrays for a shard of bytes, and merge sorted runs across shards."""

import numpy as np

from linesift.llm.arrays import mark_run_starts, sliding_uint64

# Group, rank and position are packed into one 64-bit sort key, which leaves 21 bits for each.
MAX_SHARD_BYTES = 2**21 - 1

_LANE_LENGTH = 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by the first ``depth`` bytes and then by offset.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same ``h``-byte prefix form
    a group, and sorting it by the rank of the suffix ``h`` bytes later doubles ``h``. Singleton
    groups are already sorted and are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard may have {MAX_SHARD_BYTES} bytes at most")
    bits = size.bit_length()
    prefix_length = min(depth, (60 - bits) // 8)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = starts = np.arange(size)
    keys = (sliding_uint64(data)[:size].byteswap() >> (64 - 8 * prefix_length)).view(
        np.int64
    )
    # Append a 3-bit length so a short suffix sorts before longer ones that continue with zeros.
    keys = keys << 3 | np.minimum(size - starts, prefix_length)
    while len(slots):
        keys <<= bits
        keys |= starts
        keys.sort()
        suffix_array[slots] = starts = keys & (2**bits - 1)
        if prefix_length == depth:
            break
        is_group_start = mark_run_starts(keys >> bits)
        rank[starts] = groups = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, starts = slots[tied], starts[tied]
        step = min(prefix_length, depth - prefix_length)
        keys = groups[tied] << bits | rank[step:][starts]
        prefix_length += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in sort order.

    Lengths are capped at ``depth``. Uses the algorithm of Kasai et al. (2001): in text order, the
    LCP drops by at most one per suffix, so each comparison resumes from there. For vectorization,
    the text is split into short lanes that advance in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    rank = np.full(size + 2, -1, np.int32)
    rank[suffix_array] = np.arange(size)
    predecessors = np.append(suffix_array, size)[rank[:size] - 1]
    # Suffixes tied on ``depth`` bytes may swap order one byte later. If so, the LCP isn't reusable.
    can_reuse_lcp = np.append(False, rank[predecessors[:-1] + 1] < rank[1:size])[:size]
    packed = sliding_uint64(data)
    lcp = np.empty(size, np.int32)
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(size, _LANE_LENGTH)):
        positions = slice(step, size, _LANE_LENGTH)
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[positions].copy()
        limit = np.minimum(size - np.maximum(starts, prev_starts), depth)
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0) * can_reuse_lcp[positions]
        active = np.arange(len(starts))
        while len(active):
            match_len = lane_lcp[active]
            diff_bits = (
                packed[starts[active] + match_len]
                ^ packed[prev_starts[active] + match_len]
            )
            match_len += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            lane_lcp[active] = np.minimum(match_len, limit[active])
            active = active[(diff_bits == 0) & (match_len < limit[active])]
        lcp[positions] = lane_lcp
    return lcp[suffix_array]


def find_duplicates_across_runs(
    strings: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``strings`` that occur in more than one run.

    Each run must be sorted ascending and deduplicated. Runs are merged pairwise by binary search.
    """
    is_duplicate = np.zeros(len(strings), bool)
    pending_runs = np.split(np.arange(len(strings)), run_starts[1:])
    while len(pending_runs) > 1:
        merged_runs = pending_runs[-1:] if len(pending_runs) % 2 else []
        for left, right in zip(pending_runs[::2], pending_runs[1::2]):
            left_values = strings[left]
            right_values = strings[right]
            positions = np.searchsorted(left_values, right_values)
            found = left_values.take(positions, mode="clip") == right_values
            is_duplicate[left[positions[found]]] = is_duplicate[right[found]] = True
            merged_runs.append(np.insert(left, positions[~found], right[~found]))
        pending_runs = merged_runs
    return is_duplicate
