"""Vectorized minimum-cost word segmentation for batches of Han character runs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linesift.functions.vectors import split_by_lengths

_CODE_POINTS = 0x110000
_NO_WORD_COST = 2**62


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each NUL-terminated, and each text's start offset."""
    joined = "".join(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\0").to_pylist()
    )
    lengths = pc.utf8_length(texts).to_numpy() + 1
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    return code_points, np.cumsum(lengths) - lengths


class WordCostTrie:
    """A trie mapping ``word`` to ``cost``, traversed from all positions in a batch at once.

    Level ``n`` stores the sorted keys and word costs of all prefixes of length ``n + 1``.
    Each key encodes the last character and the parent prefix's index in the previous level.
    """

    def __init__(self, entries: pa.Table, unknown_cost: int):
        self.unknown_cost = unknown_cost
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        code_points, positions = _to_code_points(entries["word"].combine_chunks())
        costs = entries["cost"].to_numpy()
        nodes = np.zeros(len(entries), np.int64)
        while len(positions):
            keys, nodes = np.unique(
                nodes * _CODE_POINTS + code_points[positions], return_inverse=True
            )
            is_end = code_points[positions + 1] == 0
            level_costs = np.full(len(keys), _NO_WORD_COST)
            level_costs[nodes[is_end]] = costs[is_end]
            self.levels.append((keys, level_costs))
            positions = positions[~is_end] + 1
            nodes = nodes[~is_end]
            costs = costs[~is_end]

    def cut(self, runs: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each run's minimum-cost segmentation and its total cost.

        Ties are broken in favor of longer segments earlier in the run.
        """
        code_points, run_starts = _to_code_points(runs)
        is_start, costs = _find_min_cost_path(
            len(code_points), *self._pieces(code_points)
        )
        utf8 = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        char_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) >> 6 != 0b10)
        offsets = np.append(char_offsets[is_start], len(utf8)).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, utf8))
        )
        is_word = is_start & (code_points != 0)
        words = split_by_lengths(
            segments.filter(is_word[is_start]), np.add.reduceat(is_word, run_starts)
        )
        return words, np.add.reduceat(costs * is_word, run_starts)

    def _pieces(self, code_points: np.ndarray) -> np.ndarray:
        """Return start, stop and cost rows for all single characters and longer word matches."""
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        candidates = [
            np.array([starts, starts + 1, np.full(len(code_points), self.unknown_cost)])
        ]
        for length, (keys, level_costs) in enumerate(self.levels, start=1):
            lookup_keys = nodes * _CODE_POINTS + code_points[starts + length - 1]
            nodes = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
            starts, nodes = np.compress(
                keys[nodes] == lookup_keys, [starts, nodes], axis=1
            )
            matches = np.array([starts, starts + length, level_costs[nodes]])
            matches = matches[:, matches[2] != _NO_WORD_COST]
            if length == 1:
                candidates[0][:, matches[0]] = matches
            else:
                candidates.append(matches)
            if not len(starts):
                break
        return np.hstack(candidates)


def _find_min_cost_path(
    size: int, starts: np.ndarray, stops: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost path as a segment-start mask and per-position segment costs.

    Boundaries that no candidate crosses split the text into short, independent blocks. Each dynamic
    programming step processes all positions at the same distance from the end of their block.
    """
    positions = np.arange(size)
    max_stop = np.zeros(size, np.int64)
    np.maximum.at(max_stop, starts, stops)
    block_ends = np.flatnonzero(np.maximum.accumulate(max_stop) == positions + 1) + 1
    block_sizes = np.diff(block_ends, prepend=0)
    block_end_at = np.repeat(block_ends, block_sizes)
    distances = block_end_at[starts] - starts
    order = np.argsort(distances, kind="stable")
    suffix_cost = np.full(size + 1, _NO_WORD_COST)
    best_stop = np.zeros(size, np.int64)
    for lo, hi in pairwise(np.cumsum(np.bincount(distances))):
        start, stop, cost = (values[order[lo:hi]] for values in (starts, stops, costs))
        path_costs = cost + np.where(stop < block_end_at[start], suffix_cost[stop], 0)
        np.minimum.at(suffix_cost, start, path_costs)
        np.maximum.at(best_stop, start, stop * (path_costs == suffix_cost[start]))
    is_start = np.zeros(size, bool)
    cursors = block_ends - block_sizes
    while len(cursors):
        is_start[cursors] = True
        cursors = best_stop[cursors][best_stop[cursors] < block_end_at[cursors]]
    return is_start, suffix_cost[:-1] - np.where(
        best_stop < block_end_at, suffix_cost[best_stop], 0
    )
