"""Array utilities for converting an Arrow batch of token lists into message vectors."""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNKNOWN = -1

# Rows gathered per step. This bounds memory usage and keeps the working set in the CPU cache.
_GATHER_ROWS = 1024


def as_token_lists(messages: pa.Array) -> pa.ListArray:
    """Tokenize strings using the rules of :func:`text.tokens`. Token lists pass through unchanged.

    Splitting happens here because a string costs half as much as its token list to send to Python.
    """
    if pa.types.is_list(messages.type):
        return messages
    trimmed = pc.ascii_rtrim(messages, " ")
    is_space_only = pc.and_(pc.equal(trimmed, ""), pc.not_equal(messages, ""))
    return pc.split_pattern(pc.if_else(is_space_only, None, trimmed), " ")


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View Arrow lists of ``width`` numbers as a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """View the rows of a matrix as Arrow lists."""
    return split_by_lengths(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """View each matrix row as a binary value, which Spark transfers faster than a list."""
    matrix = np.ascontiguousarray(matrix)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_bytes(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Decode a matrix serialized by :func:`to_bytes`. Requires at least one row."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:stop], dtype).reshape(len(values), -1)


def split_by_lengths(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


class WordMatrix:
    """A word vector lookup table with a trailing zero row for out-of-vocabulary words."""

    def __init__(self, words: list[str], vectors: np.ndarray):
        self.index = {word: row_index for row_index, word in enumerate(words)}
        self.rows = np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])

    def locate(self, messages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened row indices of all tokens and each message's token count."""
        messages = as_token_lists(messages)
        encoded = messages.flatten().dictionary_encode()
        unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        row_indices = np.fromiter(
            map(self.index.get, unique_tokens, repeat(UNKNOWN)), np.intp
        )
        return row_indices[encoded.indices.to_numpy()], list_lengths(messages)

    def means(self, row_indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Mean-pool each message's word vectors, counting unknown tokens as zero vectors.

        Takes the output of :meth:`locate`. Messages of equal length are summed together, token by
        token, so results are bitwise identical regardless of a message's position in the batch.
        """
        starts = np.cumsum(lengths) - lengths
        means = np.zeros((len(lengths), self.rows.shape[1]))
        for length in np.unique(lengths[lengths > 0]):
            for message_indices in _split_into_chunks(
                np.flatnonzero(lengths == length), _GATHER_ROWS // length + 1
            ):
                partial_sums = (
                    self.rows.take(
                        row_indices[starts[message_indices] + offsets], 0
                    ).sum(0, np.float64)
                    for offsets in _split_into_chunks(
                        np.arange(length)[:, None], _GATHER_ROWS
                    )
                )
                means[message_indices] = reduce(np.add, partial_sums) / length
        return means


def _split_into_chunks(values: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
