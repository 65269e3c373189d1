"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low bits per value, and number of high-bit blocks.
_HEADER_FORMAT = "<IBI"
_BLOCK_BYTES = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """A sorted integer sequence with bit-packed low bits and unary-encoded high bits.

    Value ``i`` with high part ``h`` sets bit ``h + i`` of ``high``, so decoding it requires finding
    the ``i``-th set bit. ``ones_before`` is the rank index for this: one 32-bit count per 512 bits.
    """

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = values.astype("<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending numbers")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        num_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros((num_blocks, 8 * _BLOCK_BYTES), bool)
        unary.ravel()[(values >> low_width).astype(np.int64) + np.arange(count)] = True
        popcounts = unary.sum(axis=1)
        return cls(
            count,
            low_width,
            np.packbits(bits[:, :low_width], bitorder="little"),
            np.packbits(unary, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} numbers")
        rows = np.arange(len(indices))
        block = np.searchsorted(self.ones_before, indices, "right") - 1
        rank = indices - self.ones_before[block]
        popcounts = np.bitwise_count(self.high[block])
        cumulative_popcounts = np.cumsum(popcounts, axis=1, dtype=np.int16)
        byte = (cumulative_popcounts <= rank[:, None]).sum(axis=1)
        rank -= cumulative_popcounts[rows, byte] - popcounts[rows, byte]
        position = (
            8 * (_BLOCK_BYTES * block + byte)
            + _SELECT_IN_BYTE[self.high[block, byte], rank]
        )
        values = (position - indices).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            offset = indices * self.low_width + bit
            values |= ((self.low[offset >> 3] >> (offset & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return (
            header
            + self.ones_before.tobytes()
            + self.high.tobytes()
            + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_width, num_blocks = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ones_before, high, low = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count, low_width, low, high.reshape(num_blocks, -1), ones_before.view("<u4")
        )
