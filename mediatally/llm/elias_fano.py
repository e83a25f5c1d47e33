"""Elias-Fano encoding: near-optimal compression of sorted integers with random access.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are bit-packed. The high bits are stored in a single bit
vector, where value ``i`` sets the bit at ``i`` plus its high part. This takes under ``2 + log2(u / n)`` bits per value.
Reading value ``i`` is a *select* query (find the ``i``-th set bit), backed by a 32-bit rank sample every 512 bits.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: number of values, number of bit vector blocks, and bit width of the low parts.
_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit integers. Supports binary search with ``bisect``."""

    count: int
    low_bits: int
    ones_before: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array of values, which may be empty."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any() or len(values) >= 1 << 32:
            raise ValueError("the values must ascend and be fewer than 2 ** 32")
        low_bits = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        bitmap = np.zeros(
            (positions.max(initial=-1) // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES),
            bool,
        )
        bitmap.flat[positions] = True
        popcounts = bitmap.sum(axis=1)
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        highs = np.packbits(bitmap, axis=1, bitorder="little")
        lows = np.packbits(bits[:, :low_bits], bitorder="little")
        return cls(
            len(values),
            low_bits,
            (popcounts.cumsum() - popcounts).astype("<u4"),
            highs,
            lows,
        )

    @classmethod
    def view(cls, buffer: bytes | memoryview, offset: int = 0) -> "EliasFano":
        """Return a zero-copy view of the sequence serialised at ``offset``, without decoding it."""
        count, num_blocks, low_bits = struct.unpack_from(_HEADER_FORMAT, buffer, offset)
        ones_before = np.frombuffer(
            buffer, "<u4", num_blocks, offset := offset + _HEADER_BYTES
        )
        highs = np.frombuffer(
            buffer,
            np.uint8,
            num_blocks * _BLOCK_BYTES,
            offset := offset + ones_before.nbytes,
        )
        lows = np.frombuffer(
            buffer, np.uint8, -(-count * low_bits // 8), offset + highs.nbytes
        )
        return cls(
            count, low_bits, ones_before, highs.reshape(num_blocks, _BLOCK_BYTES), lows
        )

    @property
    def nbytes(self) -> int:
        """The serialised size in bytes, equal to ``len(bytes(self))``."""
        return (
            _HEADER_BYTES
            + self.ones_before.nbytes
            + self.highs.nbytes
            + self.lows.nbytes
        )

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes, which need not be sorted."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} numbers")
        return (self._set_bits(indexes) - indexes).astype(
            np.uint64
        ) << self.low_bits | self._low_parts(indexes)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select([index])[0])

    def __bytes__(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.highs), self.low_bits)
        return (
            header
            + self.ones_before.tobytes()
            + self.highs.tobytes()
            + self.lows.tobytes()
        )

    def _set_bits(self, indexes: np.ndarray) -> np.ndarray:
        """Return the position of the set bit for each index by locating its block, then its byte, then its bit."""
        blocks = np.searchsorted(self.ones_before, indexes.astype("<u4"), "right") - 1
        rows = np.arange(len(indexes))
        block_bytes = self.highs[blocks]
        ranks = indexes - self.ones_before[blocks]
        cum_ones = np.bitwise_count(block_bytes).cumsum(axis=1, dtype=np.int16)
        byte_offsets = (cum_ones <= ranks[:, None]).sum(axis=1)
        byte = block_bytes[rows, byte_offsets]
        ranks -= cum_ones[rows, byte_offsets] - np.bitwise_count(byte)
        cum_ones = np.unpackbits(byte[:, None], axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.int16
        )
        return 8 * (blocks * _BLOCK_BYTES + byte_offsets) + (
            cum_ones <= ranks[:, None]
        ).sum(axis=1)

    def _low_parts(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = np.arange(self.low_bits, dtype=np.uint64)
        positions = indexes.astype(np.uint64)[:, None] * self.low_bits + bit_offsets
        return ((self.lows[positions >> 3] >> (positions & 7) & 1) << bit_offsets).sum(
            axis=1, dtype=np.uint64
        )
