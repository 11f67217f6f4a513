"""Elias-Fano encoding of a sorted sequence, with random access.

Encoding ``n`` values below ``u`` takes about ``2 + log2(u / n)`` bits per value. The low bits of
each value are stored verbatim. The high part of value ``i`` sets bit ``high + i`` of a bit vector,
so decoding it requires a select query for the ``i``-th set bit. A sampled index of set-bit
positions speeds up these queries.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

_ONES_PER_SAMPLE = 256
# Header fields: value count, bit vector size in bytes, and low bits per value.
_HEADER_FORMAT = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to 2**30 unsigned 64-bit integers."""

    count: int
    low_width: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode sorted values. Duplicates and empty input are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs sorted values")
        count = len(values)
        mean_gap = int(values[-1]) // count if count else 0
        width = max(mean_gap.bit_length() - 1, 0)
        low_bits = np.empty((count, width), np.uint8)
        for bit in range(width):
            low_bits[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        bit_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(bit_positions.max(initial=-1) + 1, np.uint8)
        high_bits[bit_positions] = 1
        samples = bit_positions[::_ONES_PER_SAMPLE].astype("<u4")
        return cls(count, width, samples, np.packbits(low_bits), np.packbits(high_bits))

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode and return only the values at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"positions {start} to {stop} are not within {self.count} values"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        width = self.low_width
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bits(self.lows, start * width, stop * width).reshape(
            stop - start, width
        )
        low = low_bits @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
        return (high << np.uint64(width)) | low

    def to_bytes(self) -> bytes:
        """Serialize the header, select samples, low bits and bit vector."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, len(self.highs), self.low_width
        )
        return b"".join([header, self.samples, self.lows, self.highs])

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[Self, int]:
        """Read a sequence at ``offset`` without decoding it; return it and its end offset."""
        count, high_bytes, width = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        sizes = (-(-count // _ONES_PER_SAMPLE), -(-count * width // 8), high_bytes)
        arrays = []
        for dtype, size in zip(("<u4", "u1", "u1"), sizes):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(count, width, *arrays), offset

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return set-bit positions for a rank range, scanning only between the nearest samples."""
        start_sample, offset = divmod(start, _ONES_PER_SAMPLE)
        end_sample = -(-stop // _ONES_PER_SAMPLE)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        bit_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.highs, start_bit, end_bit)
        )
        return bit_positions[offset : offset + stop - start]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]
