"""Elias-Fano coding of non-decreasing integers with constant-time select.

``n`` values below ``u`` take about ``n * (2 + log2(u / n))`` bits: the low bits
of each value are packed side by side, and the high bits are a bitmap in which
the i-th one stands at position ``high + i``.  Samples of the bitmap's ones let
``select`` find any value without reading the bits before it.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_ONES = 256
_HEAD = struct.Struct("<qQBI")


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers; the smallest is stored apart, so they may be negative."""
    values = np.asarray(values, np.int64)
    if not values.size:
        return _HEAD.pack(0, 0, 0, 0)
    gaps = (values - values[0]).view(np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    low_bits = max(0, (int(gaps[-1]) // values.size).bit_length() - 1)
    ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(values.size)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    packed = np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
    samples = ones[::SAMPLE_ONES].astype("<u4").tobytes()
    head = _HEAD.pack(int(values[0]), values.size, low_bits, len(packed))
    return head + packed + samples + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads encoded values in place."""

    def __init__(self, data: bytes):
        self.first, self.size, self.low_bits, packed = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._low = np.frombuffer(data, np.uint8, packed, at)
        samples = -(-self.size // SAMPLE_ONES)
        self._samples = np.frombuffer(data, "<u4", samples, at + packed)
        self._high = np.frombuffer(data, np.uint8, offset=at + packed + 4 * samples)

    def __len__(self) -> int:
        return self.size

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        block = i // SAMPLE_ONES
        start = int(self._samples[block]) // 8
        end = int(self._samples[block + 1]) // 8 + 1 if block + 1 < len(self._samples) else None
        ones = np.flatnonzero(np.unpackbits(self._high[start:end], bitorder="little")) + start * 8
        one = ones[np.searchsorted(ones, self._samples[block]) + i % SAMPLE_ONES]
        first = i * self.low_bits
        bits = np.unpackbits(self._low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        low = sum(int(b) << k for k, b in enumerate(bits[first % 8 : first % 8 + self.low_bits]))
        return self.first + ((int(one) - i) << self.low_bits) + low

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.size]
        high = (ones - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self._low, bitorder="little")[: self.size * self.low_bits].reshape(self.size, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high + low).view(np.int64) + self.first
