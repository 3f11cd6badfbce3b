"""A sequence of small integers as a wavelet matrix.

The matrix has one plane of bits per binary digit, highest digit first. Below
each plane the numbers are put in a new order, those with a 0 in it before those
with a 1, so that counting bits up to a place (rank) leads from plane to plane.
A number at a place, its occurrences before a place and its k-th occurrence all
take one step per plane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 64  # bytes of a plane between two stored counts
_HEADER = struct.Struct("<4sBQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], length: int):
        self.planes, self.length = planes, length
        self._counts: list[np.ndarray] | None = None

    @classmethod
    def of(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        """From unsigned integers below 2**digits."""
        planes = []
        for digit in reversed(range(digits)):
            ones = (values >> digit & 1).astype(bool)
            planes.append(np.packbits(ones))
            values = np.concatenate([values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        number = np.uint16 if len(self.planes) <= 16 else np.uint32
        below = np.zeros(self.length, number)
        for digit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.length - int(np.count_nonzero(ones))
            above = np.empty_like(below)
            above[np.flatnonzero(~ones)] = below[:zeros]
            above[np.flatnonzero(ones)] = below[zeros:] | number(1 << digit)
            below = above
        return below

    def _ones(self, plane: int, place: int) -> int:
        """1s before a place."""
        if self._counts is None:
            self._counts = [np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p).astype(np.int64),
                                                                           np.arange(0, len(p), BLOCK)))])
                            if len(p) else np.zeros(1, np.int64) for p in self.planes]
        whole, bits = divmod(place, 8)
        start = whole // BLOCK
        count = int(self._counts[plane][start]) + int(np.bitwise_count(self.planes[plane][start * BLOCK:whole]).sum())
        return count + (int(self.planes[plane][whole]) >> (8 - bits)).bit_count() if bits else count

    def _step(self, plane: int, one: int, place: int) -> int:
        ones = self._ones(plane, place)
        return self.length - self._ones(plane, self.length) + ones if one else place - ones

    def __getitem__(self, place: int) -> int:
        value = 0
        for plane, bits in enumerate(self.planes):
            one = int(bits[place >> 3]) >> (7 - (place & 7)) & 1
            value, place = value << 1 | one, self._step(plane, one, place)
        return value

    def _digits(self, value: int) -> list[int]:
        return [value >> d & 1 for d in reversed(range(len(self.planes)))]

    def rank(self, value: int, place: int) -> int:
        """Occurrences of a value before a place."""
        start = 0
        for plane, one in enumerate(self._digits(value)):
            start, place = self._step(plane, one, start), self._step(plane, one, place)
        return place - start

    def select(self, value: int, k: int) -> int:
        """The place of the k-th occurrence, from 0; IndexError if there are fewer."""
        if not 0 <= k < self.rank(value, self.length):
            raise IndexError(k)
        low, high = 0, self.length  # the smallest prefix with more than k occurrences ends there
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > k else (middle + 1, high)
        return low - 1

    def to_bytes(self) -> bytes:
        return b"".join([_HEADER.pack(_MAGIC, len(self.planes), self.length), *(
            struct.pack("<Q", len(z)) + z for z in (zlib.compress(p, 1) for p in self.planes))])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, digits, length = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        planes, at = [], _HEADER.size
        for _ in range(digits):
            size, = struct.unpack_from("<Q", data, at)
            planes.append(np.frombuffer(zlib.decompress(data[at + 8:at + 8 + size]), np.uint8))
            at += 8 + size
        return cls(planes, length)
