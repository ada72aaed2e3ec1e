"""A wavelet matrix: a sequence of token ids as succinct bit planes.

Plane by plane, from the highest bit down, ids are split stably by their bit;
counts of ones per block turn every plane into a rank index.  Reading one
position, counting an id and finding its places take one step per plane, and
the whole sequence can be read back.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a plane between two stored counts.
BLOCK = 64


class WaveletMatrix:
    """``planes`` holds one packed bit array per level, ``ranks`` the ones before each block of it."""

    def __init__(self, length: int, planes: list[bytes], ranks: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(x, dtype=np.uint8) for x in planes]
        self.ranks = [np.frombuffer(x, dtype="<u4") for x in ranks]
        self.zeros = [length - self._ones(k, length) for k in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks = [], []
        depth = int(ids.max(initial=0)).bit_length()
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            bits = (ids & ids.dtype.type(1 << level)).astype(bool)
            packed = np.packbits(bits)
            ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK), dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes())
            split, zeros = np.empty_like(ids), len(ids) - np.count_nonzero(bits)
            np.compress(~bits, ids, out=split[:zeros])
            np.compress(bits, ids, out=split[zeros:])
            ids = split
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if end <= 0:
            return 0
        byte = end >> 3
        block = min(byte // BLOCK, len(self.ranks[level]) - 1)
        whole = int(np.bitwise_count(self.planes[level][block * BLOCK : byte]).sum())
        rest = int(self.planes[level][byte] >> (8 - (end & 7))).bit_count() if end & 7 else 0
        return int(self.ranks[level][block]) + whole + rest

    def __getitem__(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        out = 0
        for level, plane in enumerate(self.planes):
            bit = plane[place >> 3] >> (7 - (place & 7)) & 1
            ones = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            out = out << 1 | int(bit)
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among the first ``end`` ids stand in the last split."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs among the first ``end`` ids, or among all."""
        start, stop = self._range(token, self.length if end is None else min(end, self.length))
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` of ``token``, from 0."""
        start, stop = self._range(token, self.length)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        place = start + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            place = self._place_of(level, place - self.zeros[level] if bit else place, bit)
        return place

    def _place_of(self, level: int, k: int, bit: int) -> int:
        """The position of one (or zero) number ``k`` of a plane, by halving."""
        low, high = 0, self.length - 1
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def places(self, token: int) -> list[int]:
        """All places of ``token``, ascending."""
        return [self.select(token, k) for k in range(self.count(token))]

    def ids(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        out = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            below, out = out, np.empty_like(out)
            # Places are written faster than masks.
            out[np.flatnonzero(~bits)] = below[: self.zeros[level]]
            out[np.flatnonzero(bits)] = below[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
        return out
