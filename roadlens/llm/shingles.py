"""Word shingles of many texts at once, hashed with numpy inside a task.

Works on the UTF-8 buffer of an Arrow string column: words are runs of bytes
other than ASCII white space, ``A`` to ``Z`` count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``n + 1`` offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), at
    return np.frombuffer(data, dtype=np.uint8), at


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row stands alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(rows, max(end, start + 1))
        yield start, end
        start = end


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the row it stands in."""
    data = _LOWER[data]
    inner = np.concatenate(([False], ~_SPACE[data], [False]))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inner[1:-1] & (~inner[:-2] | edge[:-1]))
    ends = np.flatnonzero(inner[1:-1] & (~inner[2:] | edge[1:])) + 1
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    hashes = mix((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles, and ``n + 1`` bounds that deal them to rows.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    words, row = _word_hashes(data, offsets)
    rows = len(offsets) - 1
    n = len(words)
    first = np.concatenate(([True], row[1:] != row[:-1])) if n else np.zeros(0, dtype=bool)
    out, whole = words.copy(), np.ones(n, dtype=bool)
    for j in range(1, size):
        inside = np.zeros(n, dtype=bool)
        inside[: max(0, n - j)] = row[j:] == row[: max(0, n - j)]
        at = np.flatnonzero(inside)
        out[at] = mix(out[at] * _BASE + words[at + j])
        whole = inside
    keep = whole | (first & (np.bincount(row, minlength=rows)[row] < size))
    return out[keep], np.searchsorted(row[keep], np.arange(rows + 1))


def shingle_set(text: str, size: int) -> set[tuple[bytes, ...]]:
    """The exact set of ``size``-word shingles of one text."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size)), strict=False))
