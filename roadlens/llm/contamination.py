"""Benchmark passages inside training documents, found by shared q-grams.

Two stretches of ``w`` characters within ``k`` edits of each other share at
least ``w + 1 - (k + 1) * q`` q-grams, all near one diagonal.  Q-grams that a
document shares with the benchmark are therefore counted in overlapping bands
of diagonals, and only regions that reach that count are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code
from roadlens.llm.shingles import chunks, mix, text_buffer

GRAM = 12
#: Length of a benchmark stretch that counts as a leak (a shorter item counts whole), and edits per 100 bytes in it.
REGION = 100
EDITS = 5
#: Benchmark bytes held in memory at once; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 8_000_000
#: Neighbouring stretches of an item that are aligned in one go.
TOGETHER = 64

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with each run of white space as one blank, the new offsets, and where each byte stood."""
    blank = _SPACE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    at = np.flatnonzero(keep)
    return np.where(blank[at], np.uint8(32), data[at]), np.searchsorted(at, offsets), at


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    if len(data) < GRAM:
        return np.zeros(0, dtype=np.uint64)
    x = data.astype(np.uint64)
    x = x[:-1] << np.uint64(8) | x[1:]
    x = x[:-2] << np.uint64(16) | x[2:]
    return mix((x[:-8] << np.uint64(32) | x[4:-4]) * np.uint64(0x9E3779B97F4A7C15) + x[8:])


class Benchmark:
    """Q-gram index over benchmark texts."""

    def __init__(self, items: list[int], texts: list[str]):
        raw, offsets = text_buffer(pa.array(texts, pa.string()))
        self.data, self.offsets, _ = _plain(raw, offsets)
        self.items = items
        grams = _grams(self.data)
        inside = np.searchsorted(self.offsets, np.arange(len(grams)), side="right") - 1
        at = np.flatnonzero(np.arange(len(grams)) + GRAM <= self.offsets[inside + 1]) if len(grams) else np.zeros(0, dtype=np.int64)
        order = at[np.argsort(grams[at], kind="stable")]
        self.places, self.row = order, inside
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(order)))
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.grams >> np.uint64(42)] = True
        lengths = np.minimum(np.diff(self.offsets), REGION)
        #: Shared q-grams that a leak of any item has at least.
        self.least = max(1, int((lengths + 1 - (lengths * EDITS // 100 + 1) * GRAM)[lengths >= GRAM].min(initial=REGION)))

    def shared(self, grams: np.ndarray) -> np.ndarray:
        """Positions of the q-grams that the benchmark has too."""
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        k = np.searchsorted(self.grams, grams[at])
        k[k == len(self.grams)] = 0
        return at[self.grams[k] == grams[at]] if len(self.grams) else at[:0]

    def leaks(self, doc: np.ndarray, at: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(item row, start, end, edits)`` per item that a document leaks; ``at`` has the positions of its shared ``grams``."""
        k = np.searchsorted(self.grams, grams)
        n = self.count[k]
        at = np.repeat(at, n)
        places = self.places[np.repeat(self.first[k] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        rows, out = self.row[places], []
        order = np.argsort(rows, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(rows[order])) + 1):
            if len(own) and (found := self._leak(int(rows[own[0]]), doc, at[own], places[own])):
                out.append(found)
        return out

    def _leak(self, row: int, doc: np.ndarray, at: np.ndarray, places: np.ndarray) -> tuple[int, int, int, int] | None:
        start, end = int(self.offsets[row]), int(self.offsets[row + 1])
        region = min(REGION, end - start)
        edits = region * EDITS // 100
        least = region + 1 - (edits + 1) * GRAM
        if len(at) < max(least, 1):
            return None
        diagonal = at - places
        width = 2 * edits + 1
        for shift in (0, edits + 1):
            band = (diagonal + shift) // width
            order = np.lexsort((places, band))
            for own in np.split(order, np.flatnonzero(np.diff(band[order])) + 1):
                if len(own) < max(least, 1):
                    continue
                x = np.unique(places[own])
                # Every stretch of the item that holds enough of the shared q-grams, the one with the most first.
                a = np.arange(max(start, int(x[0]) + GRAM - region), min(end - region, int(x[-1])) + 1)
                inside = np.searchsorted(x, a + region - GRAM, side="right") - np.searchsorted(x, a)
                a, inside = a[inside >= max(least, 1)], inside[inside >= max(least, 1)]
                if not len(a):
                    continue
                middle = int(np.median(diagonal[own]))
                around = lambda first, last: (max(0, first + middle - width), max(0, last + middle + region + width))
                best = int(a[np.argmax(inside)])
                for near in ([best], *np.split(a, np.flatnonzero(np.diff(a // TOGETHER)) + 1)):
                    low, high = around(int(near[0]), int(near[-1]))
                    if len(near) > 1:
                        near = near[_distances(self.data[near[:, None] + np.arange(region)], doc[low:high]) <= edits][:1]
                    for one in near:
                        if (cut := _aligned(self.data[one : one + region], doc[low:high], edits)) is not None:
                            return row, low + cut[0], low + cut[1], cut[2]
        return None


def _distances(pieces: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Edit distance of each row of ``pieces`` to the stretch of ``text`` closest to it."""
    steps = np.arange(len(text) + 1, dtype=np.int32)
    cost = np.zeros((len(pieces), len(steps)), dtype=np.int32)
    for c in pieces.T:
        new = cost + 1
        np.minimum(new[:, 1:], cost[:, :-1] + (text != c[:, None]), out=new[:, 1:])
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
    return cost.min(axis=1)


def _aligned(piece: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """Where ``text`` holds ``piece`` with at most ``edits`` edits: start, end and edits."""
    exact = text.tobytes().find(piece.tobytes())
    if exact >= 0:
        return exact, exact + len(piece), 0
    # One column of the edit-distance table per character of the piece; starts are free.
    n = len(text) + 1
    cost, origin, steps = np.zeros(n, dtype=np.int64), np.arange(n), np.arange(n)
    for c in piece:
        up, left = cost + 1, np.concatenate(([1 << 30], cost[:-1] + (text != c)))
        from_left = left <= up
        new = np.where(from_left, left, up)
        source = np.where(from_left, np.concatenate(([0], origin[:-1])), origin)
        # Insertions: the running minimum of cost minus position carries a cheaper cell to the right.
        level = new - steps
        run = np.minimum.accumulate(level)
        carrier = np.maximum.accumulate(np.where(level == run, steps, 0))
        cost, origin = run + steps, source[carrier]
    end = int(np.argmin(cost))
    return (int(origin[end]), end, int(cost[end])) if cost[end] <= edits else None


def _scan(docs: DataFrame, items: list[int], texts: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(*shared.value)
        for batch in batches:
            out: list[tuple] = []
            data, offsets = text_buffer(batch.column(1))
            for start, end in chunks(offsets):
                at = offsets[start : end + 1]
                plain, bounds, origin = _plain(data[at[0] : at[-1]], at - at[0])
                grams = _grams(plain)
                if not len(grams):
                    continue
                hits = benchmark.shared(grams)
                cuts = np.searchsorted(hits, bounds)
                for k in np.flatnonzero(np.diff(cuts) >= benchmark.least):
                    own = hits[cuts[k] : cuts[k + 1]]
                    for row, a, b, edits in benchmark.leaks(plain[bounds[k] : bounds[k + 1]], own - bounds[k], grams[own]):
                        text = data[at[k] : at[k + 1]].tobytes()
                        a, b = (int(origin[bounds[k] + x]) - int(at[k] - at[0]) for x in (a, b - 1))
                        out.append((start + int(k), benchmark.items[row], len(text[:a].decode("utf-8", "ignore")), len(text[: b + 1].decode("utf-8", "ignore")), edits))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), *(pa.array(x, pa.int64()) for x in columns[1:])], ["id", "item_id", "start", "end", "edits"]
            )

    longs = [T.StructField(x, T.LongType()) for x in ("item_id", "start", "end", "edits")]
    return docs.mapInArrow(find, T.StructType([T.StructField("id", docs.schema["id"].dataType), *longs]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Documents that hold a passage of a benchmark item, exactly or with a few edits.

    Returns ``(<id_col>, item_id, start, end, edits)``, one row per document
    and leaked item: where one such passage stands, in characters, and its edit
    distance.  A passage is 100 bytes of an item, or the whole of a shorter
    item, with at most 5 edits per 100 bytes; letter case and the amount
    of white space do not count (positions are those in the lower-cased text).  Items too short to share one whole
    q-gram, null texts and null items match nothing; repeated documents are
    reported each.  Other columns are ignored.  Documents are never shuffled;
    the benchmark is held in memory in blocks of a fixed size, and a larger
    benchmark takes one pass over the documents per block.
    """
    ship_code()
    rows = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    found, items, texts, held = None, [], [], 0
    wanted = benchmark.select(F.col(item_col).cast("long"), F.lower(F.col("text").cast("string")).alias("text")).filter("text is not null").distinct()
    for item, text in wanted.toLocalIterator():
        items.append(item)
        texts.append(text)
        held += len(text.encode("utf-8", "surrogatepass"))
        if held >= BLOCK_BYTES:
            part = _scan(rows, items, texts)
            found, items, texts, held = part if found is None else found.unionAll(part), [], [], 0
    if items or found is None:
        part = _scan(rows, items, texts)
        found = part if found is None else found.unionAll(part)
    return found.withColumnRenamed("id", id_col)
