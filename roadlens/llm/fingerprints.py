"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as often as it occurs.  Each of the
fingerprint's samples draws one word with its weight from the bag, by gamma
variables that depend on nothing but the word and the sample's number.  Two
texts draw the same sample with the probability of their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger, so the
share of equal samples estimates it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens import ship_code
from roadlens.llm.shingles import CHUNK_BYTES, chunks, mix, shingle_hashes, text_buffer

SAMPLES = 64
#: Hexadecimal digits that each sample takes in a fingerprint.
DIGITS = 4
#: Words that are drawn from at once; bounds the memory that a long text takes.
WORDS_AT_ONCE = 1024

_SPACES = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _STEP)


def _cut_long_rows(data: np.ndarray, offsets: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of pieces of about ``limit`` bytes at most, cut after white space, and each piece's row."""
    at, row = [], []
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while True:
            at.append(start)
            row.append(k)
            reach = start + limit
            while reach < end and not len(space := np.flatnonzero(np.isin(data[reach - limit : reach], _SPACES))):
                reach += limit
            if reach >= end:
                break
            start = reach - limit + int(space[-1]) + 1
    return np.array([*at, offsets[-1]], dtype=np.int64), np.array(row, dtype=np.int64)


def _summed(row: np.ndarray, word: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights added up per row and word, in row order."""
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (word[1:] != word[:-1]))))
    return row[first], word[first], np.add.reduceat(weight[order], first)


def word_weights(data: np.ndarray, offsets: np.ndarray, limit: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, word hash, count)`` of the distinct words of every row, in row order."""
    cut = len(offsets) > 1 and int(np.diff(offsets).max()) > limit
    at, piece_row = _cut_long_rows(data, offsets, limit) if cut else (offsets, np.arange(len(offsets) - 1))
    found = []
    for a, b in chunks(at, limit):
        words, bounds = shingle_hashes(data[at[a] : at[b]], at[a : b + 1] - at[a], 1)
        if len(words):
            found.append(_summed(np.repeat(piece_row[a:b], np.diff(bounds)), words, np.ones(len(words), dtype=np.int64)))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    joined = tuple(np.concatenate(x) for x in zip(*found))
    return _summed(*joined) if cut else joined


def _gamma_table() -> np.ndarray:
    """Gamma numbers of shape 2 by the upper bits of a uniform number's floating point form.

    These bits are its exponent and the start of its fraction, so the table is as fine near 0 as elsewhere.
    """
    uniform = (np.arange(_ONE, dtype=np.uint32) << np.uint32(12) | np.uint32(1 << 11)).view(np.float32).astype(np.float64)
    gamma = np.linspace(-25, 4, 20_000)
    x = np.exp(gamma)
    share = np.where(x < 1e-4, x * x / 2, 1 - np.exp(-x) * (1 + x))
    return np.exp(np.interp(np.log(np.maximum(uniform, 1e-30)), np.log(share), gamma)).astype(np.float32)


#: The upper bits of the floating point number 1.
_ONE = int(np.float32(1).view(np.uint32)) >> 12
_GAMMA = _gamma_table()
_LOG_GAMMA = np.log(_GAMMA)


def _draws(word: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For every weighted word and sample: the draw's rank in the upper, its identity in the lower 32 bits."""
    bits = mix(word[:, None] ^ _SEEDS)
    # Three independent uniform numbers from one hash: 26, 22 and 16 bits.
    place = lambda x, n: ((x.astype(np.float32) + np.float32(0.5)) * np.float32(0.5**n)).view(np.uint32) >> np.uint32(12)
    log_c = _LOG_GAMMA[np.minimum(place(bits >> np.uint64(38), 26), _ONE - 1)]
    r = _GAMMA[np.minimum(place(bits >> np.uint64(16) & np.uint64(0x3FFFFF), 22), _ONE - 1)]
    shift = (bits & np.uint64(0xFFFF)).astype(np.float32) * np.float32(0.5**16)
    identity = bits * _STEP
    several = np.flatnonzero(weight > 1)
    # A word that occurs once has level 0 in every sample.
    if len(several):
        level = np.floor(np.log(weight[several].astype(np.float32))[:, None] / r[several] + shift[several])
        shift[several] -= level
        # Level 0 keeps the identity that it has for a word that occurs once.
        identity[several] ^= mix(level.astype(np.int64).view(np.uint64))
    rank = (log_c - r * (1 - shift)).view(np.int32)
    # Negative floating point numbers sort backwards as integers; flipping their other bits puts that right.
    rank = (rank ^ (rank >> 31 & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
    return rank.view(np.uint64) << np.uint64(32) | identity >> np.uint64(32)


def samples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The identities of every row's samples, as 16-bit numbers; all ones for a row without words."""
    # Few texts at a time, so that their words take little room.
    parts = [_samples(data, offsets[a : b + 1]) for a, b in chunks(offsets)]
    return np.concatenate(parts) if parts else np.zeros((0, SAMPLES), dtype=np.uint16)


def _samples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    best = np.full((len(offsets) - 1, SAMPLES), np.iinfo(np.uint64).max, dtype=np.uint64)
    row, word, weight = word_weights(data, offsets)
    for k in range(0, len(row), WORDS_AT_ONCE):
        here, w, n = (x[k : k + WORDS_AT_ONCE] for x in (row, word, weight))
        _, index, place = np.unique(mix(w + n.astype(np.uint64) * _STEP), return_index=True, return_inverse=True)
        first = np.flatnonzero(np.concatenate(([True], here[1:] != here[:-1])))
        least = np.minimum.reduceat(_draws(w[index], n[index])[place], first, axis=0)
        best[here[first]] = np.minimum(best[here[first]], least)
    return best.astype(np.uint16)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as hexadecimal digits.

    Words are runs of characters other than ASCII white space, ``A`` to ``Z``
    count as lower case.  Equal texts have equal fingerprints.  Null, empty and
    blank texts share one of their own, which is like no other.
    """

    def run(column: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column)
        size = SAMPLES * DIGITS
        digits = samples(data, offsets).astype(">u2").tobytes().hex()
        return pa.array([digits[k : k + size] for k in range(0, len(digits), size)], pa.string())

    ship_code()
    return F.arrow_udf(run, "string")(F.col(text) if isinstance(text, str) else text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal samples in two fingerprints: estimates their texts' generalised Jaccard similarity.

    Null if a fingerprint is null.
    """

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        valid = pc.and_(a.is_valid(), b.is_valid())
        parts = [text_buffer(x.filter(valid)) for x in (a, b)]
        parts = [np.ascontiguousarray(data[at[0] : at[-1]]).view(f"S{DIGITS}").reshape(-1, SAMPLES) for data, at in parts]
        shares = pa.array((parts[0] == parts[1]).mean(axis=1), pa.float64())
        return pc.replace_with_mask(pa.nulls(len(a), pa.float64()), valid, shares)

    ship_code()
    return F.arrow_udf(run, "double")(*(F.col(x) if isinstance(x, str) else x for x in (a, b)))
