"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct word shingles.  Each set is summed up once
in a sketch of registers: truncated, exponentially spaced minima of hashed
elements, mergeable by taking the larger register.  Bands of registers propose
pairs, the registers of both documents estimate how alike they are, and every
link is confirmed on the full sets.

Groups of copies stay cheap.  Equal sets are collapsed first.  Within a band's
bucket every document is compared with the bucket's most central document only,
the one that shares buckets with the most others.  Where a bucket's documents
have not become one component that way, the remaining links among them are found
exactly: a link's first common shingle, from rare to frequent, stands so early in
both sets that enough of them is left to reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code
from roadlens.llm.components import connected_components
from roadlens.llm.shingles import chunks, mix, shingle_hashes, shingle_set, text_buffer
from roadlens.llm.storage import stored

BANDS = 40
ROWS = 5
#: Ratio between neighbouring register values, and the sketch's rate.
SPACING = 1.001
RATE = 20.0
#: Pairs whose estimated similarity is this much below the threshold are not
#: compared in full: seven standard deviations of the estimate.
MARGIN = 0.2

_SEEDS = np.random.default_rng(20).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def _registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(bounds) - 1, len(_SEEDS)), dtype=np.uint32)
    scratch = np.empty_like(short)
    for k, seed in enumerate(_SEEDS):
        np.multiply(short, seed, out=scratch)
        least[:, k] = np.minimum.reduceat(scratch, bounds[:-1])
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(SPACING)), 0, 65535).astype(np.uint16)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, k::ROWS].astype(np.uint64))
    return keys.view(np.int64)


def _sketch_rows(texts: pa.Array, size: int) -> tuple[list, list, list, list]:
    counts, keys, bands, sketches = [], [], [], []
    data, offsets = text_buffer(texts)
    for start, end in chunks(offsets):
        at = offsets[start : end + 1]
        hashes, bounds = shingle_hashes(data[at[0] : at[-1]], at - at[0], size)
        full = np.flatnonzero(np.diff(bounds))
        registers = iter(()) if not len(full) else zip(*(lambda r: (r, _band_keys(r)))(_registers(hashes, np.append(bounds[full], bounds[-1]))))
        for k in range(end - start):
            own = np.unique(hashes[bounds[k] : bounds[k + 1]])
            counts.append(len(own))
            if len(own):
                row, band = next(registers)
                keys.append(np.array([own.sum(), mix(own ^ np.uint64(len(own))).sum()]).tobytes())
                bands.append(band)
                sketches.append(row.tobytes())
            else:
                keys.append(None)
                bands.append(None)
                sketches.append(None)
    return counts, keys, bands, sketches


def sketches(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_shingles, set_key, bands, registers)`` per row of ``docs``."""
    ship_code()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, registers = _sketch_rows(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(registers, pa.binary())],
                ["id", "n_shingles", "set_key", "bands", "registers"],
            )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
            T.StructField("registers", T.BinaryType()),
        ]
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(sketch, schema)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets from their registers and sizes.

    For each pair of rows the numbers of larger, smaller and equal registers
    are multinomial with chances that depend on the similarity alone; the
    likelihood is concave, so a ternary search finds its peak.
    """
    up, down = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - up - down
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / math.log(SPACING)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        logs = [np.log(np.maximum(p, 1e-12)) for p in (more, less, 1 - more - less)]
        return up * logs[0] + down * logs[1] + same * logs[2]

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


@F.pandas_udf(T.DoubleType())
def _estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    rows = [np.frombuffer(b"".join(x), dtype=np.uint16).reshape(len(x), -1) for x in (a, b)]
    return pd.Series(estimated_similarity(*rows, n_a.to_numpy(float), n_b.to_numpy(float)))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""

    @F.pandas_udf(T.BooleanType())
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last, one = [], None, set()
        for x, y in zip(a, b):
            if y != last:
                last, one = y, shingle_set(y, size)
            other = shingle_set(x, size)
            common = len(one & other)
            out.append(100 * common >= percent * (len(one) + len(other) - common))
        return pd.Series(out, dtype=bool)

    involved = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id"))).distinct()
    texts = stored(docs.join(involved, "id", "left_semi"), "near_duplicates/texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.filter(alike("text_a", "text_b")).select("a", "b")


def _likely(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs with an estimated similarity not clearly below the threshold: ``(a, b, estimate)``."""
    side = lambda x: distinct.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    near = both.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return near.select("a", "b", _estimate("r_a", "r_b", "n_a", "n_b").alias("estimate")).filter(F.col("estimate") >= percent / 100 - MARGIN)


def _prefixes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, shingle, total, place)``: each text's rarest shingles, as many as a link needs to share one of.

    ``place`` is the shingle's position among the ``total`` of its text from
    rare to frequent.  Shingles of a single text are counted but left out.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for start, end in chunks(offsets):
                at = offsets[start : end + 1]
                hashes, bounds = shingle_hashes(data[at[0] : at[-1]], at - at[0], size)
                sets = [np.unique(hashes[bounds[k] : bounds[k + 1]]) for k in range(end - start)]
                rows = np.repeat(np.arange(start, end), [len(x) for x in sets])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("shingle", T.LongType())])
    rows = texts.select("id", "text").mapInArrow(spread, schema)
    rows = stored(rows, "near_duplicates/shingles")
    spread_out = rows.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    totals = rows.groupBy("id").agg(F.count("*").alias("total"))
    order = Window.partitionBy("id").orderBy("texts", "shingle")
    shared = rows.join(spread_out, "shingle").withColumn("k", F.row_number().over(order)).withColumn("n", F.count("*").over(Window.partitionBy("id")))
    placed = shared.join(totals, "id").select("id", "shingle", "total", (F.col("total") - F.col("n") + F.col("k") - 1).alias("place"))
    return placed.filter(f"100 * (total - place) >= {percent} * total")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns ``(<id_col>, n_shingles, component_id, kept)``, one row per input
    row: the size of the document's set, the smallest id reachable over links,
    and whether the document is that one.  Texts that are null or hold no word
    have an empty set and are linked with nothing; a text with fewer than
    ``size`` words is one shingle.  Rows that repeat an id share a component.
    Other columns are ignored.  ``percent`` is meant for 80 and above: lower
    thresholds need more bands to find every pair.
    """
    table = stored(sketches(docs, size, id_col, text_col), "near_duplicates/sketches")
    firsts = table.filter("n_shingles > 0").groupBy("set_key").agg(F.min_by(F.struct("id", "n_shingles", "registers", "bands"), "id").alias("x"))
    distinct = stored(firsts.filter("x.id is not null").select("set_key", "x.*"), "near_duplicates/distinct")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    members = distinct.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("documents")).filter("documents > 1")
    members = stored(members.join(buckets, "band"), "near_duplicates/members")
    central = members.groupBy("id").agg(F.sum("documents").alias("weight"))
    centres = members.join(central, "id").groupBy("band").agg(F.max(F.struct("weight", "id"))["id"].alias("b"))
    stars = members.join(centres, "band").filter("id <> b").select(F.col("id").alias("a"), "b").distinct()
    best = _likely(stars, distinct, percent).groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    links = stored(_confirmed(stored(best, "near_duplicates/best"), texts, size, percent), "near_duplicates/links")

    labels = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    placed = members.join(labels, "id", "left").select("band", "id", F.coalesce("component", "id").alias("label"))
    placed = stored(placed, "near_duplicates/placed")
    split = placed.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x <> y").select("band")
    apart = stored(placed.join(split, "band").select("id", "label").distinct(), "near_duplicates/apart")
    rare = stored(_prefixes(texts.join(apart, "id", "left_semi"), size, percent).join(apart, "id"), "near_duplicates/rare")
    # What two sets can still share from their first common shingle on must be enough for a link.
    enough = f"{100 + percent} * least(p.total - p.place, q.total - q.place) >= {percent} * (p.total + q.total)"
    rest = rare.alias("p").join(rare.alias("q"), F.expr(f"p.shingle = q.shingle and p.label < q.label and {enough}"))
    rest = rest.select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).distinct()
    more = _confirmed(stored(_likely(rest, distinct, percent).select("a", "b"), "near_duplicates/rest"), texts, size, percent)
    more = stored(more, "near_duplicates/more")

    # Further links join whole groups, so only the groups' labels are followed again.
    if not more.isEmpty():
        ends = [rare.select(F.col("id").alias(x), F.col("label").alias(f"label_{x}")).distinct() for x in ("a", "b")]
        joined = connected_components(more.join(ends[0], "a").join(ends[1], "b"), "label_a", "label_b")
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
        named = distinct.select("set_key", "id").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        groups = named.join(joined, "component", "left").select("set_key", F.coalesce("whole", "component").alias("component"))
    else:
        groups = distinct.select("set_key", "id").join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return table.select("id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
