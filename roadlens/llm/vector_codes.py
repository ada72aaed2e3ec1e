"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's method on members that stay where they are.
A part of a vector lives in the partition that its (position, entry, salt)
names.  The partitions update the entries from the members they hold; then only
members that are nearer to another entry move, in the next shuffle.  The salt
is a hash of the part, which spreads a popular entry over all partitions, and
equal parts of one partition count as one weighted member, so neither a large
cluster nor many copies of one vector burden a single task.

Everything is computed in whole numbers and does not depend on the order or
the partitions of the rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code
from roadlens.llm.shingles import mix
from roadlens.llm.storage import stored

SCALE = 4096
#: Scaled components beyond this are taken for it, so that distances fit into 64 bits for up to 1,024 components.
LARGEST = 1 << 25
#: Members that are handled at once.
BLOCK = 1 << 16
#: Rounds after which the members are checkpointed, so that a lost executor never costs more than these.
CHECKPOINT_ROUNDS = 10


#: Distinct vector parts of one position: (position, parts, how often each occurs, salts, the entries they belong to).
#: A plain tuple, which executors can unpickle without this package.
Members = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def take(members: Members, which: np.ndarray) -> Members:
    position, *columns = members
    return (position, *(x[which] for x in columns))


def whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of scaled whole numbers."""
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def cut(vectors: np.ndarray, positions: int) -> np.ndarray:
    """``(position, vector, component)``; zeros fill up the last part."""
    missing = -vectors.shape[1] % positions
    filled = np.pad(vectors, ((0, 0), (0, missing)))
    return np.ascontiguousarray(filled.reshape(len(vectors), positions, -1).transpose(1, 0, 2))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equally near ones, and its squared distance."""
    distances = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows, how often each occurs, and a hash of each."""
    hashes = np.zeros(len(parts), dtype=np.uint64)
    for column in parts.T:
        hashes = mix(hashes + column.view(np.uint64) + np.uint64(1))
    order = np.argsort(hashes, kind="stable")
    parts, hashes = parts[order], hashes[order]
    first = np.flatnonzero(np.concatenate(([True], (parts[1:] != parts[:-1]).any(axis=1))))
    return parts[first], np.diff(np.append(first, len(parts))), hashes[first]


def _same(key: int) -> int:
    return key


def _dealt(members: Members, entries: int, partitions: int) -> Iterator[tuple[int, Members]]:
    """Members by the partition that owns their (position, entry, salt)."""
    position, _, _, salts, owners = members
    homes = (position * entries + owners + salts) % partitions
    order = np.argsort(homes, kind="stable")
    bounds = np.flatnonzero(np.diff(homes[order])) + 1
    for which in np.split(order, bounds) if len(order) else []:
        yield int(homes[which[0]]), take(members, which)


def _blocks(held: Iterator[Members]) -> Iterator[Members]:
    """Small groups of members joined into larger ones."""
    waiting: dict[int, list[Members]] = {}

    def joined(group: list[Members]) -> Members:
        return (group[0][0], *map(np.concatenate, zip(*(x[1:] for x in group))))

    for members in held:
        group = waiting.setdefault(members[0], [])
        group.append(members)
        if sum(len(x[2]) for x in group) >= BLOCK:
            yield joined(waiting.pop(members[0]))
    yield from map(joined, waiting.values())


def _first_members(vectors: DataFrame, column: str, length: int, codebooks: np.ndarray, partitions: int) -> RDD:
    """All vector parts, each sent to the owner of its nearest entry."""
    positions, entries = codebooks.shape[:2]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, parts in enumerate(cut(whole_numbers(batch.column(0), length), positions)):
                if not len(parts):
                    continue
                parts, counts, hashes = _distinct(parts)
                salts = (hashes % np.uint64(partitions)).astype(np.int64)
                members = (position, parts.astype(np.int32), counts, salts, nearest(parts, codebooks[position])[0])
                rows = list(_dealt(members, entries, partitions))
                yield pa.RecordBatch.from_pydict({"home": pa.array([k for k, _ in rows], pa.int32()), "members": pa.array([pickle.dumps(x) for _, x in rows], pa.binary())})

    def unpacked(row) -> tuple[int, Members]:
        return row.home, pickle.loads(row.members)

    return vectors.select(column).mapInArrow(deal, "home int, members binary").rdd.map(unpacked).partitionBy(partitions, _same)


def _updated(residents: RDD, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its members, rounded down; entries without members stay."""
    positions, entries, width = codebooks.shape

    def sums(held: Iterator[tuple[int, Members]]) -> Iterator[np.ndarray]:
        total = np.zeros((positions, entries, width + 1), dtype=np.int64)
        for _, (position, parts, counts, _, owners) in held:
            np.add.at(total[position], owners, np.column_stack((parts * counts[:, None], counts)))
        yield total

    total = residents.mapPartitions(sums).treeReduce(np.add)
    counts = total[:, :, width:]
    return np.where(counts > 0, total[:, :, :width] // np.maximum(counts, 1), codebooks)


def _resettled(residents: RDD, codebooks: np.ndarray, partitions: int) -> tuple[RDD, RDD]:
    """Residents after their entries have moved, and the kept copy both their parts are read from.

    Members whose nearest entry is still the same stay in their partition; only the others are shuffled.
    """
    entries = codebooks.shape[1]

    def judged(held: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, bool, Members]]:
        home = None

        def members() -> Iterator[Members]:
            nonlocal home
            for home, x in held:
                yield x

        for x in _blocks(members()):
            position, parts, counts, salts, owners = x
            found = nearest(parts.astype(np.int64), codebooks[position])[0]
            stays = found == owners
            yield home, True, take(x, stays)
            for target, moving in _dealt(take((position, parts, counts, salts, found), ~stays), entries, partitions):
                yield target, False, moving

    split = residents.mapPartitions(judged, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    staying = split.mapPartitions(lambda rows: ((home, x) for home, stays, x in rows if stays), preservesPartitioning=True)
    moving = split.mapPartitions(lambda rows: ((home, x) for home, stays, x in rows if not stays)).partitionBy(partitions, _same)
    # Both sides have the same partitioner, so the union joins them partition by partition without a shuffle.
    return staying.union(moving), split


def fitted_codebooks(vectors: DataFrame, column: str, start: np.ndarray, length: int, rounds: int, partitions: int | None = None) -> np.ndarray:
    """``start``, codebooks of shape (position, entry, component), after ``rounds`` of Lloyd's method over all vectors."""
    ship_code()
    spark = vectors.sparkSession
    partitions = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), vectors.rdd.getNumPartitions())
    codebooks, kept = start, []
    residents = _first_members(vectors, column, length, start, partitions)
    for k in range(1, rounds + 1):
        codebooks = _updated(residents, codebooks)
        # The step before has been read for the last time.
        for old in kept[:-1]:
            old.unpersist()
        kept = kept[-1:]
        if k < rounds:
            residents, split = _resettled(residents, codebooks, partitions)
            if k % CHECKPOINT_ROUNDS == 0:
                split.checkpoint()
            kept.append(split)
    for old in kept:
        old.unpersist()
    return codebooks


def codebook_text(codebooks: np.ndarray) -> str:
    """All components of all entries, by position and entry, joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def compressed(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", positions: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``(<id_col>, <label_col>, code, error)`` per usable vector, and the codebooks.

    A vector is usable if neither it nor a component is null, NaN or infinite,
    and if it is as long as the one with the smallest id.  Components become
    ``floor(4096 * x)``.  ``code`` has two hexadecimal digits per part, ``error``
    is the squared distance between the vector and what its code stands for.
    Codebooks start from the vectors with the smallest ids (ties: the smaller
    vector).  Repeated rows are coded one by one; other columns are ignored.
    A table without usable vectors gives no rows and empty codebooks.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits name at most 256 entries")
    ship_code()
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = rows.filter(value.isNotNull() & (F.size(value) > 0) & finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("vector"))
    schema = T.StructType([T.StructField("id", usable.schema["id"].dataType), T.StructField("label", usable.schema["label"].dataType), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    names = {"id": id_col, "label": label_col}
    # One row, then at most as many as a codebook has entries.
    shortest = usable.orderBy("id", "vector").select(F.size("vector")).first()
    if shortest is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnsRenamed(names), np.zeros((positions, 0, 0), dtype=np.int64)
    length = shortest[0]
    usable = usable.filter(F.size("vector") == length)
    first = [r.vector for r in usable.orderBy("id", "vector").limit(entries).select("vector").collect()]
    start = cut(whole_numbers(pa.array(first, pa.list_(pa.float64())), length), positions)
    codebooks = fitted_codebooks(usable, "vector", start, length, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((len(batch), positions), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for position, parts in enumerate(cut(whole_numbers(batch.column(2), length), positions)):
                codes[:, position], distances = nearest(parts, codebooks[position])
                errors += distances
            digits, size = codes.tobytes().hex(), 2 * positions
            texts = [digits[k : k + size] for k in range(0, len(digits), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(errors)], ["id", "label", "code", "error"])

    return usable.mapInArrow(encode, schema).withColumnsRenamed(names), codebooks


def with_label_error(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the errors of all vectors of equal label added up; nulls count as one label."""
    coded = stored(coded, "vector_codes")
    sums = stored(coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(sums, F.col(label_col).eqNullSafe(F.col("_label"))).drop("_label")
