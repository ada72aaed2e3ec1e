"""Product codes of vectors against Lloyd's method written out plainly, on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code string, vector string"


def plain_codes(vectors: np.ndarray, positions: int, entries: int, rounds: int):
    missing = -vectors.shape[1] % positions
    parts = np.pad(np.floor(vectors * 4096).astype(int), ((0, 0), (0, missing))).reshape(len(vectors), positions, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    distances = lambda: ((parts[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        owners = distances().argmin(-1)
        for p in range(positions):
            for e in range(books.shape[1]):
                if len(mine := parts[owners[:, p] == e, p]):
                    books[p, e] = mine.sum(0) // len(mine)
    return distances().argmin(-1), distances().min(-1).sum(-1), books


def made_up_vectors(n: int, width: int) -> list:
    """Clusters of unequal size; a third of all vectors are copies of one."""
    draw = random.Random(n)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    some = [[c + draw.gauss(0, 0.2) for c in centres[min(draw.randrange(12), 5)]] for _ in range(n)]
    return [some[0] if k % 3 == 2 else v for k, v in enumerate(some)]


@pytest.mark.parametrize(("n", "width", "positions", "entries", "rounds"), [(400, 16, 8, 16, 6), (90, 10, 4, 5, 12), (7, 8, 8, 16, 6)])
def test_codes_equal_the_plain_method(spark, n, width, positions, entries, rounds):
    vectors = np.array(made_up_vectors(n, width), dtype=np.float32).astype(float)
    rows = [(k, v.tolist(), None if k % 4 == 0 else k % 3, "clash", "clash", "clash") for k, v in enumerate(vectors)]
    odd = [(-1, None), (-2, []), (-3, [None] * width), (-4, [float("nan")] * width), (-5, [float("inf")] * width), (10**6, [0.5])]
    rows += [(k, v, 1, "", "", "") for k, v in odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = vector_codes.compressed(df, positions=positions, entries=entries, rounds=rounds)
    found = {r.vec_id: r for r in vector_codes.with_label_error(coded).collect()}
    codes, errors, wanted = plain_codes(vectors, positions, entries, rounds)
    assert (books == wanted).all()
    assert {k: (r.code, r.error) for k, r in found.items()} == {k: ("".join(f"{x:02x}" for x in c), e) for k, (c, e) in enumerate(zip(codes, errors))}
    for r in found.values():
        assert r.label_error == sum(x.error for x in found.values() if x.label == r.label)


def test_members_that_keep_their_entry_stay(spark):
    vectors = np.array(made_up_vectors(300, 16))
    df = spark.createDataFrame([(v.tolist(),) for v in vectors], "v array<double>").repartition(3)
    start = vector_codes.cut(np.floor(vectors[:8] * 4096).astype(np.int64), 4)
    residents = vector_codes._first_members(df, "v", 16, start, 6)
    moved = vector_codes._updated(residents, start)
    settled, kept = vector_codes._resettled(residents, moved, 6)
    assert settled.getNumPartitions() == 6
    # One shuffle lies behind the first members, one behind those that move; the union itself needs none.
    assert settled._jrdd.rdd().partitioner().isDefined()
    count = lambda rdd: rdd.map(lambda x: int(x[-1][2].sum())).sum()
    assert count(settled) == count(residents) == 4 * 300
    assert 0 < count(kept.filter(lambda x: not x[1])) < 4 * 300
    for partition in settled.glom().collect():
        for home, (position, _, _, salts, owners) in partition:
            assert ((position * 8 + owners + salts) % 6 == home).all()


def test_repeated_ids_and_no_usable_rows(spark):
    df = spark.createDataFrame([(1, [0.1, 0.2], None, "", "", "")] * 3, SCHEMA)
    coded, _ = vector_codes.compressed(df, positions=2)
    assert [(r.code, r.error) for r in coded.collect()] == [("0000", 0)] * 3
    none, books = vector_codes.compressed(df.withColumn("embedding", F.lit(None).cast("array<float>")))
    assert vector_codes.with_label_error(none).collect() == [] and books.size == 0
