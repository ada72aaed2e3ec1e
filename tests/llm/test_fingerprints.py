"""Weighted fingerprints and their comparison with the next document, on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import fingerprints, jobs, neighbours

WORDS = [a + b for a in ("ba", "le", "mi", "to", "ru") for b in ("na", "vi", "ster", "do", "ling")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))


def similarity(a: str, b: str) -> float:
    a, b = (Counter(x.encode().lower().split()) for x in (a, b))
    words = a.keys() | b.keys()
    return sum(min(a[w], b[w]) for w in words) / max(1, sum(max(a[w], b[w]) for w in words))


@pytest.fixture(scope="module")
def texts() -> list:
    """Prose, a copy, odd texts (null, empty, blank, not ASCII), one long text and one long word."""
    return [*(prose(k, 40 * k + 20) for k in range(8)), prose(3, 140), None, "", " \n ", "Émile 😀 naïve ñ", prose(9, 30_000), "x" * 70_000, "one"]


def test_likeness_estimates_the_weighted_overlap(spark):
    base = prose(1, 400)
    rows = [(base, base), (base, prose(2, 400)), (base, base + " " + prose(3, 400)), (base, base + " " + base), (base.upper(), base), ("a b", "c d"), ("", "a"), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")))
    for (a, b), (found,) in zip(rows, df.collect()):
        wanted = 1.0 if not (a or b) else similarity(a or "", b or "")
        assert abs(found - wanted) < 4 * (wanted * (1 - wanted) / fingerprints.SAMPLES) ** 0.5 + 1e-3
    assert spark.range(1).select(fingerprints.likeness(F.lit(None).cast("string"), fingerprints.fingerprint(F.lit("a")))).first()[0] is None


def test_estimates_are_unbiased():
    pairs = [(prose(k, 60), prose(k, 40) + " " + prose(k + 500, 30)) for k in range(150)]
    data = [x.encode() for pair in pairs for x in pair]
    found = fingerprints.samples(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
    errors = [(found[2 * k] == found[2 * k + 1]).mean() - similarity(*pair) for k, pair in enumerate(pairs)]
    assert abs(np.mean(errors)) < 0.015


def test_long_texts_are_read_in_pieces(texts):
    data = [(t or "").encode() for t in texts]
    buffer, offsets = np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)])
    for whole, cut in zip(fingerprints.word_weights(buffer, offsets), fingerprints.word_weights(buffer, offsets, 500)):
        assert (whole == cut).all()


@pytest.mark.parametrize("partitions", [1, 5])
def test_every_document_meets_the_next(spark, texts, tmp_dir, partitions):
    rows = [(3 * k, t, "clash", "clash") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, next_text string").repartition(partitions)
    df.write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r.doc_id: r for r in jobs.half_replaced_fingerprints(spark, tmp_dir).collect()}
    assert len(found) == len(texts)
    plain = [t or "" for t in texts]
    for k, text in enumerate(plain):
        row, after = found[3 * k], plain[(k + 1) % len(plain)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint != found[0].fingerprint or k == 0
        if edited == text:
            assert row.near_edited == 1.0
    assert found[9].fingerprint == found[24].fingerprint


def test_pairs_of_one_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a")], "n int, v string")
    compare = lambda df: [df["n"], df["next_v"]]
    assert [tuple(r) for r in neighbours.compared_with_next(rows, ["n"], compare).collect()] == [(1, "a")]
    assert neighbours.compared_with_next(rows.filter("n > 1"), ["n"], compare).collect() == []
