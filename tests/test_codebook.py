"""Decoding rules: the generic operator and the crash codebooks."""

import pytest
from pyspark.sql import functions as F

from roadlens.functions import codes
from roadlens.functions.codebook import RAW, Codebook, decode, lookup_with_default, matches_rule


def run(spark, book, rows):
    df = spark.createDataFrame(rows, "code string, year int")
    return [r.label for r in df.select(decode("code", "year", book).alias("label")).collect()]


def test_first_matching_rule_wins_and_fallbacks(spark):
    book = Codebook.build("t", [("1", None, 1990, "old"), ("1", "any"), ("2", 2000, None, "new")])
    rows = [("1", 1980), ("1", 1995), ("1", None), ("2", 1999), ("2", 2001), ("2", None), (None, 2001), ("01", 1980)]
    assert run(spark, book, rows) == ["old", "any", "any", "2", "new", "2", None, "01"]
    null_book = Codebook.build("t", [("1", "one")], fallback=None)
    assert run(spark, null_book, [("1", 1), ("2", 1)]) == ["one", None]
    const_book = Codebook.build("t", [("1", "one")], fallback="other")
    assert run(spark, const_book, [("1", 1), ("2", 1), (None, 1)]) == ["one", "other", "other"]


def test_rule_order_matters_only_for_overlaps(spark):
    a = Codebook.build("t", [("1", None, 2000, "x"), ("1", 1990, None, "y"), ("2", "z")])
    b = Codebook.build("t", [("2", "z"), ("1", None, 2000, "x"), ("1", 1990, None, "y")])
    c = Codebook.build("t", [("2", "z"), ("1", 1990, None, "y"), ("1", None, 2000, "x")])
    rows = [("1", 1995), ("1", 1980), ("1", 2005), ("2", 1)]
    assert run(spark, a, rows) == run(spark, b, rows)
    assert run(spark, a, rows)[0] == "x" and run(spark, c, rows)[0] == "y"


def test_decoding_keeps_row_count(spark, small):
    df = spark.read.parquet(f"{small}/crash.parquet")
    out = df.select(decode("WEATHER", F.col("YEAR").try_cast("int"), codes.WEATHER))
    assert out.count() == df.count()


@pytest.mark.parametrize(
    "book,code,year,label",
    [
        (codes.STATE, "51", None, "Virginia"),
        (codes.STATE, "3", None, "Unknown"),
        (codes.STATE, "01", None, "Unknown"),
        (codes.STATE, None, None, "Unknown"),
        (codes.STATE, "33", None, "New Hamsphire"),
        (codes.LIGHT, "2", 2009, "Dark-Not Lighted"),
        (codes.LIGHT, "2", 2008, "Dark"),
        (codes.LIGHT, "3", 2009, "Dark but Lighted"),
        (codes.LIGHT, "6", 1990, "6"),
        (codes.LIGHT, "6", 1979, "Dark-Unknown Lighting"),
        (codes.LIGHT, "7", 2008, "7"),
        (codes.WEATHER, "1", 1979, "Clear"),
        (codes.WEATHER, "1", 1980, "Normal"),
        (codes.WEATHER, "1", 2007, "Clear/Cloud (No Adverse Conditions)"),
        (codes.WEATHER, "1", 2010, "Clear"),
        (codes.WEATHER, "1", None, "1"),
        (codes.WEATHER, "99", None, "Unknown"),
        (codes.RURAL_URBAN, "1", 1986, "Urban"),
        (codes.RURAL_URBAN, "1", 1987, "Rural"),
        (codes.RURAL_URBAN, "1", None, "Rural"),
        (codes.RURAL_URBAN, "2", 2015, "Rural"),
        (codes.RURAL_URBAN_REPAIRED, "2", 2015, "Urban"),
        (codes.RURAL_URBAN, "6", 2015, "Trafficway Not in State Inventory"),
        (codes.RURAL_URBAN, "8", 2014, "8"),
        (codes.ROUTE, "6", 1980, "County Road"),
        (codes.ROUTE, "6", 1983, None),
        (codes.ROUTE, "6", 1987, "Local Street-Municipality"),
        (codes.ROUTE, "0", 1987, None),
        (codes.JUNCTION, "19", 2012, "Unknown"),
        (codes.JUNCTION, "8", None, "Not Reported"),
        (codes.JUNCTION, "8", 1990, "Crossover Related"),
        (codes.JUNCTION, "4", 2000, "Driveway, Alley Access etc."),
        (codes.JUNCTION, "0", 2000, "None"),
        (codes.COLLISION, "7", 2001, "Sideswipe (May be Same or Opposite Directoin)"),
        (codes.COLLISION, "8", 2001, "8"),
        (codes.COLLISION, "98", 2002, "Not Reported"),
        (codes.MAKE, "57", 1990, "Lexus"),
        (codes.MAKE, "57", 1991, "Yugo"),
        (codes.MAKE, "4", 1991, "4"),
        (codes.MAKE, "35", None, "35"),
        (codes.TRAVEL_SPEED, "97", 2008, "> 96 mph"),
        (codes.TRAVEL_SPEED, "97", 2009, "97"),
        (codes.TRAVEL_SPEED, "997", 1990, "> 151 mph"),
    ],
)
def test_crash_codebook_edges(spark, book, code, year, label):
    assert run(spark, book, [(code, year)]) == [label]


def test_every_code_in_every_year_matches_a_plain_reading(spark):
    """Decode every listed code in every year 1975-2020 and compare with a Python reading of the rules."""
    for book in codes.CODEBOOKS.values():
        rows = [(c, y) for c in book.codes() + ["unlisted"] for y in list(range(1975, 2021)) + [None]]
        got = run(spark, book, rows)
        for (c, y), g in zip(rows, got):
            want = None
            for r in book.rules:
                ok = r.code == c and (r.first_year is None or (y is not None and y >= r.first_year)) and (
                    r.last_year is None or (y is not None and y <= r.last_year)
                )
                if ok:
                    want = r.label
                    break
            else:
                want = c if book.fallback == RAW else book.fallback
            assert g == want, (book.name, c, y)


def test_matches_rule(spark):
    df = spark.createDataFrame([("57", 1990), ("06", 1990), ("7", 2008), ("7", 2009), (None, 2000)], "code string, year int")
    light = [r.m for r in df.select(matches_rule("code", "year", codes.LIGHT).alias("m")).collect()]
    assert light == [False, False, False, True, False]


def test_lookup_with_default(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    out = [r.v for r in df.select(lookup_with_default("k", {"a": "A"}, "none").alias("v")).collect()]
    assert out == ["A", "none", "none"]


def test_decode_plan_stays_in_the_jvm(spark, small):
    df = spark.read.parquet(f"{small}/crash.parquet").select(decode("MAN_COLL", F.lit(2001), codes.COLLISION).alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
