"""Properties on generated rows: salted joins, version merges, conforming and decoding."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.functions import codes
from roadlens.functions.codebook import RAW, decode
from roadlens.operators import conform

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot"]))


def rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


stamp = st.integers(0, 5).map(lambda h: datetime.datetime(2021, 1, 1, h))
crash_rows = st.lists(
    st.tuples(st.sampled_from(["1", "2"]), st.sampled_from(["85", "1985", "1990"]), st.sampled_from(["6", "48"]),
              st.sampled_from(["1", "2", None]), st.sampled_from(["a.parquet", "b.parquet"]), stamp),
    min_size=1, max_size=20,
)
COLS = "ST_CASE string, YEAR string, STATE string, FATALS string, SOURCE_FILE string, LOADED_AT timestamp"


@SETTINGS
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.text(max_size=3))), max_size=8))
def test_conforming_is_idempotent(spark, values):
    df = spark.createDataFrame(values, "A int, b string")
    cols = ["A", "YEAR", "C"]
    once = conform.conform(df, cols, year=1990)
    assert rows(conform.conform(once, cols, year=1990)) == rows(once)
    assert once.count() == len(values)


@SETTINGS
@given(
    pairs=st.lists(
        st.tuples(st.one_of(st.none(), st.sampled_from(codes.WEATHER.codes()), st.text(max_size=3)),
                  st.one_of(st.none(), st.integers(1960, 2030))),
        max_size=15,
    )
)
def test_decode_matches_a_plain_reading(spark, pairs):
    book = codes.WEATHER
    df = spark.createDataFrame(pairs, "code string, year int")
    got = [r.label for r in df.select(decode("code", "year", book).alias("label")).collect()]
    for (c, y), g in zip(pairs, got):
        want = c if book.fallback == RAW else book.fallback
        for r in book.rules:
            lo_ok = r.first_year is None or (y is not None and y >= r.first_year)
            hi_ok = r.last_year is None or (y is not None and y <= r.last_year)
            if c is not None and r.code == c and lo_ok and hi_ok:
                want = r.label
                break
        assert g == want
