"""Cleaning functions on hand-written edge cases, defaults and repairs, ANSI on and off."""

import datetime
from decimal import Decimal

import pytest

from roadlens.functions import clean


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_expand_year_and_key(spark, ansi):
    assert one(spark, clean.expand_year("y"), [("75",), ("2020",), (None,)], "y string") == ["1975", "2020", None]
    rows = [("10001", "1975"), ("10001", "2005"), ("10001", "77"), (None, "1975")]
    assert one(spark, clean.case_key("c", "y"), rows, "c string, y string") == ["1000175", "1000105", "10001", None]


def test_dates(spark, ansi):
    rows = [("1975", "1", "5"), ("1975", "1", "99"), ("1975", "2", "30"), ("1975", "3", None)]
    schema = "y string, m string, d string"
    assert one(spark, clean.date_from_parts("y", "m", "d"), rows, schema) == [
        datetime.date(1975, 1, 5), None, None, datetime.date(1975, 3, 1)
    ]
    assert one(spark, clean.date_from_parts("y", "m", "d", repair=True), rows, schema)[3] is None


def test_clock_times(spark, ansi):
    rows = [("0", "0"), ("13", "5"), ("24", "0"), ("13", "99"), ("13", None), ("007", "5"), ("88", "88")]
    schema = "h string, m string"
    assert one(spark, clean.clock_time("h", "m"), rows, schema) == ["12:00 AM", "01:05 PM", None, None, None, None, None]
    assert one(spark, clean.clock_time("h", "m", "hh:mm:a"), [("13", "5")], schema) == ["01:05:PM"]


def test_era_merges(spark, ansi):
    rows = [(None, None), ("1", "2")]
    schema = "a string, b string"
    assert one(spark, clean.merge_era_columns("a", "b"), rows, schema) == ["", "12"]
    assert one(spark, clean.merge_era_columns("a", "b", repair=True), rows, schema) == [None, "1"]


def test_model_year_age_fatal(spark, ansi):
    rows = [("85",), ("99",), ("9998",), ("Unknown",), ("5",), ("9999",), (None,)]
    assert one(spark, clean.model_year("v"), rows, "v string") == ["1985", None, None, None, "195", "9999", None]
    assert one(spark, clean.model_year("v", repair=True), rows, "v string")[4:6] == ["1905", None]
    assert one(spark, clean.fatal_flag("v"), [("4",), ("3",), (None,)], "v string") == [1, 0, 0]
    ages = [("0", 2000), ("998", 2000), ("999", 2000), ("99", 2008), ("40", 2000)]
    assert one(spark, clean.clean_age("a", "y"), ages, "a string, y int") == [1, None, None, 99, 40]
    assert one(spark, clean.clean_age("a", "y", repair=True), ages, "a string, y int")[3] is None


def test_height_weight(spark, ansi):
    rows = [("999", "66"), ("180", "999"), ("997", "60"), ("180", None)]
    schema = "w string, h string"
    assert one(spark, clean.driver_weight("w", "h"), rows, schema) == [999, None, None, 180]
    assert one(spark, clean.driver_weight("w", "h", repair=True), rows, schema) == [None, 180, None, 180]
    assert one(spark, clean.driver_height("h"), rows, schema) == [66, None, 60, None]


def test_casts(spark, ansi):
    assert one(spark, clean.cast_flag("v"), [("0",), ("1",), ("9",)], "v string") == [False, True, None]
    assert one(spark, clean.cast_count("v"), [("7",), ("x",), ("7.6",), (None,)], "v string") == [7, None, None, None]
    assert one(spark, clean.lenient_count("v"), [("7",), ("x",), ("7.6",), ("2.0",), (None,)], "v string") == [7, None, 7, 2, None]
    lat = [("32.123455",), ("88888888",), ("99.9999",)]
    assert one(spark, clean.cast_coordinate("v", 7, 5), lat, "v string") == [Decimal("32.12346"), None, Decimal("99.99990")]
    assert one(spark, clean.cast_coordinate("v", 7, 5, 90), lat, "v string")[2] is None


def test_file_year(spark):
    rows = [("raw/person/1983_person.parquet",), ("raw/accident/2019_accident_rev.parquet",), ("x/y",)]
    assert one(spark, clean.file_year("p"), rows, "p string") == [1983, 2019, None]
