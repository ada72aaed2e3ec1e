"""Current-version merge, revisions and header quarantine on rows built by the test."""

import datetime
import random

from pyspark.sql import functions as F

from roadlens.plans import quality

COLS = "ST_CASE string, YEAR string, STATE string, FATALS string, DRUNK_DR string, SOURCE_FILE string, LOADED_AT timestamp"


def t(h):
    return datetime.datetime(2021, 1, 1, h)


ROWS = [
    ("1", "85", "6", "1", "0", "raw/accident/1985_accident.parquet", t(1)),
    ("1", "85", "6", "1", "0", "raw/accident/1985_accident.parquet", t(1)),  # a file loaded twice
    ("1", "1985", "6", "2", "0", "raw/accident/1985_accident_rev.parquet", t(5)),  # a revision
    ("2", "1990", "6", "1", "1", "raw/accident/1990_accident.parquet", t(2)),
    ("2", "1991", "6", "3", "1", "raw/accident/1991_accident.parquet", t(2)),  # same number, other year
    ("3", "2000", "STATE", "FATALS", "DRUNK_DR", "raw/accident/2000_accident.parquet", t(3)),  # header copy
    ("4", "2000", None, "1", "0", "raw/accident/2000_accident.parquet", t(3)),  # NULL state is dropped
]


def test_quarantine_splits_every_row_once(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, COLS)
    passed = quality.quarantine_header_rows({"crash": df}, tmp_dir)["crash"]
    side = spark.read.parquet(f"{tmp_dir}/crash")
    assert side.count() == 1 and passed.count() == len(ROWS) - 1
    assert passed.filter(F.col("STATE").isNull()).count() == 1
