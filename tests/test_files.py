"""File sources and sinks: round trips through files written by the test (made-up rows)."""

import os


from roadlens.operators import conform
from roadlens.sources import files


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_reordered_csv_aligns_by_name(spark, tmp_dir):
    write_text(f"{tmp_dir}/a/1990_accident.csv", "A,B\n1,x\n")
    write_text(f"{tmp_dir}/b/1991_accident.csv", "B,A\ny,2\n")
    write_text(f"{tmp_dir}/b/notes.csv", "A,B\n9,9\n")
    frames = [files.csv_scan(spark, f"{tmp_dir}/a"), files.csv_scan(spark, f"{tmp_dir}/b", glob="[12]*.csv")]
    out = conform.union_by_name([conform.conform(f, ["A", "B"]) for f in frames])
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x"), ("2", "y")]
    # One read over both files would align them by position; stacking groups by header.
    paths = files.discover_csv(spark, tmp_dir)
    assert [os.path.basename(p) for p in paths] == ["1990_accident.csv", "1991_accident.csv"]
    found = files.stack_csv(spark, paths, ["A", "B", "YEAR"])
    assert sorted(tuple(r) for r in found.collect()) == [("1", "x", "1990"), ("2", "y", "1991")]


def test_multi_year_scan_with_drift(spark, tmp_dir):
    spark.createDataFrame([(1, 5.0, "z")], "ST_CASE long, FATALS double, EXTRA string").write.parquet(f"{tmp_dir}/1990_accident.parquet")
    spark.createDataFrame([(2, 3, "91")], "ST_CASE long, FATALS long, YEAR string").write.parquet(f"{tmp_dir}/1991_accident.parquet")
    spark.createDataFrame([(3, 4)], "ST_CASE long, FATALS long").write.parquet(f"{tmp_dir}/1992_accident.parquet")
    df = files.multi_year_scan(spark, files.yearly_files(tmp_dir, "accident", range(1990, 1993)), ["ST_CASE", "YEAR", "FATALS", "STATE"])
    assert dict(df.dtypes) == {"ST_CASE": "string", "YEAR": "string", "FATALS": "string", "STATE": "string"}
    assert sorted(tuple(r) for r in df.collect()) == [("1", "1990", "5.0", None), ("2", "91", "3", None), ("3", "1992", "4", None)]
    try:
        files.multi_year_scan(spark, files.yearly_files(tmp_dir, "accident", range(1990, 1994)), ["ST_CASE"])
        raise AssertionError("a missing year must fail")
    except FileNotFoundError:
        pass


def test_csv_sink_and_view_sql(spark, tmp_dir):
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2)], "v string, n int")
    files.csv_sink(df, f"{tmp_dir}/out")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_dir}/out")
    assert sorted(r.v for r in back.collect()) == ["a,b", 'q"x']
    out = files.view_sql(spark, {"probe_rows": df}, "SELECT sum(n) AS s FROM probe_rows")
    assert out.first().s == 3
    assert files.rebalance(df, 3, "n").rdd.getNumPartitions() == 3
    assert files.rebalance(df).count() == 2


def test_conform_steps(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "STATE int, year string")
    assert conform.default_year(df.drop("year"), 1990).columns == ["STATE", "YEAR"]
    out = conform.conform(df, ["STATE", "YEAR", "CITY"], year=1990)
    assert sorted(tuple(r) for r in out.collect()) == [("1", "1990", None), ("2", "1990", None)]
    assert conform.drop_null_period(df, "year").count() == 1
    pos = conform.union_by_position([df, df.select("STATE", "year")], ["a", "b"])
    assert pos.columns == ["a", "b"] and pos.count() == 4


def test_csv_to_parquet_infers_types_and_overwrite_replaces(spark, tmp_dir):
    write_text(f"{tmp_dir}/in/1990_person.csv", "ST_CASE,AGE,SEX\n10001,007,1\n10002,35,2\n")
    files.csv_to_parquet(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    df = spark.read.parquet(f"{tmp_dir}/out")
    assert dict(df.dtypes)["AGE"] == "int"
    assert sorted(r.AGE for r in df.collect()) == [7, 35]
    files.parquet_overwrite(df.filter("AGE > 10"), f"{tmp_dir}/copy")
    files.parquet_overwrite(df, f"{tmp_dir}/copy")
    assert spark.read.parquet(f"{tmp_dir}/copy").count() == 2


def test_csv_to_parquet_aligns_different_headers_by_name(spark, tmp_dir):
    write_text(f"{tmp_dir}/in/1990_crash.csv", "ID,SPEED,NOTE,DAY,EMPTY,a.b\n1,5,7,1990-01-02,,x\n")
    write_text(f"{tmp_dir}/in/1991_crash.csv", "NOTE,ID,SPEED,DAY,LIT\nwet,3000000000,2.5,1991-02-30,true\n007,2,,1991-01-01,\n")
    write_text(f"{tmp_dir}/in/1992_crash.csv", "ID,SPEED\n")
    files.csv_to_parquet(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    df = spark.read.parquet(f"{tmp_dir}/out")
    kinds = {"ID": "bigint", "SPEED": "double", "NOTE": "string", "DAY": "string", "EMPTY": "string", "a.b": "string", "LIT": "boolean"}
    assert dict(df.dtypes) == kinds
    rows = sorted(tuple(r) for r in df.select("ID", "SPEED", "NOTE", "DAY", "`a.b`", "LIT").collect())
    assert rows == [(1, 5.0, "7", "1990-01-02", "x", None), (2, None, "007", "1991-01-01", None, None), (3000000000, 2.5, "wet", "1991-02-30", None, True)]


def test_quoted_text_survives_a_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([('a "b", c', "1"), ("plain", '"'), ("x,y", "")], "t string, n string").fillna("")
    files.csv_sink(df, f"{tmp_dir}/csv")
    assert {r.t for r in files.csv_scan(spark, f"{tmp_dir}/csv").collect()} == {'a "b", c', "plain", "x,y"}
    files.csv_to_parquet(spark, f"{tmp_dir}/csv", f"{tmp_dir}/parquet")
    assert {r.t for r in spark.read.parquet(f"{tmp_dir}/parquet").collect()} == {'a "b", c', "plain", "x,y"}
