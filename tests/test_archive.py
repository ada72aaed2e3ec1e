"""Archive reading, lake loads and re-runs on small ZIP files built by the test.

All archive contents here are made up for the test.
"""

import datetime
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from roadlens.plans import ingest
from roadlens.sources import archive


def make_zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture()
def archives(spark):
    a1990 = make_zip(
        {
            "ACCIDENT.CSV": "ST_CASE,STATE,YEAR\r\n10001,01,90\r\nST_CASE,STATE,YEAR\r\n10002,6,90\r\n\r\n",
            "person.csv": "ST_CASE,AGE,HOSP_MIN\n10001,30,5\n",
            "Vehicle.CSV": "VEH_NO,ST_CASE\n1,10001\n",
            "other.csv": "A,B\n1,2\n",
            "sub/accident.csv": "ST_CASE,STATE\n9,9\n",
        }
    )
    a1991 = make_zip(
        {
            "accident.csv": "STATE,ST_CASE,WRK_ZONE\n6,20001,0\n",
            "PERSON.csv": "AGE,ST_CASE\n40,20001\n41,20001\n",
            "vehicle.csv": "ST_CASE,VEH_NO\n",
        }
    )
    t = datetime.datetime(2021, 1, 1)
    rows = [("landing/b0/1990_car.zip", t, len(a1990), a1990), ("landing/b1/1991_car.zip", t, len(a1991), a1991)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_only_listed_members_are_read(spark, archives):
    members = {r.member for r in archive.member_lines(archives).select("member").distinct().collect()}
    assert members == {"ACCIDENT.CSV", "person.csv", "Vehicle.CSV", "accident.csv", "PERSON.csv", "vehicle.csv"}


def test_long_form_aligns_by_name(spark, archives):
    long = ingest.archive_member_scan(archives)
    acc = {(r.path[-12:-8], r.line, r.column): r.value for r in long.filter(F.lower("member") == "accident.csv").collect()}
    assert acc[("1990", 1, "STATE")] == "01" and acc[("1990", 2, "ST_CASE")] == "10002"
    assert acc[("1991", 1, "ST_CASE")] == "20001" and acc[("1991", 1, "STATE")] == "6"
    assert ("1990", 3, "STATE") not in acc  # the repeated header and the empty line are not data


def test_ingest_summary_and_lake(spark, archives, tmp_dir):
    lake = f"{tmp_dir}/lake"
    summary = {(r.entity, r.year): (r.rows, r.columns) for r in ingest.ingest_archives(archives, lake).collect()}
    assert summary[("accident", 1990)] == (2, 3)
    assert summary[("vehicle", 1991)] == (0, 2)
    acc = spark.read.parquet(f"{lake}/accident")
    states = {r.STATE for r in acc.collect()}
    assert "1" in states and "01" not in states  # integer text loses leading zeros as type inference does
    assert {r.file_year for r in acc.select("file_year").distinct().collect()} == {1990, 1991}


def test_rerun_replaces_only_its_years(spark, archives, tmp_dir):
    lake = f"{tmp_dir}/lake"
    ingest.ingest_archives(archives, lake)
    before = {r.entity: r for r in ingest.lake_summary(spark, lake).collect()}
    files_1990 = sorted(os.listdir(f"{lake}/person/file_year=1990"))
    bytes_1990 = [open(f"{lake}/person/file_year=1990/{f}", "rb").read() for f in files_1990]
    ingest.ingest_archives(archives, lake, [1991])
    ingest.ingest_archives(archives, lake, [1991])
    after = sorted(tuple(r) for r in ingest.lake_summary(spark, lake).collect())
    assert after == sorted(tuple(r) for r in ingest.lake_summary(spark, lake).collect())
    assert sorted(os.listdir(f"{lake}/person/file_year=1990")) == files_1990
    assert [open(f"{lake}/person/file_year=1990/{f}", "rb").read() for f in files_1990] == bytes_1990
    counts = {(r.entity, r.year): r.rows for r in ingest.lake_summary(spark, lake).collect()}
    assert counts[("person", 1991)] == 2 and counts[("accident", 1990)] == 2
    assert before


def test_schema_drift(spark, archives):
    rep = {(r.year, r.entity): r for r in ingest.schema_drift_report(archives).collect()}
    assert rep[(1991, "accident")].extra == ["WRK_ZONE"]
    assert "YEAR" in rep[(1991, "accident")].missing
    assert rep[(1990, "person")].extra == ["HOSP_MIN"]


def test_headers_are_read_without_their_data(spark, archives):
    heads = archive.member_lines(archives, headers_only=True)
    assert heads.filter("line > 0").isEmpty() and heads.count() == 6
    # Damaged data after the header does not matter: the member is not unzipped that far.
    lines = "".join(f"{k},{k * 7919 % 100003}\n" for k in range(200_000))
    content = bytearray(make_zip({"accident.csv": f"ST_CASE,STATE\n{lines}"}))
    with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
        assert zf.infolist()[0].file_size > 1_000_000
    content[len(content) // 2] ^= 0xFF
    rows = archive._member_lines("1990_car.zip", None, bytes(content), archive.MEMBERS, False, headers_only=True)
    assert [r[5] for r in rows] == ["ST_CASE,STATE"]


def test_external_tables_show_every_year(spark, archives, tmp_dir):
    lake = f"{tmp_dir}/lake"
    ingest.ingest_archives(archives, lake)
    ingest.register_external_tables(spark, lake, suffix="_probe_table")
    out = {r.table_name: r for r in ingest.register_external_tables(spark, lake, suffix="_probe_table").collect()}
    assert out["accident_probe_table"].row_count == 3 and out["accident_probe_table"].year_count == 2


def test_consolidate_keeps_listed_columns(spark, archives, tmp_dir):
    ingest.consolidate_csv(archives, tmp_dir)
    acc = spark.read.parquet(f"{tmp_dir}/accident")
    assert "WRK_ZONE" not in acc.columns and "HARM_EV" in acc.columns
    assert acc.filter(F.col("STATE") == "STATE").count() == 1  # a repeated header line stays a row
    per = spark.read.parquet(f"{tmp_dir}/person")
    assert {r.YEAR for r in per.collect()} == {"1990", "1991"}
    assert "HOSP_MIN" not in per.columns


def test_csv_export_one_file_per_year(spark, tmp_dir):
    rows = [(1990, "a,b", 1), (1990, 'q"x', 2), (1991, None, None), (None, "z", 3)]
    df = spark.createDataFrame(rows, "Year int, v string, n int")
    ingest.export_csv_by_year(df, f"{tmp_dir}/out")
    out = {r.Year: (r.rows, r.files) for r in ingest.export_summary(spark, f"{tmp_dir}/out").collect()}
    assert out == {1990: (2, 1), 1991: (1, 1), None: (1, 1)}
    back = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_dir}/out").filter("Year = 1990")
    assert sorted(r.v for r in back.collect()) == ["a,b", 'q"x']


def _python_reading(rows):
    """Expected member contents from reading every landed archive directly."""
    wanted = {"accident.csv", "person.csv", "vehicle.csv"}
    long, summary = {}, {}
    for path, content in rows:
        year = int(os.path.basename(path)[:4])
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for name in zf.namelist():
                if name.lower() not in wanted:
                    continue
                text = zf.read(name).decode("utf-8").replace("\r\n", "\n").replace("\r", "\n")
                lines = text.split("\n")
                header, n = lines[0], 0
                for line in lines[1:]:
                    if line == "" or line == header:
                        continue
                    n += 1
                    values = line.split(",")
                    for i, col in enumerate(header.split(",")):
                        v = values[i] if i < len(values) else None
                        long[(path, name, n, col)] = v if v != "" else None
                entity = name.lower()[:-4]
                cols = len({c for c in header.split(",") if c})
                summary[(entity, year, path)] = (summary.get((entity, year, path), (0, 0))[0] + n, cols)
    return long, summary


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_landed_archives_match_a_direct_reading(spark, request, root_name, tmp_dir):
    root = request.getfixturevalue(root_name)
    arch = spark.read.parquet(f"{root}/landed_archive.parquet")
    long, summary = _python_reading([(r.path, bytes(r.content)) for r in arch.select("path", "content").collect()])
    got_long = {(r.path, r.member, r.line, r.column): r.value for r in ingest.archive_member_scan(arch).collect()}
    assert got_long == long
    got = {(r.entity, r.year, r.path): (r.rows, r.columns) for r in ingest.ingest_archives(arch, f"{tmp_dir}/lake").collect()}
    assert got == summary
    stored = {(r.entity, r.year): r.rows for r in ingest.lake_summary(spark, f"{tmp_dir}/lake").collect()}
    per_year = {}
    for (entity, year, _), (n, _) in summary.items():
        per_year[(entity, year)] = per_year.get((entity, year), 0) + n
    assert {k: v for k, v in stored.items()} == {k: v for k, v in per_year.items() if v > 0}


def test_scan_landing_folder_with_binary_files(spark, archives, tmp_dir):
    for r in archives.collect():
        path = os.path.join(tmp_dir, "landing", r.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(bytes(r.content))
    listed = archive.scan_archives(spark, f"{tmp_dir}/landing")
    assert listed.count() == 2
    got = {(r.entity, r.year): r.rows for r in ingest.ingest_archives(listed, f"{tmp_dir}/lake").collect()}
    assert got[("accident", 1990)] == 2 and got[("person", 1991)] == 2


def test_consolidated_files_store_text_only(spark, archives, tmp_dir):
    import pyarrow.parquet as pq

    ingest.consolidate_csv(archives, tmp_dir)
    for entity in ("accident", "person", "vehicle"):
        for dirpath, _, names in os.walk(f"{tmp_dir}/{entity}"):
            for n in names:
                if n.endswith(".parquet"):
                    schema = pq.read_schema(os.path.join(dirpath, n))
                    assert all(str(t) == "string" for t in schema.types), (entity, schema)


def test_year_filters_prune_lake_partitions(spark, archives, tmp_dir):
    lake = f"{tmp_dir}/lake"
    ingest.ingest_archives(archives, lake)
    df = spark.read.parquet(f"{lake}/person").filter(F.col("file_year") == 1991)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_year" in plan and "(file_year" in plan
    assert df.count() == 2


def test_leading_zeros_go_at_any_length(spark):
    texts = ["0" * 4 + "1" * 18, "+007", "-00", "-012", "0", "1.50", "x01"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(archive.normalise_integer_text("v"))
    assert [r[0] for r in df.collect()] == ["1" * 18, "7", "0", "-12", "0", "1.50", "x01"]
