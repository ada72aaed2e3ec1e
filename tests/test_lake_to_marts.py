"""From landed archives to marts through a lake whose columns never vanish.

All archive contents here are made up for the test.
"""

import datetime
import random

import pytest
from test_archive import make_zip
from roadlens.plans import ingest

FILES = {
    1990: {
        "accident.csv": "ST_CASE,STATE,YEAR,FATALS,LATITUDE\n10001,6,90,2,30.5\n10002,06,90,,\nST_CASE,STATE,YEAR,FATALS,LATITUDE\n",
        "PERSON.csv": "ST_CASE,AGE,VEH_NO,PER_NO,INJ_SEV\n10001,30,1,1,4\n10001,31,1,2,4\n10002,7,0,1,0\n",
        "vehicle.csv": "VEH_NO,ST_CASE,YEAR,DEATHS\n1,10001,1990,2\n2,10001,1990,0\n",
    },
    1991: {
        "accident.csv": "latitude,STATE,ST_CASE,WRK_ZONE,FATALS\n31.5,6,20001,0,1\n",
        "person.csv": "AGE,ST_CASE,VEH_NO,PER_NO,INJ_SEV,YEAR\n40,20001,1,1,4,\n41,99999,1,1,0,1991\n",
        "vehicle.csv": "ST_CASE,VEH_NO\n20001,1\n",
    },
}


def landed(spark, folder, files, order=0):
    """A folder of tables with one archive per year."""
    rows = []
    for year, members in files.items():
        members = list(members.items())
        random.Random(order).shuffle(members)
        content = make_zip(dict(members))
        rows.append((f"landing/b{order}/{year}_car.zip", datetime.datetime(2021, 1, 1), len(content), content))
    random.Random(order).shuffle(rows)
    spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{folder}/landed_archive.parquet")
    return folder


def test_no_column_vanishes_when_a_year_is_loaded_again(spark, tmp_dir):
    archives = spark.read.parquet(f"{landed(spark, tmp_dir, FILES)}/landed_archive.parquet")
    lake = f"{tmp_dir}/lake"
    ingest.ingest_archives(archives, lake, [1990])
    assert "WRK_ZONE" not in ingest.read_lake(spark, lake, "accident").columns
    ingest.ingest_archives(archives, lake)
    columns = ingest.read_lake(spark, lake, "accident").columns
    assert "WRK_ZONE" in columns and "latitude" not in columns
    ingest.ingest_archives(archives, lake, [1990])
    assert ingest.read_lake(spark, lake, "accident").columns == columns
    assert set(spark.read.parquet(f"{lake}/accident").columns) == set(columns)
    assert {(r.ST_CASE, r.YEAR, r.WRK_ZONE) for r in ingest.read_lake(spark, lake, "accident").collect()} == {("10001", "90", None), ("10002", "90", None), ("20001", "1991", "0")}
    ingest.register_external_tables(spark, lake, "_wide_table")
    assert "WRK_ZONE" in spark.table("accident_wide_table").columns and spark.table("accident_wide_table").count() == 3
