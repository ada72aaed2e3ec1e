"""Streams give the batch answer whatever the batching, and survive a restart."""

import os

import pytest
from pyspark.sql import functions as F
from roadlens.plans import ingest
from roadlens.sources import tables
from roadlens.streaming import landing


def rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


@pytest.fixture()
def crash_loads(spark, odd, tmp_dir):
    """The odd crash table split by load time into several files, written in load order."""
    crash = tables.crash(spark, odd)
    stamps = [r[0] for r in crash.select("LOADED_AT").distinct().orderBy("LOADED_AT").collect()]
    src = f"{tmp_dir}/loads"
    chunk = max(1, len(stamps) // 4)
    for i in range(0, len(stamps), chunk):
        part = crash.filter(F.col("LOADED_AT").isin(stamps[i : i + chunk]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{src}/load={i:05d}")
    # The file source reads leaf files; give each load its own flat file name.
    flat = f"{tmp_dir}/flat"
    os.makedirs(flat)
    n = 0
    for d in sorted(os.listdir(src)):
        for f in sorted(os.listdir(f"{src}/{d}")):
            if f.endswith(".parquet"):
                os.link(f"{src}/{d}/{f}", f"{flat}/{n:05d}.parquet")
                n += 1
    return crash, flat


def test_landing_each_archive_once(spark, small, tmp_dir):
    arch = tables.archives(spark, small)
    log = f"{tmp_dir}/log"
    paths = [r.path for r in arch.select("path").orderBy("modificationTime").collect()]
    for i, p in enumerate(paths):
        arch.filter(F.col("path") == p).coalesce(1).write.parquet(f"{tmp_dir}/parts/{i:03d}")
    os.makedirs(log)
    for i in range(len(paths)):
        d = f"{tmp_dir}/parts/{i:03d}"
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        os.link(f"{d}/{f}", f"{log}/{i:03d}.parquet")
    # The first archive is listed again in a later log file: it must not load twice.
    d = f"{tmp_dir}/parts/000"
    f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
    os.link(f"{d}/{f}", f"{log}/999.parquet")
    lake, ckpt = f"{tmp_dir}/lake", f"{tmp_dir}/ckpt"
    landing.start(spark, log, lake, ckpt, max_files_per_trigger=2).awaitTermination()
    landing.start(spark, log, lake, ckpt, max_files_per_trigger=2).awaitTermination()
    expected = ingest.ingest_archives(arch, f"{tmp_dir}/batch_lake")
    assert rows(landing.landed(spark, lake)) == rows(expected)
    stored = spark.read.parquet(f"{lake}/person").count()
    assert stored == spark.read.parquet(f"{tmp_dir}/batch_lake/person").count()


def test_path_listed_twice_in_a_later_batch_is_loaded_once(spark, small, tmp_dir):
    archives = tables.archives(spark, small).orderBy("path").limit(2)
    first, second = archives.limit(1), archives.orderBy(F.desc("path")).limit(1)
    landing.load_batch(spark, first, 0, f"{tmp_dir}/lake")
    landing.load_batch(spark, second.unionAll(second).unionAll(first), 1, f"{tmp_dir}/lake")
    landing.load_batch(spark, archives, 0, f"{tmp_dir}/once")
    assert rows(landing.landed(spark, f"{tmp_dir}/lake")) == rows(landing.landed(spark, f"{tmp_dir}/once"))


def test_a_failed_read_is_not_an_empty_table(spark, tmp_dir):
    assert tables.stored(spark, f"{tmp_dir}/nothing") is None
    os.makedirs(f"{tmp_dir}/broken")
    with open(f"{tmp_dir}/broken/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        tables.stored(spark, f"{tmp_dir}/broken")
