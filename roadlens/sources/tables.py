"""Reading the stacked crash lake tables.

Each table is one Parquet dataset (a file or a folder of files) named after the
table under a root folder.  Readers select only the columns a job needs so the
scan prunes the rest, and filters written on the returned frames are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CRASH = "crash"
VEHICLE = "crash_vehicle"
PERSON = "crash_person"
ARCHIVE = "landed_archive"
CITY = "geo_city"
BODY = "vehicle_body"
BODY_TYPE = "body_type_code"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; optionally keep only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def crash(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CRASH)


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VEHICLE)


def persons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PERSON)


def archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVE)


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CITY)


def bodies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BODY)


def body_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BODY_TYPE)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None before anything was written there.

    Any other failure to read is raised: taking it for an empty table would let
    the next write replace what is there.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}:
            return None
        raise


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from, be it one file or a folder of files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table_path(root, name), "*.parquet") if fs.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")
