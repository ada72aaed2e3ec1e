"""Yearly ZIP archives of crash CSV files, read where they land.

An archive listing is a DataFrame of ``(path, modificationTime, length,
content)`` rows, the shape Spark's ``binaryFile`` source gives.  A ZIP cannot
be split, so archives are the unit of parallelism: ``mapInPandas`` opens each
archive on an executor, keeps the members whose whole lower-cased name is
``accident.csv``, ``person.csv`` or ``vehicle.csv`` and yields their lines in
bounded chunks.  Everything after that - aligning values to the header by
name, long or wide form, type normalisation - is JVM work on those lines.
"""

from __future__ import annotations

import io
import re
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code

MEMBERS = ("accident.csv", "person.csv", "vehicle.csv")
CHUNK_LINES = 20_000

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("member", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("archive_year", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

_YEAR = re.compile(r"([0-9]{4})[^/]*$")


def archive_year(path: str) -> int | None:
    """The four-digit year in the archive's file name."""
    m = _YEAR.search(path)
    return int(m.group(1)) if m else None


def path_year(path: F.Column) -> F.Column:
    """The four-digit year in an archive's file name, as a Column."""
    return F.regexp_extract(path, r"([0-9]{4})[^/]*$", 1).try_cast("int")


def _member_lines(path: str, mtime, content: bytes, members: tuple[str, ...], keep_header_lines: bool, headers_only: bool = False):
    """Rows for every selected member: one meta row (line 0) and, unless ``headers_only``, one row per data line."""
    year = archive_year(path)
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            name = info.filename
            if name.lower() not in members:
                continue
            entity = name.lower()[: -len(".csv")]
            with zf.open(info) as fh:
                text = io.TextIOWrapper(fh, encoding="utf-8-sig", errors="replace", newline="")
                header = None
                n = 0
                for raw in text:
                    line = raw.rstrip("\r\n")
                    if header is None:
                        header = line
                        yield (path, mtime, name, entity, year, header, 0, None)
                        if headers_only:
                            break
                        continue
                    if line == "":
                        continue
                    if line == header and not keep_header_lines:
                        continue
                    n += 1
                    yield (path, mtime, name, entity, year, header, n, line)
                if header is None:
                    yield (path, mtime, name, entity, year, "", 0, None)


def member_lines(archives: DataFrame, members: tuple[str, ...] = MEMBERS, keep_header_lines: bool = False, headers_only: bool = False) -> DataFrame:
    """Lines of the selected CSV members of every archive.

    One meta row per member has ``line`` 0 and NULL ``text``; data lines are
    numbered from 1, counting only data lines.  Empty lines are skipped, and so
    are repeated header lines unless ``keep_header_lines``.  With ``headers_only``
    each member is unzipped no further than its first line.
    """
    wanted = tuple(m.lower() for m in members)
    cols = [f.name for f in LINE_SCHEMA.fields]

    def run(batches):
        buf = []
        for pdf in batches:
            for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                for row in _member_lines(path, mtime, bytes(content), wanted, keep_header_lines, headers_only):
                    buf.append(row)
                    if len(buf) >= CHUNK_LINES:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=cols)

    ship_code()
    # An archive cannot be split, so they are dealt out one by one; small ones would else all share a task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", "modificationTime", "content").repartition(tasks, "path").mapInPandas(run, LINE_SCHEMA)


def header_names(lines: DataFrame) -> DataFrame:
    """Per member, the header split into column names."""
    return lines.filter(F.col("line") == 0).select("path", "member", "entity", "archive_year", F.split("header", ",", -1).alias("names"))


def _value_at(column: str) -> F.Column:
    """The value under header name ``column`` (first occurrence); NULL when absent or empty."""
    names = F.split("header", ",", -1)
    values = F.split("text", ",", -1)
    v = F.get(values, F.array_position(names, F.lit(column)) - 1)
    return F.when(v != "", v)


def long_form(lines: DataFrame) -> DataFrame:
    """One row per (path, member, line, column) with the value text (empty text is NULL)."""
    data = lines.filter(F.col("line") > 0)
    names = F.split("header", ",", -1)
    values = F.split("text", ",", -1)
    pairs = F.transform(names, lambda n, i: F.struct(n.alias("column"), F.get(values, i).alias("value")))
    exploded = data.select("path", "member", "line", F.inline(pairs))
    return exploded.select("path", "member", "line", "column", F.when(F.col("value") != "", F.col("value")).alias("value"))


def normalise_integer_text(value) -> F.Column:
    """Integer-looking text loses leading zeros and a plus sign, as type inference renders it."""
    v = F.col(value) if isinstance(value, str) else value
    digits = F.regexp_replace(F.regexp_replace(v, r"^\+", ""), r"^(-?)0+(?=[0-9])", "$1")
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), F.when(digits == "-0", "0").otherwise(digits)).otherwise(v)


def wide_form(lines: DataFrame, columns: list[str], normalise: bool = True, spellings: dict[str, list[str]] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Data lines as rows with the given columns (absent ones NULL), matched to the header by name.

    ``spellings`` names the headers that a column may stand under, if others than its own;
    ``keep`` names columns of ``lines`` to carry along.
    """
    data = lines.filter(F.col("line") > 0)
    out = []
    for c in columns:
        v = F.coalesce(*[_value_at(x) for x in (spellings or {}).get(c, [c])])
        out.append((normalise_integer_text(v) if normalise else v).alias(c))
    return data.select("path", "modificationTime", "member", "entity", "archive_year", "line", *(keep or []), *out)


def scan_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archive listing of a landing folder through Spark's binaryFile source."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
