"""Conforming yearly files to one all-text schema, and stacking them.

A yearly file may lack listed columns, carry extra ones, name the year column
or not, and type its values by inference.  Conforming keeps the listed columns
(name match is case-sensitive), adds absent ones as NULL text, adds the file's
year only where the ``YEAR`` column is absent, and casts every column to
string in the listed order.  Each step is one projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns not on the list (case-sensitive), keeping the frame's order."""
    wanted = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def fill_missing_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add listed columns the frame lacks as NULL text."""
    have = set(df.columns)
    missing = [F.lit(None).cast("string").alias(c) for c in columns if c not in have]
    return df.select("*", *missing) if missing else df


def default_year(df: DataFrame, year: int | str | Column, column: str = "YEAR") -> DataFrame:
    """Add the file's year only when the year column is absent; NULL values stay NULL."""
    if column in df.columns:
        return df
    return df.withColumn(column, year.cast("string") if isinstance(year, Column) else F.lit(str(year)))


def conform_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every listed column cast to string, in the listed order."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def conform(df: DataFrame, columns: list[str], year: int | str | None = None) -> DataFrame:
    """Keep, fill, default the year and cast to text in one go."""
    out = keep_columns(df, columns)
    if year is not None and "YEAR" in columns:
        out = default_year(out, year)
    out = fill_missing_columns(out, columns)
    return conform_strings(out, columns)


def drop_null_period(df: DataFrame, column: str) -> DataFrame:
    """Keep rows that have a period."""
    return df.filter(F.col(column).isNotNull())


def union_by_name(frames: list[DataFrame], schema: T.StructType | None = None, spark=None, allow_missing: bool = False) -> DataFrame:
    """Stack frames by column name, keeping duplicates.

    An empty list gives an empty frame of ``schema``; ``allow_missing`` fills
    columns a frame lacks with NULL.
    """
    if not frames:
        if schema is None or spark is None:
            raise ValueError("an empty list needs a schema and a session")
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def union_by_position(frames: list[DataFrame], names: list[str]) -> DataFrame:
    """Stack frames by column position; the result takes ``names``."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.union(b), frames).toDF(*names)
