"""Reading and writing yearly entity files.

Readers return DataFrames and leave the work to Spark's file sources; the
yearly stacking groups files by their schema so each distinct schema is read
by one scan and conformed by one projection, instead of one scan per file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import conform


def csv_scan(spark: SparkSession, path: str | list[str], recursive: bool = False, glob: str | None = None) -> DataFrame:
    """CSV files with a header, every column as text."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def list_files(spark: SparkSession, root: str, glob: str) -> list[str]:
    """Paths of the files below ``root`` whose names match ``glob`` (file contents are not read)."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
    return sorted(r.path for r in listing.select("path").collect())


def discover_csv(spark: SparkSession, root: str, glob: str = "[12]*.csv") -> list[str]:
    """Yearly CSV files anywhere below ``root`` whose names start with 1 or 2."""
    return list_files(spark, root, glob)


#: File headers and footers read at a time.
READERS = 16


def files_by_schema(spark: SparkSession, paths: Iterable[str], schema: Callable[[str], object]) -> dict[object, list[str]]:
    """Paths grouped by what ``schema`` finds in each file.

    Looking into a file is one small Spark task that reads its header or footer
    only; many of them run at a time, so thousands of files don't queue up.
    """
    paths = list(paths)
    with ThreadPoolExecutor(READERS) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(schema), paths))
    groups = defaultdict(list)
    for path, key in zip(paths, found):
        groups[key].append(path)
    return dict(groups)


def stack_csv(spark: SparkSession, paths: list[str], columns: list[str] | None = None) -> DataFrame:
    """Stack CSV files by column name, every value as text.

    One read over files whose headers differ would align values by position;
    files are therefore grouped by their header (known from each file's first
    line) and each distinct header is read by one scan.  With ``columns`` each
    group is conformed to them, a missing ``YEAR`` taken from the file name.
    """
    groups = files_by_schema(spark, paths, lambda path: tuple(csv_scan(spark, path).columns))
    parts = []
    for header, group in groups.items():
        df = csv_scan(spark, group)
        if columns is not None:
            if "YEAR" not in header and "YEAR" in columns:
                df = tag_file_year(df)
            df = conform.conform_strings(conform.fill_missing_columns(conform.keep_columns(df, columns), columns), columns)
        parts.append(df)
    return conform.union_by_name(parts, allow_missing=columns is None)


def tag_file_year(df: DataFrame, column: str = "YEAR") -> DataFrame:
    """Add (or replace) ``column`` with the year of each row's file.

    The year is the four digits that start the last path component named
    ``{year}_...`` (the file itself, or the folder a dataset is written as).
    """
    year = F.regexp_extract(F.col("_metadata.file_path"), r".*/([0-9]{4})_[^/]*", 1)
    return df.withColumn(column, F.when(year != "", year))


#: Column types for text values, narrowest first.
VALUE_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")
#: The form of a value, the type it is read as, and all types that can hold it.
VALUE_FORMS = (
    (r"^\s*[+-]?[0-9]+\s*$", "int", ("int", "bigint", "double")),
    (r"^\s*[+-]?[0-9]+\s*$", "bigint", ("bigint", "double")),
    (r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$", "double", ("double",)),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "date", ("date", "timestamp")),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9:.]+(Z|[+-][0-9:]+)?$", "timestamp", ("timestamp",)),
    (r"^(?i:true|false)$", "boolean", ("boolean",)),
)


def with_value_types(df: DataFrame) -> DataFrame:
    """Text columns cast to the narrowest type that holds every value.

    One aggregation looks at all columns of all rows: each value gives a bit set
    of the types that can hold it, and a column's types are those common to all.
    Columns that are always NULL, or whose values fit no common type, stay text.
    """

    def types(value: Column) -> Column:
        out = F.when(value.isNull(), F.lit(None).cast("int"))
        for form, kind, held_by in VALUE_FORMS:
            out = out.when(value.rlike(form) & value.try_cast(kind).isNotNull(), sum(1 << VALUE_TYPES.index(k) for k in held_by))
        return out.otherwise(0)

    # Columns are numbered in the result, so no name can clash.
    common = df.agg(*(F.bit_and(types(F.col(f"`{c}`"))).alias(str(i)) for i, c in enumerate(df.columns))).first()
    kinds = [next((k for i, k in enumerate(VALUE_TYPES) if (bits or 0) >> i & 1), "string") for bits in common]
    return df.select(*(F.col(f"`{c}`").try_cast(k).alias(c) for c, k in zip(df.columns, kinds)))


def csv_to_parquet(spark: SparkSession, src: str, dest: str) -> None:
    """Convert the CSV files of a folder to one Parquet dataset with inferred column types.

    Files are aligned by column name: a column that a file lacks is NULL in its
    rows, and a column's type fits the values of all files.
    """
    with_value_types(stack_csv(spark, list_files(spark, src, "*.csv"))).write.mode("overwrite").parquet(dest)


def multi_year_scan(
    spark: SparkSession,
    files_by_year: dict[int, str],
    columns: list[str],
) -> DataFrame:
    """Stack one file per year, each conformed to the all-text ``columns``.

    Files with equal schemas are read by one scan; a file without a ``YEAR``
    column gets the year of its file name.  A year whose file is missing (or
    unreadable) fails the load.
    """

    def schema(path: str) -> str:
        try:
            return spark.read.parquet(path).schema.json()
        except Exception as e:
            raise FileNotFoundError(f"no readable file: {path}") from e

    groups = files_by_schema(spark, [files_by_year[year] for year in sorted(files_by_year)], schema)
    parts = []
    for paths in groups.values():
        df = spark.read.parquet(*paths)
        if "YEAR" not in df.columns and "YEAR" in columns:
            df = tag_file_year(df)
        kept = conform.fill_missing_columns(conform.keep_columns(df, columns), columns)
        parts.append(conform.conform_strings(kept, columns))
    return conform.union_by_name(parts)


def yearly_files(root: str, entity: str, years: range) -> dict[int, str]:
    """The lake's yearly file paths ``{root}/{year}_{entity}.parquet``."""
    return {y: f"{root.rstrip('/')}/{y}_{entity}.parquet" for y in years}


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as CSV with a header (quotes doubled inside quoted text)."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def view_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register frames as temporary views and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def rebalance(df: DataFrame, partitions: int | None = None, *keys: str) -> DataFrame:
    """Spread rows over partitions (values unchanged).

    With keys the rows are hash-partitioned on them, so a later join or
    aggregation on the same keys reuses the partitioning; without keys Spark's
    rebalance hint evens out partition sizes.
    """
    if keys:
        return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return df.hint("rebalance", partitions) if partitions else df.hint("rebalance")
