"""From landed archives to the lake, catalog tables and exports.

The lake holds one Parquet dataset per entity, partitioned by the year of the
archive (``file_year``).  The columns of each entity are kept in a list that
only grows, so no load, re-run or drifting header ever takes a column away.
Writes use dynamic partition overwrite, so loading a
set of years replaces exactly those years' partitions and leaves every other
partition's files untouched; running the same load twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.plans import decoded
from roadlens.plans.quality import assert_year_coverage
from roadlens.sources import archive
from roadlens.sources.tables import stored

ENTITIES = ("accident", "person", "vehicle")
PARTITION = "file_year"


def archive_member_scan(archives: DataFrame) -> DataFrame:
    """Long form of the selected archive members: one row per (path, member, line, column)."""
    return archive.long_form(archive.member_lines(archives))


def schema_drift_report(archives: DataFrame) -> DataFrame:
    """Per archive member, the expected columns it lacks and the unexpected ones it has."""
    heads = archive.header_names(archive.member_lines(archives, headers_only=True))
    expected = F.create_map(
        *[x for e in ENTITIES for x in (F.lit(e), F.array(*[F.lit(c) for c in decoded.ENTITY_COLUMNS[e]]))]
    )
    exp = expected[F.col("entity")]
    names = F.filter(F.col("names"), lambda n: n != "")
    return heads.select(
        "path",
        "member",
        "entity",
        F.col("archive_year").alias("year"),
        F.array_sort(F.array_except(exp, names)).alias("missing"),
        F.array_sort(F.array_except(names, exp)).alias("extra"),
    )


def member_columns(lines: DataFrame) -> DataFrame:
    """Distinct header names per member."""
    heads = archive.header_names(lines)
    return heads.select("path", "member", "entity", "archive_year", F.size(F.array_distinct(F.filter("names", lambda n: n != ""))).alias("columns"))


def entity_header_names(lines: DataFrame) -> dict[str, list[str]]:
    """Sorted union of header names per entity (one small driver-side list each)."""
    heads = archive.header_names(lines).select("entity", F.explode("names").alias("c")).filter(F.col("c") != "").distinct()
    out: dict[str, list[str]] = {}
    for r in heads.collect():
        out.setdefault(r.entity, []).append(r.c)
    return {e: sorted(v) for e, v in out.items()}


def lake_columns(spark: SparkSession, lake_root: str) -> dict[str, list[str]]:
    """The columns of each entity in the lake, as the loads so far have found them."""
    listed = stored(spark, f"{lake_root}/_columns")
    out: dict[str, list[str]] = {e: [] for e in ENTITIES}
    for r in listed.select("entity", "column").distinct().orderBy("entity", "column").collect() if listed is not None else []:
        if r.column.lower() not in {c.lower() for c in out[r.entity]}:
            out[r.entity].append(r.column)
    return out


def extend_lake_columns(spark: SparkSession, lake_root: str, names: dict[str, list[str]]) -> dict[str, list[str]]:
    """Add header names that the lake does not know yet, and return all of its columns.

    Names that differ only in case are one column, spelled as the entity's
    listed column or else as it came first.
    """
    columns = lake_columns(spark, lake_root)
    added = []
    for entity, seen in names.items():
        listed = {c.lower(): c for c in decoded.ENTITY_COLUMNS[entity]}
        known = {c.lower() for c in columns[entity]}
        new = {}
        for name in seen:
            if name.lower() not in known:
                new.setdefault(name.lower(), listed.get(name.lower(), name))
        columns[entity] = sorted([*columns[entity], *new.values()])
        added += [(entity, c) for c in new.values()]
    if added:
        spark.createDataFrame(added, "entity string, column string").coalesce(1).write.mode("append").parquet(f"{lake_root}/_columns")
    return columns


def read_lake(spark: SparkSession, lake_root: str, entity: str) -> DataFrame:
    """One entity of the lake with all of its columns; files from before a column was known hold NULL there."""
    fields = [T.StructField(c, T.StringType()) for c in [*lake_columns(spark, lake_root)[entity], "source_archive", "source_member"]]
    schema = T.StructType([*fields, T.StructField("landed_at", T.TimestampType()), T.StructField(PARTITION, T.IntegerType())])
    path = f"{lake_root}/{entity}"
    return spark.createDataFrame([], schema) if stored(spark, path) is None else spark.read.schema(schema).parquet(path)


def entity_rows(lines: DataFrame, entity: str, columns: list[str] | None = None, normalise: bool = True, names: list[str] | None = None) -> DataFrame:
    """Data rows of one entity from archive lines, every value kept as text.

    Columns are matched to each member's own header by name, so drifting
    column orders align; ``names`` lists the header names that occur, whose case
    may differ from the columns'.  A member without a ``YEAR`` column takes its
    archive's year.  ``columns`` defaults to the union of the header names
    seen for the entity (a small driver-side list).
    """
    mine = lines.filter(F.col("entity") == entity)
    if columns is None:
        heads = archive.header_names(mine).select(F.explode("names").alias("c")).filter(F.col("c") != "").distinct()
        columns = sorted(r.c for r in heads.collect())
    spellings = {c: [c, *(n for n in names or [] if n != c and n.lower() == c.lower())] for c in columns}
    wide = archive.wide_form(mine.withColumn("_header", F.col("header")), columns, normalise, spellings, keep=["_header"])
    values = {c: F.col(c) for c in columns}
    if "YEAR" in values:
        has_year = F.array_contains(F.split(F.upper("_header"), ","), "YEAR")
        values["YEAR"] = F.when(has_year, F.col("YEAR")).otherwise(F.col("archive_year").cast("string")).alias("YEAR")
    return wide.select(
        *values.values(),
        F.col("path").alias("source_archive"),
        F.col("member").alias("source_member"),
        F.col("modificationTime").alias("landed_at"),
        F.col("archive_year").alias(PARTITION),
    )


def write_lake(frames: dict[str, DataFrame], lake_root: str) -> None:
    """Write each entity to ``lake_root/{entity}``, replacing only the years present in the data.

    The rebalance hint groups rows by year for few, well-sized files per year
    while adaptive execution splits a year that holds a large share of the rows
    over several tasks.
    """
    for entity, df in frames.items():
        (
            df.hint("rebalance", PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(f"{lake_root}/{entity}")
        )


def ingest_archives(archives: DataFrame, lake_root: str, years: list[int] | None = None) -> DataFrame:
    """Land archives into the lake (optionally only some years) and report what each member held.

    The archives are unzipped once per load: their lines are kept (memory,
    spilling to disk) while the three entity datasets and the manifest are
    written, then released.  The manifest ``_manifest`` is partitioned by
    year like the data, so a re-run replaces the same years' entries.
    Returns one row per (entity, year, path) of this load: data lines read and
    distinct header names.
    """
    spark = archives.sparkSession
    if years is not None:
        # Filter the listing by the year in each archive's name: only those archives are opened.
        archives = archives.filter(archive.path_year(F.col("path")).isin(list(years)))
    lines = archive.member_lines(archives).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = entity_header_names(lines)
        columns = extend_lake_columns(spark, lake_root, names)
        write_lake({e: entity_rows(lines, e, columns[e], names=names.get(e)) for e in ENTITIES}, lake_root)
        (
            ingest_summary(lines)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(f"{lake_root}/_manifest")
        )
    finally:
        lines.unpersist()
    loaded = spark.read.parquet(f"{lake_root}/_manifest").select("entity", "year", "path", "rows", "columns")
    return loaded if years is None else loaded.filter(F.col("year").isin(list(years)))


def ingest_summary(lines: DataFrame) -> DataFrame:
    """Rows and column count per (entity, year, path) of archive lines."""
    counts = lines.groupBy("entity", "archive_year", "path", "member").agg(F.count_if(F.col("line") > 0).alias("rows"))
    cols = member_columns(lines)
    per_member = counts.join(cols, ["path", "member", "entity", "archive_year"], "inner")
    return per_member.groupBy("entity", F.col("archive_year").alias("year"), "path").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.max("columns").cast("int").alias("columns")
    )


def lake_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows stored per (entity, year) in the lake."""
    parts = []
    for e in ENTITIES:
        df = read_lake(spark, lake_root, e)
        parts.append(df.groupBy(F.col(PARTITION).alias("year")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(e).alias("entity"), "year", "rows"))
    return reduce(DataFrame.unionByName, parts)


def register_external_tables(spark: SparkSession, lake_root: str, suffix: str = "_external_table") -> DataFrame:
    """Expose each lake entity folder as ``{entity}{suffix}`` with every year partition visible.

    Registering again replaces the table definition (the data stays where it is).
    Returns (table_name, row_count, year_count) read through the tables.
    """
    parts = []
    for e in ENTITIES:
        name = f"{e}{suffix}"
        if spark.catalog.tableExists(name):
            kind = spark.catalog.getTable(name).tableType
            if kind != "EXTERNAL":
                raise RuntimeError(f"{name} exists as a {kind} table; only an external table is replaced")
            # Dropping an external table removes its definition only; the lake files stay.
            spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read_lake(spark, lake_root, e).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{lake_root}/{e}'")
        spark.catalog.recoverPartitions(name)
        t = spark.table(name)
        parts.append(t.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(PARTITION).cast("int").alias("year_count")).select(F.lit(name).alias("table_name"), "row_count", "year_count"))
    return reduce(DataFrame.unionByName, parts)


def mart_inputs(spark: SparkSession, lake_root: str, years: list[int] | None = None) -> dict[str, DataFrame]:
    """The three entity tables that the marts are built from, read from the lake alone.

    Fails if an entity has no rows in one of ``years`` (by default every year
    that any load of the lake has seen).  Rows name their yearly file, whose
    year stands in where ``YEAR`` is NULL.
    """
    seen = spark.read.parquet(f"{lake_root}/_manifest").select("year").distinct()
    required = seen if years is None else spark.createDataFrame([(y,) for y in years], "year int")
    wanted = required.select("year", F.explode(F.array(*map(F.lit, ENTITIES))).alias("entity"))
    found = wanted.join(lake_summary(spark, lake_root), ["entity", "year"], "left")
    assert_year_coverage(found.withColumn("present", F.col("rows").isNotNull()))
    out = {}
    for e in ENTITIES:
        file = F.format_string(f"raw/{e}/%d_{e}.parquet", F.col(PARTITION))
        out[e] = read_lake(spark, lake_root, e).withColumns({"SOURCE_FILE": file, "LOADED_AT": F.col("landed_at")})
    return out


def consolidate_entity_csv(lines: DataFrame, entity: str) -> DataFrame:
    """Single-folder consolidation of one entity's yearly CSV files.

    Keeps the entity's listed columns (case-sensitive; absent ones NULL, extra
    ones dropped), stacks files by name and tags persons and vehicles with
    the file's year.  Lines repeating the header stay as rows, as a header-aware
    CSV reader leaves them.
    """
    cols = decoded.ENTITY_COLUMNS[entity]
    rows = archive.wide_form(lines.filter(F.col("entity") == entity), cols, normalise=False)
    if entity != "accident":
        rows = rows.withColumn("YEAR", F.col("archive_year").cast("string"))
    return rows.select(*[F.col(c).cast("string").alias(c) for c in cols], F.col("archive_year").alias(PARTITION))


def consolidate_csv(archives: DataFrame, out_root: str) -> None:
    """Write one consolidated Parquet dataset per entity, overwriting.

    Every stored column is text; the file's year is kept in the folder layout
    (``file_year=...``), not as a column.
    """
    lines = archive.member_lines(archives, keep_header_lines=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for e in ENTITIES:
            consolidate_entity_csv(lines, e).write.mode("overwrite").partitionBy(PARTITION).parquet(f"{out_root}/{e}")
    finally:
        lines.unpersist()


def export_csv_by_year(df: DataFrame, out_path: str, by: str = "Year") -> None:
    """Write ``df`` as CSV with one file (one header line) per value of ``by``, replacing the folder."""
    df.repartition(by).write.mode("overwrite").option("header", True).option("escape", '"').partitionBy(by).csv(out_path)


def export_summary(spark: SparkSession, out_path: str, by: str = "Year") -> DataFrame:
    """Data lines and files per value of ``by`` in a CSV export."""
    df = spark.read.option("header", True).csv(out_path)
    return df.groupBy(F.col(by).cast("int").alias(by)).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.col("_metadata.file_path")).cast("int").alias("files")
    )
