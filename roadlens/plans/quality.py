"""Data-quality checks over the stacked entity tables.

All checks are single-pass aggregations: per-row facts are computed inside a
projection and folded by ``groupBy`` with map-side partial aggregation, so a
file loaded many times or one very large crash never lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import clean, codes
from roadlens.functions.codebook import matches_rule
from roadlens.plans import decoded

LINEAGE = ("SOURCE_FILE", "LOADED_AT")
ENTITY_GUARDS = {"crash": "STATE", "person": "AGE", "vehicle": "ST_CASE"}
ENTITY_KEYS = {
    "crash": ["ST_CASE", "YEAR"],
    "person": ["ST_CASE", "YEAR", "VEH_NO", "PER_NO"],
    "vehicle": ["ST_CASE", "YEAR", "VEH_NO"],
}


def is_header_row(guard: str):
    """True on a repeated header row: the guard column holds its own name (NULL is not a header)."""
    return F.coalesce(F.col(guard) == F.lit(guard), F.lit(False))


def split_header_rows(df: DataFrame, guard: str) -> tuple[DataFrame, DataFrame]:
    """(data rows, header rows): every row lands in exactly one of the two."""
    flag = is_header_row(guard)
    return df.filter(~flag), df.filter(flag)


def header_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Header rows per (entity, SOURCE_FILE), for files that have any."""
    parts = []
    for entity, df in frames.items():
        guard = ENTITY_GUARDS[entity]
        parts.append(
            df.filter(is_header_row(guard)).groupBy("SOURCE_FILE").agg(F.count(F.lit(1)).alias("header_rows"))
            .select(F.lit(entity).alias("entity"), "SOURCE_FILE", "header_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_header_rows(frames: dict[str, DataFrame], side_root: str) -> dict[str, DataFrame]:
    """Write each entity's header rows to ``side_root/{entity}`` and return the data rows.

    The side table keeps the rows unchanged so they can be inspected or
    replayed; the returned frames are the remaining rows, also unchanged.
    """
    passed = {}
    for entity, df in frames.items():
        data, headers = split_header_rows(df, ENTITY_GUARDS[entity])
        headers.write.mode("overwrite").parquet(f"{side_root}/{entity}")
        passed[entity] = data
    return passed


def column_null_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and NULL share per (entity, file year, data column).

    One aggregation per entity counts every column at once; only the small
    aggregated row per file year is unpivoted.
    """
    parts = []
    for entity, df in frames.items():
        cols = [c for c in df.columns if c not in LINEAGE]
        aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)]
        per_year = df.groupBy(clean.file_year("SOURCE_FILE").alias("year")).agg(*aggs)
        stack = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(cols))
        long = per_year.selectExpr("year", "__rows AS rows", f"stack({len(cols)}, {stack}) AS (column, nulls)")
        parts.append(long.select(F.lit(entity).alias("entity"), "year", "column", "rows", F.col("nulls").cast("bigint").alias("nulls")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("null_share", F.col("nulls") / F.col("rows"))


def duplicate_record_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, exact duplicate rows and repeated keys per (entity, SOURCE_FILE).

    Header rows are left out.  Exact copies collapse in the map-side partial
    aggregation of the first ``groupBy``, however many copies a file holds.
    """
    parts = []
    for entity, df in frames.items():
        data = df.filter(~is_header_row(ENTITY_GUARDS[entity]))
        distinct_rows = data.groupBy(*data.columns).agg(F.count(F.lit(1)).alias("copies"))
        key = ENTITY_KEYS[entity]
        per_key = distinct_rows.groupBy("SOURCE_FILE", *key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        per_file = per_key.groupBy("SOURCE_FILE").agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("versions").cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("versions") > 1).alias("repeated_keys"),
        )
        parts.append(
            per_file.select(
                F.lit(entity).alias("entity"),
                "SOURCE_FILE",
                "rows",
                (F.col("rows") - F.col("distinct_rows")).alias("exact_duplicates"),
                F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def year_coverage(spark: SparkSession, frames: dict[str, DataFrame], first_year: int = 1975, last_year: int = 2020) -> DataFrame:
    """Rows per (entity, year) for every year of the range, by the year in the file name."""
    parts = [
        df.groupBy(clean.file_year("SOURCE_FILE").alias("year")).agg(F.count(F.lit(1)).alias("rows")).withColumn("entity", F.lit(e))
        for e, df in frames.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    entities = spark.createDataFrame([(e,) for e in frames], "entity string")
    grid = entities.select("entity", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    out = grid.join(counts, ["entity", "year"], "left").select(
        "entity", "year", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    return out.withColumn("present", F.col("rows") > 0)


def assert_year_coverage(report: DataFrame) -> None:
    """Fail the load when any entity lacks a year of the configured range."""
    gaps = report.filter(~F.col("present")).select("entity", "year").orderBy("entity", "year").collect()
    if gaps:
        listed = ", ".join(f"{r.entity} {r.year}" for r in gaps)
        raise RuntimeError(f"years missing from the load: {listed}")


# Columns checked for codes no rule knows, per entity: (column, codebook).
CODED_COLUMNS = {
    "crash": [
        ("STATE", codes.STATE), ("DAY_WEEK", codes.DAY_OF_WEEK), ("LGT_COND", codes.LIGHT),
        ("WEATHER", codes.WEATHER), ("TYP_INT", codes.INTERSECTION), ("MAN_COLL", codes.COLLISION),
        ("REL_ROAD", codes.TRAFFICWAY),
    ],
    "person": [("SEX", codes.SEX), ("RACE", codes.RACE), ("MAKE", codes.MAKE)],
    "vehicle": [("L_STAT", codes.STATE), ("MAKE", codes.MAKE)],
}


def unknown_code_report(crash: DataFrame, person: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Coded values that no codebook rule matches in their year, per column.

    Each entity is scanned once: a row's unknown codes are gathered into an
    array inside the projection and exploded, so known codes never leave it.
    """
    views = {
        "crash": decoded.clean_crashes(crash),
        "person": decoded.clean_persons(person),
        "vehicle": decoded.clean_vehicles(vehicle),
    }
    parts = []
    for entity, df in views.items():
        items = [
            F.struct(
                F.lit(col).alias("column"),
                F.col(col).alias("value"),
                (F.col(col).isNotNull() & ~matches_rule(col, F.col("Y"), book)).alias("unknown"),
            )
            for col, book in CODED_COLUMNS[entity]
        ]
        unknown = F.filter(F.array(*items), lambda x: x["unknown"])
        parts.append(df.select(F.col("Y").alias("year"), F.explode(unknown).alias("u")).select("u.column", "u.value", "year"))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year")
    )
