"""Tables written once and read back, so that later steps start from files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The files outlive lost executors and cut the lineage, so a loop that stores
    its state keeps short plans.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
