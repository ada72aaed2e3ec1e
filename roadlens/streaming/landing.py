"""Continuous archive landing.

Archive listings (``path, modificationTime, length, content`` rows, as Spark's
``binaryFile`` source produces them) arrive as Parquet files in a landing log
folder.  A file-source stream picks up new log files in modification-time
order, and each micro-batch is loaded into the lake:

* archives whose path was ingested by an earlier batch are skipped, so a path
  is never loaded twice even if it is listed again;
* every batch writes its rows under ``ingest_batch={id}`` partitions with
  dynamic overwrite, together with a manifest of what it loaded, so a batch
  replayed after a failure replaces its own output instead of adding to it;
* the stream's checkpoint records which log files were consumed, so a restart
  resumes where the last completed batch stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.plans import ingest
from roadlens.sources import archive, tables

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
BATCH = "ingest_batch"


def _manifest(spark: SparkSession, lake_root: str) -> DataFrame | None:
    return tables.stored(spark, f"{lake_root}/_manifest")


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lake_root: str) -> None:
    """Load one micro-batch of archive listings into the lake, idempotently by ``batch_id``."""
    seen = _manifest(spark, lake_root)
    # A path listed more than once is loaded once, from its earliest listing.
    first = F.min_by(F.struct("modificationTime", "length", "content"), F.col("modificationTime"))
    new = batch.groupBy("path").agg(first.alias("a")).select("path", "a.*")
    if seen is not None:
        earlier = seen.filter(F.col(BATCH) < batch_id).select("path").distinct()
        new = new.join(earlier, "path", "left_anti")
    lines = archive.member_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    names = ingest.entity_header_names(lines)
    frames = {e: ingest.entity_rows(lines, e, names.get(e, [])).withColumn(BATCH, F.lit(batch_id)) for e in ingest.ENTITIES}
    for entity, df in frames.items():
        (
            df.hint("rebalance", ingest.PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(ingest.PARTITION, BATCH)
            .parquet(f"{lake_root}/{entity}")
        )
    summary = ingest.ingest_summary(lines).withColumn(BATCH, F.lit(batch_id))
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{lake_root}/_manifest")
    lines.unpersist()


def start(
    spark: SparkSession,
    log_dir: str,
    lake_root: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the landing stream over the archive log folder ``log_dir``; returns the query."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(log_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, i: load_batch(spark, df.sortWithinPartitions("modificationTime"), i, lake_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed(spark: SparkSession, lake_root: str) -> DataFrame:
    """What the lake holds: rows and column count per (entity, year, path)."""
    m = spark.read.parquet(f"{lake_root}/_manifest")
    return m.groupBy("entity", "year", "path").agg(F.sum("rows").cast("bigint").alias("rows"), F.max("columns").cast("int").alias("columns"))
