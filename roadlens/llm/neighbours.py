"""Comparing every row with the one that follows it in a global order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code
from roadlens.llm.storage import stored

#: Rows that are written next to their followers at once; bounds the memory that whole texts take.
ROWS_AT_ONCE = 500


def _paired(rows: DataFrame) -> DataFrame:
    """Every row of sorted partitions with the next one of its partition as ``next_<column>``.

    ``part`` numbers the partitions in row order; ``first`` and ``last`` mark
    their ends.  A last row's next columns are null.
    """
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, first = TaskContext.get().partitionId(), None, True

        def pairs(table: pa.Table, following: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal first
            n = len(table)
            ends = [pa.array([part] * n, pa.int32()), pa.array([first] + [False] * (n - 1)), pa.array([last] * n)]
            first = False
            out = pa.Table.from_arrays([*table.columns, *following.columns, *ends], [*names, *(f"next_{x}" for x in names), "part", "first", "last"])
            yield from out.combine_chunks().to_batches()

        for batch in batches:
            if len(batch) == 0:
                continue
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            for k in range(0, len(table) - 1, ROWS_AT_ONCE):
                n = min(ROWS_AT_ONCE, len(table) - 1 - k)
                yield from pairs(table.slice(k, n), table.slice(k + 1, n), False)
            held = table.slice(len(table) - 1)
        if held is not None:
            yield from pairs(held, pa.Table.from_arrays([pa.nulls(1, x.type) for x in held.schema], names), True)

    ship_code()
    fields = [T.StructField(x.name, x.dataType) for x in rows.schema]
    ends = [T.StructField("part", T.IntegerType()), T.StructField("first", T.BooleanType()), T.StructField("last", T.BooleanType())]
    schema = T.StructType([*fields, *(T.StructField(f"next_{x.name}", x.dataType) for x in fields), *ends])
    return rows.mapInArrow(run, schema)


def compared_with_next(rows: DataFrame, order: list[str], compare: Callable[[DataFrame], list], derived: dict[str, Column] | None = None) -> DataFrame:
    """Columns that ``compare`` makes of every row and the one after it.

    The last row is followed by the first.  ``compare`` gets a frame with the
    columns of ``rows`` and the following row's as ``next_<column>``.
    ``derived`` adds columns to every row once it is in place, so that costly ones
    are neither shuffled nor computed for finding the order.  Rows are shuffled
    once; only those at the ends of partitions are stored whole, to
    meet their neighbours in a second step.  Rows that tie in ``order`` follow
    each other in any order.
    """
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(derived or {})
    pairs = _paired(rows)
    whole = F.when(F.col("first") | F.col("last"), F.struct(*rows.columns)).alias("_row")
    found = stored(pairs.select(*compare(pairs), F.col("part").alias("_part"), F.col("first").alias("_first"), F.col("last").alias("_last"), whole), "neighbours")
    firsts = found.filter("_first").select(F.col("_part").alias("_next"), F.col("_row").alias("_after"))
    # One number per partition, however many rows there are.
    numbers = found.filter("_first").select("_part")
    following = F.coalesce(F.lead("_part").over(Window.orderBy("_part")), numbers.agg(F.min("_part")).scalar())
    ends = found.filter("_last").select("_part", "_row").join(numbers.select("_part", following.alias("_next")), "_part").join(firsts, "_next")
    ends = ends.select("_row.*", *(F.col(f"_after.{x}").alias(f"next_{x}") for x in rows.columns))
    return found.filter("not _last").drop("_part", "_first", "_last", "_row").unionByName(ends.select(*compare(ends)))
