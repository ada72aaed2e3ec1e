"""Repeated passages, found by windows of three consecutive lines.

Every window is hashed.  A window that occurs more than once in the corpus keeps
its first occurrence; the lines under all later ones are merged and removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

WINDOW = 3


def without_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_lines, removed_lines, text)``: every text without the passages seen earlier.

    Windows are three consecutive lines that hold more than white space; the
    blanks around a line do not count, and empty lines between are skipped.
    The first occurrence is that in the smallest id, then the earliest in the
    text.  ``removed_lines`` lists the removed lines from 0.  Texts with fewer
    than three such lines have no window and stay as they are; a null text
    stays null.  Other columns are ignored; repeated rows with one id are
    treated as copies of each other and keep their lines once each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    lines = "filter(transform(split(text, '\\n'), (x, i) -> named_struct('h', xxhash64(trim(BOTH ' \\t\\r' FROM x)), 'i', i, 'full', x RLIKE '[^ \\\\x09-\\\\x0D]')), x -> x.full)"
    hashed = rows.filter("text is not null").select("id", F.expr(lines).alias("lines"))
    window = "named_struct('h', xxhash64(x.h, lines[k + 1].h, lines[k + 2].h), 'first', x.i, 'last', lines[k + 2].i)"
    windows = hashed.select("id", F.explode(F.expr(f"transform(slice(lines, 1, greatest(size(lines) - {WINDOW - 1}, 0)), (x, k) -> {window})")).alias("w")).select("id", "w.*")
    windows = stored(windows, "line_windows/windows")
    # Combined task by task, so a passage that stands in very many texts is one row per task.
    repeated = windows.groupBy("h").agg(F.min(F.struct("id", "first")).alias("kept"), F.count("*").alias("n")).filter("n > 1").select("h", "kept")
    # Joined from files, so that Spark can split a passage with very many places over several tasks.
    repeated = stored(repeated, "line_windows/repeated")
    later = windows.join(repeated, "h").filter("struct(id, first) <> kept")
    covered = later.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).alias("gone"))
    out = rows.join(covered, "id", "left")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    # Lines are cut out between the kept ones; the list is in order, so one look at the map of removed lines decides.
    left = "array_join(transform(array_except(sequence(0, size(s) - 1), gone), i -> s[i]), '\\n')"
    kept = F.expr(f"IF(gone IS NULL, text, transform(array(split(text, '\\n')), s -> IF(size(gone) >= size(s), '', {left}))[0])")
    return out.select(F.col("id").alias(id_col), n_lines.alias("n_lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"), kept.alias("text"))
