"""Quality rules: surface measures and how close a text is to trusted ones.

Two multinomials over hashed word n-grams are estimated, one from trusted
documents and one from the whole corpus.  A document's score is the mean log
ratio of its n-grams' chances under the two, so its length does not matter.
Trusted documents that are held out from the counts show how low a good text
that was never counted can score, which is the threshold for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

#: So many that rare junk seldom shares a slot with a common word.
SLOTS = 1_000_000
#: N-grams drawn from the corpus that the trusted counts are topped up with.
PRIOR = 10_000
#: One in so many trusted texts is held out from the counts.
HELD_OUT = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_SPACE = r"[ \x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    # Trimmed, so that no empty words have to be removed afterwards.
    trimmed = F.btrim(text.cast("string"), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.split(trimmed, _SPACE)).otherwise(F.array().cast("array<string>"))


def _joined(left: str, right: str, step: int) -> str:
    """Hashes of each element of ``left`` with the one ``step`` places on in ``right``."""
    n = f"greatest(size({right}) - {step}, 0)"
    return f"zip_with(slice({left}, 1, {n}), slice({right}, {step + 1}, {n}), (x, y) -> xxhash64(x, y))"


def _hashed(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """``keep``, the words, a hash of each word and one of each pair of neighbouring words."""
    split = docs.select(*keep, words(F.col(text_col)).alias("_words"))
    return split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).withColumn("_pairs", F.expr(_joined("_hashes", "_hashes", 1)))


def _chances(docs: DataFrame, text_col: str, **counts: Column) -> DataFrame:
    """Per slot, for how many n-grams each condition on their row holds; tasks add up their own rows before the shuffle."""
    kept = [x.alias(name) for name, x in counts.items()]
    grams = _hashed(docs, text_col, *kept).select(*counts, F.explode(F.concat("_hashes", "_pairs")).alias("gram"))
    return grams.groupBy(F.expr(f"pmod(gram, {SLOTS})").alias("slot")).agg(*(F.count_if(name).alias(name) for name in counts))


def log_ratios(trusted: DataFrame | Column, corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """One row with ``ratios``: per slot the log of trusted over corpus chance.

    A condition that picks the trusted texts from ``corpus`` has every text
    counted once for both.  The trusted counts are topped up with ``PRIOR``
    draws from the corpus, so a small trusted set says little and an empty one
    nothing (all ratios are 0).
    """
    spark = corpus.sparkSession
    if isinstance(trusted, Column):
        counts = _chances(corpus, text_col, t=trusted, c=F.lit(True))
    else:
        counts = _chances(trusted, text_col, t=F.lit(True)).join(_chances(corpus, text_col, c=F.lit(True)), "slot", "full")
    table = spark.range(SLOTS).withColumnRenamed("id", "slot").join(counts, "slot", "left").fillna(0)
    sums = F.struct(F.sum("t").alias("t"), F.sum("c").alias("c")).alias("n")
    rows = F.sort_array(F.collect_list(F.struct("slot", "t", "c"))).alias("rows")
    ratio = f"transform(rows, r -> ln((r.t * n.c / greatest(r.c, 1) + {PRIOR}) / (n.t + {PRIOR})))"
    return table.agg(sums, rows).select(F.expr(ratio).alias("ratios"))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside five-word windows that occur more than once in the text."""
    df = df.withColumn("_fours", F.expr(_joined("_pairs", "_pairs", 2)))
    # Without four words that occur twice, no five do.
    df = df.withColumn("_windows", F.expr(f"IF(size(array_distinct(_fours)) < size(_fours), {_joined('_fours', '_hashes', 4)}, NULL)"))
    repeated = "size(array_distinct(_windows)) < size(_windows)"
    df = df.withColumn("_sorted", F.expr(f"IF({repeated}, sort_array(transform(_windows, (x, i) -> struct(x AS h, i AS i))), NULL)"))
    twice = "(x, i) -> x.h <=> get(_sorted, i - 1).h OR x.h <=> get(_sorted, i + 1).h"
    df = df.withColumn("_starts", F.expr(f"sort_array(transform(filter(_sorted, {twice}), x -> x.i))"))
    covered = "transform(_starts, (x, i) -> least(5, coalesce(get(_starts, i + 1) - x, 5)))"
    return df.withColumn("n_repeat_words", F.expr(f"coalesce(aggregate({covered}, 0L, (n, x) -> n + x), 0L)"))


def _kept_apart(df: DataFrame) -> DataFrame:
    """``df`` behind a projection that the optimizer never merges with later ones, as the partition number is no constant."""
    whole = F.when(F.spark_partition_id() >= 0, F.struct(*df.columns)).alias("_")
    return df.select(whole).select(*(F.col(f"_.{c}") for c in df.columns))


def _measured(docs: DataFrame, ratios: Column, id_col: str, text_col: str, carry: bool = False) -> DataFrame:
    """The measures of every row; with ``carry`` also the input row in ``row``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    df = _hashed(docs, text_col, F.col(id_col), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_lines"), F.struct(*docs.columns).alias("row"))
    df = _repeated_words(df).withColumn("_grams", F.concat("_hashes", "_pairs"))
    n_words = F.size("_words").cast("long")
    df = df.select(
        id_col,
        *(["row"] if carry else []),
        n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "_grams",
    )
    # Merged into the next projection, the table of ratios is read in place; beside the n-grams it would be copied into every row.
    df = _kept_apart(df).withColumn("_ratios", ratios)
    score = F.expr(f"IF(size(_grams) = 0, 0D, aggregate(_grams, 0D, (s, x) -> s + _ratios[int(pmod(x, {SLOTS}))]) / size(_grams))").alias("score")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return df.select(*(c for c in df.columns if c not in ("_grams", "_ratios")), failed.alias("base_failed"), score)


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_score: float | None = None, carry: bool = False, picked: Column | None = None) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns ``(<id_col>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score, kept)``.  A text fails outright with
    fewer than 10 words or with more than a fifth of its words in repeated
    five-word windows; the others are kept when ``score``, the mean log ratio
    of their n-grams, is at least ``least_score``, by default the lowest score
    of the trusted texts held out from the counts (without any, the score
    rejects nothing).  A null text counts as
    empty: no words, score 0, rejected.  Repeated rows are judged alike.  Other
    columns are ignored, unless ``carry`` asks for the whole input row in a
    column ``row``, which saves joining the verdicts back.  With ``picked``,
    ``trusted`` holds all of ``docs`` and the condition picks the trusted ones,
    which saves counting their n-grams twice.
    """
    held_out = F.pmod(F.xxhash64(F.col(text_col).cast("string")), F.lit(HELD_OUT)) == 0
    if picked is None:
        found = log_ratios(trusted.filter(~held_out), docs, text_col)
    else:
        found, trusted = log_ratios(picked & ~held_out, trusted, text_col), trusted.filter(picked)
    ratios = stored(found, "quality/ratios").scalar()
    least = F.lit(least_score)
    if least_score is None:
        good = _measured(trusted.filter(held_out), ratios, id_col, text_col).filter(~F.col("base_failed"))
        least = F.coalesce(stored(good.agg(F.min("score").alias("least")), "quality/least").scalar(), F.lit(float("-inf")))
    df = _measured(docs, ratios, id_col, text_col, carry).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))
    # A filter on the verdict stays above, instead of rebuilding the arrays for every element.
    return _kept_apart(df)
