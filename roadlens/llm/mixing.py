"""Sampling a corpus so that its tokens follow target shares of source, language and topic.

Iterative proportional fitting: the token weight of every (source, language,
topic) cell is scaled to one set of target shares after the other until all of
them hold.  A document's chance to be kept is its cell's fitted weight per
available token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.quality import words
from roadlens.llm.storage import stored

ROUNDS = 30
#: Largest relative change of any cell's weight in a round at which fitting ends.
TOLERANCE = 1e-3
#: Share of a corpus's tokens that is kept at least; far above it, small groups run out of tokens and miss their targets.
BUDGET = 0.7


def tempered_shares(cells: DataFrame, by: str, power: float) -> DataFrame:
    """``(by, share)``: token shares raised to ``power`` and scaled to one; below 1 this lifts small groups."""
    sums = cells.groupBy(by).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share")).filter("share > 0")
    return sums.select(by, (F.col("share") / sums.agg(F.sum("share")).scalar()).alias("share"))


def _raked(state: DataFrame, by: str, aim: DataFrame) -> DataFrame:
    """``state`` with weights scaled to the shares in ``aim``; what a full cell cannot take goes to the others of its value.

    The sums are windows over the cells, so that ``state`` enters the plan once
    however many targets follow each other.
    """
    cells = Window.partitionBy(by)
    free = F.when(F.col("weight") < F.col("most"), F.col("weight")).otherwise(0.0)
    state = state.select("*", F.sum("weight").over(cells).alias("now"), F.sum(free).over(cells).alias("free")).join(aim, by, "left")
    share = F.coalesce("share", F.lit(0.0))
    more = F.when(F.col("free") > 0, (share - F.col("now") + F.col("free")) / F.col("free")).otherwise(1.0)
    factor = F.when(F.col("now") <= 0, 0.0).when(share <= F.col("now"), share / F.col("now")).otherwise(more)
    return state.withColumn("weight", F.least("most", F.col("weight") * factor)).drop("now", "free", "share")


def fitted_cells(cells: DataFrame, targets: dict[str, DataFrame], budget: float = 0.0) -> DataFrame:
    """``cells`` with ``weight``, token weights whose shares per column of ``targets`` are the targets.

    ``cells`` has ``tokens`` and the target columns.  A value without a target
    gets no weight; targets of values without tokens are shared out among the others.
    With a ``budget``, the share of all tokens to be drawn, no cell weighs more
    than its own tokens can fill, and the other cells take what it leaves.
    """
    total = cells.agg(F.sum("tokens").cast("double")).scalar()
    most = F.col("tokens") / (total * budget) if budget else F.lit(float("inf"))
    state = stored(cells.select("*", (F.col("tokens") / total).alias("weight"), most.alias("most"), F.lit(1).alias("_all")), "mixing/cells")
    aims = {}
    for by, target in targets.items():
        present = target.groupBy(by).agg(F.sum("share").alias("share")).join(cells.filter("tokens > 0").select(by).distinct().alias("c"), by, "left_semi")
        aims[by] = stored(present.select(F.col(by).alias(by), (F.col("share") / present.agg(F.sum("share")).scalar()).alias("share")), "mixing/targets")
    # Last in each round, so that the budget is met even where full values fall short of their targets.
    aims["_all"] = cells.sparkSession.range(1).select(F.lit(1).alias("_all"), F.lit(1.0).alias("share"))
    for _ in range(ROUNDS):
        state = state.withColumn("before", F.col("weight"))
        for by, aim in aims.items():
            state = _raked(state, by, aim)
        state = stored(state, "mixing/cells")
        change = F.max(F.when(F.col("before") > 0, F.abs(F.col("weight") / F.col("before") - 1)))
        if (state.agg(change).first()[0] or 0) <= TOLERANCE:
            break
        state = state.drop("before")
    return state.select(*cells.columns, "weight")


def text_form(text: Column) -> Column:
    """A topic label for corpora that carry none: ``table``, ``data`` (texts with longer numbers) or ``prose``."""
    return F.when(text.contains(" | "), "table").when(text.rlike("[0-9]{4}"), "data").otherwise("prose")


def mixed(docs: DataFrame, topic: Column, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang", power: float = 0.9, targets: dict[str, DataFrame] | None = None, budget: float = BUDGET) -> DataFrame:
    """Which documents to keep so that token shares follow the targets.

    Returns ``(<id_col>, n_tokens, source, lang, topic, probability, kept)``,
    one row per input row.  ``targets`` maps ``source``, ``lang`` and ``topic``
    to tables of ``(value, share)``; one that is missing is the corpus share
    raised to ``power``.  At least ``budget`` of all tokens are kept on average:
    cells that hold too few for their targets keep all of their documents, and
    the others make up for them.  More are kept if the targets allow it;
    nothing is repeated.  A document is kept if the
    hash of its id falls below its probability, so a rerun keeps the same ones
    and rows that repeat an id stay together.  Null labels count as ``unknown``.
    Texts without words hold no tokens and are never kept.
    """
    label = lambda c: F.coalesce(c.cast("string"), F.lit("unknown"))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.size(words(F.col(text_col))).cast("long").alias("n_tokens"),
        label(F.col(source_col)).alias("source"),
        label(F.col(lang_col)).alias("lang"),
        label(topic).alias("topic"),
    )
    rows = stored(rows, "mixing/rows")
    keys = ["source", "lang", "topic"]
    cells = stored(rows.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")), "mixing/tokens")
    wanted = {by: (targets or {}).get(by) for by in keys}
    fitted = fitted_cells(cells, {by: tempered_shares(cells, by, power) if t is None else t for by, t in wanted.items()}, budget)
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    most = fitted.agg(F.max(rate)).scalar()
    chances = fitted.select(*keys, F.coalesce(rate / most, F.lit(0.0)).alias("probability"))
    draw = F.pmod(F.xxhash64(F.lit("mixing"), "_id"), F.lit(1 << 40)) / float(1 << 40)
    out = rows.join(chances, keys, "left")
    return out.select(F.col("_id").alias(id_col), "n_tokens", *keys, "probability", ((F.col("n_tokens") > 0) & (draw < F.col("probability"))).alias("kept"))
