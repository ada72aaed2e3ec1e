"""Personal data in texts, and the words around it that give it away.

Addresses, numbers and the like are found by their form.  The words next to
them are then judged by what they reveal: over the whole corpus, how much of the
information of a protected value does a word carry that stands beside it?  A
word that stands for the value almost wherever it occurs is removed with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.spans import matches
from roadlens.llm.storage import stored

#: Kinds in the order of the results.  Possessive parts and the look-behinds keep long runs of characters linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:[.][0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"[+][0-9][ ().0-9-]+[0-9]",
}
_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
_LUHN = "aggregate(sequence(1, length(d)), 0, (s, i) -> s + IF(i % 2 = 1, int(substr(d, -i, 1)), int(substr('0246813579', 1 + int(substr(d, -i, 1)), 1)))) % 10 = 0"
CHECKS = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> p RLIKE '^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$')",
    "card": f"exists(array({_DIGITS}), d -> length(d) BETWEEN 13 AND 19 AND {_LUHN})",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}

#: Characters on either side of a protected value in which words are judged.
CONTEXT = 60
#: Words that are judged, by the boundaries at which revealing terms are found.
_TERM = r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"
#: Different surroundings in which a word must stand beside a value, and the share of the value's information it must carry.
SUPPORT = 3
DISCLOSURE = 0.9


def _protected(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, <kind>...)``: one array of matches per kind."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = [F.expr(matches("text", f"r'{p}'")).alias(k) for k, p in PATTERNS.items()]
    rows = rows.select("id", "text", *found)
    valid = [F.expr(f"filter({k}, x -> {check})").alias(k) for k, check in CHECKS.items()]
    return rows.select("id", "text", *valid)


def revealing_terms(values: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """``(value, term)`` for terms that disclose a protected value.

    ``values`` has ``(value, context)`` rows.  Copies of a passage are one
    surrounding.  The pointwise mutual information of value and term is held
    against the value's own information content.
    """
    contexts = values.distinct().select("value", F.xxhash64("context").alias("place"), F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(_TERM), F.lit(0)))).alias("term"))
    pairs = stored(contexts.groupBy("value", "term").agg(F.count("*").alias("both")).filter(F.col("both") >= SUPPORT), "sanitisation/pairs")
    places = values.distinct().groupBy("value").agg(F.count("*").alias("own"))
    words = F.array_distinct(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(_TERM), F.lit(0)))
    spread = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    total = docs.agg(F.count("*")).scalar()
    judged = pairs.join(places, "value").join(spread, "term")
    information = F.log2(total / F.col("own"))
    shared = F.log2(F.col("both") * total / (F.col("own") * F.greatest("documents", "both")))
    return judged.filter(shared >= DISCLOSURE * information).filter(information > 0).select("value", "term")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``(<id_col>, spans)``.

    ``spans`` is an array of ``(kind, start, end)`` in code points, end
    exclusive: ``email``, ``ip``, ``card``, ``phone`` and then ``term``, each
    from left to right.  Terms are looked for only in texts that hold the value
    they disclose.  A null or empty text has none.  Other columns are ignored,
    and repeated rows are repeated.
    """
    found = stored(_protected(docs, id_col, text_col), "sanitisation/protected")
    kinds = list(PATTERNS)
    every = F.concat(*(F.expr(f"transform({k}, x -> named_struct('kind', '{k}', 'start', x.start, 'end', x.end))") for k in kinds))
    holding = found.filter(" or ".join(f"size({k}) > 0" for k in kinds)).select("id", "text", F.explode(F.concat(*kinds)).alias("x"))
    # One character more on each side tells whether the outermost word is cut off; if so, it is left out.
    before = f"substr(text, greatest(1, x.start - {CONTEXT}), least(x.start, {CONTEXT} + 1))"
    after = f"substr(text, x.end + 1, {CONTEXT} + 1)"
    before = rf"IF(x.start > {CONTEXT}, regexp_replace({before}, r'^[\p{{L}}\p{{N}}]+', ''), {before})"
    after = rf"IF(length(text) - x.end > {CONTEXT}, regexp_replace({after}, r'(?<![\p{{L}}\p{{N}}])[\p{{L}}\p{{N}}]++\z', ''), {after})"
    context = F.expr(f"concat({before}, ' ', {after})")
    terms = revealing_terms(holding.select("x.value", context.alias("context")), docs, text_col)
    hidden = holding.select("id", "text", "x.value").join(terms, "value").select("id", "text", "term").distinct()
    word = "concat('(?<![\\\\p{L}\\\\p{N}])', term, '(?![\\\\p{L}\\\\p{N}])')"
    more = hidden.select("id", F.xxhash64("text").alias("key"), F.explode(F.expr(matches("text", word))).alias("x"))
    more = more.groupBy("id", "key").agg(F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "x.start", "x.end"))).alias("terms"))
    base = found.select("id", F.xxhash64("text").alias("key"), every.alias("base"))
    both = base.join(more, base["id"].eqNullSafe(more["id"]) & (base["key"] == more["key"]), "left").select(base["id"], "base", "terms")
    return both.select(F.col("id").alias(id_col), F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", "terms")).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with protected values generalised to their kind and disclosing terms removed."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        label = F.when(x["kind"] == "term", "").otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))
        longer = F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), label)
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(x["start"] >= s["at"], longer).otherwise(s["out"]).alias("out"))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
