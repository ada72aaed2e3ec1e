"""Licence notices in texts: fixed phrases, and blocks that contain most of a template.

Templates are compared with blocks of words by an exact set-similarity join.
Template words are numbered from rare to frequent over the whole corpus.  A
block can hold the wanted share of a template only if it has one of the
template's rarest words (prefix), enough template words at all (length), and
enough of them left after the first common one (position); what passes all
three is counted in full.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Wording that licence notices share with small changes, by label.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
CONTAINMENT = 0.8

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: str) -> str:
    return f"array_remove(split({text}, r'{_GAP}+'), '')"


def _phrase(words: str) -> str:
    """A pattern that matches without width where the phrase starts, so that overlapping places all count."""
    return f"(?i)(?<!{_WORD})(?={f'{_GAP}+'.join(map(re.escape, words.split()))}(?!{_WORD}))"


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Licences named or quoted in every text.

    Returns ``(<id_col>, n_words, n_phrases, first_word, last_word,
    phrase_labels, labels, score)``, one row per input row: the places where a
    phrase stands and the first and last word one starts at (null without any),
    the labels of the phrases, those of phrases and templates, and the largest
    share of a template in one block (1 if a phrase stands there).  Words are
    runs of ASCII letters and digits and of all other characters; ``A`` to
    ``Z`` count as lower case.  Blocks are overlapping stretches of words twice
    as long as the longest template.  A null or empty text has no words and no
    label; other columns are ignored; repeated rows are repeated.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # The leading blank lets a phrase at the very start be cut off like any other.
    rows = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), text).alias("text"))
    rows = rows.withColumn("words", F.expr(_words("text")))

    sets = [(label, sorted(set(x.split()))) for label, x in templates]
    vocabulary = sorted({w for _, x in sets for w in x})
    quoted = ", ".join(f"'{w}'" for w in vocabulary)
    counted = rows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).filter(f"word IN ({quoted})").groupBy("word").agg(F.count("*").alias("n"))
    # At most one row per template word.
    counts = {r["word"]: r["n"] for r in counted.collect()}
    rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    wanted = [(k, label, sorted(rank[w] for w in x), -int(-containment * len(x) // 1)) for k, (label, x) in enumerate(sets)]
    prefixes = sorted({r for _, _, x, need in wanted for r in x[: len(x) - need + 1]})
    ranks = "map(" + ", ".join(f"'{w}', {k}" for w, k in rank.items()) + ")"
    rare = "|".join(w for w, k in rank.items() if k in prefixes)
    span = max(len(x.split()) for _, x in templates)

    pieces = {p: f"split(text, r'{_phrase(p)}', -1)" for p in phrases}
    any_phrase = f"text RLIKE r'{'|'.join(map(_phrase, phrases))}'"
    rows = rows.withColumn("named", F.expr(any_phrase)).withColumn("hinted", F.expr(f"text RLIKE r'(?i)(?<!{_WORD})(?:{rare})(?!{_WORD})'"))
    found = [F.expr(f"IF(named, named_struct('label', '{label}', 'n', size({x}) - 1, 'first', size({_words(f'{x}[0]')}), 'left', size({_words(f'element_at({x}, -1)')})), NULL)") for (p, x), label in zip(pieces.items(), phrases.values())]
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(F.array(*found), lambda x: x["n"] > 0).alias("found"),
        F.expr(f"IF(hinted, transform(words, w -> coalesce(try_element_at({ranks}, lower(w)), -1)), NULL)").alias("ranks"),
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "licences/rows")

    blocks = rows.filter("ranks IS NOT NULL").select("row", "ranks", F.explode(F.expr(f"sequence(0, greatest(size(ranks) - 1, 0), {span})")).alias("at"))
    blocks = blocks.select("row", "at", F.expr(f"array_sort(array_distinct(filter(slice(ranks, at + 1, {2 * span}), x -> x >= 0)))").alias("block"))
    blocks = blocks.select("row", "at", "block", F.posexplode("block").alias("j", "rank"))
    spark = docs.sparkSession
    table = spark.createDataFrame(wanted, "template int, label string, words array<int>, need int")
    prefix = table.select("*", F.posexplode(F.expr("slice(words, 1, size(words) - need + 1)")).alias("i", "rank"))
    joined = blocks.join(F.broadcast(prefix), "rank").filter("size(block) >= need AND least(size(words) - i, size(block) - j) >= need")
    share = F.expr("size(array_intersect(words, block)) / size(words)")
    near = joined.select("row", "label", share.alias("share")).filter(F.col("share") >= containment)
    near = near.groupBy("row").agg(F.collect_set("label").alias("labels"), F.max("share").alias("share"))

    out = rows.drop("ranks").join(near, "row", "left").withColumn("own", F.expr("array_sort(array_distinct(transform(found, x -> x.label)))"))
    return out.select(
        F.col("id").alias(id_col),
        "n_words",
        F.expr("aggregate(found, 0L, (s, x) -> s + x.n)").alias("n_phrases"),
        F.expr("array_min(transform(found, x -> x.first))").cast("long").alias("first_word"),
        F.expr("array_max(transform(found, x -> n_words - x.left))").cast("long").alias("last_word"),
        F.array_join("own", ",").alias("phrase_labels"),
        F.array_join(F.array_sort(F.array_union("own", F.coalesce("labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("own") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
