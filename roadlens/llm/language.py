"""Language identification by cross-parsing.

Every language is represented by labelled text in a suffix automaton, which
knows all of its substrings.  A new text is cut greedily into the longest
phrases that a language's text contains; the language that needs the fewest
phrases, normalised by the size of its text, describes it best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens import ship_code
from roadlens.llm.shingles import chunks, text_buffer

#: Labelled documents per language that a model is fitted on, and how many letters it keeps of each and of all.
DOCUMENTS = 64
LETTERS_EACH = 2_000
LETTERS = 40_000
#: Texts are parsed in stretches of this many letters, all stretches side by side.
STRETCH = 256

UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Lower-cased letters with their marks, and one blank for whatever stands between words; empty without a letter."""
    text = text.cast("string")
    return F.when(text.rlike(r"\p{L}"), F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")))).otherwise("")


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """A bounded sample of text per language, for ``fit``.

    Draws up to ``DOCUMENTS`` distinct texts per language by their hash.  Rows
    without a label or a letter are left out; an empty table gives no language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).filter("lang is not null and text is not null")
    hashed = rows.select("lang", F.xxhash64("text").alias("key"), "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    drawn = hashed.select("lang", "key").distinct().withColumn("rank", rank).filter(F.col("rank") <= DOCUMENTS)
    kept = hashed.join(F.broadcast(drawn.select("lang", "key")), ["lang", "key"], "left_semi").dropDuplicates(["lang", "key"])
    samples: dict[str, str] = {}
    for row in kept.select("lang", "key", F.substring(letters(F.col("text")), 1, LETTERS_EACH).alias("text")).orderBy("lang", "key").toLocalIterator():
        if row["text"]:
            samples[row["lang"]] = f"{samples.get(row['lang'], '')} {row['text']}"[:LETTERS]
    return samples


def _automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``; a missing one leads on from the start and adds ``1 << 30``."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    start = np.zeros(width, dtype=np.int32)
    for c, state in following[0].items():
        start[c] = state
    table = np.tile(start | np.int32(1 << 30), (len(following), 1))
    for state, steps in enumerate(following):
        table[state, list(steps)] = list(steps.values())
    return table


class CrossParser:
    """Phrase counts of texts against every language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        alphabet = sorted(set("".join(samples.values())))
        self.code = np.zeros(0x110000, dtype=np.uint8 if len(alphabet) < 255 else np.uint16)
        self.code[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        coded = [self.code[self._points(samples[x])] for x in self.languages]
        self.tables = [_automaton(x, len(alphabet) + 1).ravel() for x in coded]
        self.width = len(alphabet) + 1
        self.weights = np.array([np.log2(len(x) + 1) for x in coded])

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)

    def bits(self, texts: list[str]) -> np.ndarray:
        """Bits per letter of each text (rows) under each language (columns)."""
        sizes = np.array([len(x) for x in texts])
        stretches = -(-sizes // STRETCH)
        row = np.repeat(np.arange(len(texts)), stretches)
        coded = np.zeros((int(stretches.sum()), STRETCH), dtype=self.code.dtype)
        begin = np.cumsum(stretches) - stretches
        places = np.arange(sizes.sum()) + np.repeat(begin * STRETCH - (np.cumsum(sizes) - sizes), sizes)
        coded.ravel()[places] = self.code[self._points("".join(texts))]
        left = np.minimum(STRETCH, np.repeat(sizes, stretches) - (np.arange(len(row)) - np.repeat(begin, stretches)) * STRETCH)
        order = np.argsort(-left, kind="stable")
        columns, active = np.ascontiguousarray(coded[order].T), np.searchsorted(-left[order], -np.arange(STRETCH), side="left")
        out = np.empty((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(len(row), dtype=np.int32), np.ones(len(row), dtype=np.int32)
            for column, n in zip(columns, active):
                if not n:
                    break
                step = table[state[:n] * self.width + column[:n]]
                phrases[:n] += step >> 30
                state[:n] = step & ((1 << 30) - 1)
            counts = np.bincount(row, weights=phrases[np.argsort(order)], minlength=len(texts))
            out[:, k] = counts * self.weights[k] / np.maximum(sizes, 1)
        return out


def identify(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``(<id_col>, lang_pred, score)``.

    ``score`` runs from 0, when a second language describes the text as well,
    to 1.  A tie goes to the first language by name.  A text that is null or
    has no letter is ``und`` with score 0, as is every text without samples.
    Other columns are ignored; repeated rows are repeated.
    """
    ship_code()
    # A worker keeps the value from task to task, and with it the automata it has built.
    shared = docs.sparkSession.sparkContext.broadcast({"samples": samples})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "parser" not in shared.value:
                shared.value["parser"] = CrossParser(shared.value["samples"])
            parser = shared.value["parser"]
            _, offsets = text_buffer(batch.column(1))
            for start, end in chunks(offsets):
                part = batch.slice(start, end - start)
                texts = part.column(1).to_pylist()
                names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                full = np.flatnonzero([bool(x) for x in texts]) if parser.languages else []
                if len(full):
                    bits = parser.bits([texts[k] for k in full])
                    names[full] = np.array(parser.languages, dtype=object)[bits.argmin(axis=1)]
                    best = np.sort(bits, axis=1)
                    scores[full] = 1 - best[:, 0] / best[:, 1] if bits.shape[1] > 1 else 1.0
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), letters(F.col(text_col)).alias("_text"))
    return rows.mapInArrow(label, rows.select(id_col, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
