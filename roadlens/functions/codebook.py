"""Generic code decoding.

A codebook is an ordered list of rules ``(code, first_year, last_year, label)``
plus a fallback.  For each row the label of the first rule whose code equals the
value's exact text and whose year range holds the row's year wins.  A rule with
no years holds for any year; a NULL year only satisfies such rules.  When no rule
matches, the fallback applies: the raw code, NULL or a constant.

The decoder compiles a codebook into native expressions that run inside
whole-stage code generation: no Python worker, no join, no shuffle.  Codes
whose first rule holds in every year go into one literal map; the others
become ``CASE`` branches testing that code's year ranges in rule order.
Grouping by code keeps first-match semantics because rules of different codes
can never both match.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW = "__raw__"
"""Fallback marker: keep the raw code when no rule matches."""


@dataclass(frozen=True)
class Rule:
    code: str
    first_year: int | None
    last_year: int | None
    label: str | None

    def holds(self, year: Column) -> Column | None:
        """Year condition as a Column, or None when the rule holds for any year."""
        conds = []
        if self.first_year is not None:
            conds.append(year >= F.lit(self.first_year))
        if self.last_year is not None:
            conds.append(year <= F.lit(self.last_year))
        if not conds:
            return None
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out


@dataclass(frozen=True)
class Codebook:
    name: str
    rules: tuple[Rule, ...]
    fallback: str | None = RAW

    @staticmethod
    def build(name: str, rules: Iterable[tuple], fallback: str | None = RAW) -> Codebook:
        parsed = []
        for r in rules:
            if len(r) == 2:
                parsed.append(Rule(str(r[0]), None, None, r[1]))
            else:
                parsed.append(Rule(str(r[0]), r[1], r[2], r[3]))
        return Codebook(name, tuple(parsed), fallback)

    @staticmethod
    def from_mapping(name: str, mapping: Mapping[str, str], fallback: str | None = RAW) -> Codebook:
        return Codebook.build(name, list(mapping.items()), fallback)

    def with_rules_first(self, rules: Iterable[tuple]) -> Codebook:
        """A copy whose extra rules take precedence over the existing ones."""
        extra = Codebook.build(self.name, rules, self.fallback).rules
        return Codebook(self.name, extra + self.rules, self.fallback)

    def relabel(self, changes: Mapping[str, str]) -> Codebook:
        """A copy with some labels replaced (old label -> new label)."""
        rules = tuple(Rule(r.code, r.first_year, r.last_year, changes.get(r.label, r.label)) for r in self.rules)
        return Codebook(self.name, rules, self.fallback)

    def codes(self) -> list[str]:
        seen: dict[str, None] = {}
        for r in self.rules:
            seen.setdefault(r.code, None)
        return list(seen)

    def is_year_dependent(self) -> bool:
        return any(r.first_year is not None or r.last_year is not None for r in self.rules)

    def rows(self) -> list[tuple]:
        """The rules as plain rows ``(position, code, first_year, last_year, label)``."""
        return [(i, r.code, r.first_year, r.last_year, r.label) for i, r in enumerate(self.rules)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("position", T.IntegerType(), False),
                T.StructField("code", T.StringType(), False),
                T.StructField("first_year", T.IntegerType(), True),
                T.StructField("last_year", T.IntegerType(), True),
                T.StructField("label", T.StringType(), True),
            ]
        )
        return spark.createDataFrame(self.rows(), schema)


def _fallback_column(code: Column, fallback: str | None) -> Column:
    if fallback == RAW:
        return code
    return F.lit(fallback).cast("string")


def _year_free_labels(book: Codebook) -> tuple[dict[str, str], list[str]]:
    """Split codes into those decided without a year (code -> label) and the rest."""
    free: dict[str, str] = {}
    dated: list[str] = []
    for c in book.codes():
        first = next(r for r in book.rules if r.code == c)
        if first.first_year is None and first.last_year is None and first.label is not None:
            free[c] = first.label
        else:
            dated.append(c)
    return free, dated


def decode(code: Column | str, year: Column | str | None, book: Codebook) -> Column:
    """Label ``code`` by ``book`` for the row's ``year`` (first matching rule wins).

    Codes whose first rule holds in every year are looked up in one literal map;
    only codes with era-dependent rules become ``CASE`` branches.  This keeps the
    generated code small (fast to compile, inside whole-stage code generation).
    """
    code = F.col(code) if isinstance(code, str) else code
    if year is None:
        year = F.lit(None).cast("int")
    elif isinstance(year, str):
        year = F.col(year)
    fallback = _fallback_column(code, book.fallback)
    free, dated = _year_free_labels(book)

    if free:
        pairs = []
        for k, v in free.items():
            pairs.extend([F.lit(k), F.lit(v)])
        base = F.coalesce(F.try_element_at(F.create_map(*pairs), code), fallback)
    else:
        base = fallback

    expr = None
    for c in dated:
        rules = [r for r in book.rules if r.code == c]
        inner = None
        for r in rules:
            cond = r.holds(year)
            label = F.lit(r.label).cast("string")
            if cond is None:
                inner = label if inner is None else inner.otherwise(label)
                break
            inner = F.when(cond, label) if inner is None else inner.when(cond, label)
        else:
            inner = inner.otherwise(fallback)
        branch = code == F.lit(c)
        expr = F.when(branch, inner) if expr is None else expr.when(branch, inner)
    if expr is None:
        return base
    return expr.otherwise(base)


def matches_rule(code: Column | str, year: Column | str | None, book: Codebook) -> Column:
    """True when some rule of ``book`` matches the value's exact text in that year."""
    code = F.col(code) if isinstance(code, str) else code
    if year is None:
        year = F.lit(None).cast("int")
    elif isinstance(year, str):
        year = F.col(year)
    expr = None
    for c in book.codes():
        conds = [r.holds(year) for r in book.rules if r.code == c]
        if any(x is None for x in conds):
            inner = F.lit(True)
        else:
            inner = conds[0]
            for x in conds[1:]:
                inner = inner | x
            inner = F.coalesce(inner, F.lit(False))
        branch = code == F.lit(c)
        expr = F.when(branch, inner) if expr is None else expr.when(branch, inner)
    if expr is None:
        return F.lit(False)
    return expr.otherwise(F.lit(False))


def lookup_with_default(column: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Dictionary lookup with a default for unlisted and NULL values.

    Built from a literal map and ``try_element_at`` so it stays in the JVM; a NULL
    key or an unlisted key gives ``default``.
    """
    column = F.col(column) if isinstance(column, str) else column
    if not mapping:
        return F.lit(default).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(str(k)), F.lit(v)])
    lookup = F.try_element_at(F.create_map(*pairs), column)
    return F.coalesce(lookup, F.lit(default).cast("string"))
