"""Where a pattern matches in a text, with built-in functions only."""

from __future__ import annotations


def matches(text: str, pattern: str) -> str:
    """SQL for an array of ``(start, end, value)``, the non-overlapping matches of ``pattern`` from the left.

    ``text`` and ``pattern`` are SQL expressions.  The text is cut at its
    matches, so positions are sums of the lengths of what stands before them,
    in code points.  The sums are taken in blocks of about the square root of the
    number of matches: appending to one long array would copy it at every match.
    """
    found, pieces = f"regexp_extract_all({text}, {pattern}, 0)", f"split({text}, {pattern}, -1)"
    none = "CAST(array() AS array<struct<start: int, end: int, value: string>>)"
    # The piece after the last match has no partner.
    named = f"zip_with({found}, {pieces}, (m, p) -> named_struct('m', m, 'p', p))"
    step = "struct(s.at + length(x.p) + length(x.m) AS at, array_append(s.part, named_struct('start', s.at + length(x.p), 'end', s.at + length(x.p) + length(x.m), 'value', x.m)) AS part)"
    block = "(int(sqrt(size(named))) + 1)"
    part = f"aggregate(filter(slice(named, k * {block} + 1, {block}), x -> x.m IS NOT NULL), struct(b.at AS at, {none} AS part), (s, x) -> {step})"
    blocks = f"aggregate(sequence(0, int(size(named) DIV {block})), struct(0 AS at, array({none}) AS parts), (b, k) -> transform(array({part}), r -> struct(r.at AS at, array_append(b.parts, r.part) AS parts))[0], b -> flatten(b.parts))"
    return f"IF({text} RLIKE {pattern}, transform(array({named}), named -> {blocks})[0], {none})"
