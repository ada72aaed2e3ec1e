"""Reference SQL stating what some queries return, for DuckDB over the same tables.

Each ``roadlens/plans/sql/{query}.sql`` file answers one query with the tables
registered as views under their own names.  Files whose name starts with an
underscore are shared fragments; ``{{name}}`` in a query inlines fragment
``_name.sql``, and ``{{name|a|b}}`` also replaces ``@1``, ``@2`` in it.  The SQL is written apart from the engine's codebook data so a
wrong rule on one side shows up as a difference.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_FRAGMENT = re.compile(r"\{\{(\w+)((?:\|[^|}]*)*)\}\}")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 12:
        raise ValueError("fragments nest too deeply")

    def sub(m: re.Match) -> str:
        frag = (SQL_DIR / f"_{m.group(1)}.sql").read_text()
        args = m.group(2).split("|")[1:] if m.group(2) else []
        for i, a in reversed(list(enumerate(args, start=1))):
            frag = frag.replace(f"@{i}", a)
        return _expand(frag, depth + 1).strip()

    return _FRAGMENT.sub(sub, text)


def oracle_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {p.stem: oracle_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.startswith("_")}
