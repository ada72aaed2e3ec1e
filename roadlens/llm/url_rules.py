"""Allow and block rules for pages, also where a page is reached by another URL.

Redirects and canonical links say that two URLs are one page.  They are edges
between URLs; every connected group of URLs shares its rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.storage import stored

#: ``(host, path, verdict)``: holds for the host and its subdomains where the path starts like this.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What stands after ``://`` up to the path, ``A`` to ``Z`` in lower case; empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _target(link: Column, host_col: Column, path_col: Column) -> Column:
    """The full URL that a link on a page of this host and path leads to; null if it leads to no page."""
    folder = F.regexp_replace(path_col, "[^/]*$", "")
    steps = F.split(F.when(link.startswith("/"), link).when(link.rlike("^[?#]"), path_col).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), link)), "(?=[?#])", 2)
    above = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    walked = F.aggregate(F.split(steps[0], "/"), F.array().cast("array<string>"), lambda kept, x: F.when(x == "..", above(kept)).when(x == ".", kept).otherwise(F.concat(kept, F.array(x))))
    # A path that ends in a dot segment names a folder.
    own = F.concat(F.lit("http://"), host_col, F.array_join(walked, "/"), F.when(steps[0].rlike(r"/\.{1,2}$"), "/").otherwise(""))
    return F.when(link.rlike("(?i)^[a-z][a-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link)).when(~link.rlike("(?i)^[a-z][a-z0-9+.-]*:"), own)


def _rule(host_col: Column, path_col: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host_col == h) | host_col.endswith(f".{h}")) & path_col.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, v).otherwise(verdict)
    return name, verdict


def page_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)`` for every page.

    A page's own rule decides.  Without one, the page is allowed if a rule
    allows any URL it is connected with, blocked if a rule blocks one, and
    allowed otherwise.  Two URLs are connected by a canonical link or an
    immediate redirect in the page's markup, over any number of steps.
    Scheme, query and fragment do not tell URLs apart.  A link without a host
    is followed from the page's own path.  A null URL has an empty host and path and is
    connected with nothing.  Other columns are ignored; repeated rows are repeated.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    url = F.col(url_col).cast("string")
    rows = pages.select(F.col(id_col).alias("id"), host(url).alias("host"), path(url).alias("path"), F.array(*(F.regexp_extract(text, p, 1) for p in (_CANONICAL, _REFRESH))).alias("links"))
    rows = stored(rows, "url_rules/pages")
    node = F.concat("host", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
    links = rows.filter("host <> ''").select(node.alias("a"), "host", "path", F.explode("links").alias("link")).filter("link <> ''")
    full = _target(F.col("link"), F.col("host"), F.col("path"))
    edges = links.select("a", host(full).alias("host"), path(full).alias("path")).filter("host <> ''").select("a", node.alias("b"))
    edges = stored(edges, "url_rules/edges")
    groups = connected_components(edges, "a", "b")

    # A URL is judged by its own text, whether or not a page stands there.
    parts = groups.select("component", F.substring_index("node", "/", 1).alias("host"), F.expr("substr(node, length(substring_index(node, '/', 1)) + 1)").alias("path"))
    ruled = parts.select("component", _rule(F.col("host"), F.col("path"), rules)[1].alias("v")).groupBy("component").agg(F.min("v").alias("shared"))
    shared = groups.join(ruled, "component").filter("shared = 'block'").select("node", "shared")
    name, verdict = _rule(F.col("host"), F.col("path"), rules)
    judged = rows.select("id", "host", "path", node.alias("node"), name.alias("rule"), verdict.alias("own")).join(shared, "node", "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"))
