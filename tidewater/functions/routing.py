"""Topic and table routing as column expressions.

A route is computed per row rather than once per topic, so a single scan can
route any number of topics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anchored(pattern: str) -> str:
    """Make a search regex match whole names only, as topic and table lists do."""
    return f"^(?:{pattern})$"


def route_regex(topic, pattern: str = r"oracle_esw\.ESW\.(.*)",
                replacement: str = "raw-$1") -> Column:
    """Rename a topic whose whole name matches ``pattern``; others pass unchanged.

    The default renames capture topics ``oracle_esw.ESW.<table>`` to ``raw-<table>``.
    """
    t = _col(topic)
    rx = anchored(pattern)
    return F.when(t.rlike(rx), F.regexp_replace(t, rx, replacement)).otherwise(t)


def strip_prefix(name, prefix: str | None) -> Column:
    n = _col(name)
    if not prefix:
        return n
    return F.when(n.startswith(prefix), F.substring(n, len(prefix) + 1, 1 << 30)).otherwise(n)


def route_silver_topic(topic, prefix: str = "silver.", strip: str | None = None,
                       style: str = "full") -> Column:
    """Silver topic of a bronze topic.

    Style ``last-segment`` (any case): prefix plus the text after the last dot,
    or the whole name when it has no dot or ends in one; the strip prefix is
    not applied. Any other style: prefix plus the name without the strip prefix.
    """
    t = _col(topic)
    if style.lower() == "last-segment":
        tail = F.substring_index(t, ".", -1)
        seg = F.when(~t.contains(".") | t.endswith("."), t).otherwise(tail)
        return F.concat(F.lit(prefix), seg)
    return F.concat(F.lit(prefix), strip_prefix(t, strip))


def route_source_table(topic, strip: str | None = None) -> Column:
    """Source table of a bronze topic: drop the strip prefix, then one leading ``raw-``."""
    return strip_prefix(strip_prefix(topic, strip), "raw-")


def route_table_id(table, namespace: str | None = "silver") -> Column:
    """Catalog id ``<namespace>.<lower-case table>``; a blank namespace means ``silver``."""
    ns = namespace if namespace and namespace.strip() else "silver"
    return F.concat(F.lit(ns + "."), F.lower(_col(table)))


def route_archive_table(topic) -> Column:
    """Archive table name of a topic.

    Drop the text up to the first dot, turn remaining dots into ``_``, collapse
    each run of other characters outside ``[A-Za-z0-9_]`` into one ``_`` and
    lower-case.
    """
    t = _col(topic)
    rest = F.when(F.instr(t, ".") > 0, F.substring(t, F.instr(t, ".") + 1, 1 << 30)).otherwise(t)
    dots = F.translate(rest, ".", "_")
    return F.lower(F.regexp_replace(dots, r"[^A-Za-z0-9_]+", "_"))


def route_by_field(field, routes: dict[str, str]) -> Column:
    """Array of the tables whose regex matches the routing field.

    ``routes`` maps table id to a pattern matched against the whole field.
    Explode the result to send a row to every matching table; a row that
    matches nothing yields an empty array and goes nowhere.
    """
    f = _col(field)
    hits = [F.when(f.rlike(anchored(rx)), F.lit(t)) for t, rx in routes.items()]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())
