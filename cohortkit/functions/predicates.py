"""Predicate text handling for row filters.

A filter may be given as a list of SQL predicates or as one text in which
top-level commas mean AND. Splitting honours parentheses and quotes, so
``IN (1, 2)`` and ``'a,b'`` stay whole, and every part is parenthesised before
the parts are joined, so an ``OR`` inside one part keeps its meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_top_level(text: str) -> list[str]:
    """Split on commas outside parentheses and quotes; newlines are dropped."""
    text = text.replace("\r", "").replace("\n", "")
    parts, buf, depth, quote = [], [], 0, None
    i = 0
    while i < len(text):
        ch = text[i]
        if quote:
            buf.append(ch)
            if ch == quote:
                if i + 1 < len(text) and text[i + 1] == quote:
                    buf.append(text[i + 1])
                    i += 1
                else:
                    quote = None
            elif ch == "\\" and i + 1 < len(text):
                buf.append(text[i + 1])
                i += 1
        elif ch in ("'", '"', "`"):
            quote = ch
            buf.append(ch)
        elif ch in "([{":
            depth += 1
            buf.append(ch)
        elif ch in ")]}":
            depth -= 1
            buf.append(ch)
        elif ch == "," and depth == 0:
            parts.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    parts.append("".join(buf))
    return [p.strip() for p in parts if p.strip()]


def conjunction(predicates: str | Sequence[str]) -> str:
    """One SQL condition: every predicate parenthesised and ANDed."""
    items = split_top_level(predicates) if isinstance(predicates, str) else list(predicates)
    if not items:
        return "TRUE"
    return " AND ".join(f"({p})" for p in items)


def where(df: DataFrame, predicates: str | Sequence[str]) -> DataFrame:
    """Keep the rows for which every predicate is true (null counts as false)."""
    return df.where(F.expr(conjunction(predicates)))
