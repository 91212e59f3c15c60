"""Comma-packed tag lists (film genres) and their focus classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col


def split_tags(c: str | Column) -> Column:
    """Remove every U+0020 space, then split on commas."""
    return F.split(F.regexp_replace(col(c), " ", ""), ",")


def classify_tags(tags: str | Column, focus=("Crime", "War")) -> Column:
    """'crime&war' when both focus tags occur exactly, else 'crime', 'war' or NULL."""
    t = col(tags)
    a, b = focus
    has_a = F.coalesce(F.array_contains(t, a), F.lit(False))
    has_b = F.coalesce(F.array_contains(t, b), F.lit(False))
    la, lb = a.lower(), b.lower()
    return (F.when(has_a & has_b, F.lit(f"{la}&{lb}"))
            .when(has_a, F.lit(la))
            .when(has_b, F.lit(lb)))


def residual_tags(tags: str | Column, focus=("Crime", "War")) -> Column:
    """Tags other than the focus ones, NULL and ''; order and repeats are kept."""
    focus = list(focus)
    return F.filter(col(tags), lambda x: x.isNotNull() & (x != "") & ~x.isin(focus))
