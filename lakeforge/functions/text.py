"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col

# Unicode-aware whitespace: Java's (?U)\s covers tabs, no-break spaces and the other Zs characters.
UNICODE_SPACE = r"(?U)\s"


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only (tabs and no-break spaces stay)."""
    return F.trim(col(c))


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace of every kind."""
    return F.regexp_replace(col(c), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalize_text(c: str | Column, case: str | None = None, unicode: bool = False) -> Column:
    """Trim and optionally lower- or upper-case text."""
    out = trim_unicode(c) if unicode else trim_spaces(c)
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    return out


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; whitespace-only text is kept."""
    return F.nullif(col(c), F.lit(""))


def sentinel_to_null(c: str | Column, values=(), regex: str | None = None) -> Column:
    """Whole-cell placeholders (and optionally a pattern) become NULL."""
    x = col(c)
    cond = F.lit(False)
    if values:
        cond = x.isin(list(values))
    if regex:
        cond = cond | x.rlike(regex)
    return F.when(cond, F.lit(None).cast("string")).otherwise(x)


def words(c: str | Column) -> Column:
    """Maximal runs of non-whitespace characters (Unicode whitespace separates words)."""
    return F.filter(F.split(col(c), rf"{UNICODE_SPACE}+"), lambda w: w != "")


def contains_any(c: str | Column, terms) -> Column:
    """Non-NULL text containing any of ``terms`` (case-sensitive substring)."""
    x = col(c)
    cond = F.lit(False)
    for t in terms:
        cond = cond | x.contains(t)
    return x.isNotNull() & cond
