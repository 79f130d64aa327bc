"""String expressions shared by the library's jobs.

All of them are built-in Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space; Spark's trim() only spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip``."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or the empty string, else the value."""
    return F.when(col == "", F.lit(None)).otherwise(col)


def is_blank(col: Column) -> Column:
    """True for NULL or the empty string (how the service tests presence)."""
    return col.isNull() | (col == "")


def contains_pattern(col: Column, q: str) -> Column:
    """Case-insensitive ``%q%`` match with ``%`` and ``_`` as wildcards.

    Case folds through Unicode lower case, so accents stay distinct. A
    backslash in ``q`` is doubled so that it matches itself instead of acting
    as the escape character.
    """
    pattern = "%" + q.replace("\\", "\\\\") + "%"
    return col.ilike(pattern)


def search_match(title: Column, author: Column, isbn: Column, description: Column, q: str | None) -> Column:
    """The search predicate over a copy's text fields; NULL fields never match."""
    if q is None or q == "":
        return F.lit(True)
    hits = [F.coalesce(contains_pattern(c, q), F.lit(False)) for c in (title, author, isbn, description)]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def shelf_label(zone: Column, shelf: Column, level: Column) -> Column:
    """``Khu {zone} - {shelf} - Tầng {level}``; a missing part prints ``None``."""
    def part(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("None"))

    return F.concat(F.lit("Khu "), part(zone), F.lit(" - "), part(shelf), F.lit(" - Tầng "), part(level))


def vnd(amount: Column) -> Column:
    """Whole Vietnamese dong with '.' grouping every three digits and a ' VND' suffix.

    The amount is truncated; zero or less prints ``0 VND``.
    """
    whole = F.floor(amount).cast("long")
    grouped = F.regexp_replace(F.format_number(whole, 0), ",", ".")
    return F.when(whole <= 0, F.lit("0 VND")).otherwise(F.concat(grouped, F.lit(" VND")))
