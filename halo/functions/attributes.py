"""Column expressions over attribute sets (``array<string>``).

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_attrs(col: Column | str) -> Column:
    """Attribute set: nulls dropped, repeats removed, sorted by code point.

    A null list becomes an empty list.  Values are kept exactly as stored.
    """
    c = F.col(col) if isinstance(col, str) else col
    kept = F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda a: a.isNotNull())
    return F.array_sort(F.array_distinct(kept))


def attr_contains_all(col: Column | str, *substrings: str) -> Column:
    """True when one element holds every substring (case-sensitive).

    Both substrings must occur in the same element; null lists and null
    elements never match, and the result is never null.
    """
    if not substrings:
        raise ValueError("give at least one substring")
    c = F.col(col) if isinstance(col, str) else col

    def one(a: Column) -> Column:
        return reduce(lambda x, y: x & y, [a.contains(s) for s in substrings])

    return F.coalesce(F.exists(c, lambda a: F.coalesce(one(a), F.lit(False))), F.lit(False))


# The example center predicate: one attribute names a hometown id and
# contains the text 81.
HOMETOWN_81 = ("hometown;id", "81")


def hometown_81(col: Column | str = "attrs") -> Column:
    """The example center predicate over an attribute set."""
    return attr_contains_all(col, *HOMETOWN_81)


def attr_category(attr: Column) -> Column:
    """Text before the last ';' of an attribute, or the whole text."""
    return F.when(attr.contains(";"), F.regexp_extract(attr, r"^([\s\S]*);", 1)).otherwise(attr)


def decode_flags(names: Column, flags: Column) -> Column:
    """Names whose flag at the same position is exactly 1, sorted and distinct.

    ``names`` is an array ordered by feature index; ``flags`` an array of
    integers.  Flags other than 1 (0, 2, -1, null) mean absent.
    """
    picked = F.filter(names, lambda n, i: F.coalesce(F.get(flags, i) == 1, F.lit(False)))
    return F.array_sort(F.array_distinct(picked))
