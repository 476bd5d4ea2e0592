"""Parsing of whitespace-separated integer lines.

A line's tokens are found by removing trailing white space and splitting at
each run of spaces or tabs.  A blank line or one with leading white space has
an empty first token, which is not an integer, so such lines are rejected the
same way as lines holding a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def tokens(line: Column) -> Column:
    """Tokens of a line: trailing white space removed, split at white-space runs."""
    return F.split(F.regexp_replace(line, r"\s+$", ""), r"\s+")


def is_integer(token: Column) -> Column:
    """True for an optionally signed decimal integer that fits 64 bits."""
    return token.rlike(INTEGER_PATTERN) & token.try_cast("bigint").isNotNull()


def all_integers(toks: Column) -> Column:
    """True when every token is a 64-bit integer."""
    return F.forall(toks, lambda t: is_integer(t))


def to_long(token: Column) -> Column:
    """A token as a 64-bit integer, null when it is not one."""
    return F.when(is_integer(token), token.try_cast("bigint"))


def base_name(file_name: Column) -> Column:
    """Entry name text before the first '.', or the whole name."""
    return F.substring_index(file_name, ".", 1)


def extension(file_name: Column) -> Column:
    """Entry name text after the first '.', or empty."""
    return F.regexp_extract(file_name, r"^[^.]*\.(.*)$", 1)
