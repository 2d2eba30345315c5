"""Small string expressions shared by the parsers and operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific-notation number, optionally signed and padded with
# white space.  Anything else (lists such as "0.1&0.2", "NaN", hex) is not a
# number for the purposes of score and frequency filters.  Casts ignore the
# white space around a number.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"


def blank_to_null(c: Column) -> Column:
    """Null for null, empty or white-space-only text; other text unchanged."""
    return F.when(c.rlike(r"\S"), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def to_double(c: Column) -> Column:
    """Read text as a double; null when it is not a plain decimal number."""
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def to_long(c: Column) -> Column:
    """Read text as a bigint; null when it is not an integer."""
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def to_int(c: Column) -> Column:
    """Read text as an int; null when it is not an integer or out of range."""
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def file_stem(c: Column) -> Column:
    """The part of a file name before its first dot (the sample name)."""
    return F.substring_index(c, ".", 1)


def split_keep(c: Column, sep_regex: str) -> Column:
    """Split text keeping trailing empty fields (like Python's str.split)."""
    return F.split(c, sep_regex, -1)
