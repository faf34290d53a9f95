"""Text normalisation and the two default rules for parsed attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS, so \s also covers no-break spaces,
# line separators and the other Unicode white space characters.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"

NOT_INFO = "NOT_INFO"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_title(c: Column) -> Column:
    """Strip surrounding Unicode white space and upper-case by Unicode rules."""
    return F.upper(strip_unicode(c))


def title_key(c: Column) -> Column:
    """A comparable product title: normalised, with each white-space run made one space."""
    return F.regexp_replace(normalize_title(c), _SPACE_RUN, " ")


def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return c.isNull() | (strip_unicode(c) == "")


def default_text(c: Column) -> Column:
    """An empty match becomes ``NOT_INFO``; NULL stays NULL."""
    return F.when(c == "", F.lit(NOT_INFO)).otherwise(c)


def default_number(c: Column, data_type: str) -> Column:
    """An empty match becomes 0; NULL stays NULL; the text is then cast.

    The default is the string '0', so a fractional value such as '3.5' is cast
    as text and never forced through an integer type first.
    """
    return F.when(c == "", F.lit("0")).otherwise(c).try_cast(data_type)
