"""Filling NULL items of nested text lists before JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_nested_nulls(rows: Column) -> Column:
    """In a list of lists of text, turn each NULL item into ''; lengths, order and
    empty lists are kept."""
    return F.transform(rows, lambda r: F.transform(r, lambda x: F.coalesce(x, F.lit(""))))


def nested_json(rows: Column) -> Column:
    """The list of lists as a JSON array of arrays."""
    return F.to_json(rows)
