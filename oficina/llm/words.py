"""What counts as a word, shared by the operators that measure texts in words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of these characters separate words: space, and tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; no words for NULL, empty or blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
