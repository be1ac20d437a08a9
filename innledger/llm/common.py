"""Column helpers of the corpus operators, and the general operators they share with the rest of the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innledger.operators.graph import connected_components
from innledger.operators.order import running_total
from innledger.storage import stored

__all__ = ["connected_components", "running_total", "stored", "text_or_empty", "without_spaces", "word_count"]

#: The ASCII white space that separates words: tab, line feed, vertical tab, form feed, return, space.
SPACES = "\t\n\x0b\x0c\r "


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def without_spaces(text: Column) -> Column:
    return F.translate(text, SPACES, "")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
