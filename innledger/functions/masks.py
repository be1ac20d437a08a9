"""Masks for contact values published to a limited audience.

NULL and '' pass through unchanged.  Lengths count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def _passes(c: Column) -> Column:
    return c.isNull() | (c == "")


def mask_email(c: Column | str) -> Column:
    """First character, ``***``, then the text from the last ``@``.

    The pattern spans line breaks, so a cell holding two addresses keeps the
    first character of the first one and the domain of the last one.  Text
    with no ``@`` after its first character becomes ``***``.
    """
    c = _c(c)
    matches = c.rlike(r"(?s)^.[\s\S]*@")
    masked = F.regexp_replace(c, r"(?s)^(.).*(@[^@]*)$", "$1***$2")
    return F.when(_passes(c), c).when(matches, masked).otherwise(F.lit("***"))


def mask_phone(c: Column | str) -> Column:
    """Every digit 0-9 becomes ``*``."""
    c = _c(c)
    return F.when(_passes(c), c).otherwise(F.regexp_replace(c, "[0-9]", "*"))


def mask_address(c: Column | str, keep: int = 3) -> Column:
    """The first ``keep`` characters, then one ``*`` per remaining character."""
    c = _c(c)
    stars = F.repeat(F.lit("*"), F.greatest(F.char_length(c) - keep, F.lit(0)))
    return F.when(_passes(c), c).otherwise(F.concat(F.substring(c, 1, keep), stars))
