"""Scalar column expressions: identifiers, numbers, text, keys and periods.

All are built from Spark's own functions, so they run inside generated code
on the executors and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# ASCII whitespace trimmed from the ends of text: space, tab, LF, VT, FF, CR
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
# the year-9999 end of an open validity interval
OPEN_END = "9999-12-31 23:59:59"


def _c(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def null_str() -> Column:
    return F.lit(None).cast("string")


def strip_point_zero(c: Column | str) -> Column:
    """Remove one trailing ``.0`` (numbers that were written as floats)."""
    return F.regexp_replace(_c(c), r"\.0$", "")


def blank_to_null(c: Column | str) -> Column:
    c = _c(c)
    return F.when(F.trim(c) == "", null_str()).otherwise(c)


def normalize_identifier(c: Column | str) -> Column:
    """Code text less one trailing ``.0``; blank gives NULL."""
    return blank_to_null(strip_point_zero(c))


def digits_only(c: Column | str) -> Column:
    """Every non-digit removed; NULL when no digit is left."""
    d = F.regexp_replace(_c(c), r"[^0-9]", "")
    return F.when(d == "", null_str()).otherwise(d)


def lenient_int(c: Column | str, default: int | None = None) -> Column:
    """The integer a text spells (after one ``.0`` is stripped), else a default."""
    v = strip_point_zero(c).try_cast("int")
    return v if default is None else F.coalesce(v, F.lit(default))


def lenient_decimal(c: Column | str, precision: int = 18, scale: int = 2, default=0) -> Column:
    """Number text rounded half-up to ``scale`` digits; non-numbers give ``default``."""
    v = _c(c).try_cast(f"decimal({precision},{scale})")
    return v if default is None else F.coalesce(v, F.lit(default).cast(f"decimal({precision},{scale})"))


def truncated_int(c: Column | str, default=0) -> Column:
    """Number text truncated toward zero to an integer; non-numbers give ``default``."""
    v = _c(c).try_cast("decimal(38,10)").try_cast("int")
    return v if default is None else F.coalesce(v, F.lit(default))


def trim_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace (not no-break spaces)."""
    return F.regexp_replace(_c(c), rf"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def normalize_text(c: Column | str, lower: bool = False, blank: Column | None = None) -> Column:
    """Trim ASCII whitespace, blank to NULL (or ``blank``), optionally lower-case."""
    t = trim_ascii(c)
    if lower:
        t = F.lower(t)
    return F.when(t.isNull() | (t == ""), blank if blank is not None else null_str()).otherwise(t)


def split_parenthetical(c: Column | str) -> tuple[Column, Column]:
    """``County ( Municipality )`` to (text before the first ``(``, last bracketed text).

    Without a bracket pair the second part repeats the first.  Both parts are
    trimmed and blank gives NULL.
    """
    c = _c(c)
    head = blank_to_null(F.trim(F.substring_index(c, "(", 1)))
    inner = F.regexp_extract(c, r".*\(([^()]*)\)", 1)
    tail = F.when(c.rlike(r"\([^()]*\)"), blank_to_null(F.trim(inner))).otherwise(head)
    return head, tail


def business_key(*parts: Column | str, sep: str = "|") -> Column:
    """Key parts joined by ``sep``: a NULL first part gives NULL, later NULLs count as ''."""
    cols = [_c(p) for p in parts]
    out = [cols[0]]
    for p in cols[1:]:
        out += [F.lit(sep), F.coalesce(p, F.lit(""))]
    return F.concat(*out)


def surrogate_key(c: Column | str) -> Column:
    """64-bit key from the first 15 hex digits of the MD5 of the key text.

    Portable: any engine with MD5 computes the same value.  NULL stays NULL.
    """
    return F.conv(F.substring(F.md5(_c(c)), 1, 15), 16, 10).cast("bigint")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "quarter")


def reporting_quarter(d: Column | str, lag_months: int = 4) -> Column:
    """Quarter a monthly load reports into: back one month, back three more, floor."""
    ref = F.add_months(month_start(d), -1)
    return quarter_start(F.add_months(ref, -(lag_months - 1)))


def quarter_key(d: Column | str) -> Column:
    """``YYYYQ`` integer key of a date."""
    d = _c(d)
    return (F.year(d) * 10 + F.quarter(d)).cast("int")


def quarter_first_day(year: Column | str, quarter: Column | str) -> Column:
    """First day of a quarter; NULL when the year is NULL or out of range."""
    y, q = _c(year), _c(quarter)
    return F.when(y.between(1, 9999), F.make_date(y, q * 3 - 2, F.lit(1)))


def quarter_key_start(key: Column | str) -> Column:
    """First day of the quarter named by a ``YYYYQ`` key."""
    k = _c(key)
    return quarter_first_day(F.floor(k / 10).cast("int"), (k % 10).cast("int"))


def quarter_last_day(start: Column | str) -> Column:
    """00:00 of the quarter's last day, as a zone-less timestamp."""
    return F.date_sub(F.add_months(_c(start), 3), 1).cast("timestamp_ntz")


def open_end(valid_to: Column | str) -> Column:
    return F.coalesce(_c(valid_to), F.lit(OPEN_END).cast("timestamp_ntz"))


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; NULL for a zero denominator."""
    num = numerator.cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, denominator.cast("double"))


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, with NULL equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def quarters_between(start: Column | str, end: Column | str) -> Column:
    """Whole quarters from ``start`` to ``end`` (month starts compared), never below 0."""
    months = F.months_between(month_start(end), month_start(start)).cast("int")
    return F.greatest(F.floor(months / 3).cast("int"), F.lit(0))


def month_number(d: Column | str) -> Column:
    """``YYYYMM`` integer of a date (the month partition key of bronze tables)."""
    d = _c(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")
