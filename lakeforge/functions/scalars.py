"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties to even on ``x * 10**digits``.

    ``rint`` rounds half to even on the scaled value, which is how NumPy and
    pandas round; Spark's ``round`` would round half up instead.
    """
    scale = float(10 ** digits)
    return F.rint(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def nan_to_null(x: str | Column) -> Column:
    """NaN becomes NULL, so comparisons and averages skip it."""
    c = col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def trim_space(x: str | Column) -> Column:
    """Strip leading and trailing white space (any ``\\s`` character)."""
    return F.regexp_replace(col(x), r"^\s+|\s+$", "")


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL (SQL ``IS DISTINCT FROM``)."""
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out


def date_key(d: str | Column) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    c = col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name_padded(d: str | Column) -> Column:
    """English month name, capitalised, right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(col(d), "MMMM"), 9, " ")


def parse_mdy(text: str | Column, separators: str = "/") -> Column:
    """Parse month/day/year text (leading zeros optional, four-digit year) into a date.

    One of ``separators`` stands between the parts, the same one twice. Returns
    NULL unless the text has exactly that shape and names a real calendar date:
    ``2/30/2023``, ``2023-02-30``, ``''`` and ``N/A`` give NULL.
    """
    t = col(text)
    shape = t.rlike(rf"^[0-9]{{1,2}}([{separators}])[0-9]{{1,2}}\1[0-9]{{4}}\z")
    return F.when(shape, F.try_to_date(F.translate(t, separators, "/" * len(separators)), "M/d/yyyy"))


def micros_between(start: str, end: str) -> Column:
    """Microseconds from one zone-free timestamp to another, whatever the session's time zone."""
    span, total = F.col(end) - F.col(start), F.lit(0).cast("bigint")
    for part, size in (("DAY", 86_400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)):
        total = total + (F.extract(F.lit(part), span).cast("decimal(16,6)") * F.lit(size * 1_000_000)).cast("bigint")
    return total
