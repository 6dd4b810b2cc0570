"""Array column operators for tables of vectors ``(id, v array<T>)``.

Every operator is a built-in higher-order function (``transform``,
``filter``, ``aggregate``, ...), so it runs on executors per row with no Python
and no shuffle. NULL elements stay NULL unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v: str | Column) -> Column:
    return F.col(v) if isinstance(v, str) else v


def bucket_elements(v: str | Column, scale: float = 20.0) -> Column:
    """Map each element ``x`` to ``floor(x * scale)`` as bigint; NULL and NaN become NULL."""
    def one(x: Column) -> Column:
        d = x.cast("double")
        return F.when(~F.isnan(d), F.floor(d * F.lit(scale)).cast("bigint"))
    return F.transform(_c(v), one)


def negate_between(v: str | Column, lo, hi) -> Column:
    """Flip the sign of elements strictly between ``lo`` and ``hi``."""
    return F.transform(_c(v), lambda x: F.when((x > lo) & (x < hi), -x).otherwise(x))


def replace_max(v: str | Column, value=0) -> Column:
    """Replace every occurrence of the largest non-NULL element with ``value``."""
    arr = _c(v)
    top = F.array_max(arr)
    return F.transform(arr, lambda x: F.when(x == top, F.lit(value)).otherwise(x))


def non_null(v: str | Column) -> Column:
    return F.filter(_c(v), lambda x: x.isNotNull())


def contains_all(v: str | Column, patterns: Sequence[Sequence]) -> Column:
    """Every element of every pattern row occurs in ``v`` (order and count ignored)."""
    wanted = F.array(*[F.lit(x) for row in patterns for x in row])
    return F.size(F.array_except(wanted, non_null(v))) == 0


def contains_any(v: str | Column, patterns: Sequence[Sequence]) -> Column:
    """Every pattern row shares at least one element with ``v``."""
    present = non_null(v)
    out = F.lit(True)
    for row in patterns:
        out = out & F.arrays_overlap(present, F.array(*[F.lit(x) for x in row]))
    return out


def is_non_constant(v: str | Column) -> Column:
    """At least two non-NULL elements with different values."""
    return F.size(F.array_distinct(non_null(v))) >= 2


def diagonal(v: str | Column, size: int) -> Column:
    """Diagonal of a ``size`` x ``size`` matrix stored row-major in a flat array."""
    arr = _c(v)
    return F.array(*[F.get(arr, i * size + i) for i in range(size)])


def product_of_nonzero(v: str | Column, precision: int = 38) -> Column:
    """Exact product of the non-NULL, non-zero elements; 1 when there are none.

    Arithmetic is ``decimal(precision, 0)``; a product that needs more digits
    gives NULL.
    """
    dec = f"decimal({precision},0)"
    kept = F.filter(_c(v), lambda x: x.isNotNull() & (x != 0))
    return F.aggregate(kept, F.lit(1).cast(dec),
                       lambda acc, x: F.try_multiply(acc, x.cast(dec)).cast(dec))
