"""Scalar column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL (never an error or infinity) on a zero denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def floor_at(c: str | Column, lo: float) -> Column:
    """Replace values below ``lo`` with ``lo``; NULL stays NULL."""
    c = col(c)
    return F.when(c < lo, F.lit(float(lo))).otherwise(c.cast("double"))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Bound a value to ``[lo, hi]``; NULL stays NULL."""
    c = col(c)
    return (F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi)))
            .otherwise(c.cast("double")))


def flip_venue(c: str | Column) -> Column:
    """The venue seen from the other side: H and A swap, N stays, anything else is NULL."""
    c = col(c)
    return (F.when(c == "H", F.lit("A")).when(c == "A", F.lit("H"))
            .when(c == "N", F.lit("N")).otherwise(F.lit(None).cast("string")))


def venue_flag(c: str | Column, value: str) -> Column:
    """1 if the venue is exactly ``value``, else 0 (a NULL venue gives 0, never NULL)."""
    return col(c).eqNullSafe(F.lit(value)).cast("int")


def logistic_expectation(diff: str | Column, scale: float = 400.0) -> Column:
    """Elo win expectation ``1 / (1 + 10^(-diff/scale))`` of a rating difference."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -col(diff) / F.lit(scale)))


def lower_first(a: str | Column, b: str | Column) -> tuple[Column, Column]:
    """The pair ordered by id: (lower, higher)."""
    return F.least(col(a), col(b)), F.greatest(col(a), col(b))
