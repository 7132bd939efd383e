"""Exact arithmetic that raises instead of wrapping, whatever the session's ANSI setting: in 64 bits, or
in up to 38 digits for the ``wide`` functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fail_unless(condition: Column, message: str) -> Column:
    """A predicate that is true where ``condition`` holds and raises ``message`` elsewhere.

    Used as a filter it keeps every row or stops the job; the optimizer cannot prune it away even
    when the offending column is not selected downstream.
    """
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(F.lit(message)))


def exact_sum(c: Column | str, what: str = "sum") -> Column:
    """Aggregate: the 64-bit sum of the non-null values, raising if it does not fit; null when none.

    The parts of the values above and below bit 31 are summed apart, so the order of the rows does
    not matter: only the whole sum has to fit, not the sums on the way. All parts aggregate
    partially before the shuffle.
    """
    value = _col(c).cast("bigint")
    low = value % F.lit(1 << 31)
    high_sum, low_sum = F.try_sum(F.shiftright(value - low, 31)), F.try_sum(low)
    total = high_sum.cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + low_sum.cast("decimal(19,0)")
    return F.when(
        F.count(value) > 0,
        F.coalesce(total.try_cast("bigint"), F.raise_error(F.lit(f"{what} exceeds 64 bits"))),
    )


def exact_product(a: Column | str, b: Column | str, what: str = "product") -> Column:
    """Row-level 64-bit product that raises on overflow; null if either side is null."""
    left, right = _col(a).cast("bigint"), _col(b).cast("bigint")
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.coalesce(F.try_multiply(left, right), F.raise_error(F.lit(f"{what} exceeds 64 bits"))),
    )


def wide_sum(c: Column | str, what: str = "sum") -> Column:
    """Aggregate: the sum of the non-null values as ``decimal(38,0)``, raising if it does not fit; null when none."""
    value = _col(c).cast("decimal(38,0)")
    total = F.coalesce(F.try_sum(value), F.raise_error(F.lit(f"{what} exceeds 38 digits")))
    return F.when(F.count(value) > 0, total)


def wide_product(a: Column | str, b: Column | str, what: str = "product") -> Column:
    """Row-level product as ``decimal(38,0)`` that raises on overflow; null if either side is null."""
    left, right = _col(a).cast("decimal(38,0)"), _col(b).cast("decimal(38,0)")
    total = F.coalesce(F.try_multiply(left, right), F.raise_error(F.lit(f"{what} exceeds 38 digits")))
    return F.when(left.isNotNull() & right.isNotNull(), total)
