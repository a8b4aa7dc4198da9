"""Arithmetic that never raises: ratios, rates, rounding and null-aware sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double where x/0 is +Inf or -Inf by the sign of x and 0/0 is null.

    Null in either operand gives null; so does an undefined result (NaN).
    """
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    q = F.try_divide(a, b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(a > 0, F.lit(float("inf"))).when(a < 0, F.lit(float("-inf"))))
        .when(F.isnan(q), F.lit(None).cast("double"))
        .otherwise(q)
    )


def ratio_or_null(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or null (used for proportions)."""
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    return F.when(b != 0, F.try_divide(a, b))


def per_100k(count: Column | str, population: Column | str) -> Column:
    """Rate per 100,000: ``100000 * count / population`` (multiplied first)."""
    return ratio(F.lit(PER_100K) * _col(count).cast("double"), population)


def growth(current: Column | str, previous: Column | str) -> Column:
    """Relative change ``(x - previous) / previous`` with the :func:`ratio` rules."""
    current = _col(current)
    previous = _col(previous)
    return ratio(current - previous, previous)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even (``rint`` of the scaled value)."""
    x = _col(x).cast("double")
    scale = float(10**digits)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.rint(x * scale) / scale)


def whole_percent(x: Column | str) -> Column:
    """``100 * x`` rounded half to even to an integer (null stays null)."""
    return F.rint(_col(x).cast("double") * 100.0).cast("bigint")


def clamp(x: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Limit ``x`` to ``[lo, hi]``; null stays null (``least``/``greatest`` would not)."""
    x = _col(x)
    out = x
    if hi is not None:
        out = F.when(x > hi, F.lit(float(hi))).otherwise(out)
    if lo is not None:
        out = F.when(x < lo, F.lit(float(lo))).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def sum0(x: Column | str) -> Column:
    """Sum skipping nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(_col(x)), F.lit(0).cast("bigint"))


def strict_sum(x: Column | str) -> Column:
    """Sum that is null as soon as one input is null."""
    x = _col(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))
