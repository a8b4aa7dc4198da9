"""Row filters. As in SQL, a predicate that is null drops the row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.config import ALL_STATES


def _date(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, (dt.date, str)):
        return F.lit(str(v)).cast("date")
    raise TypeError(f"not a date: {v!r}")


def date_range(df: DataFrame, col: str, lo, hi=None) -> DataFrame:
    """Keep ``lo <= col <= hi`` (inclusive; no upper bound when ``hi`` is None)."""
    cond = F.col(col) >= _date(lo)
    if hi is not None:
        cond = cond & (F.col(col) <= _date(hi))
    return df.where(cond)


def not_equal_keep_null(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows equal to ``value`` and keep nulls (a status filter)."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def leaf_rows(df: DataFrame, total_col: str | None, code_col: str | None, total_label: str = "TOTAL") -> DataFrame:
    """Drop aggregate rows: ``TOTAL`` labels and codes of two characters or fewer."""
    cond = F.lit(True)
    if total_col is not None:
        cond = cond & (F.col(total_col) != total_label)
    if code_col is not None:
        cond = cond & (F.length(F.col(code_col)) > 2)
    return df.where(cond)


def code_prefix(df: DataFrame, code_col: str, prefix: str | None) -> DataFrame:
    """Keep codes starting with ``prefix`` (all rows when it is None or empty)."""
    if not prefix:
        return df
    return df.where(F.col(code_col).cast("string").startswith(prefix))


def optional_key(df: DataFrame, col: str, value: str | None, all_value: str = ALL_STATES) -> DataFrame:
    """Equality filter that is skipped for the all-rows selector (null keys kept then)."""
    if value is None or value == all_value:
        return df
    return df.where(F.col(col) == value)


def week_range(df: DataFrame, lo=None, hi=None, col: str = "week_start") -> DataFrame:
    """Inclusive range of week starts; a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= _date(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= _date(hi))
    return df.where(cond)


def last_two_weeks(df: DataFrame, hi, col: str = "week_start") -> DataFrame:
    """The week starting ``hi`` and the one before it."""
    h = _date(hi)
    return df.where(F.col(col).between(F.date_sub(h, 7), h))


def week_stride(df: DataFrame, lo, hi, step_days: int = 14, col: str = "week_start") -> DataFrame:
    """Weeks in ``[lo, hi]`` whose distance from ``hi`` is a multiple of ``step_days``."""
    h = _date(hi)
    return week_range(df, lo, hi, col).where(F.pmod(F.datediff(h, F.col(col)), F.lit(step_days)) == 0)


def warmup_and_future_weeks(df: DataFrame, last_day_col: str, start, as_of) -> DataFrame:
    """Keep weeks last observed at least 7 days after ``start`` and not after ``as_of``."""
    last = F.col(last_day_col)
    return df.where((F.date_sub(last, 7) >= _date(start)) & (last <= _date(as_of)))


def closed_weeks(df: DataFrame, last_day_col: str) -> DataFrame:
    """Keep weeks whose latest observed day is a Saturday."""
    return df.where(F.dayofweek(F.col(last_day_col)) == 7)
