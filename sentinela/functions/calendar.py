"""Epidemiological calendar and date parsing as native Spark expressions.

Weeks run Sunday to Saturday. A week belongs to the year of its Wednesday,
and week 1 is the first week with at least four days in that year, so
2019-12-29 opens week 1 of 2020 and 2014-12-28 is week 53 of 2014.
ISO ``weekofyear`` numbers Monday weeks and is wrong here even shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text, matched against the whole value: ``\z`` is the very end
# (``$`` would also accept a final line break). A timestamp has a real time of
# day, with or without seconds and time zone.
TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
ISO_DATE_PATTERN = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T{TIME_OF_DAY})?\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_wednesday(d: Column | str) -> Column:
    """The Wednesday of the Sunday-to-Saturday week holding ``d``."""
    d = _col(d)
    return F.date_add(d, 4 - F.dayofweek(d))


def week_start(d: Column | str) -> Column:
    """The Sunday that opens the epidemiological week of ``d``."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def epi_year(d: Column | str) -> Column:
    return F.year(week_wednesday(d))


def epi_week_number(d: Column | str) -> Column:
    return ((F.dayofyear(week_wednesday(d)) - 1) / 7).cast("int") + 1


def epi_week_columns(d: Column | str) -> dict[str, Column]:
    """``week_start``, ``ano_epi`` and ``semana_epi`` of a date column."""
    return {
        "week_start": week_start(d),
        "ano_epi": epi_year(d).cast("int"),
        "semana_epi": epi_week_number(d).cast("int"),
    }


def week_key_columns(week: Column | str = "week_start") -> dict[str, Column]:
    """Year and number of a week given by its Sunday (the week is a key already)."""
    return {"ano_epi": epi_year(week).cast("int"), "semana_epi": epi_week_number(week).cast("int")}


def parse_iso_date(x: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text, or the date part of an ISO timestamp, as a date.

    Other text (day-first dates, junk, impossible days) gives null. The date
    part is taken as written, without shifting time zones. The shape is
    checked first, then the ten characters go through the plain
    string-to-date cast, which is much cheaper than a formatter-based parse.
    """
    x = _col(x)
    return F.when(x.rlike(ISO_DATE_PATTERN), F.substring(x, 1, 10).try_cast("date"))


def parse_day_first_date(x: Column | str) -> Column:
    """Day-first ``dd/MM/yyyy`` text as a date; anything else (``31/02/2020``) is null."""
    x = _col(x)
    iso = F.concat(F.substring(x, 7, 4), F.lit("-"), F.substring(x, 4, 2), F.lit("-"), F.substring(x, 1, 2))
    return F.when(x.rlike(DAY_FIRST_PATTERN), iso.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = _col(ts)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))
