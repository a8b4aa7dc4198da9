"""Report text: thousands marks, whole percentages and compact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.numeric import round_half_even, whole_percent


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(x: Column | str) -> Column:
    """Integer with ``.`` between groups of three digits (1234567 gives 1.234.567)."""
    return F.translate(F.format_number(_col(x).cast("bigint"), 0), ",", ".")


def percent_text(x: Column | str) -> Column:
    """Ratio as a whole percentage followed by ``%`` (0.667 gives 67%)."""
    return F.concat(whole_percent(x).cast("string"), F.lit("%"))


def compact_number(x: Column | str, digits: int) -> Column:
    """Round half to even to ``digits`` decimals and print without trailing zeros.

    1.50 prints as ``1.5`` and 2.00 as ``2``; infinities print as ``Inf`` and
    ``-Inf``; null stays null.
    """
    x = _col(x).cast("double")
    r = round_half_even(x, digits)
    fixed = r.cast(f"decimal(38,{digits})").cast("string") if digits > 0 else r.cast("decimal(38,0)").cast("string")
    if digits > 0:
        fixed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    fixed = F.when(fixed == "-0", F.lit("0")).otherwise(fixed)
    return (
        F.when(x == float("inf"), F.lit("Inf"))
        .when(x == float("-inf"), F.lit("-Inf"))
        .when(F.isnan(x), F.lit("NaN"))
        .otherwise(fixed)
    )


def signed_percent_label(x: Column | str, digits: int = 1) -> Column:
    """``+12.5%`` style text of a ratio: sign for non-negative values, then ``100 * x``."""
    x = _col(x).cast("double")
    sign = F.when(x >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, compact_number(x * 100.0, digits), F.lit("%"))


def week_label(week_number: Column | str) -> Column:
    """``semana 12`` style label of a week number."""
    return F.concat(F.lit("semana "), _col(week_number).cast("string"))
