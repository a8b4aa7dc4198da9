"""How fast an epidemic spreads, from daily cases."""

from __future__ import annotations

from functools import reduce
from math import exp
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numeric import ratio_or_null

# Days after which a case infects others, weighted by s^3 * exp(-0.8 s).
LONGEST_INTERVAL = 14
AVERAGED_DAYS = 7


def interval_weights() -> list[float]:
    """Share of new cases that follow 1, 2, ... days after the case that led to them."""
    shape = [s**3 * exp(-0.8 * s) for s in range(1, LONGEST_INTERVAL + 1)]
    return [x / sum(shape) for x in shape]


def reproduction_number_day(place_daily: DataFrame) -> DataFrame:
    """New cases that one case leads to, per place and day, over the last seven days.

    ``casos_7`` are the cases of these days and ``pressao_7`` those expected if every
    earlier case led to exactly one more; ``rt`` is their ratio. Days without a row
    and corrections below zero count as no cases. The rows of a place are its days,
    so one shuffle by place serves all windows.
    """
    place = "city_ibge_code"
    days = place_daily.groupBy(place, "date").agg(F.greatest(F.max("new_confirmed"), F.lit(0)).alias("casos"))
    until = F.coalesce(F.date_sub(F.lead("date").over(Window.partitionBy(place).orderBy("date")), 1), F.col("date"))
    every = days.withColumn("until", until).select("*", F.explode(F.sequence("date", "until")).alias("data"))
    every = every.select(place, "data", F.when(F.col("data") == F.col("date"), F.col("casos")).otherwise(0).alias("casos"))
    by_day = Window.partitionBy(place).orderBy("data")
    weights = interval_weights()
    # A case j days ago weighs on each of the averaged days that lie 1 to 14 days after it.
    reach = range(1, LONGEST_INTERVAL + AVERAGED_DAYS)
    shares = [sum(w for s, w in enumerate(weights, 1) if 0 <= j - s < AVERAGED_DAYS) for j in reach]
    pressure = reduce(add, [F.lag("casos", j, 0).over(by_day) * share for j, share in zip(reach, shares)])
    recent = F.sum("casos").over(by_day.rowsBetween(1 - AVERAGED_DAYS, 0))
    found = every.select(place, "data", recent.alias("casos_7"), pressure.alias("pressao_7"))
    return found.withColumn("rt", ratio_or_null("casos_7", "pressao_7"))
