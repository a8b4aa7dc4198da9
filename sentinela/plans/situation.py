"""Where every municipality stands: one row each, from all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.config import DEFAULT_AS_OF
from sentinela.functions import classify as K
from sentinela.functions.calendar import week_start
from sentinela.functions.numeric import growth, per_100k, ratio_or_null, sum0
from sentinela.operators import filters
from sentinela.plans import evolution as E
from sentinela.plans.incremental import partial_municipal_counts
from sentinela.plans.registry import municipality_dimension


def municipality_situation(
    registry: DataFrame, population: DataFrame, city_daily: DataFrame, notifications: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Cases, deaths, trend, RT-PCR positivity and last notification of every registry municipality.

    The report covers the last whole week before the one that holds ``as_of``.
    Cases and deaths are null where the daily feed has no row for that week; the
    change compares with the municipality's previous week in the feed. Each feed is
    brought to one row per municipality before it meets the registry.
    """
    week = F.date_sub(week_start(F.lit(str(as_of)).cast("date")), 7)
    people = population.groupBy(F.col("ibge").alias("municipio_ibge")).agg(F.max("pop2019").alias("populacao"))
    daily = filters.leaf_rows(city_daily, "state", "ibgeID").withColumnRenamed("ibgeID", "municipio_ibge")
    weekly = E.with_previous_counts(E.weekly_flows_and_stocks(daily, ["municipio_ibge"]), ["municipio_ibge"])
    cases = weekly.where(F.col("week_start") == week).select(
        "municipio_ibge", "casos", "obitos", growth(F.col("casos"), F.col("_prev_casos")).alias("variacao")
    )
    this_week = (F.col("week_start") == week) & (F.col("tipo_teste") == K.PCR)
    resulted = F.col("testes_positivos") + F.col("testes_negativos") + F.col("testes_inconclusivos")
    tests = partial_municipal_counts(notifications, as_of=as_of).groupBy("municipio_ibge").agg(
        sum0(F.when(this_week, resulted)).alias("pcr_com_resultado"),
        sum0(F.when(this_week, F.col("testes_positivos"))).alias("_positivos"),
        F.max("_ultimo").alias("ultima_notificacao"),
    )
    found = municipality_dimension(registry)
    for feed in (people, cases, tests):
        found = found.join(feed, "municipio_ibge", "left")
    return found.select(
        "municipio_ibge", "municipio", "uf", week.alias("week_start"), "populacao", K.size_class("populacao").alias("porte"),
        "casos", "obitos", per_100k("casos", "populacao").alias("incidencia"), per_100k("obitos", "populacao").alias("mortalidade"),
        "variacao", F.when(F.col("casos").isNotNull(), K.trend_class("variacao")).alias("tendencia"),
        F.coalesce("pcr_com_resultado", F.lit(0).cast("bigint")).alias("pcr_com_resultado"),
        ratio_or_null("_positivos", "pcr_com_resultado").alias("pcr_positividade"), "ultima_notificacao",
    )
