"""Streams over the daily case feeds read in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.calendar import week_start
from sentinela.functions.numeric import per_100k, sum0
from sentinela.operators import filters
from sentinela.plans import evolution as E
from sentinela.plans.registry import state_population
from sentinela.sources.store import GroupStore
from sentinela.streaming.runner import run_until_caught_up, start_into_store

STATE_WEEK_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("casos", T.LongType()),
        T.StructField("obitos", T.LongType()),
        T.StructField("casos_acumulado", T.LongType()),
        T.StructField("obitos_acumulado", T.LongType()),
        T.StructField("uf", T.StringType()),
    ]
)


def state_week_counts(stream: DataFrame) -> DataFrame:
    """Streaming weekly flows (sums) and stocks (maxima) per state."""
    daily = filters.leaf_rows(stream, "state", None).withColumnRenamed("state", "uf")
    return E.weekly_flows_and_stocks(daily, ["uf"])


def run_state_weeks(spark: SparkSession, stream: DataFrame, root: str) -> GroupStore:
    store = GroupStore(spark, f"{root}/state_weeks", STATE_WEEK_SCHEMA, ["uf", "week_start"], "uf")
    run_until_caught_up(start_into_store(state_week_counts(stream), store, f"{root}/checkpoint"))
    return store


def state_week_table(store: GroupStore, population: DataFrame) -> DataFrame:
    """Weekly state counts, totals and rates from the streamed weeks."""
    weeks = store.read().join(F.broadcast(state_population(population)), "uf", "left")
    return weeks.select(
        "week_start",
        "uf",
        "casos",
        "obitos",
        "casos_acumulado",
        "obitos_acumulado",
        per_100k("casos", "populacao").alias("incidencia"),
        per_100k("obitos", "populacao").alias("mortalidade"),
    )


CITY_DAY_SCHEMA = T.StructType(
    [
        T.StructField("city_ibge_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_confirmed", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("estimated_population_2019", T.LongType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def city_day_counts(stream: DataFrame, prefix: str | None = None) -> DataFrame:
    """Streaming daily sums per municipality (of a code prefix, if given), with its largest population estimate."""
    cities = filters.code_prefix(stream.where(F.col("place_type") == "city"), "city_ibge_code", prefix)
    return cities.groupBy("city_ibge_code", "date").agg(
        sum0("new_confirmed").alias("new_confirmed"),
        sum0("new_deaths").alias("new_deaths"),
        F.max("estimated_population_2019").alias("estimated_population_2019"),
        F.lit("city").alias("place_type"),
        F.date_format(F.col("date"), "yyyy-MM").alias("month"),
    )


def run_city_days(spark: SparkSession, stream: DataFrame, root: str, prefix: str | None = None) -> GroupStore:
    store = GroupStore(spark, f"{root}/city_days", CITY_DAY_SCHEMA, ["city_ibge_code", "date"], "month")
    run_until_caught_up(start_into_store(city_day_counts(stream, prefix), store, f"{root}/checkpoint"))
    return store


def size_class_table(store: GroupStore, prefix: str | None = None) -> DataFrame:
    """Daily size-class series with 7-row means, from the streamed municipal days."""
    return E.evolution_size_class(store.read(), prefix)
