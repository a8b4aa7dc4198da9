"""Weekly cases per state from every feed side by side, to show where they disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.config import ANALYSIS_START, DEFAULT_AS_OF
from sentinela.functions import classify as K
from sentinela.functions.calendar import week_key_columns, week_start
from sentinela.functions.numeric import ratio_or_null, sum0
from sentinela.operators.filters import leaf_rows
from sentinela.plans.registry import municipality_dimension
from sentinela.plans.testing import NOTIFICATION_FILE_PATTERN, kept_notifications

CASE_COLUMNS = ["casos_estado", "casos_municipios", "casos_lugares", "casos_notificados"]


def _feed_cases(feed: DataFrame, place: str, cases: str, name: str) -> DataFrame:
    """Cases per week and state of a daily feed; a day that a place reports twice counts once."""
    days = leaf_rows(feed, "state", None).groupBy("date", place).agg(F.max("state").alias("uf_"), F.max(cases).alias(name))
    return days.groupBy(week_start("date").alias("week_start"), F.col("uf_").alias("uf")).agg(sum0(name).alias(name))


def _notified_cases(notifications: DataFrame, registry: DataFrame, start, as_of) -> DataFrame:
    """Confirmed notifications per week and state of the municipality, each notification id once."""
    rows = kept_notifications(notifications, start, as_of, True, NOTIFICATION_FILE_PATTERN)
    confirmed = rows.where(K.is_confirmed("resultadoTeste", "classificacaoFinal"))
    once = confirmed.groupBy("notificacao_id").agg(
        F.min(F.struct(week_start("data").alias("week_start"), F.col("municipioIBGE").alias("municipio_ibge"))).alias("n")
    )
    # Counted per municipality before the registry lookup, so a busy city is one row a week there.
    counts = once.groupBy("n.week_start", "n.municipio_ibge").agg(F.count(F.lit(1)).alias("n"))
    known = municipality_dimension(registry).where(F.col("uf").isNotNull())
    return counts.join(known, "municipio_ibge").groupBy("week_start", "uf").agg(F.sum("n").alias("casos_notificados"))


def case_feeds_reconcile(
    state_daily: DataFrame,
    city_daily: DataFrame,
    place_daily: DataFrame,
    notifications: DataFrame,
    registry: DataFrame,
    start=ANALYSIS_START,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """One row per state and week that any feed covers, with the cases of each feed (0 where it has none).

    ``diferenca_municipios`` is the municipal feed minus the state feed, and
    ``proporcao_notificada`` the share of the state feed's cases that the
    confirmed test notifications reach.
    """
    feeds = [
        _feed_cases(state_daily, "state", "newCases", "casos_estado"),
        _feed_cases(city_daily, "ibgeID", "newCases", "casos_municipios"),
        _feed_cases(place_daily.where("place_type = 'state'"), "city_ibge_code", "new_confirmed", "casos_lugares"),
        _notified_cases(notifications, registry, start, as_of),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    weekly = stacked.groupBy("week_start", "uf").agg(*[sum0(c).alias(c) for c in CASE_COLUMNS])
    return weekly.withColumns(week_key_columns("week_start")).select(
        "week_start",
        "ano_epi",
        "semana_epi",
        "uf",
        *CASE_COLUMNS,
        (F.col("casos_municipios") - F.col("casos_estado")).alias("diferenca_municipios"),
        ratio_or_null("casos_notificados", "casos_estado").alias("proporcao_notificada"),
    )
