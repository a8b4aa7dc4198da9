"""Case and death evolution: weekly series per state and municipality,
derived report frames, daily size-class series and municipal summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.config import DEFAULT_WEEK_HI, DEFAULT_WEEK_LO
from sentinela.functions import classify as K
from sentinela.functions.calendar import week_key_columns, week_start
from sentinela.functions.numeric import clamp, growth, per_100k, ratio, strict_sum, sum0
from sentinela.functions.text import compact_number, signed_percent_label, week_label
from sentinela.operators import filters
from sentinela.operators.aggregates import flow_and_stock
from sentinela.operators.windows import rank_by_latest_value, with_relative_to_peak, with_trailing_mean
from sentinela.plans.registry import state_population

WEEKLY_COLUMNS = [
    "week_start",
    "ano_epi",
    "semana_epi",
    "uf",
    "regiao",
    "populacao",
    "casos",
    "obitos",
    "casos_acumulado",
    "obitos_acumulado",
    "incidencia",
    "mortalidade",
    "incidencia_acumulado",
    "mortalidade_acumulado",
    "incidencia_variacao",
    "mortalidade_variacao",
]


def weekly_flows_and_stocks(daily: DataFrame, entity: list[str]) -> DataFrame:
    """Per entity and Sunday week: summed daily flows and the largest running totals.

    Expects ``date``, ``newCases``, ``newDeaths``, ``totalCases`` and ``deaths``.
    Copies of a day count each time, as the feed delivers them.
    """
    rows = daily.select(*entity, week_start("date").alias("week_start"), "newCases", "newDeaths", "totalCases", "deaths")
    return rows.groupBy("week_start", *entity).agg(
        *flow_and_stock(
            {"casos": "newCases", "obitos": "newDeaths"},
            {"casos_acumulado": "totalCases", "obitos_acumulado": "deaths"},
        )
    )


def with_previous_counts(weekly: DataFrame, entity: list[str]) -> DataFrame:
    """Attach the counts of the entity's previous present week (gaps stepped over)."""
    w = Window.partitionBy(*entity).orderBy("week_start")
    return weekly.withColumns({"_prev_casos": F.lag("casos").over(w), "_prev_obitos": F.lag("obitos").over(w)})


def with_rates_and_growth(df: DataFrame) -> DataFrame:
    """Rates per 100k from flows and stocks, and growth of the period rates.

    The previous week's rate uses the same population as the current row, so
    a municipality listed twice in the population table gives two consistent
    series.
    """
    df = df.withColumns(
        {
            "incidencia": per_100k("casos", "populacao"),
            "mortalidade": per_100k("obitos", "populacao"),
            "incidencia_acumulado": per_100k("casos_acumulado", "populacao"),
            "mortalidade_acumulado": per_100k("obitos_acumulado", "populacao"),
        }
    )
    return df.withColumns(
        {
            "incidencia_variacao": growth(F.col("incidencia"), per_100k("_prev_casos", "populacao")),
            "mortalidade_variacao": growth(F.col("mortalidade"), per_100k("_prev_obitos", "populacao")),
        }
    ).drop("_prev_casos", "_prev_obitos")


def evolution_state_week(state_daily: DataFrame, population: DataFrame) -> DataFrame:
    """Weekly cases, deaths, totals, rates per 100k and growth for each state."""
    daily = filters.leaf_rows(state_daily, "state", None).withColumnRenamed("state", "uf")
    weekly = with_previous_counts(weekly_flows_and_stocks(daily, ["uf"]), ["uf"])
    # One row per state: bounded by the number of states, safe to broadcast.
    joined = weekly.join(F.broadcast(state_population(population)), "uf", "left")
    out = with_rates_and_growth(joined).withColumns(week_key_columns("week_start"))
    return out.select(*WEEKLY_COLUMNS)


def evolution_municipality_week(city_daily: DataFrame, population: DataFrame) -> DataFrame:
    """Weekly cases, deaths, totals, rates and growth for each municipality.

    A code listed twice in the population table gives one series per listing.
    """
    daily = filters.leaf_rows(city_daily, "state", "ibgeID").withColumnRenamed("state", "uf")
    weekly = with_previous_counts(weekly_flows_and_stocks(daily, ["ibgeID", "uf"]), ["ibgeID", "uf"])
    pop = population.select(
        F.col("ibge").alias("ibgeID"), F.col("region").alias("regiao"), F.col("pop2019").alias("populacao")
    )
    joined = weekly.join(pop, "ibgeID", "left")
    out = with_rates_and_growth(joined).withColumns(week_key_columns("week_start"))
    cols = WEEKLY_COLUMNS[:4] + ["ibgeID"] + WEEKLY_COLUMNS[4:]
    return out.select(*cols)


def evolution_trend(weekly: DataFrame, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Rates, plot-clamped rates and growth with a five-level trend class, per state and week."""
    rows = filters.week_range(weekly, lo, hi)
    return rows.select(
        "week_start",
        "ano_epi",
        "semana_epi",
        "uf",
        "regiao",
        "incidencia",
        "mortalidade",
        "incidencia_variacao",
        "mortalidade_variacao",
        week_label("semana_epi").alias("semana_epi_str"),
        K.trend_class("incidencia_variacao").alias("incidencia_variacao_fct"),
        K.trend_class("mortalidade_variacao").alias("mortalidade_variacao_fct"),
        clamp("incidencia", None, 750).alias("incidencia_lim"),
        clamp("mortalidade", 0, 6).alias("mortalidade_lim"),
        clamp("incidencia_variacao", None, 3).alias("incidencia_variacao_lim"),
        clamp("mortalidade_variacao", -1, 1).alias("mortalidade_variacao_lim"),
    )


def _relative_to_peak(weekly: DataFrame, lo, hi, carry: tuple[str, ...] = ()) -> DataFrame:
    """Weekly rates in ``[lo, hi]`` with their fraction of the state's peak in those weeks.

    ``carry`` names further weekly columns kept on the rows, so reports built
    on these rows need no join back to the weekly table.
    """
    cols = ["week_start", "ano_epi", "semana_epi", "uf", "mortalidade", "incidencia", *carry]
    rows = filters.week_range(weekly, lo, hi).select(*cols)
    return with_relative_to_peak(
        rows, ["uf"], {"mortalidade_relativa": "mortalidade", "incidencia_relativa": "incidencia"}
    )


def evolution_peak_matrix(weekly: DataFrame, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Rates as fractions of each state's peak within the weeks, with states ranked."""
    rows = _relative_to_peak(weekly, lo, hi)
    rows = rank_by_latest_value(rows, "uf", "week_start", "mortalidade_relativa", "posicao_mortalidade")
    rows = rank_by_latest_value(rows, "uf", "week_start", "incidencia_relativa", "posicao_incidencia")
    return rows.select(
        "week_start",
        "ano_epi",
        "semana_epi",
        "uf",
        "mortalidade",
        "incidencia",
        "mortalidade_relativa",
        "incidencia_relativa",
        "posicao_mortalidade",
        "posicao_incidencia",
    )


def evolution_trend_labels(weekly: DataFrame, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Hover labels on the rows of the peak matrix.

    Rate with its percentage change, and rate with its share of the peak;
    the growth travels with the rows, so the weekly table is read once.
    """
    rows = _relative_to_peak(weekly, lo, hi, carry=("mortalidade_variacao",))
    rate = compact_number("mortalidade", 2)
    return rows.select(
        "week_start",
        "uf",
        F.concat(
            F.col("uf"), F.lit(": "), rate, F.lit(" ("), signed_percent_label("mortalidade_variacao", 1), F.lit(")")
        ).alias("rotulo_variacao"),
        F.concat(
            F.col("uf"),
            F.lit(": "),
            rate,
            F.lit(" ("),
            compact_number(F.col("mortalidade_relativa") * 100.0, 1),
            F.lit("% do pico)"),
        ).alias("rotulo_pico"),
    )


def evolution_map_frame(weekly: DataFrame, shapes: DataFrame, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Rates of the week ``hi`` and the one before, with the state outline for a map."""
    rows = filters.last_two_weeks(weekly, hi).select(
        "week_start", "ano_epi", "semana_epi", "uf", "incidencia", "mortalidade", week_label("semana_epi").alias("semana_epi_str")
    )
    geom = shapes.select(F.col("abbrev_state").alias("uf"), "geom")
    return rows.join(F.broadcast(geom), "uf", "left").select(
        "week_start", "ano_epi", "semana_epi", "uf", "incidencia", "mortalidade", "semana_epi_str", "geom"
    )


def evolution_state_trend_map(weekly: DataFrame, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Trend class and percentage change of mortality in week ``hi``, with the largest finite change."""
    rows = filters.week_range(weekly, hi, hi).select(
        "uf",
        "mortalidade",
        (F.col("mortalidade_variacao") * 100.0).alias("variacao_pct"),
        K.trend_class("mortalidade_variacao").alias("classe"),
    )
    finite = F.when(~F.isnan("variacao_pct") & (F.abs("variacao_pct") != float("inf")), F.abs("variacao_pct"))
    # One row per state: a window over the whole (small) frame.
    return rows.withColumn("max_abs", F.max(finite).over(Window.partitionBy()))


def evolution_municipal_alternate_weeks(municipal: DataFrame, prefix: str = "2", lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Municipal rates of one region (code prefix), every second week back from ``hi``."""
    rows = filters.code_prefix(municipal, "ibgeID", prefix)
    rows = filters.week_stride(rows, lo, hi, 14)
    return rows.select("week_start", "ibgeID", "uf", "incidencia", "mortalidade")


def municipality_size_class(place_daily: DataFrame) -> DataFrame:
    """Population (largest non-null estimate) and size class of each municipality."""
    cities = place_daily.where(F.col("place_type") == "city")
    pop = cities.groupBy("city_ibge_code").agg(F.max("estimated_population_2019").alias("populacao"))
    return pop.withColumn("porte", K.size_class("populacao"))


def city_regions(population: DataFrame) -> DataFrame:
    """One region per municipality code of the population table."""
    return population.groupBy(F.col("ibge").alias("city_ibge_code")).agg(F.min("region").alias("regiao"))


def evolution_size_class(place_daily: DataFrame, prefix: str | None = "2", regions: DataFrame | None = None) -> DataFrame:
    """Daily counts and rates per size class with 7-row trailing means.

    The class population covers every classified member, whether or not it
    reported on a given day. Municipalities without population are left out.
    With ``regions`` (code -> ``regiao``) the series is split by region as
    well; members without a region form their own group.
    """
    group = ["porte"] if regions is None else ["regiao", "porte"]
    cities = filters.code_prefix(place_daily.where(F.col("place_type") == "city"), "city_ibge_code", prefix)
    classes = municipality_size_class(cities).where(F.col("populacao").isNotNull())
    if regions is not None:
        classes = classes.join(regions, "city_ibge_code", "left")
    # Each member carries its class total (a window over one row per
    # municipality), so the class table is built once and the daily rows are
    # counted per class, total and day in one aggregation.
    class_total = F.coalesce(F.sum("populacao").over(Window.partitionBy(*group)), F.lit(0).cast("bigint"))
    members = classes.select("city_ibge_code", *group, class_total.alias("populacao_porte"))
    daily = (
        cities.select("city_ibge_code", F.col("date").alias("data"), "new_confirmed", "new_deaths")
        .join(members, "city_ibge_code", "inner")
        .groupBy(*group, "populacao_porte", "data")
        .agg(sum0("new_confirmed").alias("casos"), sum0("new_deaths").alias("obitos"))
    )
    daily = daily.withColumns(
        {"incidencia": per_100k("casos", "populacao_porte"), "mortalidade": per_100k("obitos", "populacao_porte")}
    )
    daily = with_trailing_mean(
        daily,
        group,
        "data",
        {
            "casos_media7": "casos",
            "obitos_media7": "obitos",
            "incidencia_media7": "incidencia",
            "mortalidade_media7": "mortalidade",
        },
    )
    return daily.select(
        *group,
        "data",
        "populacao_porte",
        "casos",
        "obitos",
        "incidencia",
        "mortalidade",
        "casos_media7",
        "obitos_media7",
        "incidencia_media7",
        "mortalidade_media7",
    )


def municipality_summary(city_daily: DataFrame) -> DataFrame:
    """First case, first death, last update and totals of each municipality."""
    rows = filters.leaf_rows(city_daily, None, "ibgeID")
    return rows.groupBy(F.col("ibgeID").alias("ibge_id")).agg(
        F.min(F.when(F.col("newCases") > 0, F.col("date"))).alias("data_primeiro_caso"),
        F.min(F.when(F.col("newDeaths") > 0, F.col("date"))).alias("data_primeiro_obito"),
        F.max("date").alias("data_ultima_atualizacao"),
        strict_sum("newCases").alias("total_casos"),
        strict_sum("newDeaths").alias("total_obitos"),
    )


__all__ = [
    "evolution_state_week",
    "evolution_municipality_week",
    "evolution_trend",
    "evolution_peak_matrix",
    "evolution_trend_labels",
    "evolution_map_frame",
    "evolution_state_trend_map",
    "evolution_municipal_alternate_weeks",
    "municipality_size_class",
    "evolution_size_class",
    "municipality_summary",
    "ratio",
]
