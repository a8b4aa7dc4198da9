"""Test notifications: weekly municipal and state tables and the report
tables built on them (week ranges, KPIs, outcome series, positivity matrix)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.config import ALL_STATES, ANALYSIS_START, DEFAULT_AS_OF, DEFAULT_WEEK_HI, DEFAULT_WEEK_LO
from sentinela.functions import classify as K
from sentinela.functions.calendar import epi_week_columns, parse_iso_date, week_key_columns, week_start
from sentinela.functions.numeric import ratio_or_null, round_half_even, sum0, whole_percent
from sentinela.functions.text import percent_text, thousands
from sentinela.operators import filters
from sentinela.operators.aggregates import COUNT_COLUMNS, outcome_count_columns, sum_by_prefix, sum_counts, with_resulted_and_positivity
from sentinela.operators.reshape import unpivot
from sentinela.operators.windows import rank_by_latest_value, with_position
from sentinela.plans.registry import municipality_dimension
from sentinela.sources.text_files import scan_file_set

# Default name pattern of the notification source files.
NOTIFICATION_FILE_PATTERN = r"^dados-.*\.csv(\.gz)?$"
# Names of the files that a scan takes unless told otherwise.
SCANNED_FILE_PATTERN = r"^dados-.*\.csv$"
# First week of the municipal extract.
EXPORT_START = "2020-03-15"

# Declared layout of the notification source files (the file name becomes ``arquivo``).
NOTIFICATION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("notificacao_id", T.LongType()),
        T.StructField("arquivo", T.StringType()),
        T.StructField("dataNotificacao", T.StringType()),
        T.StructField("municipioIBGE", T.StringType()),
        T.StructField("tipoTeste", T.StringType()),
        T.StructField("resultadoTeste", T.StringType()),
    ]
)


def scan_notification_files(spark, root: str, pattern: str = SCANNED_FILE_PATTERN, schema=NOTIFICATION_FILE_SCHEMA) -> DataFrame:
    """Every notification file under ``root`` whose name matches ``pattern``, typed.

    A file whose header does not carry the declared columns in the declared
    order fails the read.
    """
    return scan_file_set(spark, root, schema, pattern, name_column="arquivo")


MUNICIPAL_COLUMNS = [
    "week_start",
    "ano_epi",
    "semana_epi",
    "municipio_ibge",
    "tipo_teste",
    "municipio",
    "uf",
    "ultimo_dia_semana",
] + COUNT_COLUMNS

STATE_COLUMNS = [
    "week_start",
    "ano_epi",
    "semana_epi",
    "tipo_teste",
    "uf",
    "ultimo_dia_semana",
] + COUNT_COLUMNS + ["testes_com_resultado", "testes_taxa_positivo"]


STATE_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("ano_epi", T.IntegerType()),
        T.StructField("semana_epi", T.IntegerType()),
        T.StructField("tipo_teste", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("ultimo_dia_semana", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in [*COUNT_COLUMNS, "testes_com_resultado"]],
        T.StructField("testes_taxa_positivo", T.DoubleType()),
    ]
)


def kept_notifications(
    notifications: DataFrame,
    start=ANALYSIS_START,
    as_of=DEFAULT_AS_OF,
    drop_cancelled: bool = True,
    file_pattern: str | None = None,
) -> DataFrame:
    """Notifications with a parsed ISO date in ``[start, as_of]``, adding ``data``.

    Cancelled rows (status exactly ``Cancelado``) are dropped unless asked
    otherwise; a null status is kept. ``file_pattern`` keeps only rows whose
    source file name matches the regex.
    """
    rows = notifications
    if file_pattern:
        rows = rows.where(F.col("arquivo").rlike(file_pattern))
    rows = rows.withColumn("data", parse_iso_date("dataNotificacao"))
    rows = filters.date_range(rows, "data", start, as_of)
    if drop_cancelled:
        rows = filters.not_equal_keep_null(rows, "evolucaoCaso", K.CANCELLED)
    return rows


def _week_group_counts(rows: DataFrame, type_expr, keys: list[str], confirmed: bool) -> DataFrame:
    """Outcome counts per (keys, week, municipality, type) with the group's latest day."""
    base = rows.select(
        *keys,
        week_start("data").alias("week_start"),
        F.col("municipioIBGE").cast("string").alias("municipio_ibge"),
        type_expr.alias("tipo_teste"),
        "data",
        "resultadoTeste",
        "classificacaoFinal",
    )
    return base.groupBy(*keys, "week_start", "municipio_ibge", "tipo_teste").agg(
        F.max("data").alias("_ultimo"),
        *outcome_count_columns("resultadoTeste", "classificacaoFinal" if confirmed else None),
    )


def _attach_week_last_day(agg: DataFrame, keys: list[str]) -> DataFrame:
    """``ultimo_dia_semana``: the latest kept day of the week over all groups of ``keys``.

    A window over the aggregated groups (weeks x municipalities x types), so
    the raw rows are scanned once and never gathered by week.
    """
    w = Window.partitionBy(*keys, "week_start")
    return agg.withColumn("ultimo_dia_semana", F.max("_ultimo").over(w)).drop("_ultimo")


def weekly_municipal_counts(
    notifications: DataFrame,
    start=ANALYSIS_START,
    as_of=DEFAULT_AS_OF,
    file_pattern: str | None = NOTIFICATION_FILE_PATTERN,
) -> DataFrame:
    """Counts per week, municipality code (unmatched included) and two-way test type."""
    rows = kept_notifications(notifications, start, as_of, True, file_pattern)
    agg = _week_group_counts(rows, K.test_type_two_way("tipoTeste"), [], True)
    return _attach_week_last_day(agg, [])


def join_registry_keep_all(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep groups of registry municipalities; a silent municipality gets one row of nulls.

    One left join with the registry as the preserved side: the aggregated
    counts (weeks x municipalities x types) are what moves, the raw
    notifications are read once, and groups of unknown codes drop out.
    """
    dim = municipality_dimension(registry)
    return dim.join(counts, "municipio_ibge", "left")


def tests_municipality_week(
    notifications: DataFrame,
    registry: DataFrame,
    start=ANALYSIS_START,
    as_of=DEFAULT_AS_OF,
    file_pattern: str | None = NOTIFICATION_FILE_PATTERN,
) -> DataFrame:
    """Weekly outcome counts per registry municipality and test type (all municipalities kept)."""
    counts = weekly_municipal_counts(notifications, start, as_of, file_pattern)
    out = join_registry_keep_all(counts, registry).withColumns(week_key_columns("week_start"))
    return out.select(*MUNICIPAL_COLUMNS)


def tests_municipality_week_keep_unknown(
    notifications: DataFrame, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Variant that keeps unknown municipality codes and drops rows without a test type."""
    rows = kept_notifications(notifications, start, as_of, True, None)
    rows = rows.where(F.col("tipoTeste").isNotNull())
    agg = _week_group_counts(rows, K.test_type_two_way("tipoTeste"), [], True)
    agg = _attach_week_last_day(agg, [])
    out = agg.join(municipality_dimension(registry), "municipio_ibge", "left").withColumns(
        week_key_columns("week_start")
    )
    return out.select(*MUNICIPAL_COLUMNS)


def tests_municipality_week_by_file(
    notifications: DataFrame, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per-source-file weekly counts with three-way types; cancelled rows kept.

    Each file is aggregated on its own and the partial tables are stacked,
    so a municipality repeats across files; the latest day is per file.
    """
    rows = kept_notifications(notifications, start, as_of, False, None)
    agg = _week_group_counts(rows, K.test_type_three_way("tipoTeste"), ["arquivo"], False)
    agg = _attach_week_last_day(agg, ["arquivo"])
    out = agg.join(municipality_dimension(registry), "municipio_ibge", "left").withColumns(
        week_key_columns("week_start")
    )
    return out.select("arquivo", *MUNICIPAL_COLUMNS[:-1])


def tests_state_week(municipal: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts and positivity per closed week, test type and state from the municipal table."""
    rows = filters.warmup_and_future_weeks(municipal, "ultimo_dia_semana", start, as_of)
    rows = filters.closed_weeks(rows, "ultimo_dia_semana")
    agg = rows.groupBy("week_start", "tipo_teste", "uf").agg(
        F.max("ultimo_dia_semana").alias("ultimo_dia_semana"), *sum_counts(COUNT_COLUMNS)
    )
    out = with_resulted_and_positivity(agg).withColumns(week_key_columns("week_start"))
    return out.select(*STATE_COLUMNS)


def tests_municipality_export(municipal: DataFrame, uf: str | None = ALL_STATES, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of one state (or all, null state included) from the third week of the analysis period to ``as_of``."""
    return filters.week_range(filters.optional_key(municipal, "uf", uf), EXPORT_START, as_of)


def tests_age_band_week(
    notifications: DataFrame, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The notifications behind the state table, counted by ten-year age band instead of state.

    Ages from 80 share one band; a missing or negative age has none. The raw
    rows are counted per municipality and band before the registry drops
    unknown codes.
    """
    rows = kept_notifications(notifications, start, as_of, True, NOTIFICATION_FILE_PATTERN)
    tens = F.floor(F.col("idade") / 10) * 10
    band = F.when(F.col("idade") >= 80, F.lit("80+")).when(
        F.col("idade") >= 0, F.concat_ws("-", tens.cast("string"), (tens + 9).cast("string"))
    )
    counts = _week_group_counts(rows.withColumn("faixa_etaria", band), K.test_type_two_way("tipoTeste"), ["faixa_etaria"], True)
    known = _attach_week_last_day(counts, []).join(municipality_dimension(registry), "municipio_ibge", "left_semi")
    known = filters.closed_weeks(filters.warmup_and_future_weeks(known, "ultimo_dia_semana", start, as_of), "ultimo_dia_semana")
    out = known.groupBy("week_start", "tipo_teste", "faixa_etaria").agg(*sum_counts(COUNT_COLUMNS))
    return with_resulted_and_positivity(out).withColumns(week_key_columns("week_start")).select(
        "week_start", "ano_epi", "semana_epi", "tipo_teste", "faixa_etaria", *COUNT_COLUMNS, "testes_com_resultado", "testes_taxa_positivo"
    )


def select_weeks(state_week: DataFrame, uf: str | None = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Rows of one state (or all, null state included) within an inclusive week range."""
    return filters.week_range(filters.optional_key(state_week, "uf", uf), lo, hi)


def tests_week_type(state_week: DataFrame, uf: str | None = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Weekly counts and positivity per test type for a state selection and week range."""
    rows = select_weeks(state_week, uf, lo, hi)
    agg = rows.groupBy("week_start", "tipo_teste").agg(*sum_counts(COUNT_COLUMNS + ["testes_com_resultado"]))
    out = agg.withColumn("testes_taxa_positivo", ratio_or_null("testes_positivos", "testes_com_resultado"))
    out = out.withColumns(week_key_columns("week_start"))
    return out.select(
        "week_start", "ano_epi", "semana_epi", "tipo_teste", *COUNT_COLUMNS, "testes_com_resultado", "testes_taxa_positivo"
    )


def tests_pcr_by_state(municipal: DataFrame) -> DataFrame:
    """All-time RT-PCR counts and positivity (3 decimals, ties to even) per known state."""
    rows = municipal.where((F.col("tipo_teste") == K.PCR) & F.col("uf").isNotNull())
    agg = sum_by_prefix(rows, "testes_", ["uf"], sum_counts(["casos_confirmados"]))
    agg = with_resulted_and_positivity(agg, "_rate")
    return agg.select("uf", *COUNT_COLUMNS, "testes_com_resultado", round_half_even("_rate", 3).alias("taxa_positivo"))


def _kpi_sums(week_type: DataFrame) -> DataFrame:
    t = F.col("tipo_teste")
    pcr = t == K.PCR
    return week_type.agg(
        sum0("testes_total").alias("notificacoes"),
        sum0(F.when(t.isNotNull(), F.col("testes_total"))).alias("testes_tipados"),
        sum0("casos_confirmados").alias("casos_confirmados"),
        sum0(F.when(pcr, F.col("testes_total"))).alias("pcr_total"),
        sum0(F.when(pcr, F.col("testes_com_resultado"))).alias("pcr_com_resultado"),
        sum0(F.when(pcr, F.col("testes_positivos"))).alias("pcr_positivos"),
        sum0("testes_com_resultado").alias("com_resultado"),
        sum0("testes_positivos").alias("positivos"),
    )


def tests_kpis(week_type: DataFrame, share_bands=K.SHARE_BANDS, positivity_bands=K.POSITIVITY_BANDS) -> DataFrame:
    """One row: notifications, typed tests, confirmations, RT-PCR share, pending and positivity."""
    s = _kpi_sums(week_type)
    s = s.withColumns(
        {
            "pcr_share": ratio_or_null("pcr_total", "testes_tipados"),
            "pcr_pendente": ratio_or_null(F.col("pcr_total") - F.col("pcr_com_resultado"), "pcr_total"),
            "pcr_positividade": ratio_or_null("pcr_positivos", "pcr_com_resultado"),
        }
    )
    return s.select(
        "notificacoes",
        "testes_tipados",
        "casos_confirmados",
        "pcr_total",
        "pcr_share",
        "pcr_pendente",
        "pcr_positividade",
        K.band(whole_percent("pcr_share"), share_bands).alias("pcr_share_faixa"),
        K.band(whole_percent("pcr_pendente"), share_bands).alias("pcr_pendente_faixa"),
        K.band(whole_percent("pcr_positividade"), positivity_bands).alias("pcr_positividade_faixa"),
    )


def tests_kpis_formatted(kpis: DataFrame) -> DataFrame:
    """The KPI row as report text: dotted thousands and whole percentages."""
    return kpis.select(
        thousands("notificacoes").alias("notificacoes_txt"),
        thousands("testes_tipados").alias("testes_tipados_txt"),
        thousands("pcr_total").alias("pcr_total_txt"),
        percent_text("pcr_share").alias("pcr_share_txt"),
        percent_text("pcr_pendente").alias("pcr_pendente_txt"),
        percent_text("pcr_positividade").alias("pcr_positividade_txt"),
    )


def tests_kpis_resulted(week_type: DataFrame, share_bands=K.SHARE_BANDS, positivity_bands=K.POSITIVITY_BANDS) -> DataFrame:
    """One row over resulted tests: RT-PCR count and share, and positivity of all types."""
    s = _kpi_sums(week_type)
    s = s.withColumns(
        {
            "pcr_share": ratio_or_null("pcr_com_resultado", "com_resultado"),
            "positividade_todos": ratio_or_null("positivos", "com_resultado"),
        }
    )
    return s.select(
        "pcr_com_resultado",
        "com_resultado",
        "pcr_share",
        "positividade_todos",
        K.band(whole_percent("pcr_share"), share_bands).alias("pcr_share_faixa"),
        K.band(whole_percent("positividade_todos"), positivity_bands).alias("positividade_todos_faixa"),
    )


# Labels of the long-form RT-PCR outcome series, in report order.
OUTCOME_LABELS = {
    "positivo": "testes_positivos",
    "negativo": "testes_negativos",
    "inconclusivo": "testes_inconclusivos",
    "pendente": "_pendente",
}


def tests_pcr_outcomes(week_type: DataFrame) -> DataFrame:
    """Weekly RT-PCR counts in long form: positive, negative, inconclusive and pending."""
    rows = week_type.where(F.col("tipo_teste") == K.PCR).withColumn(
        "_pendente", F.col("testes_total") - F.col("testes_com_resultado")
    )
    return unpivot(rows, ["week_start", "ano_epi", "semana_epi"], OUTCOME_LABELS, "resultado", "quantidade")


def tests_positivity_matrix(state_week: DataFrame, uf: str | None = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """State by week RT-PCR positivity (2 decimals) with states ranked by latest positivity."""
    rows = select_weeks(state_week, uf, lo, hi).where((F.col("tipo_teste") == K.PCR) & F.col("uf").isNotNull())
    rows = rows.select("week_start", "ano_epi", "semana_epi", "uf", "testes_taxa_positivo")
    ranked = rank_by_latest_value(rows, "uf", "week_start", "testes_taxa_positivo", "posicao")
    return ranked.select(
        "week_start", "ano_epi", "semana_epi", "uf", round_half_even("testes_taxa_positivo", 2).alias("taxa"), "posicao"
    )


def tests_export(state_week: DataFrame, uf: str | None = ALL_STATES, lo=DEFAULT_WEEK_LO, hi=DEFAULT_WEEK_HI) -> DataFrame:
    """Rows of the state table for a selection, with a null test type shown as ``Indefinido``."""
    rows = select_weeks(state_week, uf, lo, hi)
    return rows.withColumn("tipo_teste", F.coalesce(F.col("tipo_teste"), F.lit(K.UNDEFINED_TYPE))).select(*STATE_COLUMNS)


def export_file_name(uf: str | None) -> str:
    """File name of an extract: the lower-cased state selector."""
    return f"testes_{(uf or ALL_STATES).lower()}.csv"


def tests_week_bounds(state_week: DataFrame) -> DataFrame:
    """First and last week of the state table, and the testing report's last week (one earlier)."""
    b = state_week.agg(F.min("week_start").alias("semana_inicio"), F.max("week_start").alias("semana_fim"))
    return b.withColumn("semana_fim_painel", F.date_sub("semana_fim", 7))


def test_type_classes(notifications: DataFrame) -> DataFrame:
    """Distinct raw test types with their two-way and three-way classes and row counts."""
    agg = notifications.groupBy(F.col("tipoTeste").alias("tipo_teste_bruto")).agg(F.count(F.lit(1)).alias("linhas"))
    return agg.select(
        "tipo_teste_bruto",
        K.test_type_two_way("tipo_teste_bruto").alias("classe2"),
        K.test_type_three_way("tipo_teste_bruto").alias("classe3"),
        "linhas",
    )


def epi_week_calendar(notifications: DataFrame) -> DataFrame:
    """Epidemiological week of every distinct parsed notification date."""
    dates = notifications.select(parse_iso_date("dataNotificacao").alias("data")).where(F.col("data").isNotNull()).distinct()
    return dates.withColumns(epi_week_columns("data")).select("data", "week_start", "ano_epi", "semana_epi")


def tests_vs_incidence_state_week(state_week: DataFrame, evolution_weekly: DataFrame) -> DataFrame:
    """RT-PCR positivity next to case incidence and mortality per state and week."""
    tests = state_week.where((F.col("tipo_teste") == K.PCR) & F.col("uf").isNotNull()).select(
        "week_start", "uf", "testes_com_resultado", "testes_taxa_positivo"
    )
    cases = evolution_weekly.select("week_start", "uf", "incidencia", "mortalidade")
    return tests.join(cases, ["week_start", "uf"], "full_outer").select(
        "week_start", "uf", "testes_com_resultado", "testes_taxa_positivo", "incidencia", "mortalidade"
    )


# Plotting order of the dashboard's categories.
TYPE_ORDER = [K.UNDEFINED_TYPE, K.RAPID, K.PCR]
OUTCOME_ORDER = ["pendente", "inconclusivo", "negativo", "positivo"]


def testing_dashboard_series(state_week: DataFrame) -> DataFrame:
    """Every chart series of the testing dashboard in long form, for all states together and for each one.

    ``painel`` names the chart: notifications per test type, RT-PCR outcomes and
    positivity per known test type. ``posicao`` is the plotting order of a
    chart's categories, ``ordem`` that of a series' weeks.
    """
    choices = F.array_compact(F.array(F.lit(ALL_STATES), F.col("uf")))
    sums = (
        state_week.withColumn("uf", F.explode(choices))
        .groupBy("uf", "week_start", "tipo_teste")
        .agg(*sum_counts([*COUNT_COLUMNS, "testes_com_resultado"]))
        .withColumn("_pendente", F.col("testes_total") - F.col("testes_com_resultado"))
    )

    def point(panel, category, levels, value):
        return F.struct(
            F.lit(panel).alias("painel"),
            category.alias("categoria"),
            K.level_position(category, levels).alias("posicao"),
            value.cast("double").alias("valor"),
        )

    kind = K.restrict_to_levels("tipo_teste", TYPE_ORDER, fill=K.UNDEFINED_TYPE)
    positivity = ratio_or_null("testes_positivos", "testes_com_resultado")
    outcomes = [point("resultados_pcr", F.lit(o), OUTCOME_ORDER, F.col(OUTCOME_LABELS[o])) for o in OUTCOME_ORDER]
    points = F.array_compact(
        F.array(
            point("notificacoes", kind, TYPE_ORDER, F.col("testes_total")),
            F.when(F.col("tipo_teste").isNotNull(), point("positividade", kind, TYPE_ORDER, positivity)),
            *[F.when(F.col("tipo_teste") == K.PCR, o) for o in outcomes],
        )
    )
    series = sums.select("uf", "week_start", F.inline(points)).withColumns(week_key_columns("week_start"))
    return with_position(series, ["painel", "uf", "categoria"], "week_start", "ordem").select(
        "painel", "uf", "week_start", "ano_epi", "semana_epi", "categoria", "posicao", "ordem", "valor"
    )
