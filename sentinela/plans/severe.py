"""Severe acute respiratory cases: enrichment with facility and legal nature,
weekly counts by diagnosis, and hospitalised cases by management and ICU use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.config import ANALYSIS_START, SEVERE_REPORT_START
from sentinela.functions import classify as K
from sentinela.functions.calendar import parse_day_first_date, week_key_columns, week_start
from sentinela.functions.numeric import ratio_or_null, sum0
from sentinela.operators import filters
from sentinela.operators.aggregates import dense_class_counts
from sentinela.operators.windows import with_share
from sentinela.sources.text_files import LATIN1, read_csv_locale

DATE_COLUMNS = ["DT_NOTIFIC", "DT_SIN_PRI", "DT_INTERNA", "DT_ENTUTI"]

ENRICHED_COLUMNS = [
    "caso_id",
    *DATE_COLUMNS,
    "SG_UF_NOT",
    "CO_UNI_NOT",
    "CLASSI_FIN",
    "HOSPITAL",
    "UTI",
    "NO_FANTASIA",
    "CO_NATUREZA_JUR",
    "DS_NATUREZA_JUR",
    "GESTAO",
]


def facility_management(facilities: DataFrame, legal_natures: DataFrame) -> DataFrame:
    """Legal nature label and public or private management of every facility."""
    nat = legal_natures.select("CO_NATUREZA_JUR", "DS_NATUREZA_JUR")
    # The legal-nature list is a fixed code table.
    out = facilities.join(F.broadcast(nat), "CO_NATUREZA_JUR", "left")
    return out.select("CO_CNES", "CO_NATUREZA_JUR", "DS_NATUREZA_JUR", K.management("DS_NATUREZA_JUR").alias("GESTAO"))


def _facilities_with_nature(facilities: DataFrame, legal_natures: DataFrame) -> DataFrame:
    """Facility code, name and legal nature with its label."""
    nat = legal_natures.select("CO_NATUREZA_JUR", "DS_NATUREZA_JUR")
    # The legal-nature list is a fixed code table; the facility registry is
    # left to the planner, which broadcasts it only below its size threshold.
    return facilities.select("CO_CNES", "NO_FANTASIA", "CO_NATUREZA_JUR").join(
        F.broadcast(nat), "CO_NATUREZA_JUR", "left"
    )


def _facility_code(c: str = "CO_UNI_NOT") -> Column:
    """The case's facility code as text, the type of the registry key."""
    return F.col(c).cast("string")


def severe_with_facilities(
    severe: DataFrame, facilities: DataFrame, legal_natures: DataFrame, start=ANALYSIS_START
) -> DataFrame:
    """Cases from ``start`` with parsed day-first dates, joined to facility and legal nature.

    Keeps ``CO_CNES`` (null when the facility code matched nothing). This is
    the row-level lookup; reports that only count cases per facility attribute
    aggregate first and join the counts (see :func:`severe_by_management`).
    """
    rows = severe_cases_from(severe, start)
    fac = _facilities_with_nature(facilities, legal_natures)
    code = _facility_code()
    # A case without a facility code matches nothing. Its join key is its own
    # case id, so in a shuffled join such cases spread over all tasks instead
    # of meeting in the one task of the null key; the condition on the code
    # keeps them unmatched.
    key = F.coalesce(code, F.concat(F.lit("\u0000"), F.col("caso_id").cast("string")))
    joined = rows.join(fac, (key == fac["CO_CNES"]) & code.isNotNull(), "left")
    return joined.withColumn("GESTAO", K.management("DS_NATUREZA_JUR"))


def severe_enriched(severe: DataFrame, facilities: DataFrame, legal_natures: DataFrame, start=ANALYSIS_START) -> DataFrame:
    """Severe cases from March 2020 with facility, legal nature and management type."""
    return severe_with_facilities(severe, facilities, legal_natures, start).select(*ENRICHED_COLUMNS)


def severe_cases_from(severe: DataFrame, start=ANALYSIS_START) -> DataFrame:
    """Cases notified from ``start`` with parsed dates, without the facility lookups.

    Facility codes and legal-nature codes are unique in their registries, so the
    lookups never add or drop case rows; reports that use no facility column
    start here and skip both joins.
    """
    rows = severe.withColumns({c: parse_day_first_date(c) for c in DATE_COLUMNS})
    return filters.date_range(rows, "DT_NOTIFIC", start)


def _daily_counts(cases: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    """Cases per key, week and notification day, with the week's first day and day count.

    The one pass over the case rows (or over counted rows when ``weight``
    names their count column). The week extent (earliest day, distinct days,
    over all keys) comes from windows over this small table
    (keys x weeks x at most 7 days), so nothing is joined back.
    """
    rows = cases.select(*keys, week_start("DT_NOTIFIC").alias("week_start"), "DT_NOTIFIC", *([weight] if weight else []))
    n = F.sum(weight) if weight else F.count(F.lit(1))
    daily = rows.groupBy(*keys, "week_start", "DT_NOTIFIC").agg(n.alias("n"))
    w = Window.partitionBy("week_start")
    return daily.withColumns(
        {
            "DT_INICIO_SEM_NOT": F.min("DT_NOTIFIC").over(w),
            # One bit per day of the week.
            "N_DIAS_SEMANA": F.bit_count(F.bit_or(F.expr("shiftleft(1, dayofweek(DT_NOTIFIC) - 1)")).over(w)).cast("int"),
        }
    )


def _weekly_counts(daily: DataFrame, keys: list[str]) -> DataFrame:
    return daily.groupBy(*keys, "week_start", "DT_INICIO_SEM_NOT", "N_DIAS_SEMANA").agg(F.sum("n").alias("n"))


def _diagnosis_cases(cases: DataFrame, *more: str) -> DataFrame:
    return cases.select("SG_UF_NOT", "DT_NOTIFIC", K.diagnosis_class("CLASSI_FIN").alias("CLASSI_FIN"), *more)


def severe_by_diagnosis(cases: DataFrame, report_start=SEVERE_REPORT_START, weight: str | None = None) -> DataFrame:
    """Counts per state, week and diagnosis, without the latest week and early weeks.

    ``cases`` are enriched cases, or :func:`severe_cases_from` rows (same counts),
    or rows that stand for as many cases as their column ``weight`` says.
    """
    keys = ["SG_UF_NOT", "CLASSI_FIN"]
    rows = _diagnosis_cases(cases, *([weight] if weight else []))
    counts = _weekly_counts(_daily_counts(rows, keys, weight), keys)
    # States x weeks x three classes: a bounded table, one window over it
    # (a join back would read the cases a second time).
    counts = counts.withColumn("_latest", F.max("week_start").over(Window.partitionBy()))
    counts = counts.where(
        (F.col("week_start") < F.col("_latest")) & (F.col("DT_INICIO_SEM_NOT") >= F.lit(str(report_start)).cast("date"))
    )
    return counts.withColumns(week_key_columns("week_start")).select(
        "SG_UF_NOT", "week_start", "ano_epi", "semana_epi", "CLASSI_FIN", "DT_INICIO_SEM_NOT", "N_DIAS_SEMANA", "n"
    )


def severe_dense_counts(cases: DataFrame) -> DataFrame:
    """Counts of every diagnosis class for each observed state and week, zeros included."""
    rows = _diagnosis_cases(cases).withColumn("week_start", week_start("DT_NOTIFIC"))
    dense = dense_class_counts(rows, ["SG_UF_NOT", "week_start"], "CLASSI_FIN", K.DIAGNOSIS_LEVELS)
    return dense.withColumns(week_key_columns("week_start")).select(
        "SG_UF_NOT", "week_start", "ano_epi", "semana_epi", "CLASSI_FIN", "n"
    )


def severe_outcome_week(cases: DataFrame) -> DataFrame:
    """Cases, deaths and in-hospital fatality per state, week and diagnosis class.

    Fatality is deaths over deaths and recoveries among hospitalised cases; cases
    with another or no outcome only count as cases.
    """
    died = F.col("EVOLUCAO") == 2
    ended = (F.col("HOSPITAL") == 1) & F.col("EVOLUCAO").isin(1, 2)
    counts = cases.groupBy(
        "SG_UF_NOT", week_start("DT_NOTIFIC").alias("week_start"), K.diagnosis_class("CLASSI_FIN").alias("CLASSI_FIN")
    ).agg(
        F.count(F.lit(1)).alias("casos"),
        F.count_if(died).alias("obitos"),
        F.count_if(ended).alias("internados_com_desfecho"),
        F.count_if(ended & died).alias("obitos_internados"),
    )
    return counts.withColumns(week_key_columns("week_start")).select(
        "SG_UF_NOT", "week_start", "ano_epi", "semana_epi", "CLASSI_FIN", "casos", "obitos",
        "internados_com_desfecho", "obitos_internados",
        ratio_or_null("obitos_internados", "internados_com_desfecho").alias("letalidade_hospitalar"),
    )


def severe_by_management(
    severe: DataFrame, facilities: DataFrame, legal_natures: DataFrame, uf: str = "RJ", start=ANALYSIS_START
) -> DataFrame:
    """Hospitalised cases of one state by full week, management and ICU use, with shares.

    Management depends on the facility alone, so the cases are first counted
    per facility code, notification day and ICU class, and only those counts
    meet the facility registry: the join moves at most facilities x days rows
    whatever the number of cases, and a facility holding a large share of the
    cases is one row per day, not a hot join key. Facility and legal-nature
    codes are unique, so the lookup neither adds nor drops counted cases.
    """
    cases = severe_cases_from(severe, start).withColumn("_n", F.lit(1).cast("bigint"))
    return management_of_counts(cases, facilities, legal_natures, uf)


def management_of_counts(counts: DataFrame, facilities: DataFrame, legal_natures: DataFrame, uf: str = "RJ") -> DataFrame:
    """The table of :func:`severe_by_management` from rows that each stand for ``_n`` cases."""
    cases = counts.where((F.col("SG_UF_NOT") == uf) & (F.col("HOSPITAL") == 1))
    per_facility = cases.groupBy(
        "SG_UF_NOT", "DT_NOTIFIC", _facility_code().alias("_codigo"), K.icu_class("UTI").alias("UTI")
    ).agg(F.sum("_n").alias("_n"))
    fac = _facilities_with_nature(facilities, legal_natures).select("CO_CNES", "DS_NATUREZA_JUR")
    counted = per_facility.join(fac, per_facility["_codigo"] == fac["CO_CNES"], "left").withColumn(
        "GESTAO", K.management("DS_NATUREZA_JUR")
    )
    return _management_weeks(counted)


def management_of_enriched(cases: DataFrame, uf: str = "RJ") -> DataFrame:
    """The table of :func:`severe_by_management` from cases that carry their management already."""
    rows = cases.where((F.col("SG_UF_NOT") == uf) & (F.col("HOSPITAL") == 1))
    keys = ["SG_UF_NOT", "DT_NOTIFIC", "GESTAO", K.icu_class("UTI").alias("UTI")]
    return _management_weeks(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))


def _management_weeks(counted: DataFrame) -> DataFrame:
    """Full weeks of counted cases (``_n`` per day, management and ICU class) with each group's share."""
    keys = ["SG_UF_NOT", "GESTAO", "UTI"]
    counts = _weekly_counts(_daily_counts(counted, keys, weight="_n"), keys).where(F.col("N_DIAS_SEMANA") == 7)
    counts = with_share(counts, "n", ["week_start", "UTI"], "prop")
    return counts.withColumns(week_key_columns("week_start")).select(
        "SG_UF_NOT", "week_start", "ano_epi", "semana_epi", "GESTAO", "UTI", "DT_INICIO_SEM_NOT", "N_DIAS_SEMANA", "n", "prop"
    )


def severe_care_delays(severe: DataFrame, facilities: DataFrame, legal_natures: DataFrame, start=ANALYSIS_START) -> DataFrame:
    """Days that hospitalised cases wait for a bed and then for intensive care, per state and management.

    A case counts for a stage if both its dates are present; one with negative
    days only counts as inconsistent. The median and the 90th percentile are the
    smallest numbers of days that as many cases do not exceed. Cases are counted
    per facility and number of days before the registry lookup.
    """
    cases = severe_cases_from(severe, start).where("HOSPITAL = 1")
    stages = F.array(
        *[
            F.struct(F.lit(name).alias("etapa"), F.datediff(last, first).alias("dias"))
            for name, first, last in (("internação", "DT_SIN_PRI", "DT_INTERNA"), ("UTI", "DT_INTERNA", "DT_ENTUTI"))
        ]
    )
    waits = cases.select("SG_UF_NOT", _facility_code().alias("_codigo"), F.inline(stages)).where("dias is not null")
    counts = waits.groupBy("SG_UF_NOT", "_codigo", "etapa", "dias").agg(F.count(F.lit(1)).alias("_n"))
    fac = _facilities_with_nature(facilities, legal_natures).select("CO_CNES", "DS_NATUREZA_JUR")
    managed = counts.join(fac, counts["_codigo"] == fac["CO_CNES"], "left").withColumn("GESTAO", K.management("DS_NATUREZA_JUR"))
    keys = ["SG_UF_NOT", "GESTAO", "etapa"]
    days = managed.groupBy(*keys, "dias").agg(F.sum("_n").alias("_n"))
    valid = F.when(F.col("dias") >= 0, F.col("_n"))
    group = Window.partitionBy(*keys)
    days = days.withColumns({"_up_to": F.sum(valid).over(group.orderBy("dias")), "_all": F.sum(valid).over(group)})

    def reached(percent: int):
        return F.min(F.when((F.col("dias") >= 0) & (100 * F.col("_up_to") >= percent * F.col("_all")), F.col("dias")))

    return days.groupBy(*keys).agg(
        sum0(valid).alias("casos"),
        sum0(F.when(F.col("dias") < 0, F.col("_n"))).alias("inconsistentes"),
        reached(50).alias("dias_mediana"),
        reached(90).alias("dias_p90"),
    )


def facility_join_misses(severe: DataFrame, facilities: DataFrame, start=ANALYSIS_START) -> DataFrame:
    """Per notifying state: cases, cases without facility code, cases whose code matched nothing.

    Cases are counted per state and facility code before the registry lookup,
    so the join sees one row per (state, code) instead of one per case.
    """
    code = _facility_code()
    per_code = severe_cases_from(severe, start).groupBy("SG_UF_NOT", code.alias("_codigo")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    fac = facilities.select("CO_CNES")
    joined = per_code.join(fac, per_code["_codigo"] == fac["CO_CNES"], "left")
    n = F.col("_n")
    missing = F.col("_codigo").isNull()
    return joined.groupBy("SG_UF_NOT").agg(
        sum0(n).alias("casos"),
        sum0(F.when(missing, n)).alias("sem_codigo"),
        sum0(F.when(~missing & F.col("CO_CNES").isNull(), n)).alias("sem_estabelecimento"),
    )


# Declared types of the raw severe-case extract; every other column stays text.
EXTRACT_TYPES = {"caso_id": "bigint", "CLASSI_FIN": "int", "HOSPITAL": "int", "UTI": "int"}
EXTRACT_COLUMNS = ["caso_id", "DT_NOTIFIC", "SG_UF_NOT", "CO_UNI_NOT", "CLASSI_FIN", "HOSPITAL", "UTI"]


def read_severe_extract(spark, path: str, encoding: str = LATIN1) -> DataFrame:
    """The raw extract as it arrives: semicolon-separated Latin-1 text with a header.

    Columns bind by header name; integer columns are converted with
    ``try_cast`` (a non-numeric field becomes null), dates stay text.
    """
    return read_csv_locale(spark, path, EXTRACT_TYPES, EXTRACT_COLUMNS, encoding=encoding, null_values=("",))
