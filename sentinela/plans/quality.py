"""Data-quality views of the notification feed: validation with a quarantine,
unknown municipalities, reporting delay and approximate reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.config import ANALYSIS_START, DEFAULT_AS_OF
from sentinela.functions.calendar import parse_iso_date, utc_date, week_key_columns, week_start
from sentinela.operators.filters import _date
from sentinela.plans.testing import NOTIFICATION_FILE_PATTERN, kept_notifications

# Exactly seven ASCII digits and nothing after them (``\z``, not ``$``, which allows a final line break).
MUNICIPALITY_CODE_PATTERN = r"^[0-9]{7}\z"
LATE_DAYS = 14


def with_reason(notifications: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``reason``: the first failing check, or null for a clean row.

    Checks in order: ``bad_date`` (missing or not ISO), ``date_out_of_range``
    and ``bad_municipality`` (missing or not exactly 7 digits).
    """
    d = parse_iso_date("dataNotificacao")
    m = F.col("municipioIBGE")
    reason = (
        F.when(d.isNull(), F.lit("bad_date"))
        .when((d < _date(start)) | (d > _date(as_of)), F.lit("date_out_of_range"))
        .when(m.isNull() | ~m.rlike(MUNICIPALITY_CODE_PATTERN), F.lit("bad_municipality"))
    )
    return notifications.withColumn("reason", reason)


CLEAN = "clean"
QUARANTINE = "quarantine"


def with_status(checked: DataFrame) -> DataFrame:
    """Add ``status``: ``clean`` for rows without a reason, else ``quarantine``."""
    return checked.withColumn("status", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("notificacao_id", "arquivo", "reason")


def reason_counts(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("linhas"))


def unknown_municipality_notifications(
    notifications: DataFrame, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Weekly count per reported state of notifications whose code is missing or unknown."""
    rows = kept_notifications(notifications, start, as_of)
    # Counted per code first: a hot code becomes one row per week and state
    # before it meets the registry, whatever join the planner picks.
    per_code = rows.groupBy(week_start("data").alias("week_start"), "estado", "municipioIBGE").agg(
        F.count(F.lit(1)).alias("_n")
    )
    ids = registry.select(F.col("id").cast("string").alias("_code"))
    unknown = per_code.join(ids, per_code["municipioIBGE"] == ids["_code"], "left_anti")
    agg = unknown.groupBy("week_start", "estado").agg(F.sum("_n").alias("notificacoes"))
    return agg.withColumns(week_key_columns("week_start")).select("week_start", "ano_epi", "semana_epi", "estado", "notificacoes")


def with_delay(rows: DataFrame) -> DataFrame:
    """``atraso``: days from the notification date to the UTC day it was received."""
    return rows.withColumn("atraso", F.datediff(utc_date("recebido_em"), F.col("data")))


def notification_delay_week(notifications: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per week and state: notifications, those received more than 14 days late, the longest delay."""
    rows = with_delay(kept_notifications(notifications, start, as_of))
    agg = rows.groupBy(week_start("data").alias("week_start"), "estado").agg(
        F.count(F.lit(1)).alias("notificacoes"),
        F.count_if(F.col("atraso") > LATE_DAYS).alias("tardias"),
        F.max("atraso").cast("int").alias("atraso_max"),
    )
    return agg.withColumns(week_key_columns("week_start")).select(
        "week_start", "ano_epi", "semana_epi", "estado", "notificacoes", "tardias", "atraso_max"
    )


def reporting_municipalities_approx(
    notifications: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct municipalities with notifications per state and week (HyperLogLog++)."""
    rows = kept_notifications(notifications, start, as_of)
    agg = rows.groupBy(week_start("data").alias("week_start"), "estado").agg(
        F.approx_count_distinct("municipioIBGE", rsd).alias("municipios")
    )
    return agg.withColumns(week_key_columns("week_start")).select("week_start", "ano_epi", "semana_epi", "estado", "municipios")


def notification_delay_quantiles_approx(
    notifications: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay per state (mergeable sketch)."""
    rows = with_delay(kept_notifications(notifications, start, as_of))
    q = F.percentile_approx("atraso", [0.5, 0.9], accuracy)
    agg = rows.groupBy("estado").agg(F.count(F.lit(1)).alias("notificacoes"), q.alias("_q"))
    return agg.select(
        "estado", "notificacoes", F.col("_q")[0].cast("int").alias("atraso_p50"), F.col("_q")[1].cast("int").alias("atraso_p90")
    )


def notifications_nowcast_week(notifications: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Notifications received per state and closed week, and how many the week will have in the end.

    The chain-ladder method: how much the older weeks of a state grew in their
    d-th week after opening tells how much the younger ones still will. A week
    is as old as the number of whole weeks between its end and the Sunday on or
    before ``as_of``; only what was received before that Sunday counts.
    ``estimadas`` multiplies ``recebidas`` by the growth factors of all delays
    that the week has yet to reach.
    """
    sunday = week_start(_date(as_of))
    rows = kept_notifications(notifications, start, as_of, True, NOTIFICATION_FILE_PATTERN)
    opened, received = week_start("data"), utc_date("recebido_em")
    rows = rows.where((opened < sunday) & (received < sunday))
    weeks_late = F.greatest(F.floor(F.datediff(received, opened) / 7), F.lit(0)).cast("int")
    age = (F.datediff(sunday, opened) / 7 - 1).cast("int")
    counts = rows.groupBy("estado", weeks_late.alias("delay"), age.alias("age")).agg(F.count(F.lit(1)).alias("n"))

    # No delay exceeds its week's age. So the weeks of age d or more gained, in delay d, all
    # rows of that delay, and held before it all rows of shorter delays but those of younger weeks.
    zero = F.lit(0).cast("bigint")
    steps = counts.select(
        "estado",
        F.inline(
            F.array(
                F.struct(F.col("delay").alias("weeks"), F.col("n").alias("gained"), zero.alias("recebidas")),
                F.struct(F.col("age").alias("weeks"), zero.alias("gained"), F.col("n").alias("recebidas")),
            )
        ),
    )
    steps = steps.groupBy("estado", "weeks").agg(F.sum("gained").alias("gained"), F.sum("recebidas").alias("recebidas"))
    by_weeks = Window.partitionBy("estado").orderBy("weeks")
    before, after = by_weeks.rowsBetween(Window.unboundedPreceding, -1), by_weeks.rowsBetween(1, Window.unboundedFollowing)
    held = F.sum(F.col("gained") - F.col("recebidas")).over(before)
    steps = steps.withColumn("factor", F.when(held > 0, 1 + F.col("gained") / held).otherwise(1.0))
    steps = steps.withColumn("growth", F.coalesce(F.product("factor").over(after), F.lit(1.0)))
    weeks = steps.where("recebidas > 0").withColumns(
        {"week_start": F.date_sub(sunday, 7 * (F.col("weeks") + 1)), "estimadas": F.col("recebidas") * F.col("growth")}
    )
    return weeks.withColumns(week_key_columns("week_start")).select(
        "week_start", "ano_epi", "semana_epi", "estado", "recebidas", "estimadas", (1 / F.col("growth")).alias("completude")
    )
