"""Weekly test bulletin: every week is published once, when it closes.

A week closes two weeks after its first day. Its counts take the notifications
received before that; later ones are counted apart and never change it. The
notifications must arrive in order of receipt, in batches of any size.

Spark holds back the groups of a week until the watermark has passed the time at
which the week closes. The watermark has to follow the receipt times, although the
groups are keyed by closing times. So the stream is read twice: once for the
counts, and once for a clock, whose rows only move the watermark. The lower of
the two watermarks counts, which is the latest receipt time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.config import ANALYSIS_START, DEFAULT_AS_OF
from sentinela.functions import classify as K
from sentinela.functions.calendar import week_key_columns, week_start
from sentinela.operators.aggregates import COUNT_COLUMNS, outcome_count_columns, with_resulted_and_positivity
from sentinela.plans import testing as TT
from sentinela.plans.registry import municipality_dimension
from sentinela.sources.store import GroupStore, path_exists
from sentinela.streaming.runner import run_until_caught_up, start_into_store

CLOSES_AFTER_DAYS = 14
KEYS = ["fecha_em", "tipo_teste", "uf"]
CLOSED_SCHEMA = "fecha_em timestamp, tipo_teste string, uf string, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
LATE_SCHEMA = T.StructType(
    [T.StructField("week_start", T.DateType()), T.StructField("tardias", T.LongType()), T.StructField("ano_epi", T.IntegerType())]
)


def closing_time(week: Column) -> Column:
    """Midnight UTC, ``CLOSES_AFTER_DAYS`` days after a week's first day."""
    return F.timestamp_seconds(F.unix_date(week).cast("bigint") * 86400 + CLOSES_AFTER_DAYS * 86400)


def _known_notifications(stream: DataFrame, registry: DataFrame, start, as_of) -> DataFrame:
    rows = TT.kept_notifications(stream, start, as_of, True, TT.NOTIFICATION_FILE_PATTERN)
    places = municipality_dimension(registry).select(F.col("municipio_ibge").alias("municipioIBGE"), "uf")
    rows = rows.join(places, "municipioIBGE").withColumn("week_start", week_start("data"))
    return rows.withColumn("fecha_em", closing_time(F.col("week_start")))


def closed_weeks(stream: DataFrame, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming counts per closing time, test type and state, given out when the week closes."""
    rows = _known_notifications(stream, registry, start, as_of).where(F.col("recebido_em") < F.col("fecha_em"))
    rows = rows.select(
        "fecha_em", K.test_type_two_way("tipoTeste").alias("tipo_teste"), "uf", "resultadoTeste", "classificacaoFinal"
    )
    text = F.lit(None).cast("string")
    clock = stream.select(
        F.col("recebido_em").alias("fecha_em"), *[text.alias(c) for c in ("tipo_teste", "uf", "resultadoTeste", "classificacaoFinal")]
    ).withWatermark("fecha_em", "0 seconds")
    both = rows.withWatermark("fecha_em", "0 seconds").unionByName(clock.where(F.col("fecha_em").isNull()))
    return both.groupBy(*KEYS).agg(*outcome_count_columns("resultadoTeste", "classificacaoFinal"))


def late_notifications(stream: DataFrame, registry: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming number of notifications per week that came after it had closed."""
    rows = _known_notifications(stream, registry, start, as_of).where(F.col("recebido_em") >= F.col("fecha_em"))
    late = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("tardias"))
    return late.withColumn("ano_epi", week_key_columns("week_start")["ano_epi"])


def run_bulletin(
    spark: SparkSession, stream: DataFrame, registry: DataFrame, root: str, start=ANALYSIS_START, as_of=DEFAULT_AS_OF
) -> None:
    """Catch the bulletin and the late counts below ``root`` up with what has landed.

    Progress is kept in checkpoints there. A run that stops halfway is finished
    by the next one, without losing or repeating a week.
    """
    weeks = closed_weeks(stream, registry, start, as_of).writeStream.outputMode("append").format("parquet")
    weeks = weeks.option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/weeks")
    run_until_caught_up(weeks.trigger(availableNow=True).start())
    run_until_caught_up(start_into_store(late_notifications(stream, registry, start, as_of), late_store(spark, root), f"{root}/late_checkpoint"))


def late_store(spark: SparkSession, root: str) -> GroupStore:
    """Late notifications per week."""
    return GroupStore(spark, f"{root}/late", LATE_SCHEMA, ["week_start"], "ano_epi")


def bulletin(spark: SparkSession, root: str) -> DataFrame:
    """The weeks published so far, with positivity per test type and state."""
    path = f"{root}/weeks"
    weeks = spark.read.schema(CLOSED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CLOSED_SCHEMA)
    first_day = F.date_from_unix_date((F.unix_seconds("fecha_em") / 86400).cast("int") - CLOSES_AFTER_DAYS)
    found = with_resulted_and_positivity(weeks.withColumn("week_start", first_day)).withColumns(week_key_columns("week_start"))
    return found.select(
        "week_start", "ano_epi", "semana_epi", "tipo_teste", "uf", *COUNT_COLUMNS, "testes_com_resultado", "testes_taxa_positivo"
    )
