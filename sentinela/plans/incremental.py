"""Incremental maintenance of the weekly tables.

* Municipal test counts absorb newly received notifications, late ones for
  old weeks included, and end equal to a full rebuild.
* The state evolution table absorbs revisions of past days and rewrites only
  the affected states from the first changed week on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.config import ANALYSIS_START, DEFAULT_AS_OF
from sentinela.functions import classify as K
from sentinela.functions.calendar import week_key_columns, week_start
from sentinela.functions.numeric import sum0
from sentinela.operators import filters
from sentinela.operators.aggregates import COUNT_COLUMNS
from sentinela.plans import evolution as E
from sentinela.plans import testing as TT
from sentinela.plans.registry import state_population
from sentinela.sources.store import GroupStore, batch_name, folder_names, path_exists

# ------------------------------------------------------- municipal tests

COUNT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("municipio_ibge", T.StringType()),
        T.StructField("tipo_teste", T.StringType()),
        T.StructField("_ultimo", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
        T.StructField("week_start", T.DateType()),
    ]
)
COUNT_KEYS = ["week_start", "municipio_ibge", "tipo_teste"]
DAY_KEYS = [*COUNT_KEYS, "_ultimo"]


# Bounds of a batch as text that keeps its time zone.
PLAN_SCHEMA = "received_from string, received_to string"
BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def partial_municipal_counts(
    notifications: DataFrame, start=ANALYSIS_START, as_of=DEFAULT_AS_OF, file_pattern=TT.NOTIFICATION_FILE_PATTERN
) -> DataFrame:
    """Additive weekly counts per municipality code and type, with each group's latest day."""
    rows = TT.kept_notifications(notifications, start, as_of, True, file_pattern)
    return TT._week_group_counts(rows, K.test_type_two_way("tipoTeste"), [], True)


def combine_counts() -> list[Column]:
    return [F.max("_ultimo").alias("_ultimo")] + [sum0(c).alias(c) for c in COUNT_COLUMNS]


def municipal_table_from_counts(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """The published municipal table from stored partial counts."""
    with_last = TT._attach_week_last_day(counts, [])
    out = TT.join_registry_keep_all(with_last, registry).withColumns(week_key_columns("week_start"))
    return out.select(*TT.MUNICIPAL_COLUMNS)


def received_between(notifications: DataFrame, received_from=None, received_to=None) -> DataFrame:
    """Rows with ``received_from <= recebido_em < received_to`` (open bounds when None)."""
    cond = F.lit(True)
    if received_from is not None:
        cond = cond & (F.col("recebido_em") >= F.lit(str(received_from)).cast("timestamp"))
    if received_to is not None:
        cond = cond & (F.col("recebido_em") < F.lit(str(received_to)).cast("timestamp"))
    return notifications.where(cond)


class MunicipalTestStore:
    """Stored municipal test counts per notification day, partitioned by week.

    Days after ``as_of`` are stored too and left out on reading, so a later run
    with a later ``as_of`` has them.
    """

    def __init__(self, spark: SparkSession, root: str, start=ANALYSIS_START, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.start = start
        self.as_of = as_of
        self.store = GroupStore(spark, root, COUNT_STORE_SCHEMA, DAY_KEYS, "week_start")

    def merge_received(self, notifications: DataFrame, received_from=None, received_to=None) -> bool:
        """Merge notifications received in ``[received_from, received_to)``.

        The commit record keeps the bounds and the latest receipt time merged.
        Returns False when that batch was merged before.
        """
        batch = received_between(notifications, received_from, received_to)
        bid = batch_name("received", received_from, received_to)
        record = batch.agg(
            F.lit(bid).alias("batch_id"),
            F.lit(None if received_from is None else str(received_from)).alias("received_from"),
            F.lit(None if received_to is None else str(received_to)).alias("received_to"),
            F.max("recebido_em").alias("last_received"),
            F.count(F.lit(1)).alias("rows"),
        )
        rows = TT.kept_notifications(batch, self.start, None, True, TT.NOTIFICATION_FILE_PATTERN)
        days = TT._week_group_counts(rows.withColumn("dia", F.col("data")), K.test_type_two_way("tipoTeste"), ["dia"], True)
        return self.store.add_groups(bid, days.drop("dia"), [sum0(c).alias(c) for c in COUNT_COLUMNS], record)

    def merge_new(self, notifications: DataFrame, until=None) -> bool:
        """Merge what was received since the last merged bound, before ``until`` if given.

        The bounds of a batch are written down before it starts. A batch that
        was stopped is finished with its own bounds first, whatever has arrived since.
        """
        plans = f"{self.store.root}/_plans"
        stopped = [f"{plans}/{name}" for name in folder_names(self.spark, plans) if not self.store.committed(name)]
        if stopped:
            for plan in self.spark.read.schema(PLAN_SCHEMA).json(stopped).orderBy("received_to").collect():
                self.merge_received(notifications, plan.received_from, plan.received_to)
        start = self.merged_to()
        newest = received_between(notifications, start, until).agg(
            F.date_format(F.max("recebido_em") + F.expr("interval 1 microsecond"), BOUND_FORMAT)
        )
        end = until or newest.first()[0]
        if end is None:
            return False
        plan = self.spark.range(1).select(
            F.lit(start).cast("string").alias("received_from"), F.lit(str(end)).alias("received_to")
        )
        plan.coalesce(1).write.mode("overwrite").json(f"{plans}/{batch_name('received', start, end)}")
        return self.merge_received(notifications, start, end)

    def merged_to(self) -> str | None:
        """Upper bound of the receipt times merged so far; None before the first batch."""
        if not path_exists(self.spark, f"{self.store.root}/_commits"):
            return None
        bounds = self.spark.read.schema(PLAN_SCHEMA).json(f"{self.store.root}/_commits/*")
        return bounds.agg(F.max_by("received_to", F.col("received_to").cast("timestamp"))).first()[0]

    def last_received(self) -> DataFrame:
        """One row: the latest receipt time merged so far."""
        return self.store.commits().agg(F.max(F.col("last_received").cast("timestamp")).alias("last_received"))

    def table(self, registry: DataFrame) -> DataFrame:
        days = filters.date_range(self.store.read(), "_ultimo", self.start, self.as_of)
        return municipal_table_from_counts(days.groupBy(*COUNT_KEYS).agg(*combine_counts()), registry)


# ------------------------------------------------------- state evolution

DAY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("casos", T.LongType()),
        T.StructField("obitos", T.LongType()),
        T.StructField("casos_acumulado", T.LongType()),
        T.StructField("obitos_acumulado", T.LongType()),
        T.StructField("uf", T.StringType()),
    ]
)

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("ano_epi", T.IntegerType()),
        T.StructField("semana_epi", T.IntegerType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("populacao", T.LongType()),
        T.StructField("casos", T.LongType()),
        T.StructField("obitos", T.LongType()),
        T.StructField("casos_acumulado", T.LongType()),
        T.StructField("obitos_acumulado", T.LongType()),
        T.StructField("incidencia", T.DoubleType()),
        T.StructField("mortalidade", T.DoubleType()),
        T.StructField("incidencia_acumulado", T.DoubleType()),
        T.StructField("mortalidade_acumulado", T.DoubleType()),
        T.StructField("incidencia_variacao", T.DoubleType()),
        T.StructField("mortalidade_variacao", T.DoubleType()),
        T.StructField("uf", T.StringType()),
    ]
)


def day_summaries(state_daily: DataFrame) -> DataFrame:
    """Per state and day: rows, summed flows and largest stocks (enough to rebuild any week)."""
    rows = filters.leaf_rows(state_daily, "state", None).withColumnRenamed("state", "uf")
    return rows.groupBy("uf", "date").agg(
        F.count(F.lit(1)).alias("n"),
        sum0("newCases").alias("casos"),
        sum0("newDeaths").alias("obitos"),
        F.max("totalCases").alias("casos_acumulado"),
        F.max("deaths").alias("obitos_acumulado"),
    )


def weekly_from_days(days: DataFrame, population: DataFrame) -> DataFrame:
    """The weekly state evolution rebuilt from day summaries."""
    weekly = days.groupBy(week_start("date").alias("week_start"), "uf").agg(
        sum0("casos").alias("casos"),
        sum0("obitos").alias("obitos"),
        F.max("casos_acumulado").alias("casos_acumulado"),
        F.max("obitos_acumulado").alias("obitos_acumulado"),
    )
    weekly = E.with_previous_counts(weekly, ["uf"])
    joined = weekly.join(F.broadcast(state_population(population)), "uf", "left")
    out = E.with_rates_and_growth(joined).withColumns(week_key_columns("week_start"))
    return out.select(*WEEKLY_SCHEMA.names)


class StateEvolutionStore:
    """Stored day summaries and weekly state evolution, both partitioned by state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.days = GroupStore(spark, f"{root}/days", DAY_SCHEMA, ["uf", "date"], "uf")
        self.weekly = GroupStore(spark, f"{root}/weekly", WEEKLY_SCHEMA, ["uf", "week_start"], "uf")

    def revise(self, state_daily: DataFrame, population: DataFrame) -> bool:
        """Apply the feed as it is now, after finishing any batch that was stopped."""
        for batch_id in folder_names(self.spark, f"{self.root}/_changes"):
            self.apply(batch_id, state_daily, population)
        return self.apply(f"revision-{uuid.uuid4().hex}", state_daily, population)

    def apply(self, batch_id: str, state_daily: DataFrame, population: DataFrame) -> bool:
        """Apply daily rows that add or revise days; each day given replaces the stored day.

        Only states with a changed day are rewritten, and within them weeks
        from the first changed one on are recomputed (growth included).
        """
        if self.weekly.committed(batch_id):
            return False
        # The feed is summed up once. A stopped batch resumes from that copy and
        # from the changed states found before the stored days were rewritten.
        feed, changes = f"{self.root}/_feed/{batch_id}", f"{self.root}/_changes/{batch_id}"
        if not path_exists(self.spark, f"{changes}/_SUCCESS"):
            day_summaries(state_daily).write.mode("overwrite").parquet(feed)
        incoming, stored = self.spark.read.schema(DAY_SCHEMA).parquet(feed), self.days.read()
        if not path_exists(self.spark, f"{changes}/_SUCCESS"):
            changed = incoming.join(stored, [incoming[c].eqNullSafe(stored[c]) for c in DAY_SCHEMA.names], "left_anti")
            changed.groupBy("uf").agg(F.min(week_start("date")).alias("_from")).write.mode("overwrite").parquet(changes)
        # One row per state: bounded, broadcast.
        first = F.broadcast(self.spark.read.parquet(changes))
        new_days = incoming.join(first.select("uf"), "uf", "left_semi")
        self.days.replace_groups(batch_id, new_days)
        days = self.days.read_partitions_of(first)
        rebuilt = weekly_from_days(days, population).join(first, "uf").where(F.col("week_start") >= F.col("_from"))
        return self.weekly.replace_groups(batch_id, rebuilt.drop("_from"))

    def table(self) -> DataFrame:
        return self.weekly.read()
