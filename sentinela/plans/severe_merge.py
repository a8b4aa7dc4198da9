"""Weekly severe-case tables that take in new and revised cases without a full build.

Cases are revised for months: a diagnosis or an outcome arrives later. So the
store keeps the few columns of each case that the tables need, and the number of
cases per notification day with those columns. A delivery withdraws what its
cases added before and adds what they are now. The weekly tables come from the
daily numbers alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.config import ANALYSIS_START
from sentinela.functions.calendar import parse_day_first_date, week_start
from sentinela.operators import filters
from sentinela.plans import severe as S
from sentinela.sources.store import GroupStore

CASE_FIELDS = [
    T.StructField("SG_UF_NOT", T.StringType()),
    T.StructField("DT_NOTIFIC", T.DateType()),
    T.StructField("CLASSI_FIN", T.IntegerType()),
    T.StructField("HOSPITAL", T.IntegerType()),
    T.StructField("CO_UNI_NOT", T.StringType()),
    T.StructField("UTI", T.IntegerType()),
]
KEYS = [field.name for field in CASE_FIELDS]
CASES_SCHEMA = T.StructType([T.StructField("caso_id", T.LongType()), *CASE_FIELDS, T.StructField("faixa", T.LongType())])
DAYS_SCHEMA = T.StructType([*CASE_FIELDS, T.StructField("_n", T.LongType()), T.StructField("week_start", T.DateType())])
# Case numbers that share a partition. They are given in order, so a delivery touches the latest ones mostly.
IDS_PER_PARTITION = 1_000_000


class SevereWeeks:
    """Severe cases below ``root``: the latest rows of every case, and their number per day."""

    def __init__(self, spark: SparkSession, root: str, start=ANALYSIS_START):
        self.start = start
        self.cases = GroupStore(spark, f"{root}/cases", CASES_SCHEMA, ["caso_id"], "faixa")
        self.days = GroupStore(spark, f"{root}/days", DAYS_SCHEMA, [*KEYS, "week_start"], "week_start")

    def take_in(self, delivery_id: str, severe: DataFrame) -> None:
        """Replace all earlier rows of the cases in a delivery; copies within it all count.

        A delivery that was taken in before is skipped, and one that was stopped is
        finished: the daily numbers change first, while the cases still are as before.
        """
        rows = severe.withColumn("DT_NOTIFIC", parse_day_first_date("DT_NOTIFIC"))
        rows = rows.withColumn("faixa", F.floor(F.col("caso_id") / IDS_PER_PARTITION)).select(
            *[F.col(field.name).cast(field.dataType).alias(field.name) for field in CASES_SCHEMA.fields]
        )
        if not self.days.committed(delivery_id):
            before = self.cases.read_partitions_of(rows).join(rows.select("caso_id").distinct(), "caso_id", "left_semi")
            both = rows.withColumn("_n", F.lit(1).cast("bigint")).unionByName(before.withColumn("_n", F.lit(-1).cast("bigint")))
            counted = filters.date_range(both, "DT_NOTIFIC", self.start).withColumn("week_start", week_start("DT_NOTIFIC"))
            change = counted.groupBy(*self.days.keys).agg(F.sum("_n").alias("_n")).where("_n != 0")
            self.days.add_groups(delivery_id, change, [F.sum("_n").alias("_n")])
        self.cases.replace_groups(delivery_id, rows)

    def _counts(self) -> DataFrame:
        return self.days.read().where("_n != 0")

    def by_diagnosis(self) -> DataFrame:
        return S.severe_by_diagnosis(self._counts(), weight="_n")

    def by_management(self, facilities: DataFrame, legal_natures: DataFrame, uf: str = "RJ") -> DataFrame:
        return S.management_of_counts(self._counts(), facilities, legal_natures, uf)


def severe_weeks_merge(
    spark: SparkSession,
    deliveries: dict[str, DataFrame],
    facilities: DataFrame,
    legal_natures: DataFrame,
    out_dir: str,
    uf: str = "RJ",
) -> DataFrame:
    """Take in deliveries of severe cases, by name and in order, and publish both weekly tables.

    ``semana_diagnostico`` and ``semana_gestao`` (of state ``uf``) in ``out_dir`` are
    rewritten from the stored daily numbers. Returns the first of them.
    """
    weeks = SevereWeeks(spark, f"{out_dir}/store")
    for name, severe in deliveries.items():
        weeks.take_in(name, severe)
    weeks.by_diagnosis().write.mode("overwrite").parquet(f"{out_dir}/semana_diagnostico")
    weeks.by_management(facilities, legal_natures, uf).write.mode("overwrite").parquet(f"{out_dir}/semana_gestao")
    return spark.read.parquet(f"{out_dir}/semana_diagnostico")
