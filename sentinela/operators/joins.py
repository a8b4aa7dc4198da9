"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_column_max(df: DataFrame, col: str, name: str) -> DataFrame:
    """Attach the largest value of ``col`` over the whole table to every row.

    The distinct values of ``col`` (days or weeks: bounded by the calendar)
    get their maximum from a window over that small table, which is then
    broadcast and joined back on ``col`` itself (null-safe), so no fact row
    moves and nothing passes through the driver.
    """
    values = df.select(F.col(col).alias("_v")).distinct()
    values = values.withColumn(name, F.max("_v").over(Window.partitionBy()))
    values = F.broadcast(values)
    return df.join(values, df[col].eqNullSafe(values["_v"]), "inner").drop("_v")
