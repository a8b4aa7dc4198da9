"""Window operators on aggregated rows (entity by period).

Windows here are partitioned by an entity (state, municipality, size class)
and ordered by period; they never run over raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numeric import growth, ratio


def with_trailing_mean(df: DataFrame, entity: list[str], order: str, measures: dict[str, str], rows: int = 7) -> DataFrame:
    """Mean over this and the ``rows - 1`` previous rows; null while fewer rows exist."""
    w = Window.partitionBy(*entity).orderBy(order).rowsBetween(-(rows - 1), 0)
    n = F.count(F.lit(1)).over(w)
    return df.withColumns({name: F.when(n == rows, F.avg(src).over(w)) for name, src in measures.items()})


def with_share(df: DataFrame, count_col: str, group: list[str], name: str = "prop") -> DataFrame:
    """Each row's share of its group's total."""
    w = Window.partitionBy(*group)
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def with_relative_to_peak(df: DataFrame, entity: list[str], measures: dict[str, str]) -> DataFrame:
    """Value over the entity's largest non-null value (x/0 is signed Inf, 0/0 null)."""
    w = Window.partitionBy(*entity)
    return df.withColumns({name: ratio(F.col(src), F.max(src).over(w)) for name, src in measures.items()})


def rank_by_latest_value(
    df: DataFrame,
    entity: str,
    period: str,
    value: str,
    name: str,
    descending_ties: bool = False,
) -> DataFrame:
    """Rank entities ascending by the value of each one's latest period with a value.

    Ties go by entity name (ascending, or descending when asked); entities
    without any value rank last. Every row of an entity carries its rank.
    The latest value comes from a window per entity, and the ranking is a
    ``dense_rank`` over the rows, so the table is read once (ranking one row
    per entity and joining back would read it twice). ``df`` must therefore
    be aggregated rows (entity by period, e.g. states by weeks), whose number
    is bounded by the calendar and the entities, never raw facts.
    """
    latest = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(period))).over(Window.partitionBy(entity))
    tie = F.col(entity).desc() if descending_ties else F.col(entity).asc()
    ranked = df.withColumn("_latest", latest)
    order = Window.orderBy(F.col("_latest").asc_nulls_last(), tie)
    return ranked.withColumn(name, F.dense_rank().over(order).cast("int")).drop("_latest")


def attach_group_extent(df: DataFrame, group: list[str], date_col: str, aggs: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates (first or last observed day, distinct days) to rows.

    The aggregate has one row per group and is joined back on the group keys,
    null-safe, so rows of a null group get that group's values as a window
    would give them. The rows themselves are never gathered by group: a group
    holding a large share of them stays spread over its tasks. The join is
    left to the planner, which broadcasts the aggregate only below its size
    threshold (periods such as weeks always are).
    """
    ext = df.groupBy(*group).agg(*[c.alias(n) for n, c in aggs.items()])
    ext = ext.select(*[F.col(g).alias(f"_g_{g}") for g in group], *aggs.keys())
    cond = [df[g].eqNullSafe(ext[f"_g_{g}"]) for g in group]
    return df.join(ext, cond, "left").drop(*[f"_g_{g}" for g in group])


def with_position(df: DataFrame, entity: list[str], order: str, name: str = "posicao") -> DataFrame:
    """1-based position of each row in its series ordered by ``order`` (nulls last).

    Row order is not kept by distributed tables, so a sorted series carries
    its order as a column.
    """
    w = Window.partitionBy(*entity).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w).cast("int"))
