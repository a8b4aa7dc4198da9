"""Grouped aggregations. All are hash aggregations with map-side partial
aggregation, so a hot key (one capital, one state) is combined inside each
task before the shuffle and never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions import classify as K
from sentinela.functions.numeric import ratio_or_null, sum0

COUNT_COLUMNS = [
    "testes_total",
    "testes_negativos",
    "testes_positivos",
    "testes_inconclusivos",
    "casos_confirmados",
]


def outcome_count_columns(result: str = "resultadoTeste", classification: str | None = "classificacaoFinal") -> list[Column]:
    """Count of rows, of each exact outcome and (optionally) of confirmed cases."""
    r = F.col(result)
    cols = [
        F.count(F.lit(1)).alias("testes_total"),
        F.count_if(r == K.NEGATIVE).alias("testes_negativos"),
        F.count_if(r == K.POSITIVE).alias("testes_positivos"),
        F.count_if(r == K.INCONCLUSIVE).alias("testes_inconclusivos"),
    ]
    if classification is not None:
        cols.append(F.count_if(K.is_confirmed(result, classification)).alias("casos_confirmados"))
    return cols


def with_resulted_and_positivity(df: DataFrame, rate_name: str = "testes_taxa_positivo") -> DataFrame:
    """Add ``testes_com_resultado`` (positives + negatives + inconclusives) and positivity."""
    resulted = F.col("testes_positivos") + F.col("testes_negativos") + F.col("testes_inconclusivos")
    return df.withColumn("testes_com_resultado", resulted).withColumn(
        rate_name, ratio_or_null("testes_positivos", "testes_com_resultado")
    )


def sum_counts(columns, extra: list[Column] | None = None) -> list[Column]:
    """``sum0`` of each named count column under its own name."""
    return [sum0(c).alias(c) for c in columns] + list(extra or [])


def sum_by_prefix(df: DataFrame, prefix: str, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Sum every column whose name starts with ``prefix``, plus ``extra`` aggregates."""
    cols = [c for c in df.columns if c.startswith(prefix) and c not in keys]
    return df.groupBy(*keys).agg(*sum_counts(cols, extra))


def flow_and_stock(flows: dict[str, str], stocks: dict[str, str]) -> list[Column]:
    """Per period: flows are summed (0 when empty), stocks take their maximum."""
    return [sum0(src).alias(name) for name, src in flows.items()] + [
        F.max(src).alias(name) for name, src in stocks.items()
    ]


def dense_class_counts(
    df: DataFrame, keys: list[str], class_col: str, levels: list[str], count_name: str = "n"
) -> DataFrame:
    """For each observed key group, one row per class level with its count, zeros included.

    One pass: a conditional count per level in the aggregate, then ``stack``.
    """
    aggs = [F.count_if(F.col(class_col) == lvl).alias(f"_n{i}") for i, lvl in enumerate(levels)]
    wide = df.groupBy(*keys).agg(*aggs)
    stack_args = ", ".join(f"'{lvl}', _n{i}" for i, lvl in enumerate(levels))
    return wide.selectExpr(*keys, f"stack({len(levels)}, {stack_args}) as ({class_col}, {count_name})")
