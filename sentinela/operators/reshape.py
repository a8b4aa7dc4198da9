"""Long-form reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unpivot(df: DataFrame, ids: list[str], values: dict[str, str], name: str, value_name: str) -> DataFrame:
    """One row per id and value column; ``values`` maps label -> source column."""
    renamed = df.select(*ids, *[df[src].alias(label) for label, src in values.items()])
    return renamed.unpivot(ids, list(values.keys()), name, value_name)
