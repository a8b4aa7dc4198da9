"""Row-multiset comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return float(f"{v:.10g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return float(f"{float(v):.10g}")
    return v


def rows_counter(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def assert_same_rows(spark_df, ref_columns, ref_rows, show: int = 5):
    assert list(spark_df.columns) == list(ref_columns), (spark_df.columns, ref_columns)
    got = rows_counter(spark_df.collect())
    want = rows_counter(ref_rows)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\nonly in Spark: {extra}\nonly in reference: {missing}"
        )
