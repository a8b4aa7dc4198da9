"""Building blocks on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentinela.functions import classify as K
from sentinela.operators import filters
from sentinela.operators.aggregates import sum_by_prefix
from sentinela.operators.windows import attach_group_extent, with_position, with_share

D = dt.date


def test_sum_by_prefix_adds_every_prefixed_column(spark):
    df = spark.createDataFrame(
        [("SP", 1, 2, None, 0.5), ("SP", 3, None, 4, 0.7), ("RJ", None, None, None, 0.1)],
        "uf string, testes_a bigint, testes_b bigint, testes_c bigint, taxa double",
    )
    got = {r.uf: r for r in sum_by_prefix(df, "testes_", ["uf"], [F.count(F.lit(1)).alias("linhas")]).collect()}
    assert (got["SP"].testes_a, got["SP"].testes_b, got["SP"].testes_c, got["SP"].linhas) == (4, 2, 4, 2)
    assert (got["RJ"].testes_a, got["RJ"].testes_b) == (0, 0)
    assert "taxa" not in got["SP"].asDict()


def test_levels_and_positions(spark):
    df = spark.createDataFrame([("estável",), ("outro",), (None,)], "x string")
    kept = [r[0] for r in df.select(K.restrict_to_levels("x", K.TREND_LEVELS)).collect()]
    assert kept == ["estável", None, None]
    filled = [r[0] for r in df.select(K.restrict_to_levels("x", ["estável", "Indefinido"], fill="Indefinido")).collect()]
    assert filled == ["estável", None, "Indefinido"]
    pos = [r[0] for r in df.select(K.level_position("x", K.TREND_LEVELS)).collect()]
    assert pos == [3, None, None]


def test_series_position_and_share(spark):
    df = spark.createDataFrame(
        [("a", D(2020, 3, 2), 1), ("a", D(2020, 3, 1), 3), ("a", None, 0), ("b", D(2020, 3, 1), 5)],
        "k string, d date, n bigint",
    )
    pos = {(r.k, r.d): r.posicao for r in with_position(df, ["k"], "d").collect()}
    assert pos == {("a", D(2020, 3, 1)): 1, ("a", D(2020, 3, 2)): 2, ("a", None): 3, ("b", D(2020, 3, 1)): 1}
    share = {(r.k, r.d): r.prop for r in with_share(df, "n", ["k"]).collect()}
    assert share[("a", D(2020, 3, 1))] == 0.75 and share[("b", D(2020, 3, 1))] == 1.0


def test_group_extent_and_week_filters(spark):
    df = spark.createDataFrame(
        [(D(2020, 3, 1), D(2020, 3, 2)), (D(2020, 3, 1), D(2020, 3, 7)), (D(2020, 3, 1), D(2020, 3, 7)), (D(2020, 3, 8), D(2020, 3, 14))],
        "week_start date, d date",
    )
    ext = attach_group_extent(
        df, ["week_start"], "d", {"first": F.min("d"), "last": F.max("d"), "days": F.count_distinct("d")}
    )
    got = {(r.week_start, r.d): (r.first, r.last, r.days) for r in ext.collect()}
    assert got[(D(2020, 3, 1), D(2020, 3, 2))] == (D(2020, 3, 2), D(2020, 3, 7), 2)
    assert ext.count() == df.count()
    # Rows of a null group get that group's extent, as a window would give them.
    nulls = df.unionByName(spark.createDataFrame([(None, D(2020, 4, 1)), (None, D(2020, 4, 3))], "week_start date, d date"))
    ext_nulls = attach_group_extent(nulls, ["week_start"], "d", {"last": F.max("d")})
    assert sorted(r.last for r in ext_nulls.where(F.col("week_start").isNull()).collect()) == [D(2020, 4, 3), D(2020, 4, 3)]
    # Saturday 2020-03-07 and 2020-03-14 close their weeks.
    closed = filters.closed_weeks(ext, "last").select("week_start").distinct().collect()
    assert sorted(r[0] for r in closed) == [D(2020, 3, 1), D(2020, 3, 8)]
    # The first week is the warm-up week; a week ending after as_of is dropped too.
    warm = filters.warmup_and_future_weeks(ext, "last", D(2020, 3, 1), D(2020, 3, 14))
    assert sorted({r.week_start for r in warm.collect()}) == [D(2020, 3, 8)]
    assert filters.warmup_and_future_weeks(ext, "last", D(2020, 3, 1), D(2020, 3, 13)).count() == 0
    weeks = spark.createDataFrame([(D(2021, 12, 26) - dt.timedelta(days=7 * i),) for i in range(6)], "week_start date")
    stride = sorted(r[0] for r in filters.week_stride(weeks, D(2021, 11, 21), D(2021, 12, 26)).collect())
    assert stride == [D(2021, 11, 28), D(2021, 12, 12), D(2021, 12, 26)]
    two = sorted(r[0] for r in filters.last_two_weeks(weeks, D(2021, 12, 26)).collect())
    assert two == [D(2021, 12, 19), D(2021, 12, 26)]
    sel = spark.createDataFrame([("SP",), (None,)], "uf string")
    assert filters.optional_key(sel, "uf", "Todos").count() == 2
    assert filters.optional_key(sel, "uf", "SP").count() == 1
