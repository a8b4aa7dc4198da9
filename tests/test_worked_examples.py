"""Hand-derived answers on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions import calendar as C
from sentinela.functions import classify as K
from sentinela.functions import numeric as N
from sentinela.functions import text as X
from sentinela.operators.aggregates import dense_class_counts
from sentinela.operators.windows import rank_by_latest_value, with_relative_to_peak, with_trailing_mean
from sentinela.plans import evolution as E
from sentinela.plans import testing as TT

D = dt.date


def test_epi_calendar(spark):
    cases = [
        (D(2014, 12, 28), D(2014, 12, 28), 2014, 53),
        (D(2019, 12, 29), D(2019, 12, 29), 2020, 1),
        (D(2020, 3, 1), D(2020, 3, 1), 2020, 10),
        (D(2021, 1, 3), D(2021, 1, 3), 2021, 1),
        (D(2021, 3, 7), D(2021, 3, 7), 2021, 10),
        (D(2021, 1, 2), D(2020, 12, 27), 2020, 53),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d date")
    got = df.select("d", *[v.alias(k) for k, v in C.epi_week_columns("d").items()]).collect()
    assert sorted(tuple(r) for r in got) == sorted(cases)


def test_epi_calendar_agrees_with_independent_rule(spark):
    """Every day of 2000-2040 against a plain-Python epidemiological calendar."""
    df = spark.range(0, 41 * 366).select(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", *[v.alias(k) for k, v in C.epi_week_columns("d").items()]).collect()

    def reference(d):
        start = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        wed = start + dt.timedelta(days=3)
        jan1 = dt.date(wed.year, 1, 1)
        first_sunday = jan1 - dt.timedelta(days=(jan1.weekday() + 1) % 7)
        if (jan1 - first_sunday).days > 3:
            first_sunday += dt.timedelta(days=7)
        return start, wed.year, (start - first_sunday).days // 7 + 1

    for r in rows:
        assert (r.week_start, r.ano_epi, r.semana_epi) == reference(r.d), r


def test_date_parsing(spark):
    # Made-up raw texts: ISO date, ISO timestamp, day-first, impossible day, junk, null.
    df = spark.createDataFrame(
        [("2021-06-08",), ("2021-06-08T21:33:00.000Z",), ("08/06/2021",), ("2021-02-31",), ("2021",), (None,)], "x string"
    )
    got = [r[0] for r in df.select(C.parse_iso_date("x")).collect()]
    assert got == [D(2021, 6, 8), D(2021, 6, 8), None, None, None, None]
    dmy = spark.createDataFrame([("08/06/2021",), ("31/02/2020",), ("2020-03-05",), ("8/6/2021",), (None,)], "x string")
    assert [r[0] for r in dmy.select(C.parse_day_first_date("x")).collect()] == [D(2021, 6, 8), None, None, None, None]


def test_date_shapes_match_full_pattern(spark):
    # Made-up odd texts: signs, spaces, line breaks, non-ASCII digits, short and long forms.
    texts = [
        "2021-06-08", "2021-06-08T", "2021-06-08Tx", "2021-06-08T24:00", "2021-06-08T9:00", "2021-06-08T10:60", "2021-06-08T10",
        "2021-06-08T21:33:59Z", "2021-06-08T21:33:00.000Z", "2021-06-08T21:33:00-03:00", "2021-06-08T21:33:60Z", "2021-06-08T10:00", "2021-06-08T10:00\nx", "2021-06-08\n",
        "2021-06-08 10:00", " 2021-06-08", "+021-06-08", "2021-6-08", "2021-06-8", "20210608",
        "2021-13-01", "2021-02-29", "2020-02-29", "2021-06-08t10", "٢٠٢١-06-08", "2021/06/08", "",
        "08/06/2021", "8/06/2021", "08/06/2021 ", "08/06/2021\n", "29/02/2021", "29/02/2020", "08-06-2021",
    ]

    def is_time(text):
        try:
            return bool(dt.time.fromisoformat(text))
        except ValueError:
            return False

    def expected_iso(t):
        day, mark, time = t.partition("T")
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
            return None
        if mark and not (re.match("[0-9]{2}:", time) and is_time(time)):
            return None
        try:
            return D.fromisoformat(t[:10])
        except ValueError:
            return None

    def expected_dmy(t):
        if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t):
            return None
        try:
            return D(int(t[6:10]), int(t[3:5]), int(t[0:2]))
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = df.select("i", C.parse_iso_date("x").alias("iso"), C.parse_day_first_date("x").alias("dmy")).orderBy("i").collect()
    assert [r.iso for r in got] == [expected_iso(t) for t in texts]
    assert [r.dmy for r in got] == [expected_dmy(t) for t in texts]


def test_ratio_rules(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0), (1.0, None)], "a double, b double")
    got = [r[0] for r in df.select(N.ratio("a", "b")).collect()]
    assert got[:2] == [math.inf, -math.inf]
    assert got[2] is None and got[3] == 1.5 and got[4] is None and got[5] is None


def test_growth_and_trend(spark):
    # One state, population 100,000; week 14 missing.
    weeks = [(10, 0), (11, 0), (12, 100), (13, 115), (15, 230), (16, 115), (17, 92)]
    base = D(2020, 3, 1)
    rows = [(base + dt.timedelta(weeks=w - 10), "PB", c) for w, c in weeks]
    daily = spark.createDataFrame(
        [(d, "PB", c, 0, c, 0) for d, _, c in rows], "date date, state string, newCases bigint, newDeaths bigint, totalCases bigint, deaths bigint"
    )
    pop = spark.createDataFrame([("2500001", "PB", "Nordeste", 100000)], "ibge string, state string, region string, pop2019 bigint")
    weekly = E.evolution_state_week(daily, pop)
    trend = E.evolution_trend(weekly, D(2020, 1, 1), D(2021, 1, 1)).orderBy("week_start").collect()
    g = [r.incidencia_variacao for r in trend]
    assert g[0] is None and g[1] is None and g[2] == math.inf
    assert g[3] == pytest.approx(0.15) and g[4] == pytest.approx(1.0) and g[5] == pytest.approx(-0.5) and g[6] == pytest.approx(-0.2)
    assert [r.incidencia_variacao_fct for r in trend] == [
        K.TREND_STABLE, K.TREND_STABLE, K.TREND_STRONG_RISE, K.TREND_RISE, K.TREND_STRONG_RISE, K.TREND_STRONG_FALL, K.TREND_FALL,
    ]
    assert trend[2].incidencia_variacao_lim == 3.0


def test_testing_example(spark):
    # Made-up notifications for two municipalities of one state.
    rows = [
        ("2020-02-29", "2500001", "RT-PCR", "Positivo", None, None),
        ("2020-03-07", "2500001", "RT-PCR", "Positivo", None, None),
        ("2020-03-08", "2500001", "RT-PCR", "Positivo", None, "Confirmado Laboratorial"),
        ("2020-03-09", "2500001", "RT-PCR", "Negativo", "Cura", None),
        ("2020-03-10", "2500001", "RT-PCR", "Inconclusivo ou Indeterminado", None, None),
        ("2020-03-11", "2500001", "RT-PCR", None, None, "Confirmado Clínico"),
        ("2020-03-11", "2500001", "RT-PCR", "Positivo", "Cancelado", None),
        ("2020-03-12", "2500001", "TESTE RÁPIDO - ANTICORPO", "Positivo", None, None),
        ("2020-03-12", "2500001", "ELISA", "Negativo", None, None),
        ("2020-03-13", "2500001", None, None, None, None),
        ("2020-03-14", "9999999", "RT-PCR", "Positivo", None, None),
        ("2020-03-16", "2500001", "RT-PCR", "Negativo", None, None),
        ("2020-04-01", "2500001", "RT-PCR", "Positivo", None, None),
    ]
    notif = spark.createDataFrame(
        [("dados-pb-1.csv", *r) for r in rows],
        "arquivo string, dataNotificacao string, municipioIBGE string, tipoTeste string, resultadoTeste string, evolucaoCaso string, classificacaoFinal string",
    )
    uf = T.StructType([T.StructField("sigla", T.StringType())])
    meso = T.StructType([T.StructField("UF", uf)])
    micro = T.StructType([T.StructField("mesorregiao", meso)])
    reg_schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("nome", T.StringType()), T.StructField("microrregiao", micro)])
    registry = spark.createDataFrame([(2500001, "A", ((("PB",),),)), (2500002, "B", ((("PB",),),))], reg_schema)
    muni = TT.tests_municipality_week(notif, registry, D(2020, 3, 1), D(2020, 3, 31))
    assert muni.count() == 6
    state = TT.tests_state_week(muni, D(2020, 3, 1), D(2020, 3, 31)).collect()
    assert {r.week_start for r in state} == {D(2020, 3, 8)}
    by_type = {r.tipo_teste: r for r in state}
    pcr = by_type["RT-PCR"]
    assert (pcr.testes_total, pcr.testes_positivos, pcr.testes_negativos, pcr.testes_inconclusivos, pcr.casos_confirmados) == (4, 1, 1, 1, 2)
    assert pcr.testes_taxa_positivo == pytest.approx(1 / 3) and pcr.ultimo_dia_semana == D(2020, 3, 14)
    rapid = by_type[K.RAPID]
    assert (rapid.testes_total, rapid.testes_com_resultado, rapid.testes_taxa_positivo) == (2, 2, 0.5)
    assert by_type[None].testes_taxa_positivo is None and by_type[None].testes_total == 1
    kpis = TT.tests_kpis(TT.tests_week_type(TT.tests_state_week(muni, D(2020, 3, 1), D(2020, 3, 31)), "Todos", D(2020, 3, 1), D(2020, 3, 31))).collect()[0]
    assert (kpis.notificacoes, kpis.testes_tipados, kpis.casos_confirmados) == (7, 6, 3)
    assert (kpis.pcr_share_faixa, kpis.pcr_pendente_faixa, kpis.pcr_positividade_faixa) == ("success", "danger", "danger")
    txt = TT.tests_kpis_formatted(spark.createDataFrame([kpis])).collect()[0]
    assert (txt.pcr_share_txt, txt.pcr_pendente_txt, txt.pcr_positividade_txt) == ("67%", "25%", "33%")


def test_small_cases(spark):
    # Flows and stocks of one period: flows 10, -2, null; stocks 10, 8, null.
    df = spark.createDataFrame([(10, 10), (-2, 8), (None, None)], "f bigint, s bigint")
    r = df.agg(N.sum0("f"), F.max("s"), N.strict_sum("f")).collect()[0]
    assert tuple(r) == (8, 10, None)
    # Trailing mean of 1..8.
    s = spark.createDataFrame([("a", i, float(i)) for i in range(1, 9)], "k string, i int, x double")
    got = [r.m for r in with_trailing_mean(s, ["k"], "i", {"m": "x"}).orderBy("i").collect()]
    assert got == [None] * 6 + [4.0, 5.0]
    # Size classes.
    p = spark.createDataFrame([(9999,), (10000,), (20000,), (100000,), (None,)], "p bigint")
    assert [r[0] for r in p.select(K.size_class("p")).collect()] == K.SIZE_LEVELS + [None]
    # Clamp keeps null and bounds infinity.
    c = spark.createDataFrame([(-2.0,), (0.3,), (math.inf,), (None,)], "x double")
    assert [r[0] for r in c.select(N.clamp("x", -1, 1)).collect()] == [-1.0, 0.3, 1.0, None]
    # Ties to even.
    h = spark.createDataFrame([(2.5,), (12.5,), (0.575,)], "x double")
    assert [r[0] for r in h.select(N.round_half_even("x", 0)).collect()][:2] == [2.0, 12.0]
    # Diagnosis classes and management.
    d = spark.createDataFrame([(5,), (4,), (None,)], "c int")
    assert [r[0] for r in d.select(K.diagnosis_class("c")).collect()] == [K.DIAGNOSIS_COVID, K.DIAGNOSIS_OTHER, K.DIAGNOSIS_UNSPECIFIED]
    m = spark.createDataFrame([("MUNICIPIO",), ("MUNICIPIO ",), ("Municipio",), (None,)], "x string")
    assert [r[0] for r in m.select(K.management("x")).collect()] == [K.PUBLIC, K.PRIVATE, K.PRIVATE, K.PRIVATE]


def test_dense_counts_and_peak_and_rank(spark):
    rows = spark.createDataFrame([("PB", 1, K.DIAGNOSIS_COVID), ("PB", 1, K.DIAGNOSIS_COVID)], "uf string, w int, c string")
    got = {r.c: r.n for r in dense_class_counts(rows, ["uf", "w"], "c", K.DIAGNOSIS_LEVELS).collect()}
    assert got == {K.DIAGNOSIS_COVID: 2, K.DIAGNOSIS_OTHER: 0, K.DIAGNOSIS_UNSPECIFIED: 0}
    peak = spark.createDataFrame([("PB", 2, 4.0), ("PB", 3, 2.0)], "uf string, w int, x double")
    assert sorted(r.rel for r in with_relative_to_peak(peak, ["uf"], {"rel": "x"}).collect()) == [0.5, 1.0]
    latest = spark.createDataFrame([("AC", 1, 0.2), ("BA", 1, 0.2), ("CE", 1, 0.1), ("DF", 1, None)], "uf string, w int, v double")
    asc = {r.uf: r.pos for r in rank_by_latest_value(latest, "uf", "w", "v", "pos").collect()}
    assert asc == {"CE": 1, "AC": 2, "BA": 3, "DF": 4}
    desc = {r.uf: r.pos for r in rank_by_latest_value(latest, "uf", "w", "v", "pos", descending_ties=True).collect()}
    assert desc == {"CE": 1, "BA": 2, "AC": 3, "DF": 4}


def test_report_text(spark):
    df = spark.createDataFrame([(1234567, 0.667, 1.5, math.inf, None)], "n bigint, r double, x double, g double, z double")
    r = df.select(
        X.thousands("n"), X.percent_text("r"), X.compact_number("x", 2), X.signed_percent_label("g", 1),
        X.compact_number(F.lit(2.0), 2), X.compact_number("z", 1), X.compact_number(F.lit(10.0), 1),
    ).collect()[0]
    assert tuple(r) == ("1.234.567", "67%", "1.5", "+Inf%", "2", None, "10")


def test_validation_reasons_on_odd_codes(spark):
    from sentinela.plans import quality as Q

    # Made-up notification rows: clean, bad date, out of range, and odd municipality codes.
    rows = [
        (1, "2021-05-02", "3550308", None),
        (2, "02/05/2021", "3550308", "bad_date"),
        (3, "2019-12-31", "3550308", "date_out_of_range"),
        (4, "2021-05-02", "3550308\n", "bad_municipality"),
        (5, "2021-05-02", "355030", "bad_municipality"),
        (6, "2021-05-02", " 3550308", "bad_municipality"),
        (7, "2021-05-02", None, "bad_municipality"),
        (8, None, None, "bad_date"),
    ]
    df = spark.createDataFrame(rows, "notificacao_id long, dataNotificacao string, municipioIBGE string, want string")
    got = Q.with_reason(df).orderBy("notificacao_id").collect()
    assert [r.reason for r in got] == [r.want for r in got]


def test_rank_uses_latest_period_with_a_value(spark):
    # Made-up series: PB's latest week has no value, so its week 2 value (0.1) ranks it;
    # a null state is an entity of its own.
    rows = [
        ("PB", 1, 0.9), ("PB", 2, 0.1), ("PB", 3, None),
        ("RN", 1, 0.05), ("RN", 3, 0.5),
        (None, 2, 0.3), (None, 3, 0.2),
        ("SE", 1, None),
    ]
    df = spark.createDataFrame(rows, "uf string, w int, v double")
    got = rank_by_latest_value(df, "uf", "w", "v", "pos").collect()
    assert len(got) == len(rows)
    ranks = {}
    for r in got:
        ranks.setdefault(r.uf, set()).add(r.pos)
    assert ranks == {"PB": {1}, None: {2}, "RN": {3}, "SE": {4}}
