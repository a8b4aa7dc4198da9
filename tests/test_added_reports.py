"""Age bands, outcomes and extracts agree with the tables they refine; text survives a written file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentinela.operators.aggregates import COUNT_COLUMNS
from sentinela.plans import comparison, jobs
from sentinela.sources import sinks
from tests.compare import assert_same_rows


def test_age_bands_add_up_to_the_state_table(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        sums = [F.sum(c).alias(c) for c in COUNT_COLUMNS]
        bands = jobs.tests_age_band_week(spark, tables)
        states = jobs.tests_state_week(spark, tables).groupBy("week_start", "tipo_teste").agg(*sums)
        found = bands.groupBy("week_start", "tipo_teste").agg(*sums)
        assert_same_rows(found, states.columns, states.collect())
        names = {r[0] for r in bands.select("faixa_etaria").distinct().collect()}
        assert names <= {None, "80+", *(f"{n}-{n + 9}" for n in range(0, 80, 10))} and "30-39" in names


def test_outcomes_count_the_cases_of_the_dense_table(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        dense = jobs.severe_dense_counts(spark, tables).where("n > 0").select("SG_UF_NOT", "week_start", "CLASSI_FIN", F.col("n").alias("casos"))
        found = jobs.severe_outcome_week(spark, tables)
        assert_same_rows(found.select(*dense.columns), dense.columns, dense.collect())
        assert found.where("obitos_internados > internados_com_desfecho or obitos > casos").count() == 0


def test_municipal_extract_has_one_state(spark, sf001, tmp_path):
    full = jobs.tests_municipality_week(spark, sf001)
    got = jobs.tests_municipality_export(spark, sf001, uf="SP", out_dir=str(tmp_path))
    expected = full.where("uf = 'SP' and week_start >= '2020-03-15' and week_start <= '2022-01-16'")
    assert_same_rows(got, expected.columns, expected.collect())


@pytest.mark.parametrize("sep,comma", [(",", False), (";", True)])
def test_text_and_small_numbers_come_back_unchanged(spark, tmp_path, sep, comma):
    texts = ["NA", "\\NA", "a\nb\r\nc", 'say "x"; y, z', "back\\slash\\n", None, " lead", "é"]
    numbers = [-8.13e-4, 1.5e-9, 2.0e7, 1.23456789012e9, -0.5, None, 1e-5, 3.0]
    rows = [(n, text, number, dt.date(2021, 1, 1)) for n, (text, number) in enumerate(zip(texts, numbers))]
    df = spark.createDataFrame(rows, "n int, text string, number double, day date")
    back = sinks.write_and_reload(spark, df, str(tmp_path / "t.csv"), sep=sep, decimal_comma=comma)
    assert sorted(map(tuple, back.collect())) == rows
    assert not spark.read.text(str(tmp_path / "t.csv")).where(F.col("value").rlike(r"\dE")).count()


def test_copies_with_other_numbers_count_once(spark):
    # Made-up feeds in which a second copy differs from the first.
    day = dt.date(2021, 3, 3)
    state = spark.createDataFrame([(day, "SP", 5), (day, "SP", 7), (day, "RJ", 1)], "date date, state string, newCases bigint")
    city = spark.createDataFrame([(day, "SP", "1", 4), (day, "SP", "1", None)], "date date, state string, ibgeID string, newCases bigint")
    place = spark.createDataFrame([], "date date, state string, city_ibge_code string, place_type string, new_confirmed bigint")
    columns = "notificacao_id bigint, arquivo string, dataNotificacao string, municipioIBGE string, evolucaoCaso string, resultadoTeste string, classificacaoFinal string"
    row = (1, "dados-sp-1.csv", "2021-03-03", "9", None, "Positivo", None)
    notifications = spark.createDataFrame([row, (*row[:2], "2021-03-04", *row[3:])], columns)
    registry = spark.createDataFrame([(9, "A", ((("SP",),),))], "id bigint, nome string, microrregiao struct<mesorregiao: struct<UF: struct<sigla: string>>>")
    got = {r.uf: r for r in comparison.case_feeds_reconcile(state, city, place, notifications, registry).collect()}
    assert (got["SP"].casos_estado, got["SP"].casos_municipios, got["SP"].casos_notificados) == (7, 4, 1)


def test_situation_agrees_with_the_weekly_tables(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        rows = jobs.municipality_situation(spark, tables).collect()
        week = dt.date(2022, 1, 9)
        weekly = {}
        for r in jobs.evolution_municipality_week(spark, tables).collect():
            weekly.setdefault(r.ibgeID, {})[r.week_start] = (r.casos, r.obitos)
        tests, last = {}, {}
        for r in jobs.tests_municipality_week(spark, tables).collect():
            last[r.municipio_ibge] = max(last.get(r.municipio_ibge, dt.date.min), r.week_start or dt.date.min)
            if r.week_start == week and r.tipo_teste == "RT-PCR":
                tests[r.municipio_ibge] = (r.testes_positivos, r.testes_positivos + r.testes_negativos + r.testes_inconclusivos)
        assert len(rows) == len(last) and any(r.casos is not None for r in rows)
        for r in rows:
            weeks = weekly.get(r.municipio_ibge, {})
            assert (r.casos, r.obitos) == weeks.get(week, (None, None)) and r.week_start == week
            before = [weeks[w][0] for w in sorted(weeks) if w < week]
            if r.casos is not None and before and before[-1]:
                assert r.variacao == pytest.approx((r.casos - before[-1]) / before[-1])
            assert (r.tendencia is None) == (r.casos is None)
            positive, resulted = tests.get(r.municipio_ibge, (0, 0))
            assert r.pcr_com_resultado == resulted
            assert r.pcr_positividade == (pytest.approx(positive / resulted) if resulted else None)
            opened = last[r.municipio_ibge]
            assert r.ultima_notificacao is None if opened == dt.date.min else 0 <= (r.ultima_notificacao - opened).days < 7
