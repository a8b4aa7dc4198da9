"""Report labels and KPI text against a plain-Python rendering of the same numbers."""

from __future__ import annotations

import math

import numpy as np

from sentinela.plans import evolution as E
from sentinela.plans import jobs
from sentinela.sources.tables import Tables


def render(x, k):
    if x is None:
        return None
    if math.isinf(x):
        return "Inf" if x > 0 else "-Inf"
    v = float(np.rint(x * 10**k) / 10**k)
    text = f"{v:.{k}f}"
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


def test_trend_labels_match_plain_rendering(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        t = Tables(spark, tables)
        weekly = E.evolution_state_week(t.state_daily_cases, t.population_estimates)
        peak = {(r.week_start, r.uf): r for r in E.evolution_peak_matrix(weekly).collect()}
        growth = {(r.week_start, r.uf): r.mortalidade_variacao for r in weekly.collect()}
        labels = jobs.evolution_trend_labels(spark, tables).collect()
        assert len(labels) == len(peak)
        for lab in labels:
            p = peak[(lab.week_start, lab.uf)]
            g = growth[(lab.week_start, lab.uf)]
            rate = render(p.mortalidade, 2)
            if rate is None or g is None:
                assert lab.rotulo_variacao is None
            else:
                sign = "+" if g >= 0 else ""
                assert lab.rotulo_variacao == f"{p.uf}: {rate} ({sign}{render(100 * g, 1)}%)"
            rel = p.mortalidade_relativa
            if rate is None or rel is None:
                assert lab.rotulo_pico is None
            else:
                assert lab.rotulo_pico == f"{p.uf}: {rate} ({render(100 * rel, 1)}% do pico)"


def test_kpi_text_matches_numbers(spark, sf001):
    k = jobs.tests_kpis(spark, sf001).collect()[0]
    txt = jobs.tests_kpis_formatted(spark, sf001).collect()[0]
    assert txt.notificacoes_txt == f"{k.notificacoes:,}".replace(",", ".")
    assert txt.pcr_total_txt == f"{k.pcr_total:,}".replace(",", ".")
    for name in ("pcr_share", "pcr_pendente", "pcr_positividade"):
        v = getattr(k, name)
        want = None if v is None else f"{int(np.rint(v * 100))}%"
        assert getattr(txt, f"{name}_txt") == want
