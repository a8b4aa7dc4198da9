"""Severe cases taken in by deliveries give the same weekly tables as a full build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentinela.plans import severe as S
from sentinela.plans.severe_merge import SevereWeeks, severe_weeks_merge
from sentinela.sources.tables import Tables
from tests.compare import assert_same_rows


def test_deliveries_equal_a_full_build(spark, sf001, odd_dir, tmp_path):
    for n, tables in enumerate((sf001, odd_dir)):
        t = Tables(spark, tables)
        lookups, out = (t.health_facilities, t.legal_natures), str(tmp_path / str(n))
        third = F.pmod(F.xxhash64("caso_id"), F.lit(3))
        # At first a third of the cases lies in another state and another week.
        early = t.severe_cases.where(third < 2).withColumns(
            {"SG_UF_NOT": F.when(third == 1, "XX").otherwise(F.col("SG_UF_NOT")), "DT_NOTIFIC": F.when(third == 1, "05/05/2021").otherwise(F.col("DT_NOTIFIC"))}
        )
        deliveries = {"a": early, "b": t.severe_cases.where(third > 0), "b again": t.severe_cases.where(third == 2)}
        for names in (["a"], ["b", "b again"], ["b"]):
            got = severe_weeks_merge(spark, {k: deliveries[k] for k in names}, *lookups, out)
        want = S.severe_by_diagnosis(S.severe_cases_from(t.severe_cases))
        assert_same_rows(got, want.columns, want.collect())
        managed = S.severe_by_management(t.severe_cases, *lookups)
        assert_same_rows(spark.read.parquet(f"{out}/semana_gestao"), managed.columns, managed.collect())


def test_a_stopped_delivery_is_finished_once(spark, sf0001, tmp_path, monkeypatch):
    cases = Tables(spark, sf0001).severe_cases
    weeks = SevereWeeks(spark, str(tmp_path))
    weeks.take_in("a", cases.limit(50))
    with monkeypatch.context() as patch:
        patch.setattr(weeks.cases, "replace_groups", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            weeks.take_in("b", cases)
    weeks.take_in("b", cases)
    want = S.severe_by_diagnosis(S.severe_cases_from(cases))
    assert_same_rows(weeks.by_diagnosis(), want.columns, want.collect())
