"""The command-line runner: job discovery, parameters and output."""

from __future__ import annotations

import pytest

from sentinela import __main__ as cli
from sentinela.plans import jobs
from tests.compare import assert_same_rows


def test_jobs_are_discovered_by_signature():
    names = cli.job_names()
    assert {"tests_kpis", "refresh_all", "evolution_state_week", "severe_by_management"} <= set(names)
    # Helpers that take a written folder instead of the input tables are not jobs.
    assert "published_version" not in names and "validated_clean" not in names


def test_runs_a_job_with_parameters_and_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "kpis")
    cli.main(["tests_kpis", sf0001, "--set", "uf=SP", "--set", "lo=2020-03-01", "--out", out])
    want = jobs.tests_kpis(spark, sf0001, uf="SP", lo="2020-03-01")
    assert_same_rows(spark.read.parquet(out), want.columns, want.collect())


def test_unknown_parameter_is_refused(sf0001):
    with pytest.raises(SystemExit):
        cli.main(["tests_kpis", sf0001, "--set", "state=SP"])
