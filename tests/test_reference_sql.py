"""Each job that has reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from sentinela.plans import jobs
from sentinela.plans.oracle import reference_sql
from tests import duck
from tests.compare import assert_same_rows

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def con(sf001):
    return duck.connect(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, rows = duck.run(con, reference_sql()[name])
    assert_same_rows(df, cols, rows)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck.connect(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_reference_sql(spark, odd_dir, odd_con, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, rows = duck.run(odd_con, reference_sql()[name])
    assert_same_rows(df, cols, rows)
