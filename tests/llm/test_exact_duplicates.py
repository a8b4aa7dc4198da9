"""Exact duplicates against a grouping in plain Python."""

import hashlib
import re
from collections import defaultdict

from sentinela.llm.exact_duplicates import exact_duplicates
from tests.llm.corpora import no_documents, odd_documents


def test_groups_equal_plain_grouping(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    expected = sorted(
        (n, min(g)[1], len(g), n == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items()
        for _, n in g
    )
    assert sorted(map(tuple, exact_duplicates(docs, salts=3).collect())) == expected


def test_no_documents(spark):
    assert exact_duplicates(no_documents(spark)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = exact_duplicates(odd_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
