"""The source mix: targets by plain water filling, and words taken close to them."""

import random
from collections import defaultdict

import pytest

from sentinela.llm import mixing
from tests.llm.corpora import no_documents, odd_documents, sentence


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by repeated resharing of what exceeds the caps."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(8)
    sources = [None, "a", "B", "é", "z", "hot"]
    rows = [(n, sentence(rng, rng.randint(1, 60)), rng.choice([*sources, *["hot"] * 6])) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mixed(docs).collect()
    again = mixing.mixed(docs.repartition(5)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    source = {n: s for n, _, s in rows}
    words = {n: len(t.split()) for n, t, _ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == words[r.doc_id] and r.taken in (0, r.size, 2 * r.size)
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    targets = plain_targets(sizes)
    for r in found:
        assert r.target == pytest.approx(targets[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 60


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(n, "one two", "a" if n % 2 else "b", 9.0 if n % 4 < 2 else 1.0) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, liked double")
    found = mixing.mixed(docs, weights=(1,), share=0.5, preference="liked").collect()
    liked = sum(r.copies for r in found if r.doc_id % 4 < 2)
    assert liked > 2 * sum(r.copies for r in found if r.doc_id % 4 >= 2)


def test_odd_rows_and_no_documents(spark):
    docs = odd_documents(spark)
    assert mixing.mixed(docs).count() == docs.count()
    assert mixing.mixed(no_documents(spark)).count() == 0
    plan = mixing.mixed(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
