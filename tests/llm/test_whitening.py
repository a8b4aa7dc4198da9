"""Whitened embeddings against a plain computation in numpy. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from sentinela.llm.eigen import leading_components
from sentinela.llm.whitening import fixed_point, whitened

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, "x", 1) for i, v in vectors], SCHEMA)


def test_components_equal_plain_whitening(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    vectors = [(i, [float(c) for c in v]) for i, v in enumerate(made)] + [(7, [float(c) for c in made[7]])]
    # Damaged rows: no vector, an entry missing, entries that are not finite, and another length.
    damaged = [None, [None] * 6, [math.nan] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, math.inf], [], [1.0]]
    rows = whitened(fixed_point(table(spark, vectors + [(1000 + k, v) for k, v in enumerate(damaged)])), 4).collect()
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in vectors])
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == n * 4 and {r.n for r in rows} == {n}
    by_place = {(r.vec_id, r.component): r for r in rows}
    for k in range(4):
        value, axis = values[-1 - k], axes[:, -1 - k]
        want = (x - sums / n) @ axis / math.sqrt(value)
        got = np.array([by_place[i, k + 1].whitened for i, _ in vectors])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert by_place[0, k + 1].explained == pytest.approx(value / values.sum(), rel=1e-9)
    deviations = {i: int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(vectors, x)}
    assert all(r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9 for r in rows)


def test_directions_without_variance_have_no_component(spark):
    flat = [(i, [float(i % 5), 2.0, float(i % 5)]) for i in range(40)]
    assert {r.component for r in whitened(fixed_point(table(spark, flat))).collect()} == {1}
    for vectors in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]):
        assert whitened(fixed_point(table(spark, vectors))).count() == 0


@pytest.mark.parametrize("case", ["random", "equal values", "low rank", "diagonal", "zero", "one"])
def test_eigenvectors(case):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 4 if case == "low rank" else 50))
    turn, _ = np.linalg.qr(rng.normal(size=(40, 40)))
    matrix = {
        "equal values": turn @ np.diag(np.repeat(np.arange(10.0), 4)) @ turn.T, "diagonal": np.diag(np.arange(40.0)),
        "zero": np.zeros((5, 5)), "one": np.array([[3.0]]),
    }.get(case, base @ base.T)
    count = min(12, len(matrix))
    values, vectors = leading_components(matrix, count)
    size = max(np.abs(matrix).max(), 1)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:count]).max() < 1e-12 * size
    assert np.abs(vectors @ vectors.T - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * size
