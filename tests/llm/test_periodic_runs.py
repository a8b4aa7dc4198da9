"""Runs of repeated phrases against a plain search for every period. All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import pytest

from sentinela.llm.periodic_runs import periodic_runs, run_report, search
from tests.llm.corpora import SCHEMA, no_documents, odd_texts, rows, sentence


def plain_runs(words, exponent, least):
    """Start, length and smallest period of every stretch that keeps a period as far as it goes."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(least, exponent * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def periodic_texts(count, rng):
    for _ in range(count):
        words = [rng.choice("abcdef"[: rng.choice((1, 2, 3, 6))]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = words[max(0, at - rng.randint(1, 9)) : at] * rng.randint(1, 6)
        yield " ".join(words)


@pytest.mark.parametrize("exponent, least", [(4, 6), (2, 2), (3, 1)])
def test_runs_equal_plain_search(exponent, least):
    texts = list(periodic_texts(2000, random.Random(exponent)))
    for text, (runs, _) in zip(texts, search([t.encode() for t in texts], exponent, least)):
        assert runs == plain_runs(text.split(), exponent, least), text


def test_report_of_every_document(spark):
    rng = random.Random(8)
    long = " ".join([sentence(rng, 300_000), *["x y"] * 20_000])
    texts = [*odd_texts()[:-1], *periodic_texts(300, rng), "same " * 30_000, long, "a b\nc\x0b" * 5 + "d " * 6]
    docs = spark.createDataFrame([*rows(texts), *rows(texts)[-1:]], SCHEMA)
    found = run_report(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words = (texts[r.doc_id] or "").encode().split()
        few = len(words) < 1000
        runs = plain_runs(words, 4, 6) if few else [(0, 30_000, 1)] if words[0] == b"same" else [(300_000, 40_000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_no_documents(spark):
    assert periodic_runs(no_documents(spark)).count() == 0
