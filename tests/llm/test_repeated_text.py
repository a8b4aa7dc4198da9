"""Repeated passages against a plain count of every string in the corpus."""

import hashlib
import random
from collections import Counter

import pytest

from sentinela.llm import repeated_text as rt
from tests.llm.corpora import SCHEMA, no_documents, odd_texts, rows, sentence


def plain_result(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = [i for i in range(len(t)) if gone[i] and (i == 0 or not gone[i - 1])]
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), sum(gone), len(runs), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [14, 60, 200])
def test_removed_bytes_equal_plain_count(spark, monkeypatch, length):
    monkeypatch.setattr(rt, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(rt, "BUCKET_BYTES", 9000)
    rng = random.Random(length)
    texts = [t for t in odd_texts() if len(t or "") < 10_000]
    for n in range(60):
        text = sentence(rng, rng.randint(5, 60))
        source = rng.choice(texts) or ""
        at = rng.randrange(len(source) + 1)
        size = rng.choice([length - 1, length, length + 1, length + 40, 3 * length])
        texts.append(text[: rng.randrange(len(text))] + "¤" * (n % 3) + source[at : at + size] + text[:30])
    texts += ["ab" * length, "é" * length, "x" * length, "x" * (length - 1)]
    found = {r.doc_id: r for r in rt.repeated_text(spark.createDataFrame(rows(texts), SCHEMA), length).collect()}
    for n, (size, removed, runs, kept) in enumerate(plain_result(texts, length)):
        r = found[n]
        assert r.n_bytes == size and r.kept_sha256 == kept
        assert sum(s.stop - s.start for s in r.spans) == removed and len(r.spans) == runs
    assert len(found) == len(texts)


def test_covers_hold_every_shift():
    for period, offsets in rt.COVERS.items():
        assert {(a - b) % period for a in offsets for b in offsets} == set(range(period))


def test_no_documents_and_short_lengths(spark):
    assert rt.repeated_text(no_documents(spark)).count() == 0
    with pytest.raises(ValueError):
        rt.repeated_text(no_documents(spark), 5)
