"""Repetition counts against a plain version that compares words and lines themselves."""

import random
import re

from sentinela.llm.repetition import repetition
from tests.llm.corpora import no_documents, odd_texts, rows, sentence, SCHEMA


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_counts(spark):
    rng = random.Random(2)
    phrase = sentence(rng, 12)
    texts = [t for t in odd_texts() if len(t or "") < 10_000]
    texts += [f"{phrase}\n{sentence(rng, 30)}\n{phrase}\n{phrase} # | é", "a b " * 40, "x\ny\nx\n\n\nx", "Ho " * 12]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = {r.doc_id: r for r in repetition(docs).collect()}
    for n, text in enumerate(texts):
        words, chars, symbols, lines, repeated = expected = plain_counts(text)
        r = found[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (words < 20 or 100 * repeated > 30 * words)
        assert not (r.base_failed and r.kept)
    assert found[6].kept and not found[len(texts) - 4].kept


def test_no_documents(spark):
    assert repetition(no_documents(spark)).count() == 0
