"""Token counts against the tokenizer library."""

import os
import random

from tokenizers import Tokenizer, models

from sentinela.llm.token_counts import MergeTable, token_counts
from tests.llm.corpora import SCHEMA, no_documents, odd_texts, rows


def test_counts_equal_the_library(spark):
    rng = random.Random(4)
    marks = ["<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|>", "ΑΣ ΣΑΣ", "İ ǅ ſ", "a　b\xa0c\x85d\x1ce", "e ́a"]
    mixed = ["".join(rng.choice("abcdeinthr'. 1éß漢<|>") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts = [*odd_texts(), *marks, *mixed, "they're WE'LL 'd''s 1234", "a" * 5000, "漢字" * 2000]
    docs = spark.createDataFrame([*rows(texts), (None, "no id", None, None, None, None, None, None)], SCHEMA)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {n: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for n, t in enumerate(texts)}
    found = {r.doc_id: r for r in token_counts(docs, limit=1000).collect()}
    assert found.pop(None).n_tokens == 2
    assert {n: r.n_tokens for n, r in found.items()} == want
    assert all(r.n_bytes == len((texts[n] or "").encode()) and r.over_limit == (r.n_tokens > 1000) for n, r in found.items())


def test_merges_that_rank_before_their_parts():
    # A made-up vocabulary: "abc" is made twice, and joins with "a" before its later way of being made.
    merges = [("b", "c"), ("a", "bc"), ("abc", "a"), ("a", "b"), ("ab", "c"), ("c", "a"), ("a", "a"), ("aa", "b"), ("ca", "ab")]
    vocab = {}
    for token in [*"abc", *(x + y for x, y in merges)]:
        vocab.setdefault(token, len(vocab))
    table = MergeTable({"vocab": vocab, "merges": [" ".join(m) for m in merges]})
    assert table.one_by_one.any()
    library = models.BPE(vocab=vocab, merges=merges)
    rng = random.Random(6)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    assert table.count(words).tolist() == [len(library.tokenize(w)) for w in words]


def test_no_documents(spark):
    assert token_counts(no_documents(spark)).count() == 0
