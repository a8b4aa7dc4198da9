"""The toxicity lexicon: folding, exceptions and held-out accuracy on made-up abuse."""

import random

from pyspark.sql import functions as F

from sentinela.llm import toxicity as tox
from sentinela.llm.common import fold
from tests.llm.corpora import no_documents, odd_documents, sentence

INSULTS = ["grobnik", "velfaras", "schmutzig", "plonker"]  # invented or mild words standing for abuse


def test_disguised_words_fold_to_one_skeleton():
    assert tox.fold("1D10T") == tox.fold("idiot") == tox.fold("ịdīоt") == tox.fold("ｉｄｉｏｔ")
    assert tox.fold("réel") != tox.fold("reel")
    assert tox.fold("C1own") == tox.fold("clown")


def test_exception_phrases_do_not_count():
    lexicon = tox.Lexicon({tox.fold("trash")[1:]: 2.0}, middle=0.01)
    scores = lexicon.scores([b"a trash can", b"you trash", b"TR4SH", b"", b"untrashed"])
    assert scores[0] == 0 and scores[1] > 0.5 and scores[2] > 0.5 and scores[3] == 0 and scores[4] == 0


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for n in range(600):
        words = sentence(rng, rng.randint(10, 80)).split()
        toxic = int(n % 5 == 0)
        for _ in range(toxic * (2 + len(words) // 20)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "en", "s", "!"]))
        rows.append((n, " ".join(words)))
        labels.append((n, toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    lexicon = tox.learn(docs, marks)
    scored = tox.toxicity(docs, lexicon).join(marks, "doc_id").where(fold(5) == 0)
    assert scored.where(F.col("predicted") != F.col("toxic")).count() == 0 < scored.where("toxic = 1").count()


def test_learning_collects_no_texts(spark):
    rng = random.Random(6)
    words = sentence(rng, 200).split()
    rows = [(n, " ".join(rng.choices(words + INSULTS[: n % 2], k=20_000))) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    marks = spark.createDataFrame([(n, n % 2) for n in range(40)], "doc_id bigint, toxic int")
    conf, limit = spark.sparkContext._jsc.sc().conf(), "spark.driver.maxResultSize"
    before = conf.get(limit, "1g")
    conf.set(limit, "1m")
    try:
        lexicon = tox.learn(docs, marks)
    finally:
        conf.set(limit, before)
    assert any(tox.fold(INSULTS[0])[1:].startswith(stem) for stem in lexicon.weights)


def test_odd_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = odd_documents(spark)
    lexicon = tox.learn(docs, none)
    found = tox.toxicity(docs, lexicon).collect()
    assert len(found) == docs.count() and all(r.score == 0 and r.predicted == 0 for r in found)
    assert tox.toxicity(no_documents(spark), lexicon).count() == 0
