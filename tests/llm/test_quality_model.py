"""The additive quality model: accuracy on held-out rows, interactions, and missing labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from sentinela.llm import quality_model as qm
from sentinela.llm.common import fold
from tests.llm.corpora import no_documents, odd_documents, sentence


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(6)
    rows = []
    for n in range(500):
        text, good = sentence(rng, rng.randint(20, 200)), int(n % 4 > 0)
        if not good:
            text = text.upper() if n % 8 else " ".join(w + " " + w + "##" for w in text.split())
        rows.append((n, text, good))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = qm.learn(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = qm.quality(docs, model).join(docs.select("doc_id", "quality"), "doc_id").where(fold(3) == 1)
    assert scored.where(F.col("predicted") != F.col("quality")).count() <= scored.count() / 50


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 2] > 0.5)).astype(int)
    model = qm.fit(values, labels, pairs=1)
    assert model.pairs == [(0, 2)]
    assert ((model.scores(values) > 0.5) == labels).mean() > 0.95


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    for labels, score in (([], 0.5), ([(3, 1), (4, None)], 1), ([(3, 1), (4, 0), (6, 1), (5, 0), (1, 0)], None)):
        model = qm.learn(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), folds=1)
        found = qm.quality(docs, model).collect()
        assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
        assert score is None or all(round(r.score, 2) == score for r in found)
    assert qm.quality(no_documents(spark), model).count() == 0
