"""The training-data pipeline on documents with odd rows."""

import random
from collections import Counter

import corpus_pipeline
from sentinela.llm import toxicity
from tests.llm.corpora import SCHEMA, odd_texts, rows, sentence


def test_stages_keep_columns_and_drop_copies(spark, tmp_path):
    made = rows(odd_texts())
    docs = spark.createDataFrame([*made, made[7], made[7]], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, None)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == spark.createDataFrame([], SCHEMA).schema.names
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert len(kept["toxicity"]) == len(made) + 2
    assert kept["exact_dedup"] == [2, 3, 4, 6, 7, 8, 10, 11, 12, 15, 16, 18]
    assert 12 not in kept["near_dedup"] or 8 not in kept["near_dedup"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_rows_with_null_and_shared_ids_are_judged_one_by_one(spark, monkeypatch):
    def kept(stage, pairs):
        made = [(n, text, f"s{i % 3}") for i, (n, text) in enumerate(pairs)]
        docs = spark.createDataFrame(made, "doc_id bigint, text string, source string")
        return Counter((r.doc_id, r.text) for r in stage(spark, docs, "").collect())

    # "grobnik" is an invented word standing for abuse.
    lexicon = toxicity.Lexicon({toxicity.fold("grobnik")[1:]: 1.0}, middle=0.01)
    monkeypatch.setattr(corpus_pipeline, "documents", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(toxicity, "learn", lambda *_: lexicon)
    clean = [(None, "one"), (None, None), (7, "two")]
    assert kept(corpus_pipeline.without_toxic, [*clean, (None, "grobnik"), (7, "a grobnik")]) == Counter(clean)

    pairs = [(5, "a"), (7, "a"), (5, "b"), (3, "b"), (None, "c"), (None, "d"), (None, "d")]
    assert kept(corpus_pipeline.without_copies, pairs) == Counter([(5, "a"), (3, "b"), (None, "c"), (None, "d")])

    long, other = (sentence(random.Random(n), 300) for n in (1, 2))
    pairs = [(9, long), (1, long.upper()), (9, other)]
    assert kept(corpus_pipeline.without_near_copies, pairs) == Counter([(1, long.upper()), (9, other)])

    # Three sources of 100 words each: the mix takes one and a half times all words.
    taken = kept(corpus_pipeline.mixed_sources, [(None, f"w{n}") for n in range(300)])
    assert abs(sum(taken.values()) - 450) <= 2


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
