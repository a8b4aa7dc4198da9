"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and reads ``documents``, ``labels``
or ``pages`` from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import exact_duplicates as exact
from sentinela.llm import (
    html_text,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    repeated_text,
    repetition,
    sharding,
    token_counts,
    toxicity,
    whitening,
)
from sentinela.llm.common import documents, fold
from sentinela.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints over three-word shingles, two bits apart at most."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=2)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for all texts equal to it but for white space."""
    return exact.exact_duplicates(documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from four folds of the labels."""
    docs = documents(spark, tables_dir)
    lexicon = toxicity.learn(docs, read_table(spark, tables_dir, "labels"), folds=5, held_out=0)
    scored = toxicity.toxicity(docs, lexicon)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mixing.mixed(documents(spark, tables_dir))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.packed_sequences(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model learned from two thirds of the labels."""
    docs = documents(spark, tables_dir)
    model = quality_model.learn(docs, read_table(spark, tables_dir, "labels"), folds=3, held_out=1)
    scored = quality_model.quality(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and whether the rules keep it."""
    return repetition.repetition(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards along a curve through source, language and size."""
    return sharding.shards(documents(spark, tables_dir), count=16)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    found = repeated_text.repeated_text(documents(spark, tables_dir), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256"
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.main_text(pages, html_text.learn(pages))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether they exceed a context of 2048."""
    return token_counts.token_counts(documents(spark, tables_dir), limit=2048)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 leading components of the table, with unit variance in each."""
    vectors = whitening.fixed_point(read_table(spark, tables_dir, "embeddings"), steps=64, offset=1_000_000)
    return whitening.whitened(vectors, components=32)
