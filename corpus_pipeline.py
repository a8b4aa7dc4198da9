"""Training-data pipeline: from raw documents to packed token sequences.

``STAGES`` lists the stages in order. Each takes the documents that the one
before it kept, as a table that was written and read again, and all but the
last return documents with their original columns. Stages decide by row: an id
may be null or shared by different texts, and each of them is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.config import run_dir
from sentinela.llm import exact_duplicates as exact
from sentinela.llm import mixing, near_duplicates, packing, toxicity
from sentinela.llm.common import checkpointed, documents, whole_text
from sentinela.sources.tables import read_table


KEY = "key of the row"


def row_key() -> Column:
    """The id together with a digest of the text, which tells apart texts that share an id or have none."""
    return F.struct("doc_id", F.unhex(exact.digest(whole_text())).alias("digest"))


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their row keys as ids."""
    return docs.withColumn("doc_id", row_key())


def chosen(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is a ``doc_id`` of ``keys`` (or is not, with ``left_anti``)."""
    keys = keys.select(F.col("doc_id").alias("wanted")).distinct()
    return docs.withColumn(KEY, row_key()).join(keys, F.col(KEY) == F.col("wanted"), how).drop(KEY)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    lexicon = toxicity.learn(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return chosen(docs, toxicity.toxicity(keyed(docs), lexicon).where("predicted = 1"), "left_anti")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; of rows that repeat it, one."""
    kept = checkpointed(exact.exact_duplicates(keyed(docs)).where("kept").groupBy("doc_id").agg(F.count("*").alias("rows")))
    # Only rows that repeat both id and text have to meet; the texts of all others stay where they are.
    repeated = chosen(docs, kept.where("rows > 1"))
    repeats = Window.partitionBy("doc_id", exact.digest(exact.squeezed())).orderBy(F.length("text").desc())
    place = "row of its text"
    first = repeated.withColumn(place, F.row_number().over(repeats)).where(F.col(place) == 1).drop(place)
    return chosen(docs, kept.where("rows = 1")).unionByName(first)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(keyed(docs), shingle_words=3, max_bits=2)
    return chosen(docs, groups.where(F.col("doc_id") == F.col("component_id")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    copies = mixing.mixed(keyed(docs)).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    times = copies.select(F.col("doc_id").alias("wanted"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.withColumn(KEY, row_key()).join(times, F.col(KEY) == F.col("wanted")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens: where each piece of each document lies."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs, folder = documents(spark, tables_dir), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
