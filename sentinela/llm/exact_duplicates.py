"""Exact duplicates by salted, skew-safe combining.

Texts are compared without white space. Copies are first combined inside each
task and salt, then the winners of the salts are combined: a text that fills a
third of the table reaches its last group as a handful of rows. Both groupings
use the digest and the full text, so two texts are never merged on a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import whole_text

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeezed() -> Column:
    """The text without any white space."""
    return F.regexp_replace(whole_text(), WHITE_SPACE, "")


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For every row the document that stands for all equal texts.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). The row with the most
    characters in its original text stays, then the one with the smallest
    ``doc_id``. A null text counts as empty. Rows that repeat both id and text
    count in ``group_size`` and are marked alike. Of ids, null sorts first.
    """
    texts = docs.select("doc_id", F.length(whole_text()).alias("chars"), squeezed().alias("squeezed"))
    texts = texts.withColumn("text_sha256", digest(F.col("squeezed"))).withColumn("bytes", F.octet_length("squeezed"))
    salted = texts.groupBy(
        "text_sha256", "squeezed", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    ).agg(F.min(F.struct(-F.col("chars"), "doc_id")).alias("best"), F.count("*").alias("rows"))
    merged = salted.groupBy("text_sha256", "squeezed").agg(
        F.min("best").alias("best"), F.sum("rows").alias("rows")
    )
    groups = merged.groupBy("text_sha256").agg(
        F.min("best").alias("best"),
        F.sum("rows").alias("group_size"),
        F.count("*").alias("contents"),
        F.max(F.octet_length("squeezed")).alias("bytes"),
    )
    # One digest for two contents would need a SHA-256 collision; stop rather than merge them.
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("text_sha256")))
    groups = groups.select(
        "text_sha256",
        "bytes",
        F.when(F.col("contents") == 1, F.col("best.doc_id")).otherwise(clash).alias("keep_id"),
        "group_size",
    )
    # Joining on the length too gives the groups a shuffle of their own, so that adaptive
    # execution can split the documents of a very large group over several tasks.
    return texts.select("doc_id", "text_sha256", "bytes").join(groups, ["text_sha256", "bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
