"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentinela.config import shared_dir
from sentinela.sources.tables import read_table

# White space is space, tab, line feed, vertical tab, form feed and carriage return:
# exactly what ``bytes.split()`` splits on. A word is a run of anything else.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, tables_dir, "documents")


def whole_text() -> Column:
    """The text column with null counted as empty."""
    return F.coalesce(F.col("text"), F.lit(""))


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder.

    The copy survives the loss of executors and cuts the lineage, so loops and
    repeated reads do not recompute their inputs.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def map_texts(docs: DataFrame, columns: str, compute: Callable[[list[bytes]], list]) -> DataFrame:
    """``doc_id`` plus new columns computed from whole texts, one Arrow batch at a time.

    ``columns`` is the DDL of the new columns. ``compute`` gets the UTF-8 texts
    of a batch (null as empty) and returns one sequence per new column. No other
    column of ``docs`` is read, so their names never clash.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(1).to_pylist())
            made = [pa.array(c, kind) for c, kind in zip(made, arrow.types[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.types[0]), *made], schema=arrow)

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(run, schema)


def labelled(labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """At most ``rows`` documents of either class to learn from: ``doc_id`` and ``label``.

    Rows of the held-out fold are left out. A document labelled twice counts
    once, with its higher label. The choice follows a hash of the id, so it is
    the same in every run. The result has a known bound and may be broadcast.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & (fold(folds) != held_out) & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    some = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        for value in (0, 1)
    ]
    return some[0].unionByName(some[1])


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
