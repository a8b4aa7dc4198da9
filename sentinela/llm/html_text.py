"""Main text of web pages: the article without everything around it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentinela.llm.block_labeller import Labeller, train, vectors
from sentinela.llm.html_blocks import blocks

# Pages whose texts and layouts the labeller learns from, and the longest of them in characters.
TRAINING_PAGES = 300
TRAINING_CHARS = 200_000


def learn(pages: DataFrame, count: int = TRAINING_PAGES) -> Labeller:
    """Train the labeller on at most ``count`` pages, chosen by a hash of their ids."""
    short = pages.where(F.length("html") <= TRAINING_CHARS)
    chosen = short.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(count)
    sample = short.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    return train([blocks(r.html) for r in sample.orderBy("page_id").collect()])


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page.

    The blocks of the article are joined by line feeds, whole and in page order.
    A page that is null, empty or without an article has an empty text. Rows that
    repeat a ``page_id`` are read each; other columns are left aside, and an empty
    table gives an empty one. A page is held whole in one task, whatever its length.
    """
    schema = StructType([pages.schema["page_id"], pages.schema["url"], *StructType.fromDDL("text string, n_chars bigint")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(html or "") for html in batch.column(2).to_pylist()]
            chosen = labeller.label([vectors(page) for page in found])
            texts = ["\n".join(b.text for b, main in zip(*pair) if main) for pair in zip(found, chosen)]
            made = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(made, arrow.types)], schema=arrow)

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
