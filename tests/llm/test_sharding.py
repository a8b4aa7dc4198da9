"""Shards along the curve: neighbours stay close, shards are equal, files can be skipped."""

import zlib
from itertools import product

from pyspark.sql import functions as F

from sentinela.llm import sharding
from tests.llm.corpora import no_documents, odd_documents


def test_curve_visits_every_cell_in_single_steps():
    for bits in (1, 2, 4):
        cells = sorted(product(range(1 << bits), repeat=3), key=lambda p: sharding.curve_position(p, bits))
        assert {sharding.curve_position(p, bits) for p in cells} == set(range(1 << 3 * bits))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def check(docs, found, count):
    rows = docs.collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in rows
    )
    sizes = []
    for shard in range(count):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    ordered = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in ordered] == sorted(r.curve for r in found)


def test_every_document_has_one_place(spark):
    docs = odd_documents(spark)
    check(docs, sharding.shards(docs, 4).collect(), 4)
    hot = spark.range(3001).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source")
    )
    check(hot, sharding.shards(hot, 7).collect(), 7)


def test_no_documents_and_no_python(spark):
    plan = sharding.shards(no_documents(spark))
    assert plan.count() == 0
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text


def test_written_shards_hold_narrow_ranges(spark, tmp_path):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") * 7 % 1000).cast("int")).alias("text"),
        F.lit("en").alias("lang"), F.concat(F.lit("s"), F.col("id") % 16 + 10).alias("source"),
    )
    sharding.write_shards(docs, f"{tmp_path}/shards", 16)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 4000
    widths = back.groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert len(widths) == 16 and sum(r.n for r in widths) / 16 < 9
