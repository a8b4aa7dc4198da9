"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a point in common
that is at most ``r`` bits from either. Every distinct fingerprint therefore
emits all variants within ``r`` bits, and fingerprints that meet at a variant
are linked. A variant has a bounded number of distinct fingerprints around it
(65 for ``r`` = 1), so no group is ever large, however many copies a document
has: copies share one fingerprint, which is hashed once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import checkpointed, map_texts

SEED = 42
# Shingles counted at once, which bounds memory on very long texts.
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingle hashes.

    Words are lower-cased in A-Z. A text shorter than a shingle is one shingle;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, shingles, CHUNK):
        stop = min(start + CHUNK, shingles)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, stop)),
            np.uint64,
            stop - start,
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > shingles).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def compute(texts: list[bytes]) -> list:
        return [np.fromiter((simhash(t, shingle_words) for t in texts), np.int64, len(texts))]

    return map_texts(docs, "fingerprint bigint", compute)


def ball(bits: int) -> list[int]:
    """Masks that flip at most ``bits`` of 64 bits, as signed longs."""
    masks = [sum(1 << b for b in flips) for n in range(bits + 1) for flips in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    Those that meet at a variant are all within ``max_bits`` of each other, so a
    link from each to the smallest of them connects them without listing pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side flips half of them")
    masks = F.array(*[F.lit(m) for m in ball(max_bits // 2)])
    meeting = distinct.select(
        F.col("fingerprint").alias("a"),
        F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("variant"),
    )
    return (
        meeting.withColumn("b", F.min("a").over(Window.partitionBy("variant")))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``a`` and ``b``: every linked node but the smallest of its component, and that smallest.

    Alternates two star operations until nothing changes, each of which links
    the neighbours of a node to the smallest among them. The links stay in the
    cluster; only their count and checksum come to the driver.
    """
    edges, before = checkpointed(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, F.col("b") > F.col("a"))
        edges = _star(edges.unionByName(edges.select("a", F.col("a").alias("b"))), F.lit(True))
        edges = checkpointed(edges)


def _star(neighbours: DataFrame, chosen: Column) -> DataFrame:
    """Links from the chosen neighbours ``b`` of each ``a`` to the smallest node around ``a``."""
    smallest = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (
        neighbours.join(smallest, "a")
        .where(chosen & (F.col("b") != F.col("low")))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row. A null text counts as
    empty, and texts without words share fingerprint 0. Rows that repeat a
    ``doc_id`` are returned each; null ids are never the smallest unless alone.
    An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(
        roots.select(F.col("a").alias("fingerprint"), F.col("b").alias("root")), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
