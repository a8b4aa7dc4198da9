"""Removal of long passages that occur anywhere else in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place. Finding these strings by a suffix array would sort every suffix of
the corpus. Two ideas keep that small:

* **Difference cover.** A cover is a few offsets out of a period, such that any
  two positions share a shift of less than a period after which both are at
  cover offsets. Equal strings of ``length`` bytes therefore hold equal, shorter
  strings at covered positions. Those few positions are ranked first (here a
  rank only says whether the short string occurs again), and only suffixes that
  reach a repeated one within a period can repeat for the full length.
* **One bucket at a time.** The remaining suffixes are dealt into buckets by the
  leading bits of their hashed first ``length`` bytes and each bucket is sorted
  on its own, so memory is bounded by the bucket.

Texts are held in blocks. A block sends each string's hash once per bucket and
gets back one bit for each, so a passage in every document reaches its bucket as
one row per block, and no positions travel.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import checkpointed, whole_text

# Perfect difference covers by period: every shift is a difference of two offsets.
COVERS = {
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
# Hashes are sums of a random number per byte times powers of an odd number, modulo 2 to the 64.
BYTE_NUMBERS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``2 ** bits`` of each."""
    both = []
    for number in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, number, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


@dataclass
class Rounds:
    """What both rounds of questions have in common."""

    length: int
    bucket_bits: int

    @property
    def period(self) -> int:
        return max(p for p in COVERS if p <= max(13, self.length * 2 // 3))


class Block:
    """Different texts joined in the order of their digests, with hashes of the strings in them."""

    def __init__(self, table: pa.Table, rounds: Rounds):
        found = dict(zip(table["digest"].to_pylist(), table["packed"].to_pylist()))
        self.digests = sorted(found)
        self.texts = [zstandard.decompress(found[d]) for d in self.digests]
        self.rounds = rounds
        sizes = np.array([len(t) for t in self.texts])
        self.ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.place = np.arange(len(data), dtype=np.int32) - np.repeat((self.ends - sizes).astype(np.int32), sizes)
        self.room = np.repeat(sizes.astype(np.int32), sizes) - self.place
        powers, self.inverse = _powers(max(1, math.ceil(math.log2(len(data) + 1))))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_NUMBERS[data] * powers[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions at cover offsets, and the bucket and 32 more bits of the short strings there."""
        period, short = self.rounds.period, self.rounds.length - self.rounds.period + 1
        at_cover = np.zeros(period, bool)
        at_cover[list(COVERS[period])] = True
        starts = np.flatnonzero(at_cover[self.place % period] & (self.room >= short))
        return starts, self.hashes(starts, short) >> np.uint64(32 - self.rounds.bucket_bits)

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that reach a repeated cover position within a period, and hashes of their full strings."""
        before = np.zeros(len(self.place) + 1, np.int32)
        before[repeated + 1] = 1
        np.cumsum(before, out=before)
        starts = np.flatnonzero(self.room >= self.rounds.length)
        starts = starts[before[starts + self.rounds.period] > before[starts]]
        return starts, self.hashes(starts, self.rounds.length)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences, byte by byte of equal weight."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _bucket_edges(keys: np.ndarray, key_bits: int, bucket_bits: int) -> np.ndarray:
    """Where each bucket begins in sorted keys, and their end."""
    first = np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(key_bits - bucket_bits)
    return np.append(np.searchsorted(keys, first), len(keys))


def questions(home: int, keys: np.ndarray, key_bits: int, bucket_bits: int) -> pa.Table:
    """One row per bucket with the block's different keys."""
    keys = np.unique(keys)
    edges = _bucket_edges(keys, key_bits, bucket_bits)
    filled = [b for b in range(1 << bucket_bits) if edges[b] < edges[b + 1]]
    packed = [_pack(keys[edges[b] : edges[b + 1]]) for b in filled]
    return pa.table({"bucket": pa.array(filled, pa.int32()), "home": pa.array([home] * len(filled), pa.int32()), "bits": pa.array(packed, pa.binary())})


def answers(table: pa.Table) -> pa.Table:
    """Sort one bucket; for every block that asked, which of its keys another block has too."""
    asked = [_unpack(k) for k in table["bits"].to_pylist()]
    ordered = np.sort(np.concatenate(asked))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    bits = []
    for keys in asked:
        mask = np.zeros(len(keys), bool)
        if len(shared):
            at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
            mask = shared[at] == keys
        bits.append(zstandard.compress(np.packbits(mask).tobytes(), 1))
    return pa.table({"bucket": table["bucket"], "home": table["home"], "bits": pa.array(bits, pa.binary())})


def heard(keys: np.ndarray, key_bits: int, bucket_bits: int, replies: dict[int, bytes]) -> np.ndarray:
    """Which keys repeat, in the block itself or by the replies of the buckets."""
    unique, counts = np.unique(keys, return_counts=True)
    repeated = counts > 1
    edges = _bucket_edges(unique, key_bits, bucket_bits)
    for bucket, bits in replies.items():
        low, high = edges[bucket], edges[bucket + 1]
        mask = np.frombuffer(zstandard.decompress(bits), np.uint8)
        repeated[low:high] |= np.unpackbits(mask, count=high - low).astype(bool)
    return repeated[np.searchsorted(unique, keys)]


def removed_runs(starts: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the bytes that lie in a string at one of the starts."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    inside = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def _blocks(texts: DataFrame, homes: int) -> DataFrame:
    """``home``, ``digest`` and ``packed`` (the compressed text), stored with the texts of a home together.

    Copies in one Arrow batch are sent once, so a text with very many copies
    does not gather in one task.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            home = [int(d[:15], 16) % homes for d in found]
            packed = [zstandard.compress(t, 1) for t in found.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(home, pa.int32()), pa.array(list(found), pa.string()), pa.array(packed, pa.binary())],
                ["home", "digest", "packed"],
            )

    spark = texts.sparkSession
    packed = texts.mapInArrow(compress, "home int, digest string, packed binary")
    # A checkpoint keeps its partitioning only if the plan was not adaptive. With it kept, both
    # later passes read the texts where they are instead of shuffling them again.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return checkpointed(packed.repartition(max(homes, int(spark.conf.get("spark.sql.shuffle.partitions"))), "home"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte runs of every document that repeat elsewhere, and the hash of what is left.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the longest removed runs as
    ``start`` and ``stop``) and ``kept_sha256`` for every row. A string counts as
    repeated if it starts anywhere else, in the same document or another;
    overlaps count, and no string crosses documents. Null texts are empty, and
    texts under ``length`` bytes keep everything. Strings are told apart by
    64-bit hashes. A task holds a block of texts, or one text if it is longer,
    at some 60 bytes of memory for each of theirs.
    """
    if length < min(COVERS) + 1:
        raise ValueError(f"length must be over {min(COVERS)} bytes")
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    rounds = Rounds(length, max(0, math.ceil(math.log2(total / BUCKET_BYTES + 1))))
    bits = rounds.bucket_bits
    blocks = _blocks(rows.where(F.col("n_bytes") >= length).select("digest", "text"), int(total // BLOCK_BYTES) + 1)
    asking, reply = "bucket int, home int, bits binary", ["bucket", "home", "bits"]

    def ask_covered(table: pa.Table) -> pa.Table:
        return questions(table["home"][0].as_py(), Block(table, rounds).covered()[1], 32 + bits, bits)

    first = blocks.groupBy("home").applyInArrow(ask_covered, asking)
    ranks = checkpointed(first.groupBy("bucket").applyInArrow(answers, asking)).select(*reply, F.lit(1).alias("round"))

    def candidates(table: pa.Table, replies: pa.Table) -> tuple[Block, np.ndarray, np.ndarray]:
        block = Block(table, rounds)
        starts, keys = block.covered()
        repeated = heard(keys, 32 + bits, bits, _of_round(replies, 1))
        return block, *block.candidates(starts[repeated])

    def ask_candidates(table: pa.Table, replies: pa.Table) -> pa.Table:
        return questions(table["home"][0].as_py(), candidates(table, replies)[2], 64, bits)

    second = blocks.groupBy("home").cogroup(ranks.groupBy("home")).applyInArrow(ask_candidates, asking)
    found = second.groupBy("bucket").applyInArrow(answers, asking).select(*reply, F.lit(2).alias("round"))

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block, starts, keys = candidates(table, replies)
        starts = starts[heard(keys, 64, bits, _of_round(replies, 2))]
        spans, hashes, begin = [], [], 0
        for text, end in zip(block.texts, block.ends.tolist()):
            own = starts[slice(*np.searchsorted(starts, [begin, end]))] - begin
            low, high = removed_runs(own, length, len(text))
            spans.append([{"start": a, "stop": b} for a, b in zip(low.tolist(), high.tolist())])
            rest = zip([0, *high.tolist()], [*low.tolist(), len(text)])
            hashes.append(hashlib.sha256(b"".join(text[a:b] for a, b in rest)).hexdigest())
            begin = end
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.table({"of": pa.array(block.digests), "spans": pa.array(spans, span), "kept_sha256": pa.array(hashes)})

    schema = "of string, spans array<struct<start bigint, stop bigint>>, kept_sha256 string"
    both = ranks.unionByName(found)
    results = blocks.groupBy("home").cogroup(both.groupBy("home")).applyInArrow(cut, schema)
    # Of documents with equal texts every byte repeats.
    copies = rows.groupBy(F.col("digest").alias("of")).agg(F.count("*").alias("copies"))
    results = copies.join(results, "of", "left")
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("stop")))
    nothing = F.array().cast("array<struct<start bigint, stop bigint>>")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return rows.select("doc_id", "n_bytes", "digest").join(results, F.col("digest") == F.col("of")).select(
        "doc_id",
        "n_bytes",
        F.when(copied, everything).otherwise(F.coalesce("spans", nothing)).alias("spans"),
        F.when(copied, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )


def _of_round(replies: pa.Table, number: int) -> dict[int, bytes]:
    """Answers of one round by bucket."""
    rows = zip(*(replies[c].to_pylist() for c in ("bucket", "bits", "round")))
    return {bucket: bits for bucket, bits, at in rows if at == number}
