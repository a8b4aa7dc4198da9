"""Packing tokenized documents into training sequences of a fixed length.

Documents are placed by the sum-of-squares rule: of all places a document may
take, choose the one after which the squared numbers of open sequences per
remaining gap add up to the least. That keeps the gaps varied, so that later
documents find a close fit. Longest documents go first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sentinela.llm.common import checkpointed, whole_text

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SIGNS = b".,;:!?"
# Words whose ids a worker keeps; rarer ones are encoded again when they return.
CACHED_WORDS = 2_000_000
# Texts whose new words are encoded in one call.
TEXTS_AT_ONCE = 1000
# Pieces packed together in one task. Larger groups waste less, smaller ones need less time.
GROUP_PIECES = 25_000


class WordEncoder:
    """Token ids of whole texts from the cached ids of their words.

    For tokenizers that drop white space and never join what it separates, the
    ids of a text are those of its words in order. New words are encoded together.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        # Whether case does not matter and signs after a word are apart from it. Words of a to z can
        # then go straight to the merges and skip the tokenizer's clean-up, which costs more.
        probe = bytes(range(65, 91)) + SIGNS
        self.plain = self.tokenizer.encode(probe.decode(), add_special_tokens=False).ids == self._merged(probe)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of every text."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [text.split() for text in texts[at : at + TEXTS_AT_ONCE]]
            found = self._encode_words(set().union(*split).difference(self.known))
            full = len(self.known) >= CACHED_WORDS
            self.known.update(found)
            ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
            if full:
                for word in found:
                    del self.known[word]
            yield from ids

    def _encode_words(self, new: set[bytes]) -> dict[bytes, bytes]:
        plain = [w for w in new if self.plain and w.rstrip(SIGNS).isalpha()]
        merged, merged_ends = [], []
        for word in plain:
            merged += self._merged(word)
            merged_ends.append(len(merged))
        words = list(new.difference(plain))
        made = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(made.word_ids, np.int64), np.arange(len(words)), "right").tolist()
        found = {}
        for some, ids, some_ends in ((plain, merged, merged_ends), (words, made.ids, ends)):
            raw = np.array(ids, "<u4").tobytes()
            found |= {w: raw[4 * start : 4 * end] for w, start, end in zip(some, [0, *some_ends], some_ends)}
        return found

    def _merged(self, word: bytes) -> list[int]:
        letters = word.rstrip(SIGNS)
        ids = [token.id for token in self.merge(letters.lower().decode())]
        if len(letters) < len(word):
            ids += [token.id for token in self.merge(word[len(letters) :].decode())]
        return ids


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    A document's ids end with the end mark, so an empty one still has one token.
    Only documents longer than ``size`` are cut, into pieces of that size.
    """
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint"
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for n, ids in enumerate(_encoders[tokenizer].encode(batch.column(1).to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((n, k, k * size, len(part) // 4, zlib.crc32(part)))
            row, *made = zip(*rows) if rows else [()] * 5
            made = [pa.array(c, kind) for c, kind in zip(made, arrow.types[1:])]
            owner = batch.column(0).cast(arrow.types[0]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([owner, *made], schema=arrow)

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(run, schema)


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order."""
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    number = np.zeros(size + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Change in the sum of squares for taking a sequence with gap g and leaving gap g - length.
        gaps = number[length:size]
        change = np.where(gaps > 0, 2 * (number[: size - length] - gaps) + 2, np.iinfo(np.int64).max)
        if len(change):
            change[0] -= 1 + 2 * number[0] if gaps[0] else 0
        best = int(change.argmin()) if len(change) else 0
        if len(change) and gaps[best]:
            gap = best + length
            chosen = open_at[gap].pop()
            number[gap] -= 1
        else:
            gap, chosen, made = size, made, made + 1
        sequence[i], offset[i] = chosen, size - gap
        if gap > length:
            open_at[gap - length].append(chosen)
            number[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which must be a stored table.

    Pieces are dealt by a hash into groups of about ``group_pieces``, so every
    group sees the same mix of lengths and is packed on its own in one task.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    schema = StructType([*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(table["length"].to_numpy(), size)
        group = table["packed_in"][0].as_py()
        return (
            table.drop_columns(["packed_in"])
            .append_column("sequence_id", pa.array(sequence * groups + group))
            .append_column("offset", pa.array(offset))
        )

    dealt = pieces.withColumn("packed_in", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packed_in").applyInArrow(run, schema)


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read; by default the word-level vocabulary in the folder ``TOKENIZER_DIR``.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A null text counts as empty;
    rows that repeat a ``doc_id`` are packed each.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(checkpointed(token_pieces(docs, tokenizer, size)), size)
