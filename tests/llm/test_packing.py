"""Packed sequences: an exact round trip to the tokenizer's ids, and tight packing."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sentinela.llm import packing
from tests.llm.corpora import no_documents, odd_documents


def test_pieces_rebuild_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs, size = odd_documents(spark), 512
    found = defaultdict(set)
    places = defaultdict(list)
    rows = packing.packed_sequences(docs, path, size).collect()
    for r in rows:
        found[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        cuts = [ids[at : at + size] for at in range(0, len(ids), size)]
        expected = {(k, k * size, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)}
        assert found[r.doc_id] == expected
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size
    assert len(places) <= math.ceil(sum(r.length for r in rows) / size) + 1


def test_words_that_hold_special_tokens_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "a<|startoftext|>b <|endoftext|> they're x y İ ǅ é <|startoftext|>"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(packing.WordEncoder(path).encode([text.encode()])), "<u4").tolist() == expected


def test_documents_fill_close_fits_first():
    sequence, offset = packing.place(np.array([10, 7, 6, 4, 3, 1]), 10)
    assert sequence.max() + 1 == 4 and offset[0] == 0
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 900, 3000))[::-1]
    assert packing.place(lengths, 1000)[0].max() + 1 <= lengths.sum() / 1000 * 1.01 + 1


def test_no_documents(spark):
    assert packing.packed_sequences(no_documents(spark)).count() == 0
