"""Token counts of whole texts for byte-level BPE vocabularies.

The words of a batch become pre-tokens once each. All pre-tokens lie in one
ragged array of symbols, and every round joins the lowest-ranked pair of each of
them at the same time. What is left when no pair joins are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentinela.llm.common import map_texts

NO_PAIR = np.int32(2**31 - 1)
# Words whose counts a worker keeps before it starts anew.
CACHED_WORDS = 1_000_000
# Bytes of text split into words in one go; a longer text is split on its own.
BYTES_AT_ONCE = 2_000_000


class MergeTable:
    """The merges of a vocabulary as arrays that answer many pairs at once."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        self.joined = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.size = len(vocab)
        keys = left * self.size + right
        # Of merges listed twice, the later rank holds.
        self.keys, last = np.unique(keys[::-1], return_index=True)
        self.ranks = (len(keys) - 1 - last).astype(np.int32)
        # A symbol may be part of a merge that ranks before the one that makes it. Such a merge must be
        # applied one place at a time, since its result can join before the next place does.
        first_use = np.full(self.size, NO_PAIR)
        for part in (left, right):
            np.minimum.at(first_use, part, np.arange(len(keys), dtype=np.int32))
        self.one_by_one = first_use[self.joined] < np.arange(len(keys))
        single = [(ord(s), i) for s, i in vocab.items() if len(s) == 1]
        self.inside = np.zeros(max(c for c, _ in single) + 1, np.int32)
        self.final = self.inside.copy()
        for code, symbol in single:
            self.inside[code] = symbol
            self.final[code] = vocab[chr(code) + suffix]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NO_PAIR`` where they don't join."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)

    def count(self, pretokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token, none of which may be empty."""
        counts = np.zeros(len(pretokens), np.int64)
        sizes = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        codes = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes) - 1
        symbols = self.inside[codes]
        symbols[ends] = self.final[codes[ends]]
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[ends] = NO_PAIR
        owners = np.arange(len(pretokens))
        while len(owners):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            done = lowest == NO_PAIR
            if done.any():
                counts[owners[done]] = sizes[done]
                going = np.repeat(~done, sizes)
                symbols, ranks = symbols[going], ranks[going]
                owners, sizes, lowest = owners[~done], sizes[~done], lowest[~done]
                continue
            sequence = np.repeat(np.arange(len(owners)), sizes)
            at = np.flatnonzero(ranks == lowest[sequence])
            # Of places that overlap, as in a run of one symbol, every second one joins.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            first = np.diff(sequence[at], prepend=-1) != 0
            at = at[(place % 2 == 0) & (first | ~self.one_by_one[ranks[at]])]
            symbols[at] = self.joined[ranks[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            # A joined symbol ends its pre-token where its right part did.
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            last[at] = last[at + 1]
            sizes = sizes - np.bincount(sequence[at], minlength=len(sizes))
            at = at - np.arange(len(at))
            symbols, ranks, last = symbols[left], ranks[left], last[left]
            changed = np.concatenate([at, at[at > 0] - 1])
            pairs = changed[~last[changed]]
            ranks[changed] = NO_PAIR
            ranks[pairs] = self.rank(symbols[pairs], symbols[pairs + 1])
        return counts


class TokenCounter:
    """Token counts of texts for a tokenizer that drops white space and never joins across it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = MergeTable(json.loads(self.tokenizer.to_str())["model"])
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        if [p for p, _ in self._pretokens(" a\nb")] != [self._pretokens(p)[0][0] for p in "ab"] or any(re.search(r"\s", s) for s in special):
            raise ValueError(f"{path}: only vocabularies that drop white space can be counted word by word")
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[bytes, int] = {}

    def _pretokens(self, text: str) -> list[tuple[str, int]]:
        """Pre-tokens of a text, each with the number of blanks before it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
        before = np.searchsorted(blanks, [start for _, (start, _) in found]).tolist()
        return [(pretoken, n) for (pretoken, _), n in zip(found, before) if pretoken]

    def count(self, texts: list[bytes]) -> list[int]:
        counts: list[int] = []
        # Texts are dealt by the place where they start in the batch.
        dealt = (np.cumsum([0, *map(len, texts)])[:-1] // BYTES_AT_ONCE).tolist()
        for _, portion in groupby(zip(dealt, texts), key=itemgetter(0)):
            words = [text.split() for _, text in portion]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self._learn(list(set().union(*words).difference(self.known)))
            counts += [sum(map(self.known.__getitem__, some)) for some in words]
        return counts

    def _learn(self, words: list[bytes]) -> None:
        totals = np.zeros(len(words), np.int64)
        # Words go through the clean-up together. The few that hold special strings or white space
        # of other scripts, where the clean-up makes blanks, go on their own.
        together, runs = [], []
        for n, text in enumerate(map(bytes.decode, words)):
            if (text.isascii() or text.split() == [text]) and not self.special.search(text):
                together.append((n, text))
            else:
                parts = self.special.split(text)
                totals[n] = len(parts) - 1
                runs += [([n] * (1 + len(part)), part) for part in parts if part]
        if together:
            numbers, texts = zip(*together)
            runs.append((numbers, " ".join(texts)))
        number: dict[str, int] = {}
        owner, token = [], []
        for owners, text in runs:
            for pretoken, blanks in self._pretokens(text):
                owner.append(owners[blanks])
                token.append(number.setdefault(pretoken, len(number)))
        if number:
            np.add.at(totals, owner, self.merges.count(list(number))[token])
        self.known.update(zip(words, totals.tolist()))


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read; by default the word-level vocabulary in the folder ``TOKENIZER_DIR``.
    No begin or end marks are added. Special strings inside a text count as one
    token each. A null text counts as empty and has no tokens; rows that repeat
    a ``doc_id`` are counted each, and an empty table gives an empty one.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def compute(texts: list[bytes]) -> list:
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(tokenizer)
        return [list(map(len, texts)), _counters[tokenizer].count(texts)]

    return map_texts(docs, "n_bytes bigint, n_tokens bigint", compute).withColumn("over_limit", F.col("n_tokens") > limit)
