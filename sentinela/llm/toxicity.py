"""Toxicity scores from a weighted lexicon.

Texts are folded to a skeleton in which look-alike letters of other scripts,
stray accents and digits written for letters no longer differ from the letters. An Aho-Corasick
automaton then finds every lexicon entry that begins a word, in one pass over
the whole text. Entries inside an exception phrase do not count. The summed
weights are divided by the text's length.

The lexicon is learned from labelled documents: word beginnings that mark toxic
documents and are all but absent from the others.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import labelled, map_texts

# Letters of other scripts that look like Latin ones, and signs and digits written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
# Accented letters that languages tell apart from the plain ones. Other accents are disguise.
OWN_LETTERS = "äöüßàâçéèêëîïôùûœæñáíóúåøãõ"
# Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "circus clown", "stupid question", "not stupid")
# Labelled documents of either class from which the lexicon is learned, at most.
TRAINING_ROWS = 1500
STEM = range(4, 11)
# A word beginning enters the lexicon if words with it are so many times rarer in clean documents.
RARER = 8


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {}
    for code in [*range(0x80, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if base.isascii() and base.isalnum() and chr(code).lower() not in OWN_LETTERS:
            table[code] = base
    table |= {c: " " for c in range(128) if not chr(c).isalnum()}
    for mark in [*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), 0xFEFF]:
        table[mark] = None
    for sign, letter in LOOK_ALIKES.items():
        table |= {ord(sign): letter, ord(sign.upper()[0]): letter}
    # An l may be written 1 and an i may too, so both are one letter.
    return {k: "i" if v == "l" else v for k, v in table.items()} | {ord("l"): "i", ord("L"): "i"}


FOLDING = _folding()


def fold(text: str) -> str:
    """Skeleton of a text: lower case, one letter for all that look like it, spaces for signs."""
    return " " + text.lower().translate(FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, exception phrases, and the density that scores one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    middle: float = 1.0

    def densities(self, texts: list[bytes]) -> np.ndarray:
        """Summed weight per character of every text."""
        automaton = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            automaton.add_word(" " + word, (len(word), weight))
        for phrase in self.exceptions:
            phrase = fold(phrase)
            if phrase[1:] not in self.weights:
                automaton.add_word(phrase, (len(phrase) - 1, 0.0))
        if not len(automaton):
            return np.zeros(len(texts))
        automaton.make_automaton()
        return np.array([self._weigh(automaton, fold(t.decode("utf-8", "replace"))) for t in texts])

    @staticmethod
    def _weigh(automaton: ahocorasick.Automaton, folded: str) -> float:
        found = [(end - size, end, weight) for end, (size, weight) in automaton.iter(folded)]
        excused = [(start, end) for start, end, weight in found if not weight]
        total, last = 0.0, (-1, 0.0)
        for start, end, weight in found:
            if weight and not (excused and any(a <= start and end <= b for a, b in excused)):
                # Of entries that begin at the same letter, the heaviest counts.
                total += max(0.0, weight - last[1]) if start == last[0] else weight
                last = (start, max(weight, last[1]) if start == last[0] else weight)
        return total / len(folded)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Toxicity of every text from 0 to 1."""
        density = self.densities(texts)
        return density / (density + self.middle)


def _stems(words: list[str]) -> Iterator[str]:
    return (word[:size] for word in words for size in STEM if size <= len(word))


def learn_stems(toxic: list[list[str]], clean: list[list[str]], least: int = 3, wanted: int = 4) -> dict[str, float]:
    """Word beginnings with their log odds, from the distinct words of toxic and clean documents.

    Takes the beginning that marks the most toxic documents not yet marked
    ``wanted`` times, again and again, until it would add fewer than ``least``
    documents or one in a hundred.
    """
    marked, toxic_words, clean_words = defaultdict(set), Counter(), Counter()
    for n, words in enumerate(toxic):
        for stem in _stems(words):
            marked[stem].add(n)
            toxic_words[stem] += 1
    marked = {stem: docs for stem, docs in marked.items() if len(docs) >= least}
    for words in clean:
        clean_words.update(filter(marked.__contains__, _stems(words)))
    times_rarer = {
        stem: (toxic_words[stem] / len(toxic)) / ((clean_words[stem] + 0.5) / (len(clean) + 1)) for stem in marked
    }
    odds = {stem: math.log(times) for stem, times in times_rarer.items() if times >= RARER}
    need, chosen = np.full(len(toxic), wanted), {}
    rows = {stem: np.fromiter(marked[stem], np.int64) for stem in odds}
    # Counts only fall, so a beginning whose last count is too low needs no new one.
    gains = {stem: len(docs) for stem, docs in rows.items()}
    while gains:
        best, worth = None, 0.0
        for stem in sorted(gains, key=lambda s: (-gains[s], -len(s), s)):
            if gains[stem] * (1 + STEM.stop / 50) < worth:
                break
            gains[stem] = int((need[rows[stem]] > 0).sum())
            # Of beginnings that mark nearly the same documents, the longer one is the surer sign.
            if gains[stem] * (1 + len(stem) / 50) > worth:
                best, worth = stem, gains[stem] * (1 + len(stem) / 50)
        if best is None or gains[best] < max(least, len(toxic) / 100):
            break
        chosen[best] = odds[best]
        need[rows[best]] -= 1
        gains = {s: g for s, g in gains.items() if not (s.startswith(best) or best.startswith(s))}
    return chosen


def _mark(parts: list[bytes]) -> int:
    """Smallest hash of the phrases of three words, which near copies share."""
    phrases = zip(parts, parts[1:], parts[2:])
    return min((xxhash.xxh64_intdigest(b" ".join(p)) >> 1 for p in phrases), default=len(parts))


def _parts(text: bytes) -> list[bytes]:
    return fold(text.decode("utf-8", "replace")).encode().split()


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, folds: int = 5, held_out: int = 0) -> Lexicon:
    """Learn a lexicon from at most ``rows`` labelled documents of either class.

    Documents whose fold is ``held_out`` are not used. Of documents that share
    their rarest-hashed phrase, which near copies do, one is used. Without toxic
    labels the lexicon is empty and every text scores 0. The texts themselves stay
    on the executors: only beginnings of their distinct words and their densities
    are collected.
    """
    sample = docs.join(F.broadcast(labelled(labels, "toxic", folds, held_out, rows)), "doc_id")

    def features(texts: list[bytes]) -> list:
        parts = [_parts(text) for text in texts]
        words = [[w.decode()[: STEM.stop - 1] for w in set(p) if len(w) >= STEM.start] for p in parts]
        return [words, [_mark(p) for p in parts]]

    known = map_texts(sample, "words array<string>, mark bigint", features)
    known = known.join(F.broadcast(labelled(labels, "toxic", folds, held_out, rows)), "doc_id")
    found = known.dropDuplicates(["label", "mark"]).orderBy("doc_id").collect()
    toxic, clean = ([r for r in found if r.label == value] for value in (1, 0))
    if not toxic:
        return Lexicon({})
    lexicon = Lexicon(learn_stems([r.words for r in toxic], [r.words for r in clean]))

    def weigh(texts: list[bytes]) -> list:
        return [[_mark(_parts(text)) for text in texts], lexicon.densities(texts)]

    weighed = map_texts(sample, "mark bigint, density double", weigh).groupBy("doc_id", "mark")
    density = {(r.doc_id, r.mark): r.density for r in weighed.agg(F.min("density").alias("density")).collect()}
    low, high = (np.sort([density[r.doc_id, r.mark] for r in group]) for group in (clean, toxic))
    return Lexicon(lexicon.weights, middle=halfway(low, high))


def halfway(low: np.ndarray, high: np.ndarray) -> float:
    """The density that tells clean from toxic documents with the fewest errors, between its neighbours."""
    steps = np.unique(np.concatenate([low, high]))
    steps = steps[steps > 0]
    if not len(steps):
        return 1.0
    missed = np.searchsorted(high, steps) / max(1, len(high))
    wrong = 1 - np.searchsorted(low, steps) / max(1, len(low))
    best = int(np.argmin(missed + wrong))
    below = steps[best - 1] if best else steps[best] / 4
    return float(math.sqrt(below * steps[best]))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every row.

    Null and empty texts score 0.
    """

    def compute(texts: list[bytes]) -> list:
        scores = lexicon.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, "score double, predicted int", compute)
