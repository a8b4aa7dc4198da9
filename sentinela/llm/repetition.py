"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

Rolling hashes of the words give every n-gram of several lengths one number, so
repeats are found by sorting numbers. The rule then looks at characters, which
long words and short ones weigh alike: the share of a text inside n-grams and
lines that occurred before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import map_texts

SYMBOLS = b"#*$%&|<>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Largest share of characters in repeated n-grams of each length, and in repeated lines.
MOST_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_REPEATED_LINES = 0.2
WINDOW = 8


def _covered(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words at one of the starts."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(text: bytes) -> tuple[int, int, int, int, int, float, float]:
    """Counts of one text and its repeated shares.

    Returns the numbers of words, of characters in words, of symbols, of
    repeated lines and of words in repeated 8-word windows; then the highest
    share of characters in repeated n-grams relative to what is allowed, and
    the share in repeated lines.
    """
    words = text.split()
    if not words:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0, 0.0, 0.0
    chars = len(b"".join(words).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    repeated_lines = line_bytes = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
            line_bytes += len(line)
        elif line.strip():
            seen.add(line)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams, repeat_words, worst, lengths = hashes, 0, 0.0, None
    for size in range(2, min(max(MOST_REPEATED), len(words)) + 1):
        grams = grams[:-1] * MULTIPLIER + hashes[size - 1 :]
        if size not in MOST_REPEATED and size != WINDOW:
            continue
        ordered = np.sort(grams)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            # Longer n-grams cannot repeat either.
            break
        again = np.flatnonzero(np.isin(grams, twice))
        if size == WINDOW:
            repeat_words = int(_covered(again, size, len(words)).sum())
        _, first = np.unique(grams[again], return_index=True)
        later = _covered(np.delete(again, first), size, len(words))
        if lengths is None:
            lengths = np.fromiter(map(len, words), np.int64, len(words))
        worst = max(worst, float(lengths[later].sum() / lengths.sum()) / MOST_REPEATED[size])
    return len(words), chars, symbols, repeated_lines, repeat_words, worst, line_bytes / len(text)


def repetition(docs: DataFrame, least_words: int = 20, most_repeat_percent: int = 30) -> DataFrame:
    """Repetition counts of every document and whether it is kept.

    ``base_failed`` marks texts under ``least_words`` words or with more than
    ``most_repeat_percent`` of their words in repeated 8-word windows. ``kept``
    also asks that no more than the allowed share of characters lies in
    repeated n-grams and lines. A null text has no words and fails.
    """

    def compute(texts: list[bytes]) -> list:
        return list(zip(*map(measure, texts))) or [[]] * 7

    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    found = map_texts(docs, f"{counts}, gram_share double, line_share double", compute)
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeat_percent * F.col("n_words")
    )
    calm = (F.col("gram_share") <= 1) & (F.col("line_share") <= MOST_REPEATED_LINES)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & calm).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "gram_share", "line_share",
    )
