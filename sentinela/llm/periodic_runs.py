"""Stretches of text that repeat one phrase over and over.

A run is a stretch of words with a period: words that many places apart are
equal. Runs hold squares, a phrase followed by itself, and the last square of a
run branches: what follows its two halves differs. So the two halves are
neighbours in an interval of the suffix array, but in different parts of it. For
every border in the array, the suffixes on its smaller side look for a partner
at that distance on the other side. Each square found is then rotated to the
left as far as its period holds, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import map_texts

# Words searched in one go. Longer texts are searched on their own, with some 200 bytes of memory a word.
WORDS_AT_ONCE = 250_000


def prefix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array, and for 1, 2, 4 ... symbols the rank of what starts at each place.

    Equal ranks mean equal symbols over that length. Places past the end rank -1.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    ranks, levels, length = np.full(n + 1, -1, np.int32), [], 1
    ordered = symbols[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    ranks[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels.append(ranks)
    tied = np.flatnonzero(~new | ~np.concatenate([new[1:], [True]]))
    while len(tied):
        # Suffixes that share their first symbols are told apart by as many symbols again.
        at = order[tied]
        keys = (ranks[at].astype(np.int64) << 32) + ranks[np.minimum(at + length, n)] + 1
        sort = np.argsort(keys, kind="stable")
        at, keys = at[sort], keys[sort]
        order[tied] = at
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks = ranks.copy()
        ranks[at] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        levels.append(ranks)
        tied = tied[~new | ~np.concatenate([new[1:], [True]])]
        length *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Number of symbols that each suffix in the array shares with the one before it."""
    shared = np.zeros(len(order), np.int32)
    first = levels[0][order]
    at = np.flatnonzero(first[1:] == first[:-1]) + 1
    one, other = order[at - 1], order[at]
    for k in range(len(levels) - 1, -1, -1):
        more = (levels[k][one] == levels[k][other]).astype(np.int32) << k
        one, other = one + more, other + more
    shared[at] = other - order[at]
    return shared


def squares(order: np.ndarray, levels: list[np.ndarray], most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that cannot be moved to the right.

    ``most`` is the longest period that matters at each place.
    """
    n = len(order)
    place = levels[-1]
    shared = common_prefixes(order, levels)
    borders = np.flatnonzero((shared > 0) & (shared <= most[order]))
    depth = shared[borders]
    # Lowest numbers of 1, 2, 4 ... entries from each place on, as far as the longest group of equal words.
    lows = [shared]
    longest = np.diff(np.flatnonzero(np.concatenate([shared == 0, [True]])), prepend=0).max(initial=1)
    while 1 << len(lows) <= longest:
        half = 1 << (len(lows) - 1)
        low = lows[-1].copy()
        np.minimum(low[:-half], lows[-1][half:], out=low[:-half])
        low[n - 2 * half + 1 :] = 0
        lows.append(low)
    # A border parts the suffixes from ``left`` on from those before ``right``, within its interval.
    left, right = borders.copy(), borders + 1
    for k in range(len(lows) - 1, -1, -1):
        step = 1 << k
        left -= step * ((left >= step) & (lows[k][left - step] >= depth))
        right += step * ((right < n) & (lows[k][np.minimum(right, n - 1)] > depth))
    left -= 1
    from_left = borders - left < right - borders
    low, high = np.where(from_left, left, borders), np.where(from_left, borders, right)
    other_low, other_high = np.where(from_left, borders, left), np.where(from_left, right, borders)
    sizes = high - low
    owner = np.repeat(np.arange(len(borders)), sizes)
    suffix = order[np.arange(len(owner)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)]
    period, other_low, other_high = depth[owner], other_low[owner], other_high[owner]
    starts, periods = [], []
    for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (partner >= 0) & (partner < n)
        found = place[np.where(inside, partner, n)]
        hit = inside & (found >= other_low) & (found < other_high)
        starts.append(start[hit])
        periods.append(period[hit])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, most: np.ndarray, exponent: int, least: int) -> np.ndarray:
    """Rows of start, length and period of all runs, in order.

    A run repeats its period ``exponent`` times and has ``least`` symbols, at
    the least. No neighbouring symbol continues it.
    """
    order, levels = prefix_ranks(symbols)
    start, period = squares(order, levels, most)
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        back = start - (1 << k)
        inside = np.maximum(back, 0)
        same = (back >= 0) & (levels[k][inside] == levels[k][inside + period])
        start = np.where(same, back, start)
    long = end - start >= np.maximum(least, exponent * period)
    found = np.stack([start, end - start, period], axis=1)[long].astype(np.int64)
    # A run is also found by multiples of its period: the smallest one counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _portions(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time."""
    portion, size = [], 0
    for text in texts:
        words = text.split()
        if portion and size + len(words) > WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(words)
        size += len(words)
    if portion:
        yield portion


def search(texts: list[bytes], exponent: int, least: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and the text with every run cut down to its first period."""
    for portion in _portions(texts):
        sizes = np.array([len(words) for words in portion])
        ends = np.cumsum(sizes)
        # A word is named after the place where its text first has it, so no two texts share a name.
        symbols = np.empty(ends[-1], np.int32)
        for words, end in zip(portion, ends.tolist()):
            start = end - len(words)
            symbols[start:end] = list(map({}.setdefault, words, range(start, end)))
        most = np.repeat(np.where(sizes >= least, sizes // exponent, 0), sizes)
        runs = find_runs(symbols, most, exponent, least) if len(symbols) else np.empty((0, 3), np.int64)
        cuts = np.searchsorted(runs[:, 0], ends).tolist()
        for words, end, low, high in zip(portion, ends.tolist(), [0, *cuts], cuts):
            found = [(s - end + len(words), length, period) for s, length, period in runs[low:high].tolist()]
            keep = np.ones(len(words), bool)
            for start, length, period in found:
                keep[start + period : start + length] = False
            yield found, b" ".join(compress(words, keep.tolist()) if found else words)


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Runs of repeated phrases in every document.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as word number from 0,
    ``length`` and smallest ``period`` in words, by start, then period) and
    ``collapsed``: the words joined by one blank, without those that a run
    repeats after its first period. A run has ``exponent`` periods and ``least``
    words at the least.

    A null text has no words, no runs and an empty result. Rows that repeat a
    ``doc_id`` are searched each; an empty table gives an empty one.
    """

    def compute(texts: list[bytes]) -> list:
        found = list(search(texts, exponent, least))
        names = ("start", "length", "period")
        return [
            [len(text.split()) for text in texts],
            [[dict(zip(names, run)) for run in runs] for runs, _ in found],
            [collapsed.decode() for _, collapsed in found],
        ]

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return map_texts(docs, f"n_words bigint, runs array<{run}>, collapsed string", compute)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document with its strongest run, to compare corpora and versions of them.

    Returns ``doc_id``, ``n_runs``, then ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length by period, rounded down) of the run
    that repeats most often; of equals the first, then the shortest period. They
    are null without a run. ``runs_sha256`` covers one line ``start,length,period``
    per run, ``collapsed_sha256`` the collapsed text.
    """
    strongest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
                r["length"].alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = "strongest"
    return periodic_runs(docs).withColumn(best, strongest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col(f"{best}.start")).alias("start"),
        F.col(f"{best}.length").alias("length"),
        (-F.col(f"{best}.period")).alias("period"),
        F.expr(f"1000 * {best}.length div -{best}.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
