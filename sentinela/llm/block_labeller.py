"""A bidirectional LSTM that tells the article of a page from everything around it.

Each text block becomes a vector of its hashed tag path, its hashed words and a
few measures. The network reads the blocks of a page in both directions, so the
label of a block depends on the whole page.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np

from sentinela.llm.html_blocks import Block

PATH, INNER, WORD, HIDDEN = 224, 32, 16, 24
WIDTH = PATH + INNER + WORD + 6
# Block vectors scored at once, padding included, which bounds memory.
CELLS = 1 << 14
# Composed pages to learn from.
COMPOSED_PAGES = 3000

# Ways in which pages hold their article, and what they put around it.
ARTICLE_PATHS = (
    "article", "main", "main article", "div .content", "div .main .content", "div .post .body", "div .entry .content",
    "section .story", "div .article", "div .text", "div .page .content", "div",
)
AROUND_PATHS = (
    "nav ul li", "nav", "header", "header div", "header nav ul li", "div .header", "div .menu ul li", "ul .nav li",
    "div .breadcrumb", "div .navigation ul li", "div .top .bar",
    "div .ad", "div .ads", "div .advert", "div .advertisement", "div .banner", "div .sponsored p", "div .promo p",
    "div .cookie p", "div .cookie .notice p", "div .notice p", "div .consent p", "div .popup p", "div .alert",
    "form", "form p", "form label", "form div", "div .newsletter p", "div .subscribe form p", "div .search form",
)
AFTER_PATHS = (
    "aside", "aside p", "aside h3", "aside ul li", "div .sidebar p", "div .sidebar ul li", "div .widget p", "div .widget h4",
    "div .related ul li", "div .related .posts", "div .share", "div .social ul li", "div .tags", "div .newsletter form p",
    "footer", "footer p", "footer ul li", "div .footer", "div .footer p", "div .copyright", "div .legal p",
)
# Where readers write: the names of the section and of one remark in it.
REMARK_SECTIONS = (
    "section .comments", "div .comments", "div .comments ol .commentlist li", "ol .commentlist li", "ol .comments li",
    "ul .comment .list li", "div .responses", "div .replies", "div .discussion", "div .respond", "section .comments article", "div .thread .comments",
)
REMARKS = ("p", "div .comment p", "div .comment .body p", "div .comment", "div .reply p", "li .comment p")
# What stands between the paragraphs of an article.
INSETS = (
    "h2", "h2", "h3", "ul li", "ul li", "ul li", "ol li", "ol li", "blockquote p", "table tr td", "table tr th", "pre",
    "figure figcaption", "dl dt", "dl dd",
)


@lru_cache(maxsize=1 << 16)
def _slot(word: str, size: int) -> int:
    return crc32(word.encode()) % size


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, block in zip(out, blocks):
        for name in block.path:
            # Two places for each name, so that hardly any two names look alike.
            row[_slot(name, PATH)] = row[_slot(name + " again", PATH)] = 1
        if block.path:
            row[PATH + _slot(block.path[-1], INNER)] = 1
        words = block.text.lower().split()
        counts = np.bincount([crc32(w.encode()) % WORD for w in words], minlength=WORD)
        row[PATH + INNER : PATH + INNER + WORD] = counts / len(words)
        size = len(block.text)
        row[-6:] = (
            log(1 + size) / 8,
            log(1 + len(words)) / 6,
            block.linked / size,
            block.text[-1] in ".!?…\"'”»",
            sum(map(block.text.count, ",.;")) / len(words),
            1,
        )
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Direction:
    """One LSTM: weights of the input, of the last state, and the bias of its four gates."""

    read: np.ndarray
    recall: np.ndarray
    bias: np.ndarray

    def run(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States for padded sequences ``x`` (step, page, feature); ``real`` marks true blocks."""
        n = HIDDEN
        given = x @ self.read + self.bias
        state = cell = np.zeros((x.shape[1], n), np.float32)
        states, steps = np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            gates = given[t] + state @ self.recall
            open_, new = _sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n :])
            add, hold, show = open_[:, :n], open_[:, n : 2 * n], open_[:, 2 * n :]
            last, last_cell = state, cell
            cell = (hold * cell + add * new) * real[t]
            shown = np.tanh(cell)
            state = show * shown
            states[t] = state
            if keep:
                steps.append((last, last_cell, add, hold, show, new, shown))
        return states, steps

    def slopes(self, x: np.ndarray, real: np.ndarray, steps: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the loss for the three weights, from its slopes for the states."""
        gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        recall = np.zeros_like(self.recall)
        state = cell = np.zeros(wanted.shape[1:], np.float32)
        for t in reversed(range(len(x))):
            last, last_cell, add, hold, show, new, shown = steps[t]
            state = state + wanted[t]
            cell = (cell + state * show * (1 - shown**2)) * real[t]
            gates[t] = np.concatenate(
                [cell * new * add * (1 - add), cell * last_cell * hold * (1 - hold), state * shown * show * (1 - show), cell * add * (1 - new**2)], 1
            )
            recall += last.T @ gates[t]
            state, cell = gates[t] @ self.recall.T, cell * hold
        flat = gates.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, x.shape[2]).T @ flat, recall, flat.sum(0)]


@dataclass
class Labeller:
    """Both directions and the weights that turn their states into a label."""

    forward: Direction
    backward: Direction
    out: np.ndarray
    base: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> Labeller:
        def direction() -> Direction:
            bias = np.zeros(4 * HIDDEN, np.float32)
            bias[HIDDEN : 2 * HIDDEN] = 1
            draw = [rng.normal(0, n**-0.5, (n, 4 * HIDDEN)).astype(np.float32) for n in (WIDTH, HIDDEN)]
            return Direction(*draw, bias)

        return cls(direction(), direction(), rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        one, two = self.forward, self.backward
        return [one.read, one.recall, one.bias, two.read, two.recall, two.bias, self.out, self.base]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if len(p)), key=lambda n: -len(pages[n]))
        while order:
            size = max(1, CELLS // len(pages[order[0]]))
            now, order = order[:size], order[size:]
            x, real = padded([pages[n] for n in now])
            ahead, _ = self.forward.run(x, real)
            back, _ = self.backward.run(x[::-1], real[::-1])
            scores = np.concatenate([ahead, back[::-1]], 2) @ self.out + self.base
            for column, n in enumerate(now):
                found[n] = scores[: len(pages[n]), column] > 0
        return found

    def learn_step(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        """Slopes of the mean loss for all weights."""
        x, real = padded(pages)
        wanted, _ = padded([w[:, None].astype(np.float32) for w in labels])
        ahead, ahead_steps = self.forward.run(x, real, keep=True)
        back, back_steps = self.backward.run(x[::-1], real[::-1], keep=True)
        states = np.concatenate([ahead, back[::-1]], 2)
        off = (_sigmoid(states @ self.out + self.base) - wanted[..., 0]) * real[..., 0] / real.sum()
        into = off[..., None] * self.out
        return [
            *self.forward.slopes(x, real, ahead_steps, into[..., :HIDDEN]),
            *self.backward.slopes(x[::-1], real[::-1], back_steps, into[::-1, :, HIDDEN:]),
            np.tensordot(off, states, 2),
            off.sum(keepdims=True)[0],
        ]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (step, page, feature), and which steps are real."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros((longest, len(pages), 1), np.float32)
    for n, page in enumerate(pages):
        x[: len(page), n] = page
        real[: len(page), n] = 1
    return x, real


def marked_article(blocks: list[Block]) -> np.ndarray | None:
    """Labels of a page that marks its article by an element of that name; None if it does not."""
    apart = {"nav", "aside", "footer", "form", "header"}
    inside = np.array(["article" in b.path and not apart & {*b.path} for b in blocks], bool)
    remarks = any(n.startswith((".comment", ".respon", ".discuss", ".repl")) for b in blocks for n in b.path)
    return inside if inside.any() and not remarks else None


def composed_page(rng: random.Random, prose: list[str], short: list[str]) -> tuple[list[Block], np.ndarray]:
    """A page with an article and surroundings in an invented layout, from given texts, with its labels.

    Links occur inside and outside articles, and some boxes have names that say nothing.
    """
    blocks: list[Block] = []
    labels: list[bool] = []

    def box() -> str:
        return "div ." + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))

    outer = ("html", "body", *rng.choice(["", "", "div .page", "div .wrapper", "div .container", box()]).split())

    def add(path: str, text: str, article: bool, linked: float = 0) -> None:
        blocks.append(Block(text, (*outer, *path.split()), round(linked * len(text))))
        labels.append(article)

    def around(paths: tuple[str, ...], most: int) -> None:
        for path in rng.sample(paths, rng.randint(1, most)):
            wordy = path.endswith(" p") or path in ("aside", "footer", "div .ad")
            pool = prose if wordy and rng.random() < 0.6 else short
            linked = rng.random() < (0.9 if "li" in path else 0.3)
            for _ in range(rng.randint(1, 5)):
                add(path, rng.choice(pool), False, linked)

    around(AROUND_PATHS, 4)
    home = rng.choice(ARTICLE_PATHS) if rng.random() < 0.6 else rng.choice([box(), f"{box()} {box()}", f"article {box()}"])
    if rng.random() < 0.8:
        add(f"{home} {rng.choice(['h1', 'h1', 'h2', 'header h1'])}", rng.choice(short), True)
    inner = rng.choice(["p", "p", "p", "p", "div", ""])
    links = rng.choice([0, 0.3, 0.8])
    for _ in range(rng.randint(1, 10)):
        add(f"{home} {inner}", rng.choice(prose), True, rng.choice([1, rng.random(), rng.random()]) if rng.random() < links else 0)
        if rng.random() < 0.3:
            insets, pool = rng.choices(INSETS, k=rng.randint(1, 2)), rng.choice([short, short, prose])
            for _ in range(rng.randint(1, 6)):
                add(f"{home} {rng.choice(insets)}", rng.choice(pool), True, rng.choice([1, 1, rng.random()]) if rng.random() < links else 0)
        if rng.random() < 0.06:
            add(f"{home} {rng.choice(['div .ad', 'div .advert', 'aside p', 'div .related ul li', 'form p'])}", rng.choice(short), False, rng.random() < 0.5)
    if rng.random() < 0.6:
        section, remark = rng.choice(REMARK_SECTIONS), rng.choice(REMARKS)
        section = f"{home} {section}" if rng.random() < 0.2 else section
        if rng.random() < 0.6:
            add(f"{section} {rng.choice(['h2', 'h3', 'p'])}", rng.choice(short), False)
        for _ in range(rng.randint(1, 5)):
            if rng.random() < 0.4:
                add(rng.choice([section, f"{section} {remark}"]).removesuffix(" p"), rng.choice(short), False, rng.random() < 0.3)
            add(f"{section} {remark}", rng.choice(rng.choice([short, prose, prose])), False, rng.choice([0, 0, 0, 1]) * rng.random())
    around(AFTER_PATHS, 5)
    return blocks, np.array(labels)


def train(pages: list[list[Block]], steps: int = 800, batch: int = 32, rate: float = 0.01, seed: int = 3) -> Labeller:
    """Learn from pages that mark their article and from composed pages with the same texts."""
    rng = random.Random(seed)
    texts = [b.text for page in pages for b in page]
    prose = [t for t in texts if len(t) >= 80] or ["A longer sentence stands for the text of an article, with a full stop."]
    short = [t for t in texts if len(t) < 80] or ["Menu"]
    marked = [(vectors(p), labels) for p in pages if (labels := marked_article(p)) is not None]
    composed = [(vectors(p), labels) for p, labels in (composed_page(rng, prose, short) for _ in range(1200))]
    model = Labeller.new(np.random.default_rng(seed))
    weights = model.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.sample(composed, batch) + rng.sample(marked, min(len(marked), batch // 3))
        slopes = model.learn_step(*map(list, zip(*chosen)))
        pace = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for w, s, m, q in zip(weights, slopes, mean, square):
            m += 0.1 * (s - m)
            q += 0.001 * (s * s - q)
            w -= (pace * m / (np.sqrt(q) + 1e-8)).astype(np.float32)
    return model
