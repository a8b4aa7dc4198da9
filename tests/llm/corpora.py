"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "sto", "tra") for b in ("ran", "sel", "tik", "vor", "zum", "")]

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, digest int, size string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, ties, copies, near copies and one very long text."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 1, 40, 41, 120, 300)]
    edited = base[5].split()
    edited[150] = "changed"
    return [
        None, "", "  \n\t", *base, base[2], base[2] + " ", base[4].upper(), " ".join(edited), None,
        base[3].replace(" ", "\n"), "é ß 漢字 \x1c x", "one", "one", sentence(rng, 60_000),
    ]


def rows(texts: list[str | None]) -> list[tuple]:
    """Rows with null languages and sources, and columns whose names operators also use."""
    return [
        (n, text, None if n % 4 == 0 else "en", None if n % 5 == 0 else f"s{n % 3}", None, "x", 1, None)
        for n, text in enumerate(texts)
    ]


def odd_documents(spark):
    made = rows(odd_texts())
    return spark.createDataFrame([*made, made[7], made[7]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
