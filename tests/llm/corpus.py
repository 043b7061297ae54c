"""A small made-up corpus with the odd rows every corpus operator has to handle."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, count long, seed string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def make_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = prose(70)
    texts: list[str | None] = [None, "", "  \t\n", "word", "a b c d", "a b c d", "A B c D", "x " * 300]
    texts += [prose(rng.randint(5, 150)) for _ in range(40)]
    base = prose(120)
    for k in range(12):  # near copies: one word changed in each
        changed = base.split(" ")
        changed[k * 9] = f"new{k}"
        texts.append(" ".join(changed))
    texts += [base, base, base]
    texts += [f"{prose(rng.randint(0, 40))} {shared} {prose(rng.randint(0, 40))}" for _ in range(10)]
    texts.append(f"{prose(3000)} {shared} {prose(3000)} {shared}")
    return texts


def make_documents(spark):
    """All texts, with extra columns whose names the operators also use."""
    sources = ["web", "books", None, "code"]
    rows = [(i + 1, t, "en", sources[i % 4] if i % 3 else "web", len(t or ""), i, "x") for i, t in enumerate(make_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
