"""Spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetcross.llm import spelling


def edits(word: str) -> set[str]:
    """The word with each one letter taken out or hidden."""
    return {word[:i] + x + word[i + 1 :] for i in range(len(word)) for x in ("", "?")}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {x: n for x, n in counts.items() if len(x) >= 6 and n >= 5}
    forms, many = {}, {}
    for word, n in words.items():
        others = [x for x in words if abs(len(x) - len(word)) < 2 and near(x, word)]
        many[word] = len(others)
        if others and words[best := min(others, key=lambda x: (-words[x], x))] >= 5 * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {x: (forms.get(x), root(x), n, many[x], words.get(forms.get(x))) for x, n in words.items()}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    bases = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "x" * 3000, "x" * 3001, "ÿàààààà"]
    words = [*bases, *(rng.choice(sorted(edits(x))).replace("?", "b") for x in bases for _ in range(4))]
    rows: list[str | None] = [" ".join([rng.choice((x, x.title()))] * rng.choice((3, 5, 6, 40, 900))) for x in words if x]
    return [*rows, rows[0], None, "", " 12 ß ×÷ "]


@pytest.mark.parametrize("block", [1024, 7])
def test_variants_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rows = spark.createDataFrame([(x, 1) for x in texts], "text string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert got == brute_force(texts) and sum(x[0] is not None for x in got.values()) > 20


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
