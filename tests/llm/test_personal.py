"""Personal data against plain patterns, and what the random field adds. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fleetcross.llm import personal


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def card(text: str) -> bool:
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits(text)))]
    return 13 <= len(doubled) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
]


def plain(text: str) -> list[tuple[int, int, int]]:
    return [(label, *m.span()) for label, (pattern, right) in enumerate(PATTERNS, 1) for m in re.finditer(pattern, text) if right(m[0])]


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(2)
    pieces = ["a@b.cd", "@", ".", "-", "_", "x", "é", " ", "+", "1", "22", "192.0.2.7", "4000000000000002", "(555)", "555-0100", "+1 (555) 555-0100", "\n", "256"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20_000)]
    assert [x for x in texts if personal.certain(x) != plain(x)] == []
    assert sum(map(bool, map(plain, texts))) > 5000


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [f"You reach us at +1 (555) {rng.randint(200, 999)}-{rng.randint(1000, 9999)} or desk.{i}@mail.example.com, order {rng.randint(1000, 99999)} of version 2.1." for i in range(80)]
    return rows


def found(spark, texts):
    rows = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r.doc_id: [(personal.KINDS[x.label - 1], texts[r.doc_id][x.start : x.end]) for x in r.linked] for r in rows}


def test_linked_words_share_their_label(spark, texts):
    own = [
        "Call +1 (555) 555-0100 4000000000000002 now.",
        "Call +1 (555) 555-0123, and 555-0123 in the evening.",
        "From anna.berg@mail.example.com: hello. You can find anna.berg in the list.",
        "Dr. Weber came late. Nobody had seen Weber before. The river had.",
        "Nothing here but 12 stones, version 2.1 and order 4711.",
        None,
        "",
    ]
    got = found(spark, [*own, *texts])
    assert [got[i] for i in range(len(own))] == [
        [("phone", "+1 (555) 555-0100"), ("card", "4000000000000002")], [("phone", "555-0123")], [("email", "anna.berg")], [("name", "Weber"), ("name", "Weber")], [], [], [],
    ]
    assert not any(got[i] for i in range(len(own), len(got)))


def test_messages_agree_with_all_labellings():
    """On a chain without loops, message passing gives exact probabilities."""
    weights, rng = personal.Weights(), np.random.default_rng(0)
    weights.chain, weights.form = rng.normal(size=(6, 6)), rng.normal(size=(len(personal.FORMS), 6))

    class Chain:
        form, cue, label = np.array([0, 3, 5]), np.zeros(3, int), np.zeros(3, int)
        before, alike = np.array([-1, 0, 1]), np.full(3, -1)

    own = weights.form[Chain.form] + weights.cue[0]
    every = np.exp(own[0][:, None, None] + own[1][None, :, None] + own[2] + weights.chain[:, :, None] + weights.chain[None])
    want = [every.sum((1, 2)), every.sum((0, 2)), every.sum((0, 1))]
    assert np.allclose(personal.marginals(Chain, weights), np.array(want) / every.sum(), atol=0.01)


def test_no_documents(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
