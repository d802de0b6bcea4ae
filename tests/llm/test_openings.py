"""The trie of openings against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from fleetcross.llm import openings


def brute_force(turns, ids):
    """All nodes by walking every conversation."""
    whole = {x: [] for x in ids if x is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            whole.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {x: tuple(t[2:] for t in sorted(rows)) for x, rows in whole.items()}
    members = {}
    for conv in sorted(whole):
        for d in range(len(whole[conv]) + 1):
            members.setdefault(whole[conv][:d], []).append(conv)
    found = []
    for node, convs in members.items():
        children = [x for x in members if len(x) == len(node) + 1 and x[:-1] == node]
        below = [x for x in members if x[: len(node)] == node]
        leaves = sum(not any(y[:-1] == x for y in members if y) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in convs if whole[c] == node)
        parent = members[node[:-1]][0] if node else None
        found.append((convs[0], len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, found))


@pytest.fixture(scope="module")
def turns():
    rng, rows = random.Random(4), []
    for conv in range(60):
        rows += [(conv, t, rng.choice(("user", None)), rng.choice(("Hello", "Good day", "é", "", None))) for t in range(rng.randint(0, 4))]
    rows += [(conv, t, "user", f"A long one, turn {t}") for conv in (70, 71) for t in range(90)]
    return [*rows, rows[0], (3, None, "system", "Before all others"), (None, 0, "user", "Belongs nowhere"), (-5, 2, "user", "Hello")]


@pytest.mark.parametrize("limit", [100_000, 15, 1])
def test_trie_equals_brute_force(spark, turns, limit):
    ids = [*range(60), None, 99, 99]
    rows = spark.createDataFrame([(*x, "clash") for x in turns], "conv_id long, turn int, role string, text string, depth string")
    found = openings.shared_openings(rows, spark.createDataFrame([(x,) for x in ids], "conv_id long"), limit)
    assert sorted(str(tuple(r)) for r in found.collect()) == brute_force(turns, ids)


def test_every_digest_has_its_own_slot():
    digests = np.unique(np.random.default_rng(1).integers(-9, 9, (2, 200)), axis=1)
    table = openings.SlotTable(*digests)
    assert sorted(table.slots.tolist()) == list(range(digests.shape[1]))
    assert (table.find(*digests) == table.slots).all()
    assert (table.find(digests[0] + 100, digests[1]) == -1).all()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert openings.shared_openings(turns, turns).count() == 0
