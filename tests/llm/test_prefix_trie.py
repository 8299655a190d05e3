"""The trie of conversation openings against nested Python dictionaries. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from dockpulse.llm import prefixtrie
from dockpulse.llm.prefixtrie import number_turns, prefix_trie


def plain_trie(turns):
    """turns: conversation to its (role, text) pairs."""
    members, children, leaves, saved, out = defaultdict(list), defaultdict(int), {}, {}, []
    for c, seq in turns.items():
        for d in range(len(seq) + 1):
            members[tuple(seq[:d])].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        m = members[node]
        leaves[node] += not children[node]
        saved[node] += (len(m) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ends = ",".join(str(c) for c in sorted(m) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(m), len(node), parent, len(m), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found(spark, rows, ids=()):
    table = spark.createDataFrame([(c, t, r, x, "n", 1) for c, t, r, x in rows], "conv_id long, turn int, role string, text string, node string, depth int")
    trie = prefix_trie(number_turns(table.repartition(4)), spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    return sorted((tuple(r) for r in trie.collect()), key=lambda r: r[:2])


def numbered(rows, ids=()):
    turns = {c: [] for c in ids}
    for c, t, r, x in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            turns.setdefault(c, []).append((r or "", x or ""))
    return turns


@pytest.mark.parametrize("band", [2, 8])
def test_matches_plain_trie(spark, monkeypatch, band):
    monkeypatch.setattr(prefixtrie, "BAND", band)
    monkeypatch.setattr(prefixtrie, "_JOINED", 3)
    rng = random.Random(band)
    rows = []
    for c in range(-5, 60):
        rows += [(c, t, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "hé", ""])) for t in range(rng.choice([1, 2, 5, 9]))]
    rows += [(c, t, "user", "again") for c in range(100, 130) for t in range(3)]  # copies of one conversation
    rows += [(200, t, "user", f"turn {t % 4}") for t in range(70)]
    rows += [(3, None, "user", None), (3, None, None, "x"), (7, 0, "user", "hi"), (7, 0, "user", "hi"), (None, 0, "user", "lost")]
    ids = [500, 501]
    assert found(spark, rows, ids) == plain_trie(numbered(rows, ids))


def test_roles_and_texts_are_kept_apart(spark):
    rows = [(1, 0, "a", "bc"), (2, 0, "ab", "c"), (3, 0, "a", "x"), (3, 1, "b", "y"), (4, 0, "b", "y"), (4, 1, "a", "x")]
    assert found(spark, rows) == plain_trie(numbered(rows))


def test_empty_and_turnless(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4, 2]) == plain_trie({4: [], 2: []})
    rows = [(1, 0, "user", "long " * 100_000), (2, 0, "user", "long " * 100_000)]
    assert found(spark, rows) == plain_trie(numbered(rows))
