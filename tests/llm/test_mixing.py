"""Mixes of sources: targets, proportions along the mix, repeats and odd rows."""

import random
from collections import defaultdict

import pytest

from dockpulse.llm.mixing import mix_documents, weights_in_turn

SCHEMA = "doc_id long, source string, size long, taken int, part string"


def targets(sizes, weights):
    """Share the sum of sizes by weight, at most three times each size, one full source at a time."""
    left, open_, out = sum(sizes.values()), dict(weights), {}
    while open_:
        total = sum(open_.values())
        full = [s for s, w in open_.items() if left * w / total > 3 * sizes[s]]
        if not full:
            return out | {s: left * w / total for s, w in open_.items()}
        for s in full:
            out[s] = 3 * sizes[s]
            del open_[s]
        left = sum(sizes.values()) - sum(out.values())
    return out


def mixed(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], SCHEMA).repartition(4)
    return mix_documents(docs, weights_in_turn(docs, (5, 2, 1)), **options).collect()


def test_sources_get_their_targets_all_along(spark):
    rng = random.Random(4)
    shares = [("a", 600), ("b", 40), ("c", 300), ("d", 10), ("", 80), (None, 200)]
    rows = [(i, s, rng.randrange(40)) for s, n in shares for i in range(n)]
    mix = mixed(spark, rows)
    sizes = defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n
    want = targets(sizes, dict(zip(["", "a", "b", "c", "d", None], [5, 2, 1, 5, 2, 1])))
    budget = sum(sizes.values())
    for r in mix:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert sum(r.taken for r in mix) == budget
    line = sorted((r for r in mix if r.taken), key=lambda r: r.place)
    given, at = defaultdict(int), 0
    for r in line:
        assert r.place == at and 0 < r.taken <= r.size
        at += r.taken
        given[r.source] += r.taken
        for s in sizes:  # every source is within two documents of its share
            assert abs(given[s] - want[s] * at / budget) <= 80 + 40 * len(sizes) * want[s] / budget
    served = defaultdict(list)
    for r in mix:
        served[r.row].append(r["round"])
    assert len(served) == len(rows) and all(sorted(x) == list(range(len(x))) and len(x) <= 3 for x in served.values())


def test_same_table_gives_same_mix_and_budget_cuts_a_document(spark):
    rows = [(i % 50, f"s{i % 3}", 10) for i in range(100)]
    key = lambda r: (r.place, r.doc_id, r["round"], r.taken)
    first, again = (sorted(map(key, mixed(spark, rows, budget=95))) for _ in range(2))
    assert first == again
    assert sum(r[3] for r in first) == 95 and sorted(r[3] for r in first)[-10:] == [5] + [10] * 9


def test_odd_rows(spark):
    assert mixed(spark, []) == []
    assert [(r.doc_id, r.taken) for r in mixed(spark, [(1, "a", 0), (None, None, None)])] in ([(1, 0), (None, 0)], [(None, 0), (1, 0)])
    mix = mixed(spark, [(None, "a", 7), (None, "a", 7), (3, None, 10**12)])
    assert sum(r.taken for r in mix) == 10**12 + 14 and len({r.row for r in mix}) == 3
