"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dockpulse.llm import collocations as module
from dockpulse.llm.collocations import collocations

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def counted(rows, least, top, longest=4):
    """(lang, rank, phrase, a, l, r, n, score) by counting all phrases of all texts."""
    f, out = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(A_TO_Z)):
            w = re.findall("[^ \t]+", piece)
            for k in range(1, longest + 1):
                f[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    for lang, c in f.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        held = {q[i:i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 80 * c[q[i:i + k]]}
        scored = []
        for p, a in often.items():
            score, _, l, r = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            if p not in held:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        words = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, words, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(spark, rows, least, top):
    table = spark.createDataFrame([(t, "x", 1, g, "y") for g, t in rows], "text string, phrase string, n int, lang string, `a.b` string").repartition(5)
    return sorted(tuple(r) for r in collocations(table, min_count=least, top=top).collect())


@pytest.mark.parametrize("small_parts", [False, True])
def test_matches_counting_every_phrase(spark, monkeypatch, small_parts):
    if small_parts:
        monkeypatch.setattr(module, "_SCAN_BYTES", 200)
        monkeypatch.setattr(module, "_FILTER_BITS", 7)  # rare phrases share bits with frequent ones
    rng = random.Random(2)
    vocabulary = ["new", "York", "city", "é", "of", "the", "a", "x-y", "UND"]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\r"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", "und", None, ""]), text()) for _ in range(150)]
    rows = [(g, t) for g, t in rows if g != ""] + [("en", None), ("en", ""), ("de", " ,\t.")] + rows[:1] * 5
    assert found(spark, rows, 5, 2000) == counted(rows, 5, 2000)
    assert found(spark, rows, 5, 3) == counted(rows, 5, 3)


def test_long_text_and_empty_table(spark):
    rows = [("en", "ha Ho hum " * 20_000), ("en", "x" * 100_000)]
    assert found(spark, rows, 30, 10) == counted(rows, 30, 10)
    assert found(spark, [], 1, 10) == []
    assert found(spark, [(None, None), ("en", "")], 1, 10) == []


def test_workers_get_long_texts_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    with module._small_batches(spark):
        got = [r.n for r in spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long").collect()]
    assert got == [1000] * 5 and spark.conf.get(setting) == before
