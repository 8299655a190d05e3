"""Corpus operators against brute-force versions, on small rows built here."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockpulse.llm import decontaminate, exactdup, licences, neardup, packing, pii, quality, secrets, textscan, toxicity, urls
from dockpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, row string, score int, row_key string, `a.b` string"


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


def table(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "c", "r", 1, "k", "x") for i, t in rows], SCHEMA)


ODD = [(None, None), (None, "Same text here"), (7, ""), (7, ""), (8, None), (9, "same TEXT here"), (9, "same TEXT here"), (10, " \t\n"), (11, "é" * 3000)]


@pytest.fixture()
def odd(spark):
    return table(spark, ODD)


@pytest.fixture()
def empty(spark):
    return table(spark, [])


# --- words and shingles

def test_words_match_python_whatever_the_blocks(monkeypatch):
    monkeypatch.setattr(textscan, "_BLOCK", 40)
    rng = random.Random(1)
    texts = ["".join(rng.choice("aAbB \t\né") for _ in range(rng.randrange(60))) for _ in range(500)] + [None, "x" * 300]
    found = textscan.scan_words(pa.array(texts))
    plain = [(t or "").encode().lower().split() for t in texts]
    assert np.diff(found.bounds).tolist() == [len(p) for p in plain]
    names = {}
    for h, w in zip(found.hashes.tolist(), itertools.chain(*plain)):
        assert names.setdefault(w, h) == h
    assert len(set(names.values())) == len(names)


# --- components

def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 30)] + [(50, 50)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 30)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# --- near duplicates

def similar(a, b, n=5):
    cut = lambda t: {tuple(w[i:i + n]) for w in [t.lower().split()] for i in range(max(1, len(w) - n + 1))} if t.split() else set()
    a, b = cut(a), cut(b)
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 400)  # groups meet in several blocks
    rng = random.Random(3)
    rows, number = [], 0
    for size in (3, 12, 60, 200):
        for _ in range(4):
            base = words(rng, size).split()
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randrange(0, max(2, size // 15))):
                    copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
                number += 1
                rows.append((number, " ".join(copy[:len(copy) - rng.randrange(2)])))
    part = {i: i for i, _ in rows}
    for (i, a), (j, b) in itertools.combinations(rows, 2):
        if part[i] != part[j] and similar(a, b):
            low, high = sorted((part[i], part[j]))
            part = {k: low if p == high else p for k, p in part.items()}
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(table(spark, rows)).collect()}
    assert got == part and len(set(part.values())) < len(rows) - 20


def test_a_large_group_just_below_the_threshold_is_compared_quickly():
    rng = np.random.default_rng(5)
    core, own = np.arange(400), itertools.count(1000)
    lost = [rng.random(400) < rng.uniform(0, .25) for _ in range(1000)]
    sets = [np.concatenate([core[~x], [next(own) for _ in range(x.sum())]]) for x in lost]
    spread = lambda ids: np.sort(textscan.mix(ids.astype(np.uint64)).view(np.int64))
    held = (~np.array(lost)).astype(np.float32)
    common = held @ held.T
    links = np.argwhere(np.triu(100 * common >= 80 * (800 - common), 1))
    began = time.process_time()
    got = neardup.spanning_links([spread(s) for s in sets], 80)
    assert time.process_time() - began < 8

    def groups(pairs):
        part = np.arange(len(sets))
        for a, b in pairs:
            if part[a] != part[b]:
                part[part == max(part[a], part[b])] = min(part[a], part[b])
        return part.tolist()

    assert groups(got) == groups(links) and len(got) < 950


def test_near_duplicates_of_odd_rows(spark, odd, empty):
    got = sorted(map(tuple, neardup.near_duplicates(odd).select("doc_id", "n_shingles", "component_id", "kept").collect()), key=str)
    want = [(None, 0, None, True), (None, 1, 9, False), (7, 0, 7, True), (7, 0, 7, True), (8, 0, 8, True),
            (9, 1, 9, True), (9, 1, 9, True), (10, 0, 10, True), (11, 1, 11, True)]
    assert got == sorted(want, key=str)
    assert neardup.near_duplicates(empty).count() == 0
    left = neardup.without_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted((r.doc_id for r in left.where("text like 'same%' or text like 'Same%'").collect()), key=str) == [9]


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(4)
    one, two, three, four = (words(rng, 40) for _ in range(4))
    rows = [(None, one), (None, one + " end"), (None, one), (None, two), (5, three), (5, four), (6, four + " end")]
    left = [(r.doc_id, r.text.removesuffix(" end")) for r in neardup.without_near_duplicates(table(spark, rows)).collect()]
    assert sorted(left, key=str) == sorted([(None, one), (None, two), (5, three), (5, four)], key=str)


# --- exact duplicates

def test_trie_keeps_every_text_apart():
    trie, texts = exactdup.Trie(), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcabc", b"ab"]
    terminals = [trie.insert(t) for t in texts]
    assert [new for _, new in terminals] == [True] * 7 + [False]
    assert len({id(t) for t, _ in terminals}) == 7 and terminals[2][0] is terminals[7][0]


@pytest.mark.parametrize("largest", [True, False])
def test_exact_duplicates_match_grouping(spark, monkeypatch, largest):
    rng = random.Random(5)
    rows = [(i, rng.choice(["", "A b", "a B", "É", "é", "long " * 50])) for i in range(200)] + [(500, None)]
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {i: ((max if largest else min)(g), len(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    got = exactdup.exact_duplicates(table(spark, rows).repartition(5), keep_largest=largest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_exact_duplicates_of_odd_rows(odd, empty):
    got = exactdup.exact_duplicates(odd).collect()
    assert len(got) == len(ODD) and exactdup.exact_duplicates(empty).count() == 0
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(None, 7, 4), (7, 7, 4), (8, 7, 4), (None, 9, 3), (9, 9, 3), (10, 10, 1), (11, 11, 1)}
    left = exactdup.without_exact_duplicates(odd)
    assert left.columns == odd.columns and sorted(r.doc_id for r in left.collect()) == [7, 9, 10, 11]
    assert {r.row_key for r in left.collect()} == {"k"}


# --- packing

def test_packing_is_tight_and_free_of_conflicts(spark, empty):
    rng = random.Random(7)
    rows = [(i, rng.randrange(0, 250), rng.choice(["a", "b", "c", "d", None]), str(rng.randrange(80))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster string")
    got = packing.pack_documents(docs, capacity=100, shard_docs=100).collect()
    length, source, cluster = ({r[0]: r[k] for r in rows} for k in (1, 2, 3))
    used = dict.fromkeys(length, 0)
    for _, pieces in itertools.groupby(sorted(got, key=lambda r: (r.bin_id, r.bin_offset)), key=lambda r: r.bin_id):
        pieces, end = list(pieces), 0
        for p in pieces:
            assert p.bin_offset == end
            end += p.n_tokens
            used[p.doc_id] += p.n_tokens
        assert end <= 100
        sources = [source[p.doc_id] for p in pieces if source[p.doc_id]]
        assert len(sources) == len(set(sources)) and len({cluster[p.doc_id] for p in pieces}) == len(pieces)
    assert used == length


def test_tightest_compatible_bin():
    bins = packing.OpenBins(10)
    assert [bins.place(6, 1), bins.place(5, 2), bins.place(4, 1), bins.place(4, 4)] == [(0, 0), (1, 0), (1, 5), (0, 6)]


# --- classifiers

def test_interactions_are_learned():
    """Neither term alone is toxic; both together are."""
    rng = np.random.default_rng(1)
    has = rng.random((4000, 2)) < 0.5
    labels = (has[:, 0] & has[:, 1]).astype(float)
    texts = [" ".join(["plain", "ally"] * 2 + ["zorg"] * int(a) + ["blix"] * int(b)) for a, b in has]
    assert held_out_accuracy(texts, labels) > 0.99


def held_out_accuracy(texts, labels):
    """Fitted on the first half of the texts, measured on the other."""
    half = len(texts) // 2
    rows, buckets = np.unique(np.stack(toxicity.text_terms(pa.array(texts[:half]))), axis=1)
    score = toxicity.fit_machine(labels[:half], rows, buckets).score(pa.array(texts[half:]))
    return ((score >= 0.5) == labels[half:]).mean()


@pytest.mark.parametrize("toxic", [lambda a, b: a != b, lambda a, b: a and not b], ids=["exactly one", "unless the other"])
def test_terms_that_matter_only_beside_others_take_part(toxic):
    rng = random.Random(6)
    has = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(6000)]
    texts = [" ".join([words(rng, 20, 60), "zorg" * a, "blix" * b]) for a, b in has]
    assert held_out_accuracy(texts, np.array([float(toxic(a, b)) for a, b in has])) > 0.95


def test_classifiers_on_held_out_and_odd_rows(spark, odd, empty):
    rng = random.Random(9)
    make = lambda i: words(rng, 150) + (" snarg" if i % 3 == 0 else "") + ("!!! ### $$$ " * 20 if i % 4 == 0 else "")
    docs = table(spark, [(i, make(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 4 != 0)) for i in range(400)], "doc_id long, toxic int, quality int")
    for fit, scores, truth in ((toxicity.fit_toxicity, toxicity.toxicity_scores, lambda i: i % 3 == 0),
                               (quality.fit_quality, quality.quality_scores, lambda i: i % 4 != 0)):
        model = fit(docs, labels)
        got = scores(docs, model).where("doc_id >= 400").collect()
        assert sum((r.score >= 0.5) == truth(r.doc_id) for r in got) / len(got) > 0.95
        assert all(0 <= r.score <= 1 for r in scores(odd, model).collect()) and scores(odd, model).count() == len(ODD)
        assert scores(empty, fit(empty, labels)).count() == 0


def test_attention_gradients():
    rng = np.random.default_rng(2)
    features, bounds, labels = rng.normal(size=(7, quality.FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0, 1])
    model = quality.AttentionModel.fresh(features, 0.5)
    loss = lambda: -np.mean(labels * np.log(p := model.forward(features, bounds)[-1]) + (1 - labels) * np.log(1 - p))
    for parameter, gradient in zip(model.parameters, model.gradients(features, bounds, labels)):
        parameter.flat[0] += 1e-5
        up = loss()
        parameter.flat[0] -= 2e-5
        assert abs((up - loss()) / 2e-5 - gradient.flat[0]) < 1e-6
        parameter.flat[0] += 1e-5


# --- benchmark items

def test_retrieval_equals_scoring_every_item():
    rng = random.Random(11)
    items = [words(rng, 20, 200) for _ in range(60)]
    index = decontaminate.ItemIndex.build(list(range(60)), items)
    queries = [set(rng.sample(range(len(index.terms)), 40)) for _ in range(50)]
    pairs = [(p, t) for p, q in enumerate(queries) for t in sorted(q)]
    passage, piece, score = index.search(np.array([p for p, _ in pairs]), np.array([t for _, t in pairs]), 50, 0.3)
    want = {}
    for p, q in enumerate(queries):
        for t in q:
            for e in range(index.starts[t], index.starts[t + 1]):
                want[p, index.pieces[e]] = want.get((p, index.pieces[e]), 0) + index.impacts[e]
    want = {k: v for k, v in want.items() if v >= 0.3}
    assert {(p, i): pytest.approx(s) for p, i, s in zip(passage, piece, score)} == want and want


def test_benchmark_items_are_found_and_clean_texts_kept(spark, odd, empty):
    rng = random.Random(13)
    items = [f"{words(rng, n, 5000)}? {words(rng, 6, 5000)}." for n in (8, 30, 200)]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, " ")], "item_id long, text string")
    docs = [(i, words(rng, 300, 5000)) for i in range(20)]
    docs[3] = (3, f"{docs[3][1]} {items[0].upper()} {docs[4][1]}")
    docs[5] = (5, f"{docs[5][1]}\n{items[1]}\n{docs[6][1]} {items[2]}")
    docs[7] = (7, f"{docs[7][1]} {items[1].split('?')[0]}")  # a question without its answer
    docs = table(spark, docs)
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_hits(docs, bench).collect()} == {(3, 0), (5, 1), (5, 2)}
    assert decontaminate.without_benchmark(docs, bench).where("doc_id in (3, 5)").count() == 0
    assert decontaminate.without_benchmark(docs, bench).count() == 18
    assert decontaminate.benchmark_hits(odd, bench).count() == decontaminate.benchmark_hits(empty, bench).count() == 0
    assert decontaminate.benchmark_hits(docs, bench.where("item_id > 7")).count() == 0


def test_hits_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(21)
    items = [f"{words(rng, rng.choice([8, 20, 65, 130]), 300)}? {words(rng, 6, 300)}." for _ in range(40)]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    swap = lambda text: " ".join(w if rng.random() < 0.8 else words(rng, 1, 300) for w in text.split())
    docs = table(spark, [(i, f"{words(rng, 60, 300)} {swap(text)} {words(rng, 60, 300)}") for i, text in enumerate(items)])
    found = lambda: {tuple(round(v, 9) for v in r) for r in decontaminate.benchmark_hits(docs, bench, threshold=0.6).collect()}
    one = found()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 5)
    assert found() == one and 10 < len(one) < 40


# --- pseudonyms

@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_a_bijection(size):
    made = [pii.permute(v, size, b"k", "x") for v in range(size)]
    assert sorted(made) == list(range(size)) and [pii.permute(v, size, b"k", "x", True) for v in made] == list(range(size))


def test_pseudonyms_keep_formats_links_and_check_digits(spark, odd, empty):
    # Made-up personal data.
    text = "mail ann.lee7@example.com, +1 (017) 555-0123, card 4539 5787 6362 1486, ip 10.0.0.7, born 1984-02-29, not 1984-02-30 or 300.1.1.1"
    made, spans = pii.pseudonymise(text, b"key")
    assert [k for k, _, _ in spans] == ["email", "phone", "card", "ip", "date"]
    assert re.fullmatch(r"mail [a-z]{3}\.[a-z]{3}\d@example\.com, \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} ){3}\d{4}, ip [\d.]+, born \d{4}-\d\d-\d\d, not 1984-02-30 or 300.1.1.1", made)
    card = re.sub(" ", "", made[slice(*next(s[1:] for s in spans if s[0] == "card"))])
    assert pii.luhn_digit(card[:-1]) == card[-1]
    assert pii.pseudonymise(made, b"key", reverse=True)[0] == text and pii.pseudonymise(text, b"other")[0] != made
    docs = table(spark, [(1, "from 10.0.0.7 to"), (2, "10.0.0.7")])
    one, two = (r.text for r in pii.pseudonymise_documents(docs, b"key").orderBy("doc_id").collect())
    assert one == f"from {two} to" and two != "10.0.0.7"
    assert pii.pseudonymise_documents(odd, b"key").where("text is null").count() == 2 and pii.pseudonymise_documents(empty, b"key").count() == 0


@pytest.mark.parametrize("text, kinds", [
    # Made-up personal data.
    ("4539 5787 6362 1486 12/27", ["card"]), ("4539 5787 6362 1486 123", ["card"]), ("no 77 4539-5787-6362-1486 12", ["card"]),
    ("4539578763621486 4539578763621486", ["card", "card"]), ("12 4539 5787 6362 1486 2023-05-01", ["card", "date"]),
    ("+1 (663) 555-6869 2023-05-01", ["phone", "date"]), ("+1 (663) 555-6869 10.20.30.40", ["phone", "ip"]), ("+44 20 7946 0958 2023", ["phone"]),
    ("+4915123456789", ["phone"]),
])
def test_values_beside_other_numbers(text, kinds):
    made, spans = pii.pseudonymise(text, b"key")
    assert [k for k, _, _ in spans] == kinds and pii.restore(made, spans, b"key") == text
    for number in ("5787", "555-6869", "7946", "23456789"):
        assert number not in made
    assert made.endswith(" 2023") == text.endswith(" 2023")


def test_ordinary_numbers_stay_as_they_are():
    rng = random.Random(12)
    rows = [" ".join(f"{rng.randrange(10 ** n):0{n}d}" for _ in range(12)) for n in (1, 2, 3, 5, 6) for _ in range(300)]
    rows += [" ".join(str(y) for y in range(first, first + n)) for first in range(1900, 2020) for n in (4, 5, 6, 12)]
    tables = [" ".join(str(rng.randrange(1000, 10000)) for _ in range(n)) for n in (6, 7, 9, 12) for _ in range(500)]
    assert [r for r in rows if pii.pseudonymise(r, b"key")[1]] == []
    assert sum(bool(pii.pseudonymise(r, b"key")[1]) for r in tables) <= 2


def test_long_text_without_a_space_takes_no_longer_than_others():
    for text in ("a" * 1_000_000, "7" * 1_000_000, "a." * 500_000, "1 2 " * 250_000):
        start = time.process_time()
        assert pii.pseudonymise(text, b"key")[1] == []
        assert time.process_time() - start < 10


@pytest.mark.parametrize("phone", ["+33 1 23 45 67 89", "+61 2 9374 4000", "+44 (0)20 7946 0958"])  # made up
def test_international_phone_formats(phone):
    made, spans = pii.pseudonymise(f"call {phone} 2023", b"key")
    assert [k for k, _, _ in spans] == ["phone"] and phone not in made and re.sub(r"\d", "0", made) == re.sub(r"\d", "0", f"call {phone} 2023")
    assert made.endswith(" 2023") and pii.restore(made, spans, b"key") == f"call {phone} 2023"


@pytest.mark.parametrize("kind, values", [
    # Made-up personal data.
    ("national_phone", ["(555) 123-4567", "555-123-4567", "1-800-555-0199", "020 7946 0958", "(020) 7946 0958", "01 23 45 67 89", "030 1234567"]),
    ("date", ["31.12.1990", "12/31/1990", "31/12/1990", "5.3.1990", "1990/12/31", "31.12.90", "1990-12-31"]),
    ("written_date", ["March 5, 1990", "5 March 1990", "Mar 15, 1990", "5th of March 1990", "5. März 1990", "17 juin 1990", "5 de marzo de 1990"]),
])
def test_national_phones_and_common_dates(kind, values):
    for value in values:
        for key in (b"one", b"two", b"three"):
            made, spans = pii.pseudonymise(f"on {value}, then", key)
            assert [k for k, _, _ in spans] == [kind] and value not in made, value
            assert re.sub(r"\d|[^\W\d_]+", "x", made) == re.sub(r"\d|[^\W\d_]+", "x", f"on {value}, then")
            assert pii.restore(made, spans, key) == pii.pseudonymise(made, key, reverse=True)[0] == f"on {value}, then"
    assert pii.pseudonymise("31.13.1990, 30/02/1990, February 30, 1990, 1.2.3, 1234567", b"key")[1] == []


# --- URL rules

def judge(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


@pytest.mark.parametrize("ranges", [1, 7])
def test_url_rules_match_trying_each(spark, ranges):
    rng = random.Random(17)
    label = lambda: rng.choice(["a", "b", "com", "a-b", "x1"])
    rules = [(rng.choice(["allow", "block"]), ".".join(label() for _ in range(rng.randrange(1, 4))), rng.choice(["/", "/a/", "/a/b", ""])) for _ in range(25)]
    rules = [(v, h, p) for (h, p), v in {(h, p): v for v, h, p in rules}.items()]
    made = [f"http{'s' * rng.randrange(2)}://{'.'.join(label() for _ in range(rng.randrange(1, 5)))}{rng.choice(['', '/', '/a/b?x', '/a/c#/a/', '?q'])}" for _ in range(300)]
    made += [None, "", "a.com/", "HTTP://A.COM/a/", "x://", "x:// y/\nz", "a://b://c/"] + ["http://a.com/a/"] * 200
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string").withColumn("rule", F.lit("clash")).withColumn("key", F.lit(1))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, urls.rule_table(spark, rules), ranges=ranges).collect()}
    assert got == {i: judge(u, rules) for i, u in enumerate(made)}
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark, rules)).count() == 0


# --- licences

def test_licence_rules_need_their_sentences_in_order(spark, odd, empty):
    s = licences.SENTENCES
    find = licences.Recogniser().find
    names = lambda text: [f[0] for f in find(text)]
    assert names(f"Code.\n\n{s['bsd-grant']}\n\n1. {s['bsd-source']}\n\n2. {s['bsd-binary']}\n\n3. {s['bsd-names']}") == ["BSD-3-Clause"]
    assert names(f"{s['bsd-binary']} {s['bsd-source']} {s['bsd-grant']}") == []
    assert names("Words before. LICENSED under CC   BY-NC 4.0. Words after") == ["CC-BY-NC-4.0"]
    assert names("We licensed it under oath. The MIT campus.") == []
    text = "x y released under the MIT License. z"
    assert [text[a:b] for _, _, a, b in find(text)] == ["released under the MIT License"]
    assert licences.licence_notices(odd).count() == licences.licence_notices(empty).count() == 0
    assert [tuple(r)[:2] for r in licences.licence_notices(table(spark, [(4, text)])).collect()] == [(4, "MIT")]


def test_every_notice_of_a_sentence_is_found():
    names = lambda text: [f[0] for f in licences.Recogniser().find(text)]
    assert names("Code is released under the MIT License and text is licensed under CC BY 4.0.") == ["MIT", "CC-BY-4.0"]
    assert names("Licensed under CC0 1.0\nLicensed under the MIT License\nLicensed under CC BY-SA 4.0\n") == ["CC0-1.0", "MIT", "CC-BY-SA-4.0"]


@pytest.mark.parametrize("text, licence", [
    ("Copyright 2020 Example Ltd. All rights reserved.", "proprietary"),
    ("Foo is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
    ("Distributed under the GNU Lesser General Public License v2.1", "LGPL-2.1"), ("It is released under the terms of the AGPLv3.", "AGPL-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy", "MPL-2.0"),
    ("Available under the ISC License.", "ISC"), ("Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("All rights reserved.\n\n" + "\n".join(licences.SENTENCES[f"bsd-{k}"] for k in ("grant", "source", "binary")), "BSD-2-Clause"),
])
def test_common_licences_are_known(text, licence):
    assert [f[0] for f in licences.Recogniser().find(text)] == [licence]


def test_each_licence_rule_recognises_its_own_text():
    find = licences.Recogniser().find
    for licence, wanted in licences.RULES:
        assert [f[0] for f in find("\n\n".join(licences.SENTENCES[name] for name in wanted))] == [licence], wanted


# --- secrets

PLAIN = [re.compile(p) for _, p, _, _ in secrets.BASE]


def test_very_many_matches_in_one_text_are_all_placed(spark):
    # Made up: plain counters in hexadecimal, no real keys.
    text = " ".join(f"{i:016x}" for i in range(30_000))
    found = secrets.find_secrets(table(spark, [(1, text)])).first()
    assert found.n_hex == 30_000
    assert found.spans == ",".join(f"hex:{17 * i}:{17 * i + 16}" for i in range(30_000))


def test_secret_spans_match_python(spark, empty):
    rng = random.Random(19)
    # Made-up credentials.
    bits = ["password=", "Token : ", 'api_key": "', "AKIA" + "A1" * 8, "AKIAB ", "deadbeef" * 3, " é\U0001f600 ", "abc123def456ghi", " x ", "secret=token=", "\n"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(300)] + [None, ""]
    want = {}
    for i, t in enumerate(texts):
        found = [(m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in p.finditer(t or "")
                 if len(m[secrets.BASE[k][2]]) >= secrets.BASE[k][3]]
        want[i] = ",".join(f"{secrets.BASE[k][0]}:{a}:{b}" for a, k, b in sorted(found))
    found = secrets.find_secrets(table(spark, list(enumerate(texts))))
    assert {r.doc_id: r.base_spans for r in found.collect()} == want
    assert secrets.find_secrets(empty).count() == 0


def test_weak_parts_count_only_beside_their_complements(spark):
    # Made-up credentials.
    value, access, address = "wJalrXUtnFEMI7K9MDENGbPxRfiCY", "AKIA" + "Q7" * 8, "https://store.example.com/x"
    rows = [(1, f"{value} {address}"), (2, f"{access} {address}"), (3, f"{address} {access} then {value}"), (4, f"{access}{' .' * 500}{value}"), (5, access)]
    rows.append(rows[2])
    got = sorted((r.doc_id, sorted(s.split(":")[0] for s in r.spans.split(",") if s)) for r in secrets.find_secrets(table(spark, rows)).collect())
    assert got == [(1, []), (2, ["access"]), (3, ["access", "endpoint", "value"]), (3, ["access", "endpoint", "value"]), (4, ["access"]), (5, ["access"])]


def test_sorted_texts_leave_the_trie_once_they_are_passed():
    rng = random.Random(8)
    texts = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(600))
    trie, passed, most = exactdup.Trie(), [], 0
    for i, text in enumerate(texts):
        trie.insert(text, passed)[0].add(i, 1, text, False)
        most = max(most, len(trie.terminals()))
    assert most == 1 and len(trie.edges) <= 1
    found = {t.members[0]: (t.owner, t.size) for t in [*passed, *trie.terminals()]}
    assert found == {t: (texts.index(t), texts.count(t)) for t in texts}
    unsorted = exactdup.Trie()
    for text in rng.sample(texts, len(texts)):
        unsorted.insert(text)
    assert len(unsorted.terminals()) == len(found) and len(unsorted.edges) == 2


def test_the_key_is_secret_and_stays(spark):
    from dockpulse.llm.queries import pseudonym_key

    assert pseudonym_key(spark) == pseudonym_key(spark) and len(pseudonym_key(spark)) == 64
