"""Finding benchmark items inside training documents.

Benchmark items are indexed like documents of a search engine (BM25), and
every passage of every training text is a query. An upper bound per term, then
one per term and block of items, discards most passages before any item is
scored (block-max WAND); every item above the threshold is retrieved. A hit is
reported once the item's question and its answer both recur in the document.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.tables import stored
from dockpulse.llm.textscan import NOT_ALNUM, in_parts, scan_words, shingles

#: Items per index; a larger benchmark is searched one index after another.
INDEX_ITEMS = 50_000
BLOCK = 16
#: Words of a query passage; passages overlap by half. Longer items are indexed in pieces of half a passage.
PASSAGE_WORDS = 128
_K1, _B = 1.2, 0.75
_RUN = 3


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions starts[i] .. starts[i] + counts[i] - 1 for all i, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; of a single sentence, its last third."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+", text.strip()) if p]
    if len(parts) > 1:
        return " ".join(parts[:-1]), parts[-1]
    words = text.split()
    at = len(words) - len(words) // 3
    return " ".join(words[:at]), " ".join(words[at:])


def item_pieces(texts) -> tuple[list[int], list[np.ndarray]]:
    """The items' words in pieces of equal length, half a passage at most, and the item of each piece."""
    words = scan_words(texts, NOT_ALNUM)
    item_of, pieces = [], []
    for i in range(len(texts)):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        if len(own):
            parts = np.array_split(own, -(-len(own) // (PASSAGE_WORDS // 2)))
            item_of += [i] * len(parts)
            pieces += parts
    return item_of, pieces


@dataclass
class Statistics:
    """What BM25 weighs terms by, over all items whatever the index: the pieces
    that hold each of `terms` (sorted), their number and mean length."""

    terms: np.ndarray
    held: np.ndarray
    pieces: int
    mean_length: float


@dataclass
class ItemIndex:
    """Postings of (piece of an item, impact) by term. Impacts are BM25 shares of
    the piece's score against itself, so one threshold suits all lengths."""

    terms: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray
    impacts: np.ndarray
    term_max: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray
    item_of: np.ndarray
    ids: list
    question: list[np.ndarray]
    answer: list[np.ndarray]

    @staticmethod
    def build(ids: list, texts: list[str], shared: Statistics | None = None) -> ItemIndex:
        """Without shared statistics, these items are all there are."""
        item_of, pieces = item_pieces(pa.array(texts, pa.string()))
        n = len(pieces)
        counted = [np.unique(p, return_counts=True) for p in pieces]
        every = np.concatenate([c[0] for c in counted]) if n else np.zeros(0, np.uint64)
        piece = np.repeat(np.arange(n), [len(c[0]) for c in counted])
        often = np.concatenate([c[1] for c in counted]) if n else np.zeros(0)
        terms, at, own = np.unique(every, return_inverse=True, return_counts=True)
        shared = shared or Statistics(terms, own, n, sum(map(len, pieces)) / max(1, n))
        df = shared.held[np.searchsorted(shared.terms, terms)]
        length = np.array([len(p) for p in pieces], float)
        idf = np.log(1 + (shared.pieces - df + 0.5) / (df + 0.5))
        impact = idf[at] * often * (_K1 + 1) / (often + _K1 * (1 - _B + _B * length[piece] / max(1, shared.mean_length))) if n else np.zeros(0)
        impact = impact / np.maximum(np.bincount(piece, impact, n), 1e-9)[piece] if n else impact
        order = np.lexsort((piece, at))
        at, piece, impact = at[order], piece[order], impact[order]
        starts = np.searchsorted(at, np.arange(len(terms) + 1))
        cell = at * (n // BLOCK + 1) + piece // BLOCK
        cells, first = np.unique(cell, return_index=True)
        block_max = np.maximum.reduceat(impact, first) if n else impact
        sets = [tuple(np.unique(shingles(h, _RUN)) for h in _halves(t)) for t in texts]
        return ItemIndex(terms, starts, piece, impact, np.maximum.reduceat(impact, starts[:-1]) if n else impact,
                         np.searchsorted(cells // (n // BLOCK + 1), np.arange(len(terms) + 1)), cells % (n // BLOCK + 1), block_max,
                         np.array(item_of, int), ids, [s[0] for s in sets], [s[1] for s in sets])

    def search(self, passage: np.ndarray, term: np.ndarray, n: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, piece, score) of all scores of at least threshold, for
        n queries given as distinct (passage, term number) pairs."""
        hopeful = np.bincount(passage, self.term_max[term], n) >= threshold
        passage, term = passage[hopeful[passage]], term[hopeful[passage]]
        counts = self.block_starts[term + 1] - self.block_starts[term]
        entry = _spread(self.block_starts[term], counts)
        wide = self.item_of.size // BLOCK + 1
        cells, back = np.unique(np.repeat(passage, counts) * wide + self.blocks[entry], return_inverse=True)
        open_cells = cells[np.bincount(back, self.block_max[entry], len(cells)) >= threshold]
        counts = self.starts[term + 1] - self.starts[term]
        entry, asked = _spread(self.starts[term], counts), np.repeat(passage, counts)
        live = np.isin(asked * wide + self.pieces[entry] // BLOCK, open_cells)
        entry, asked = entry[live], asked[live]
        pairs, back = np.unique(asked * max(1, self.item_of.size) + self.pieces[entry], return_inverse=True)
        score = np.bincount(back, self.impacts[entry], len(pairs))
        best = score >= threshold
        return pairs[best] // max(1, self.item_of.size), pairs[best] % max(1, self.item_of.size), score[best]


def _halves(text: str) -> list[np.ndarray]:
    words = scan_words(pa.array(question_and_answer(text)), NOT_ALNUM)
    return [words.hashes[words.bounds[i]:words.bounds[i + 1]] for i in (0, 1)]


def _share(part: np.ndarray, whole: np.ndarray) -> float:
    return float(np.isin(part, whole).mean()) if len(part) else 1.0


def find_hits(index: ItemIndex, column, threshold: float, overlap: float) -> list[tuple]:
    """(row, item id, score, passage start, question overlap, answer overlap), one per row and item."""
    words = scan_words(column, NOT_ALNUM)
    if not len(index.terms) or not len(words.hashes):
        return []
    number = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[number] == words.hashes)
    half = PASSAGE_WORDS // 2
    row = words.rows()[known]
    # Passage p of a row covers its halves p and p + 1.
    firsts = np.concatenate([[0], np.cumsum(np.diff(words.bounds) // half + 2)])
    part = firsts[row] + 1 + (known - words.bounds[row]) // half
    pairs = np.unique(np.concatenate([part, part - 1]) * len(index.terms) + np.tile(number[known], 2))
    passage, piece, score = index.search(pairs // len(index.terms), pairs % len(index.terms), int(firsts[-1]), threshold)
    best: dict[tuple, tuple] = {}
    for p, i, s in zip(passage.tolist(), index.item_of[piece].tolist(), score.tolist()):
        at = int(np.searchsorted(firsts, p, "right")) - 1
        best[at, i] = max(best.get((at, i), (0.0, 0)), (s, -max(0, p - int(firsts[at]) - 1) * half))
    out, at_row, runs = [], None, None
    for (at, i), (s, start) in sorted(best.items()):
        if at != at_row:
            at_row, own = at, words.hashes[words.bounds[at]:words.bounds[at + 1]]
            runs = {n: np.unique(shingles(own, n)) for n in range(1, _RUN + 1)}
        halves = [_share(h, runs[_RUN]) if len(h) > 1 else _share(h, np.concatenate(list(runs.values()))) for h in (index.question[i], index.answer[i])]
        if min(halves) >= overlap:
            out.append((at, index.ids[i], s, -start, *halves))
    return out


def _term_counts(batches):
    """(part, term, held, words): pieces that hold a term; without a term, all pieces and their words."""
    for batch in batches:
        part = batch.column(0).to_numpy()
        item_of, pieces = item_pieces(batch.column(1))
        rows = [(part[i], None, 1, len(p)) for i, p in zip(item_of, pieces)]
        rows += [(part[i], t, 1, 0) for i, p in zip(item_of, pieces) for t in np.unique(p).view(np.int64).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], ["part", "term", "held", "words"])


def _indexes(items: DataFrame, id_col: str, text_col: str):
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text rlike '[^\\\\s]'").distinct()
    parts = max(1, math.ceil(rows.count() / INDEX_ITEMS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    sums = [F.sum("held").alias("held"), F.sum("words").alias("words")]
    counted = stored(rows.select("part", "text").mapInArrow(_term_counts, "part long, term long, held long, words long").groupBy("part", "term").agg(*sums), "benchmark-terms")
    by_term = counted.where("term is not null").groupBy("term").agg(F.sum("held").alias("held"))
    pieces, words = counted.where("term is null").agg(*sums).first()
    for k in range(parts):
        own = rows.where(F.col("part") == k).orderBy("id", "text").collect()
        if own:
            held = by_term.join(counted.where((F.col("part") == k) & F.col("term").isNotNull()).select("term"), "term").toArrow()
            terms = held.column("term").to_numpy().view(np.uint64)
            order = np.argsort(terms)
            shared = Statistics(terms[order], held.column("held").to_numpy()[order], pieces, words / pieces if pieces else 0.0)
            yield ItemIndex.build([r.id for r in own], [r.text for r in own], shared)


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    score, passage_start (in words), question_overlap, answer_overlap.

    threshold is the share of the item's own BM25 score that one passage must
    reach; overlap the share of three-word runs of question and of answer that
    the document must hold. Clean, null and empty texts give no row, blank items
    are ignored, and repeated rows give their hits again.
    """
    schema = "doc_id long, item_id long, score double, passage_start long, question_overlap double, answer_overlap double"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for index in _indexes(items, item_id_col, item_text_col):
        def run(batches, index=index):
            for batch in batches:
                for part in in_parts(batch):
                    if hits := find_hits(index, part.column(1), threshold, overlap):
                        at, *rest = zip(*hits)
                        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), *map(pa.array, rest)],
                                                         ["doc_id", "item_id", "score", "passage_start", "question_overlap", "answer_overlap"])

        hits = rows.mapInArrow(run, schema)
        found = hits if found is None else found.unionByName(hits)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """docs without the rows that hold a benchmark item, all columns kept."""
    for index in _indexes(items, item_id_col, item_text_col):
        docs = docs.where(_is_clean(index, threshold, overlap)(F.col(text_col)))
    return docs


def _is_clean(index: ItemIndex, threshold: float, overlap: float):
    """A vectorised function from a text column to whether no item of the index is in the text."""
    def clean(texts: pa.Array) -> pa.Array:
        out = np.ones(len(texts), bool)
        for at in range(0, len(texts), 500):
            out[[at + h[0] for h in find_hits(index, texts.slice(at, 500), threshold, overlap)]] = False
        return pa.array(out)

    return F.arrow_udf(clean, "boolean")
