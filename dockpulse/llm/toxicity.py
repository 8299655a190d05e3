"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and word beginnings, hashed into buckets.
Beside a weight, each term has a short vector; the products of the vectors
score pairs of terms, so an insult next to a mention of a group can weigh more
than both alone, and a harmless context can take an insult's weight away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockpulse.llm.labelled import FIT_ROWS, Adam, labelled_sample, scored
from dockpulse.llm.textscan import NOT_ALNUM, in_parts, scan_words

_BITS = 18
#: Lengths of word beginnings that count as terms, in bytes.
_PREFIXES = (4, 5, 6)
TERMS = 2048
FACTORS = 8
#: Share of texts that hold two terms from which on these may interact.
PAIR_SHARE = 0.02


def text_terms(column) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every term, repeats included."""
    words = scan_words(column, NOT_ALNUM, _PREFIXES)
    rows = words.rows()
    longer = [words.lengths > n for n in _PREFIXES]
    hashes = [words.hashes, *(h[keep] for h, keep in zip(words.prefixes, longer))]
    return (np.concatenate([rows, *(rows[keep] for keep in longer)]),
            (np.concatenate(hashes) >> np.uint64(64 - _BITS)).astype(np.int64))


@dataclass
class FactorizationMachine:
    """slot: bucket to term number (-1: unused); bias, weights and vectors."""

    slot: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, column) -> np.ndarray:
        rows, buckets = text_terms(column)
        terms = self.slot[buckets]
        used = terms >= 0
        n = max(1, len(self.weights))
        pairs = np.unique(rows[used] * n + terms[used])
        at, terms = pairs // n, pairs % n
        total = self.bias[0] + np.bincount(at, self.weights[terms], len(column))
        for vector in self.vectors.T:
            total += 0.5 * (np.bincount(at, vector[terms], len(column)) ** 2 - np.bincount(at, vector[terms] ** 2, len(column)))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _held(rows: np.ndarray, buckets: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Which of n texts hold which of the chosen buckets."""
    slot = np.full(1 << _BITS, -1, np.int32)
    slot[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.uint8)
    used = slot[buckets] >= 0
    x[rows[used], slot[buckets[used]]] = 1
    return x


def _telling_terms(labels: np.ndarray, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
    """The buckets clearly more frequent in toxic texts (over three standard errors;
    n at most) or in others (over six), and those that tell only beside another:
    texts with both are toxic clearly more or less often than texts with either
    (over six errors, as many pairs are tried). Pairs count from PAIR_SHARE of all
    texts on, or a few long texts could make them."""
    positive = labels[rows] == 1
    ones = np.bincount(buckets[positive], minlength=1 << _BITS)
    both = ones + np.bincount(buckets[~positive], minlength=1 << _BITS)
    n1, n0 = max(1, (labels == 1).sum()), max(1, (labels == 0).sum())
    share = both / (n1 + n0)
    spread = share * (1 - share)
    z = (ones / n1 - (both - ones) / n0) / np.sqrt(spread * (1 / n1 + 1 / n0) + 1e-12)
    z = np.maximum(z, -z / 2)
    z[both < 3] = 0
    clear = np.argsort(-z, kind="stable")[:n]
    clear = clear[z[clear] > 3]

    common = np.argsort(-spread, kind="stable")[:n // 2]
    common = common[spread[common] > 0]
    x = _held(rows, buckets, common, len(labels))
    pairs, toxic = np.zeros((2, len(common), len(common)), np.float32)
    for at in range(0, len(labels), 2000):
        part = x[at:at + 2000].astype(np.float32)
        pairs += part.T @ part
        toxic += (part * labels[at:at + 2000, None].astype(np.float32)).T @ part
    alone = (ones[common] / both[common])[:, None]
    error = np.abs(toxic - pairs * alone) / np.sqrt(pairs * alone * (1 - alone) + 1)
    beside = common[((np.minimum(error, error.T) > 6) & (pairs >= PAIR_SHARE * len(labels))).any(1)] if len(common) else common
    return np.union1d(clear, beside)


def fit_machine(labels: np.ndarray, rows: np.ndarray, buckets: np.ndarray, epochs: int = 30) -> FactorizationMachine:
    """Fit by Adam on texts given as distinct (row, bucket) pairs."""
    rng = np.random.default_rng(7)
    chosen = _telling_terms(labels, rows, buckets, TERMS) if len(labels) else np.zeros(0, np.int64)
    slot = np.full(1 << _BITS, -1, np.int32)
    slot[chosen] = np.arange(len(chosen))
    x = _held(rows, buckets, chosen, len(labels))
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(slot, np.array([np.log(rate / (1 - rate))]), np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), FACTORS)))
    adam = Adam([model.bias, model.weights, model.vectors], 0.02)
    for _ in range(epochs if len(chosen) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 256):
            batch = x[order[at:at + 256]].astype(np.float64)
            sums = batch @ model.vectors
            total = model.bias[0] + batch @ model.weights + 0.5 * ((sums ** 2).sum(1) - batch @ (model.vectors ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[order[at:at + 256]]) / len(batch)
            pull = batch.T @ (error[:, None] * sums) - model.vectors * (batch.T @ error)[:, None]
            adam.step([np.array([error.sum()]), batch.T @ error + 1e-4 * model.weights, pull + 1e-3 * model.vectors])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on at most fit_rows labelled texts; without any, every score is one half."""
    def run(batches):
        for batch in batches:
            for part in in_parts(batch):
                rows, buckets = text_terms(part.column(1))
                pairs = np.unique(rows << _BITS | buckets)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) << _BITS)
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), (pairs & ((1 << _BITS) - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["label", "terms"])

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, fit_rows)
    table = sample.mapInArrow(run, "label int, terms array<int>").toArrow().combine_chunks()
    if not len(table):
        return fit_machine(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64))
    lists = table.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    rows = np.repeat(np.arange(len(table), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit_machine(table.column("label").to_numpy().astype(np.float64), rows, lists.flatten().to_numpy())


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, from the whole text alone.

    Null and empty texts get the score of a text without telling terms.
    """
    return scored(docs, id_col, text_col, model.score)
