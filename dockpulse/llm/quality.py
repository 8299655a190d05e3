"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry labels. Every passage of 64 words is described by
its make-up (letter case, symbols, word lengths, repetition) and encoded by a
small network; gated attention learns which passages decide, and the weighted
sum of the encodings gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.labelled import FIT_ROWS, Adam, labelled_sample, scored
from dockpulse.llm.textscan import in_parts, scan_words, text_bytes

PASSAGE_WORDS = 64
_HIDDEN, _GATE = 16, 8

#: Byte classes whose shares describe a passage.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*@^~<>{}\\/_=+", b".,;:'\"()-", b"\n"]
_SHARES = [np.isin(np.arange(256), list(c)) for c in _CLASSES] + [np.arange(256) >= 128]
FEATURES = len(_SHARES) + 6


def passages(column) -> tuple[np.ndarray, np.ndarray]:
    """(features, bounds): one row of features per passage, and each text's
    passages as bounds[i]:bounds[i+1]. A text without words has one blank passage."""
    data, offsets = text_bytes(column)
    words = scan_words(column)
    counts = np.diff(words.bounds)
    many = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(many)])
    step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], many)
    first = np.repeat(words.bounds[:-1], many) + step * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, np.repeat(words.bounds[1:], many))
    begins = np.append(words.starts, len(data))
    start = np.where(step == 0, np.repeat(offsets[:-1], many), begins[first])
    end = np.append(start[1:], len(data))
    size = np.maximum(1, end - start)
    out = np.zeros((len(first), FEATURES))
    total = np.zeros(len(data) + 1, np.int32)
    for k, share in enumerate(_SHARES):
        np.cumsum(share[data], out=total[1:], dtype=np.int32)
        out[:, k] = (total[end] - total[start]) / size
    n = np.maximum(1, last - first)
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.stack([first, last])], axis=0)[0]
    length = sums(words.lengths) / n
    again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[:len(words.hashes)]
    number = np.repeat(np.arange(len(first)), last - first)
    order = np.lexsort((words.hashes, number))
    same = np.zeros(len(number), bool)
    same[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (number[order][1:] == number[order][:-1])
    out[:, -6] = length / 10
    out[:, -5] = np.sqrt(np.maximum(0, sums(words.lengths ** 2) / n - length ** 2)) / 10
    out[:, -4] = sums(again) / n
    out[:, -3] = np.bincount(number[order][same], minlength=len(first)) / n
    out[:, -2] = np.log1p(last - first) / 4
    out[:, -1] = np.repeat(np.log1p(counts), many) / 10
    return out, bounds


@dataclass
class AttentionModel:
    """Scaling of the features, then encoder, attention and gate, and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]

    @staticmethod
    def fresh(features: np.ndarray, rate: float) -> AttentionModel:
        rng = np.random.default_rng(11)
        small = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        return AttentionModel(features.mean(0), features.std(0) + 0.01, [
            small(FEATURES, _HIDDEN), np.zeros(_HIDDEN), small(_HIDDEN, _GATE), small(_HIDDEN, _GATE), small(_GATE),
            small(_HIDDEN) * 0.1, np.array([np.log(rate / (1 - rate))])])

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> tuple:
        encode, shift, attend, gate, weigh, out, bias = self.parameters
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ encode + shift)
        t, g = np.tanh(h @ attend), 1 / (1 + np.exp(-h @ gate))
        e = (t * g) @ weigh
        many = np.diff(bounds)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, bounds[:-1]), many))
        a = e / np.repeat(np.add.reduceat(e, bounds[:-1]), many)
        z = np.add.reduceat(a[:, None] * h, bounds[:-1])
        return x, h, t, g, a, z, 1 / (1 + np.exp(-np.clip(z @ out + bias[0], -30, 30)))

    def score(self, column) -> np.ndarray:
        return self.forward(*passages(column))[-1] if len(column) else np.zeros(0)

    def gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        encode, shift, attend, gate, weigh, out, _ = self.parameters
        x, h, t, g, a, z, p = self.forward(features, bounds)
        error = (p - labels) / len(labels)
        many = np.diff(bounds)
        to_z = np.repeat(error, many)[:, None] * out
        to_a = (to_z * h).sum(1)
        to_e = a * (to_a - np.repeat(np.add.reduceat(a * to_a, bounds[:-1]), many))
        to_t = to_e[:, None] * weigh * g * (1 - t * t)
        to_g = to_e[:, None] * weigh * t * g * (1 - g)
        to_h = (a[:, None] * to_z + to_t @ attend.T + to_g @ gate.T) * (1 - h * h)
        return [x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_g, (t * g).T @ to_e, z.T @ error, np.array([error.sum()])]


def fit_attention(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 40) -> AttentionModel:
    """Fit by Adam; counts has the passages of each text, in order."""
    if not len(labels):
        return AttentionModel.fresh(np.zeros((1, FEATURES)), 0.5)
    model = AttentionModel.fresh(features, (labels.sum() + 0.5) / (len(labels) + 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    rng, adam = np.random.default_rng(13), Adam(model.parameters, 0.01)
    starts = np.arange(0, len(labels), 128)
    for _ in range(epochs):
        for at in rng.permutation(starts):
            own = bounds[at:at + 129]
            adam.step([g + 1e-5 * p for g, p in zip(model.gradients(features[own[0]:own[-1]], own - own[0], labels[at:at + 128]), model.parameters)])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", fit_rows: int = FIT_ROWS) -> AttentionModel:
    """Fit on at most fit_rows labelled texts; without any, every text scores alike."""
    def run(batches):
        for batch in batches:
            for part in in_parts(batch):
                values, bounds = passages(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds), pa.int64()),
                     pa.array([values[a:b].astype(np.float32).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["label", "n", "features"])

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, fit_rows)
    # In the order of a hash, so that batches mix the sources.
    table = sample.mapInArrow(run, "label int, n long, features binary").orderBy(F.xxhash64("features"), "label").toArrow()
    features = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit_attention(features, table.column("n").to_numpy(), table.column("label").to_numpy().astype(np.float64))


def quality_scores(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, from the whole text alone.

    Null and empty texts are scored as one blank passage.
    """
    return scored(docs, id_col, text_col, model.score)


def quality_column(model: AttentionModel):
    """A vectorised function from a text column to its score, for filtering in place."""
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(at, 500)) for at in range(0, len(texts), 500)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(score, "double")
