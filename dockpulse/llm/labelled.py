"""A bounded sample of labelled texts for fitting a classifier, and scoring with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on, at most.
FIT_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """(label, text) of the `rows` labelled texts with the smallest id hashes.

    Rows without an id or label are left out. The sample is a few bytes a row,
    so it is broadcast; the texts stay on the executors.
    """
    picked = (labels.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("label"))
              .where("_id is not null and label is not null").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(picked), "_id").select("label", "text")


def scored(docs: DataFrame, id_col: str, text_col: str, score) -> DataFrame:
    """doc_id and score (0 to 1) of every row; score takes an Arrow text column."""
    import pyarrow as pa

    from dockpulse.llm.textscan import in_parts

    def run(batches):
        for batch in batches:
            for part in in_parts(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score(part.column(1)), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")


class Adam:
    """Adam steps for a list of numpy parameters."""

    def __init__(self, parameters: list, rate: float) -> None:
        import numpy as np

        self.parameters, self.rate, self.t = parameters, rate, 0
        self.m = [np.zeros_like(p) for p in parameters]
        self.v = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list) -> None:
        self.t += 1
        for p, g, m, v in zip(self.parameters, gradients, self.m, self.v):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9 ** self.t)) / ((v / (1 - 0.999 ** self.t)) ** 0.5 + 1e-8)
