"""Packing documents into fixed-length training sequences, tightest fit first.

A bin holds at most one document of each source and of each cluster of
duplicates, so a sequence never repeats itself. Documents are dealt at random
into shards of bounded size; each shard is packed in one task, longest piece
first. Open bins are ordered by the room they have left and carry bitmaps of
the sources and clusters inside. The search starts at the first bin with
enough room and goes on to the next larger one until the bitmaps allow it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed by one task, on average.
SHARD_DOCS = 4_000


class OpenBins:
    """Bins ordered by residual room, with bitmaps of what they hold."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.order, self.held = capacity, [], []

    def place(self, length: int, conflicts: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin; returns (bin, offset)."""
        at = bisect_left(self.order, (length, -1))
        while at < len(self.order) and self.held[self.order[at][1]] & conflicts:
            at += 1
        if at < len(self.order):
            room, number = self.order.pop(at)
        else:
            room, number = self.capacity, len(self.held)
            self.held.append(0)
        self.held[number] |= conflicts
        if room > length:
            insort(self.order, (room - length, number))
        return number, self.capacity - room


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int]]:
    """(document, bin, offset, length) of every piece. Documents longer than a
    bin fill whole bins; what is left over is packed like a short document."""
    bits: dict[tuple, int] = {}
    bit = lambda kind, value: 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))
    repeated = {c for c, n in _counts(clusters).items() if n > 1}
    bins, out = OpenBins(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        for _ in range(lengths[i] // capacity):
            out.append((i, *bins.place(capacity, 0), capacity))
    rest = [(length % capacity, i) for i, length in enumerate(lengths) if length % capacity]
    for length, i in sorted(rest, key=lambda x: (-x[0], x[1])):
        conflicts = bit("source", sources[i]) | (bit("cluster", clusters[i]) if clusters[i] in repeated else 0)
        out.append((i, *bins.place(length, conflicts), length))
    return out


def _counts(values: list) -> dict:
    out: dict = {}
    for v in values:
        out[v] = out.get(v, 0) + 1
    return out


def pack_documents(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", length_col: str = "n_tokens",
                   source_col: str = "source", cluster_col: str = "cluster", shard_docs: int = SHARD_DOCS) -> DataFrame:
    """One row per piece: bin_id, doc_id, source, piece_start, bin_offset, n_tokens.

    Null and zero lengths take no room and give no row. A null source or
    cluster conflicts with nothing. Repeated rows are packed as often as they
    occur. piece_start is the token of the document at which the piece begins.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(length_col).cast("long").alias("n"),
                       F.col(source_col).cast("string").alias("source"), F.col(cluster_col).cast("string").alias("cluster")).where("n > 0")
    shards = max(1, -(-rows.count() // shard_docs))
    names = ["bin_id", "doc_id", "source", "piece_start", "bin_offset", "n_tokens"]

    def run(key, table):
        table = table.sort_by([("n", "descending"), ("doc_id", "ascending"), ("cluster", "ascending")])
        cols = table.to_pydict()
        start = [0] * len(table)
        out = []
        for i, number, offset, length in pack(cols["n"], cols["source"], cols["cluster"], capacity):
            out.append((f"{key[0].as_py()}-{number}", cols["doc_id"][i], cols["source"][i], start[i], offset, length))
            start[i] += length
        return pa.table(dict(zip(names, map(list, zip(*out)))), schema=pa.schema(
            [("bin_id", pa.string()), ("doc_id", pa.int64()), ("source", pa.string()), *((n, pa.int64()) for n in names[3:])]))

    # Rows are dealt by their whole content, so a hot source or id spreads evenly.
    shard = F.pmod(F.xxhash64("doc_id", "cluster", "n"), F.lit(shards))
    return rows.withColumn("shard", shard).groupBy("shard").applyInArrow(
        run, "bin_id string, doc_id long, source string, piece_start long, bin_offset long, n_tokens long")
