"""Exact duplicates owned by the terminal nodes of compressed radix tries.

Each scan task first inserts its own texts into a trie, so of many equal texts
one copy per task is sent on. Those copies are dealt by length and content
hash, and every partition inserts its texts into one trie in the order of their
bytes. What that order has passed can't change any more: such subtrees are
written out and dropped, so memory holds the branches of one text at a time.
Texts are compared byte by byte: equal hashes alone never make duplicates.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.tables import keep_one_row, row_key, stored

#: Bytes of text that a scan task's tries hold before they are written out.
SPILL_BYTES = 16 << 20


class Terminal:
    """What a trie keeps for one distinct text: its best id and its entries."""

    __slots__ = ("owner", "size", "members")

    def __init__(self) -> None:
        self.owner, self.size, self.members = None, 0, []

    def add(self, number: int | None, size: int, member, largest: bool) -> None:
        if number is not None and (self.owner is None or (number > self.owner) == largest):
            self.owner = number
        self.size += size
        self.members.append(member)


class Trie:
    """A Patricia trie over byte strings: each edge holds as many bytes as its
    strings share, and a node branches only where they differ."""

    __slots__ = ("edges", "terminal")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Trie]] = {}
        self.terminal: Terminal | None = None

    def terminals(self) -> list[Terminal]:
        """Of all texts in the trie."""
        found, open_nodes = [], [self]
        while open_nodes:
            node = open_nodes.pop()
            found += [node.terminal] if node.terminal else []
            open_nodes += [below for _, below in node.edges.values()]
        return found

    def pass_by(self, byte: int) -> list[Terminal]:
        """Drop what sorts before texts that go on with this byte here; returns the terminals dropped."""
        found, self.terminal = [self.terminal] if self.terminal else [], None
        for first in [b for b in self.edges if b < byte]:
            found += self.edges.pop(first)[1].terminals()
        return found

    def insert(self, text: bytes, passed: list | None = None) -> tuple[Terminal, bool]:
        """The terminal of text, and whether it is new. With `passed`, texts come in
        the order of their bytes, and terminals that the order has passed move there."""
        node, at = self, 0
        while at < len(text):
            if passed is not None:
                passed += node.pass_by(text[at])
            label, below = node.edges.get(text[at], (b"", None))
            if below is None:
                below = Trie()
                node.edges[text[at]] = (text[at:], below)
                node, at = below, len(text)
            elif text.startswith(label, at):
                node, at = below, at + len(label)
            else:
                low, high = 1, min(len(label), len(text) - at)
                while low < high:  # the longest shared prefix, at least one byte
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if text.startswith(label[:middle], at) else (low, middle - 1)
                fork = Trie()
                fork.edges[label[low]] = (label[low:], below)
                node.edges[text[at]] = (label[:low], fork)
                node, at = fork, at + low
        new = node.terminal is None
        if new:
            node.terminal = Terminal()
        return node.terminal, new


_LOCAL = ("doc_id long, row_key string, local_group long, n_bytes long, text_hash long, text_sha256 string, "
          "text binary, owner long, size long")


def _local_groups(docs: DataFrame, id_col: str, text_col: str, keep_largest: bool) -> DataFrame:
    """Every row with its task's group; the first row of a group carries text, owner and size."""
    names = [f.split()[0] for f in _LOCAL.split(", ")]

    def written(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def run(batches):
        from pyspark import TaskContext

        group = TaskContext.get().partitionId() << 33
        trie = Trie()
        rows: list[list] = []
        found: list[tuple[Terminal, list]] = []
        held = 0
        for batch in batches:
            for number, key, text in zip(*(batch.column(i) for i in range(3))):
                data = (text.as_py() or "").encode().lower()
                digest = hashlib.sha256(data).digest()
                terminal, new = trie.insert(data)
                if new:
                    group += 1
                    row = [number.as_py(), key.as_py(), group, len(data), int.from_bytes(digest[:8], "big", signed=True), digest.hex(), data, None, 0]
                    found.append((terminal, row))
                    held += len(data)
                else:
                    row = [number.as_py(), key.as_py(), terminal.members[0], None, None, digest.hex(), None, None, 0]
                terminal.add(row[0], 1, row[2], keep_largest)
                rows.append(row)
                if held + 100 * len(rows) > SPILL_BYTES:
                    for t, first in found:
                        first[7:] = t.owner, t.size
                    yield written(rows)
                    trie, rows, found, held = Trie(), [], [], 0
        for t, first in found:
            first[7:] = t.owner, t.size
        if rows:
            yield written(rows)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, _LOCAL)


def _owners(local: DataFrame, keep_largest: bool) -> DataFrame:
    """(local_group, keep_id, group_size), from tries over each distinct text of each task."""
    def written(passed: list[Terminal]) -> pa.RecordBatch:
        rows = [(m, t.owner, t.size) for t in passed for m in t.members]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["local_group", "keep_id", "group_size"])

    def run(batches):
        trie, passed = Trie(), []
        for batch in batches:
            for row in zip(*batch.columns):
                group, text, owner, size = (x.as_py() for x in row)
                trie.insert(text, passed)[0].add(owner, size, group, keep_largest)
            if passed:
                yield written(passed)
                passed = []
        if rest := trie.terminals():
            yield written(rest)

    firsts = local.where("text is not null").select("local_group", "text", "owner", "size", "n_bytes", "text_hash")
    return (firsts.repartition("n_bytes", "text_hash").select("local_group", "text", "owner", "size").sortWithinPartitions("text")
            .mapInArrow(run, "local_group long, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """One row per input row: doc_id, row_key, keep_id, group_size, kept, text_sha256.

    Texts are equal if identical after lower-casing A-Z; null counts as empty.
    Of equal texts the smallest id owns the group (the largest on request).
    Rows without an id never own a group that has one; a group of such rows has
    no keep_id and all of it counts as kept. Repeated rows each count in
    group_size, and all copies of the owner are marked kept.
    """
    local = stored(_local_groups(docs, id_col, text_col, keep_largest), "exact-local")
    found = local.select("doc_id", "row_key", "text_sha256", "local_group").join(_owners(local, keep_largest), "local_group")
    return found.select("doc_id", "row_key", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """docs with one row of each group of equal texts, all columns kept."""
    found = stored(exact_duplicates(docs, id_col, text_col, keep_largest).where("group_size > 1"), "exact-result")
    chosen = found.where("kept").groupBy("text_sha256").agg(F.min("row_key").alias("chosen"))
    others = found.join(chosen, "text_sha256").where("row_key <> chosen")
    dropped = stored(others.select("row_key").distinct(), "exact-dropped")
    again = found.where("kept").groupBy("row_key").count().where("count > 1").select("row_key")
    repeated = stored(again.join(dropped, "row_key", "left_anti"), "exact-repeated")
    return keep_one_row(docs, dropped, repeated, id_col, text_col)
