"""The trie of turns that conversations share from their beginning.

A node stands for a distinct sequence of first turns; equal beginnings are
known by a 128-bit digest of their turns. What is summed over subtrees rises in
two kinds of steps: inside a band of BAND depths every node adds to all its
ancestors at once, and the finished sums of a band's top nodes are then added
in the band above. The top nodes form a trie of their own, with a depth BAND
times smaller, which is summed the same way. So the steps grow with the
logarithm of the depth, and a node is copied BAND times at most.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.ordered import in_ranges, running
from dockpulse.llm.tables import stored

#: Depths that one step sums over.
BAND = 8
#: Conversation numbers that are joined into one piece of text.
_JOINED = 20_000


def number_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, depth, role, text): the turns of every conversation, counted from 1.

    Turns go by their number, null first, then by role and text. Null roles and
    texts become empty; rows without a conversation are left out.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turns = conversations.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                                 text(role_col).alias("role"), text(text_col).alias("text")).where("conv_id is not null")
    order = ["turn", "role", "text"]
    return running(in_ranges(turns, ["conv_id", *order], "trie-turns"), ["conv_id"], order, {"depth": F.lit(1)}).select(
        "conv_id", "depth", "role", "text")


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, chars, n_turns): every conversation's beginnings, the empty one included."""
    digest = F.sha2(F.concat_ws(":", "depth", F.char_length("role"), F.concat("role", "text")), 256)
    half = lambda at: F.conv(F.substring(digest, at, 16), 16, -10).cast("long")
    rows = turns.select("conv_id", F.col("depth").cast("long").alias("depth"), half(1).alias("a"), half(17).alias("b"), F.char_length("text").cast("long").alias("chars"))
    root = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("chars"))
    rows = in_ranges(root.unionByName(rows), ["conv_id", "depth"], "trie-digests")
    # The digests hold their depth, so their exclusive or tells sequences apart.
    rows = running(rows, ["conv_id"], ["depth"], {"a_all": F.col("a"), "b_all": F.col("b")}, F.bit_xor, Column.bitwiseXOR)
    node = F.unhex(F.concat(F.lpad(F.hex("a_all"), 16, "0"), F.lpad(F.hex("b_all"), 16, "0")))
    return stored(rows.select("conv_id", "depth", node.alias("node"), "chars"), "trie-beginnings")


def _paths(beginnings: DataFrame) -> DataFrame:
    """(node, band, path): a node's ancestors in its band; a band's top node has a second row, with those in the band above."""
    band = F.floor(F.col("depth") / BAND)
    bands = F.when((F.col("depth") % BAND == 0) & (F.col("depth") > 0), F.array(band - 1, band)).otherwise(F.array(band))
    along = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    rows = beginnings.select("conv_id", "depth", "node", F.explode(bands).alias("band"))
    return rows.withColumn("path", F.collect_list("node").over(along)).groupBy("node", "band").agg(
        F.first("depth").alias("depth"), F.first("path").alias("path"))


def _subtree_sums(beginnings: DataFrame, paths: DataFrame, values: DataFrame, deepest: int, names: list[str]) -> DataFrame:
    """(node, *names): the values of every node (one row each), summed over its subtree."""
    top = "depth % {0} = 0".format(BAND)
    own = paths.where(f"band = floor(depth / {BAND})")
    add = [F.sum(n).alias(n) for n in names]
    rise = lambda rows, whom: rows.select(F.explode(whom).alias("node"), *names).groupBy("node").agg(*add)
    inside = rise(values.join(own, "node"), F.concat("path", F.array("node")))
    if deepest < BAND:
        return inside
    inside = stored(inside, "trie-bands")
    tops = beginnings.where(top).withColumn("depth", (F.col("depth") / BAND).cast("long"))
    whole = stored(_subtree_sums(tops, stored(_paths(tops), "trie-paths"), inside.join(own.where(top).select("node"), "node"), deepest // BAND, names), "trie-tops")
    below = rise(whole.join(paths.where(f"{top} and band < floor(depth / {BAND})"), "node"), F.col("path"))
    return inside.unionByName(below).groupBy("node").agg(*add)


def _digest_of_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of each node's conversation numbers, ascending and comma-joined.

    Sorted numbers are joined into pieces wherever they lie; one task per node
    then reads its pieces in order, so neither step holds more than a piece.
    """
    most = _JOINED

    def joined(batches):
        for batch in batches:
            nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out, at = [], 0
            for i in range(1, len(ids) + 1):
                if i == len(ids) or nodes[i] != nodes[at] or i - at == most:
                    out.append((nodes[at], ids[at], ",".join(map(str, ids[at:i]))))
                    at = i
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.string()))] if out else
                                             [pa.array([], t) for t in (pa.binary(), pa.int64(), pa.string())], ["node", "first", "ids"])

    def digests(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
                if now != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.as_py().encode())
            if done:
                yield written(done)
        if node is not None:
            yield written([(node, digest.hexdigest())])

    def written(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.string()))], ["node", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(joined, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie.

    turns: conv_id, depth (1, 2, ... without gaps), role and text, none of them
    null, as from number_turns. conversations: conv_id of any that may have no
    turns. A node's members are the conversations that begin with its turns; the
    root (depth 0) has all. Columns: conv_id (the smallest member), depth,
    parent_conv_id (the parent's conv_id), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens
    (over the subtree, the code points of each node's last text times its
    members but one) and ends_sha256 (of the numbers of the members that end
    there). Without conversations there are no nodes.
    """
    beginnings = _beginnings(turns, conversations)
    paths = stored(_paths(beginnings), "trie-paths")
    parents = paths.where("size(path) > 0").select("node", F.element_at("path", -1).alias("parent"))
    members = beginnings.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
                                             F.first("chars").alias("chars"))
    children = parents.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = members.join(parents, "node", "left").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = stored(nodes, "trie-nodes")

    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    sums = _subtree_sums(beginnings, paths, values, deepest, ["n_leaves", "saved_tokens"])
    ends = _digest_of_ids(beginnings.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id"))
    parent = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").join(parent, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
