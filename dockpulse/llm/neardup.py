"""Near-duplicate groups by bottom-k sketches of one hash function.

1. Every text becomes its set of hashed word shingles. Texts with equal sets
   form a class, which takes part once. The k smallest hashes are its sketch.
2. Retained values point back to the classes that hold them (inverted lists).
   Two classes as similar as asked share most of their sketches, so they meet
   in the list of at least one of their rarest values; values that half the
   corpus shares are never needed. Classes that meet form candidate groups.
3. Within a group the lists give the overlaps of sketches, which estimate how
   similar two texts are. A text's likely partners are confirmed on the full
   shingle sets, all at once. Pairs already linked through others are skipped,
   and no pair is written unless it links two parts of a group.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.components import connected_components
from dockpulse.llm.tables import keep_one_row, row_key, small_side, stored
from dockpulse.llm.textscan import in_parts, shingle_sets

#: Retained values per text.
SKETCH = 64
#: A pair's estimate may fall short of its similarity by this much: about four
#: and a half standard errors of a 64-value sketch.
MARGIN = 0.24
#: Shingles and retained values that one task compares at a time; larger groups
#: are split into blocks, and every two blocks meet in a task of their own.
BLOCK_SHINGLES = 500_000


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int, k: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in in_parts(batch):
                sizes, keys, kept = [], [], []
                for values in shingle_sets(part.column(2), words):
                    sizes.append(len(values))
                    keys.append(_digest(values))
                    kept.append(values[:k])
                ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(kept) if kept else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                    ["doc_id", "row_key", "n_shingles", "set_key", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("row_key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, row_key string, n_shingles long, set_key binary, sketch array<long>")


def _candidate_groups(classes: DataFrame, min_percent: int, k: int) -> DataFrame:
    """(class, component) of classes that share a value among their rarest ones."""
    held = classes.select("class", "n_shingles", F.explode("sketch").alias("value"))
    # Counted before the join, so a value that all texts hold is split over tasks.
    shared = held.join(held.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1"), "value")
    kept = F.least(F.col("n_shingles"), F.lit(k))
    share = F.when(F.col("n_shingles") <= math.floor(k * min_percent / 100), min_percent / 100).otherwise(min_percent / 100 - MARGIN)
    rarest = (shared.groupBy("class", "n_shingles")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("values"))
              # The values that no other class holds come first in the order.
              .withColumn("n", kept - F.ceil(kept * share - 1e-9) + 1 - (kept - F.size("values")))
              .where("n > 0")
              .select("class", F.explode(F.slice("values", 1, F.col("n").cast("int"))).alias("v"))
              .select("class", "v.value"))
    rarest = stored(rarest, "near-lists")
    heads = rarest.groupBy("value").agg(F.min("class").alias("head"), F.count("*").alias("n")).where("n > 1")
    return connected_components(rarest.join(heads, "value").select(F.col("class").alias("a"), F.col("head").alias("b")))


def spanning_links(sets: list[np.ndarray], min_percent: int, k: int = SKETCH) -> list[tuple[int, int]]:
    """Links between positions of `sets` that connect whatever all similar pairs connect."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.append(0, np.cumsum(sizes))
    # Sets as runs of small numbers, so that one set meets many others in one lookup.
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1].ravel()
    kept = np.minimum(sizes, k)
    sketch = [numbers[a:a + m] for a, m in zip(starts, kept)]
    values = np.concatenate(sketch)
    order = np.repeat(np.arange(n), kept)[np.argsort(values, kind="stable")]
    holders = np.bincount(values, minlength=numbers.max(initial=-1) + 1)
    lists = np.append(0, np.cumsum(holders))
    held = np.zeros(len(holders), bool)
    part = np.arange(n)
    waiting = np.ones(n, bool)
    links = []
    # The text that shares most with the others links most of a group at once.
    turn = np.argsort([-holders[v].sum() for v in sketch], kind="stable")
    first = turn[0]
    for i in turn:
        if i != first and part[i] == part[first]:
            continue  # its partners outside this part take their own turn
        waiting[i] = False  # it now meets all its partners, so they need not look for it
        overlap = np.bincount(np.concatenate([order[lists[v]:lists[v + 1]] for v in sketch[i]]), minlength=n)
        exact = (sizes <= k) & (sizes[i] <= k)
        least = np.where(exact, 1, (min_percent / 100 - MARGIN) * np.maximum(kept, kept[i]) - 1e-9)
        fits = (100 * np.minimum(sizes, sizes[i]) >= min_percent * np.maximum(sizes, sizes[i])) & (overlap >= least)
        near = np.flatnonzero(fits & waiting & (part != part[i]))
        if not len(near):
            continue
        own = numbers[starts[i]:starts[i + 1]]
        held[own] = True
        ends = np.cumsum(sizes[near])
        at = np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])
        common = np.add.reduceat(held[numbers[at]], ends - sizes[near], dtype=np.int64)
        held[own] = False
        for j in near[100 * common >= min_percent * (sizes[near] + sizes[i] - common)]:
            if part[j] != part[i]:
                links.append((int(i), int(j)))
                part[part == part[j]] = part[i]
    return links


def _confirmed_links(docs, members, id_col, text_col, words, min_percent, k) -> DataFrame:
    def run(key, table):
        seen: dict[int, np.ndarray] = {}
        for part in table.select(["class", "text"]).to_batches(max_chunksize=500):
            for number, values in zip(part.column(0).to_pylist(), shingle_sets(part.column(1), words)):
                seen[number] = values
        numbers = list(seen)
        links = spanning_links(list(seen.values()), min_percent, k) if len(seen) > 1 else []
        return pa.table({"a": pa.array([numbers[i] for i, _ in links], pa.int64()), "b": pa.array([numbers[j] for _, j in links], pa.int64())})

    blocks = F.ceil(F.sum(F.col("n_shingles") + k).over(Window.partitionBy("component")) / BLOCK_SHINGLES)
    dealt = (members.withColumn("blocks", blocks.cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))))
             .select("class", "row_key", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    dealt = stored(dealt, "near-members")
    texts = docs.select(row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    return (texts.join(small_side(dealt), "row_key").drop("row_key")
            .groupBy("component", "x", "y").applyInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    min_percent: int = 80, sketch: int = SKETCH) -> DataFrame:
    """One row per input row: doc_id, row_key, n_shingles, component_id, kept and group_key.

    component_id is the smallest id among all texts reachable through pairs
    whose shingle sets overlap by min_percent of their union; kept marks the
    rows that carry it. Null and blank texts have no shingles and stand alone.
    Rows without an id take their group's component_id and are kept only if
    their whole group has no id. Equal ids and repeated rows are fine; other
    columns of docs are ignored, whatever their names. Groups without ids, or
    with one smallest id, share a component_id; group_key tells them apart and
    is null for texts without shingles.
    """
    rows = stored(_sketches(docs, id_col, text_col, shingle_words, sketch), "near-sketches")
    classes = (rows.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"),
                    F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
               .withColumn("class", F.monotonically_increasing_id()))
    classes = stored(classes, "near-classes")
    groups = _candidate_groups(classes, min_percent, sketch)
    members = classes.select("class", "row_key", "n_shingles").join(groups, F.col("class") == F.col("node")).drop("node")
    links = stored(_confirmed_links(docs, members, id_col, text_col, shingle_words, min_percent, sketch), "near-links")
    linked = connected_components(links)
    named = classes.select("set_key", "least_id", "class").join(linked, F.col("class") == F.col("node"), "left")
    least = named.where("component is not null").groupBy("component").agg(F.min("least_id").alias("group_id"))
    # A component is named by one of its classes, so no class outside it has that number.
    named = named.join(least, "component", "left").select(
        "set_key", F.coalesce("group_id", "least_id").alias("group_id"), F.coalesce("component", "class").alias("group_key"))
    found = rows.drop("sketch").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("group_id"))
    return found.select("doc_id", "row_key", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """docs with one document of each near-duplicate group, all columns kept.

    Of the rows that carry the group's smallest id, the one with the smallest
    row_key stays, so groups of repeated or unnumbered rows keep one row too.
    """
    found = stored(near_duplicates(docs, id_col, text_col, **options).where("n_shingles > 0 or doc_id is not null"), "near-result")
    chosen = (found.where("kept and n_shingles > 0").groupBy("group_key")
              .agg(F.min("row_key").alias("chosen")))
    shared = found.where("n_shingles > 0").join(chosen, "group_key").select("row_key", "chosen")
    dropped = stored(shared.where("row_key <> chosen").select("row_key").distinct(), "near-dropped")
    repeated = stored(found.where("kept").groupBy("row_key").count().where("count > 1")
                      .select("row_key").join(dropped, "row_key", "left_anti"), "near-repeated")
    return keep_one_row(docs, dropped, repeated, id_col, text_col)
