"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent by its end,
divided by the source's target; served in the order of these times, every
source advances in proportion to its target all along the mix. A source that
is to give more words than it has starts over, up to a bound on repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.ordered import in_ranges, running
from dockpulse.llm.tables import stored

#: How often a document may occur in a mix.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: DataFrame, budget: int, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target): the budget shared by weight, at most most_repeats times a source's size.

    sizes has (source, source_size), weights (source, weight); sources without
    a positive weight get nothing. What a source can't give is shared by weight
    among the others: all of them are filled to one level per unit of weight,
    which rises until the budget is shared out or every source is at its bound.
    """
    table = stored(sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * most_repeats).cast("double").alias("bound")), "mix-sources")
    level, full = 0.0, -1
    while True:
        at_bound = F.col("bound") <= F.col("weight") * level
        given, open_weight, now_full = table.agg(F.sum(F.when(at_bound, F.col("bound"))), F.sum(F.when(~at_bound, F.col("weight"))), F.count_if(at_bound)).first()
        if now_full == full or not open_weight:
            break
        full, level = now_full, (budget - (given or 0.0)) / open_weight
    target = F.when(at_bound, F.col("bound")).otherwise(F.col("weight") * level)
    return table.select("source", "source_size", target.alias("target"))


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """(source, weight): the weights given in turn to the sources in code point order, a missing source last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    named = in_ranges(sources.where("source is not null"), ["source"], "mix-names")
    numbered = running(named, [], ["source"], {"number": F.lit(1)}).select("source", "number")
    missing = sources.where("source is null").withColumn("number", F.lit(named.count() + 1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    return numbered.unionByName(missing).select("source", weight.alias("weight"))


def mix_documents(docs: DataFrame, weights: DataFrame, budget: int | None = None, id_col: str = "doc_id", source_col: str = "source",
                  size_col: str = "size", most_repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """The mix, one row for each time a document is served, and one with taken = 0 for each document left out.

    Columns: row (numbers the input rows), doc_id, source, size, source_size,
    target, round (0 the first time), finish (virtual time), place (words of
    the mix before the document) and taken. The mix ends within a document if
    the budget does; without a budget it is as long as all documents together.
    Null sizes count as 0, and rows of size 0 are never taken. A null source is
    a source of its own. Repeated rows are documents of their own. The same
    table gives the same mix.
    """
    size = F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    rows = rows.withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit(seed)))
    rows = in_ranges(rows, ["source", "shuffled", "doc_id", "size"], "mix-shuffled")
    queued = running(rows, ["source"], ["shuffled", "doc_id", "size"], {"sent": F.col("size")}).drop("part", "shuffled")
    queued = stored(queued.withColumn("row", F.monotonically_increasing_id()), "mix-queued")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] if budget is None else budget
    targets = source_targets(sizes, weights, budget, most_repeats).withColumnRenamed("source", "_source")
    served = queued.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    served = served.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    sent = F.col("round") * F.col("source_size") + F.col("sent")
    finish = F.when(F.col("target") > 0, sent / F.col("target")).otherwise(float("inf"))
    # By time 1 every source has sent its target, so what begins later is never reached.
    reached = (F.col("target") > 0) & ((sent - F.col("size")) / F.col("target") <= 1 + 1e-9)
    served = served.withColumns({"finish": finish, "asks": F.when(reached, F.col("size")).otherwise(0)}).where("asks > 0 or round = 0")

    order = ["finish", "source", "row", "round"]
    line = running(in_ranges(served.drop("sent"), order, "mix-line"), [], order, {"end": F.col("asks")})
    place = F.col("end") - F.col("asks")
    taken = F.greatest(F.least("asks", F.lit(budget) - place), F.lit(0))
    return line.withColumns({"place": place, "taken": taken}).where("taken > 0 or round = 0").select(
        "row", "doc_id", "source", "size", "source_size", "target", "round", "finish", "place", "taken")
