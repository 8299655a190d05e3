"""Station identity groups: connected components of the key-name graph.

Nodes are station keys and exact names; every key is linked to each name it
carried. Components are found by min-label propagation over the distinct
(key, name) edges: each round a name takes the smallest label of its keys
and a key the smallest label of its names, then each key takes over the label
of the key it points to, so labels jump along a chain in doubling steps. The
rounds go on until nothing changes. The edge list has one row per
distinct (key, name) pair, far smaller than the readings. Lineage is cut
with DataFrame.checkpoint() (the folder named by spark.checkpoint.dir), so
long chains don't grow the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identity_groups(snap: DataFrame) -> DataFrame:
    """One row per key: group_key (smallest key of its component), group_size
    (keys in it) and names (distinct names in it)."""
    edges = snap.where(F.col("key").isNotNull()).select("key", "name").distinct().checkpoint()
    labels = edges.select("key").distinct().withColumn("label", F.col("key")).checkpoint()
    changed = 1
    while changed:
        name_lab = edges.join(labels, "key").groupBy("name").agg(F.min("label").alias("nl"))
        new = edges.join(name_lab, "name").groupBy("key").agg(F.min("nl").alias("label"))
        above = new.select(F.col("key").alias("label"), F.col("label").alias("above"))
        new = new.join(above, "label").select("key", F.least("label", "above").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "key").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
    comp = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    names = edges.join(labels, "key").groupBy("label").agg(
        F.countDistinct("name").alias("names"))
    return labels.join(comp, "label").join(names, "label").select(
        "key", F.col("label").alias("group_key"), "group_size", "names")
