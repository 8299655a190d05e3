"""Running totals along an order, however many rows a group has.

A table is dealt by ranges of its order and stored, so part i holds rows before
those of part i + 1. Windows then run inside parts, and each part begins with
the total of its group's earlier parts. At most one group goes on from one part
to the next, so there are no more such totals than parts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.tables import stored


def in_ranges(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """df, stored by ranges of `order` (ascending, nulls first), with each range's number as `part`."""
    return stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name)


def running(df: DataFrame, groups: list[str], order: list[str], values: dict[str, Column], total=F.sum, join=Column.__add__) -> DataFrame:
    """Adds a column for each of values: its total over the group's rows up to and including each row.

    df comes from in_ranges, by an order that begins with groups and goes on with
    `order`. join puts two totals together.
    """
    inside = Window.partitionBy(*groups, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    along = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*groups, "part").agg(*[total(v).alias(n) for n, v in values.items()])
    earlier = parts.select(F.col("part").alias("_part"), *[F.col(g).alias(f"_{g}") for g in groups], F.count("*").over(along).alias("_parts"),
                           *[total(n).over(along).alias(f"_before_{n}") for n in values]).where("_parts > 0")
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups], F.col("part") == F.col("_part"))
    # A row for each part at most, so the broadcast is bounded by the number of parts.
    found = df.withColumns({n: total(v).over(inside) for n, v in values.items()}).join(F.broadcast(earlier), same, "left")
    return found.withColumns({n: F.when(F.col("_parts").isNull(), F.col(n)).otherwise(join(F.col(f"_before_{n}"), F.col(n))) for n in values}).drop(*earlier.columns)
