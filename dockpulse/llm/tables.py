"""Row identity, bounded broadcasts and scratch tables shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.sources.storage import work_dir

#: A side of a join is broadcast only if it has at most this many narrow rows.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once under the session's shared folder and read it back.

    Cuts lineage, survives lost executors and fixes generated row numbers.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if df (a stored, narrow table) is within the bound;
    a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by id and whole text (null text counts as empty)."""
    number = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    return F.md5(F.concat_ws(":", number, F.coalesce(F.col(text_col), F.lit(""))))


def keep_one_row(docs: DataFrame, dropped: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """docs without the rows whose row_key is in `dropped`, and with one row for
    each key in `repeated`. Both are stored tables of one column, `row_key`."""
    key = "row_key"
    while key in {c.lower() for c in docs.columns}:
        key = "_" + key
    dropped, repeated = dropped.toDF(key), repeated.toDF(key)
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    rest = keyed.join(small_side(dropped.unionByName(repeated)), key, "left_anti")
    once = keyed.join(small_side(repeated), key, "left_semi").dropDuplicates([key])
    return rest.unionByName(once).drop(key)
