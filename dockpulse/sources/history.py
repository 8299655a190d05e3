"""A history that any number of producers append to at the same time.

A producer first writes its rows, numbered from 0, to a folder of its own. Then it
claims the next free block of seqs: one small file in the table's log, which only
one producer can create. If another was first, only the claim is tried again, not
the rows. A reader adds the start of the block to a row's number.

A producer that dies before its claim leaves rows that no reader looks at, and
appends them when it runs again. Runs of the same producer don't repeat rows: if
one claims a block while another is writing, the other looks again at what is
there and writes only the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dockpulse.schemas import VIEW_COLUMNS, SNAPSHOTS
from dockpulse.sources.appends import create_once
from dockpulse.sources.storage import _exists

#: What a producer appends; place counts its rows from 0, in the order in which they follow each other.
ROWS = StructType([StructField("source", StringType()), StructField("source_id", LongType()), StructField("place", LongType()),
                   *[SNAPSHOTS[c] for c in VIEW_COLUMNS if c != "seq"]])
#: What a producer was given but did not append.
REJECTS = StructType([StructField("source", StringType()), StructField("source_id", LongType()), StructField("reason", StringType())])


class Block(NamedTuple):
    """One append: the seqs from first to before end, and the folder with the rows."""
    first: int
    end: int
    producer: str
    folder: str


def blocks(spark: SparkSession, table_dir: str) -> list[Block]:
    """All appends so far, in the order of their seqs."""
    if not _exists(spark, f"{table_dir}/log"):
        return []
    lines = [r.value.split("\t") for r in spark.read.text(f"{table_dir}/log").collect()]
    return sorted(Block(int(first), int(end), producer, folder) for first, end, producer, folder in lines)


def _read(spark: SparkSession, table_dir: str, landed: list[Block], name: str, schema: StructType) -> DataFrame:
    if not landed:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(""))
    return spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())])).option(
        "basePath", f"{table_dir}/{name}").parquet(*[f"{table_dir}/{name}/batch={b.folder}" for b in landed])


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All appended rows: source, source_id, seq and the reading."""
    landed = blocks(spark, table_dir)
    starts = spark.createDataFrame([(b.folder, b.first) for b in landed], "batch string, first long")
    # One short row per append, however many rows it has.
    return _read(spark, table_dir, landed, "rows", ROWS).join(F.broadcast(starts), "batch").select(
        "source", "source_id", (F.col("first") + F.col("place")).alias("seq"), *[c for c in ROWS.names if c in VIEW_COLUMNS])


def read_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """All that producers were given but did not append, and why."""
    return _read(spark, table_dir, blocks(spark, table_dir), "rejects", REJECTS).drop("batch")


def append_rows(spark: SparkSession, table_dir: str, producer: str, after: int,
                make: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Append a producer's rows, each with a seq above `after`; returns once they are there for all readers.

    make gets (source, source_id) of the rows and of the rejects that the
    producer has appended before, and returns the rows and rejects to add.
    """
    while True:
        seen = [b for b in blocks(spark, table_dir) if b.producer == producer]
        handled = [_read(spark, table_dir, seen, name, schema).select("source", "source_id") for name, schema in (("rows", ROWS), ("rejects", REJECTS))]
        folder = uuid.uuid4().hex
        for name, schema, df in zip(("rows", "rejects"), (ROWS, REJECTS), make(*handled)):
            df.select(*schema.names).write.parquet(f"{table_dir}/{name}/batch={folder}")
        draft = [Block(0, 0, producer, folder)]
        size = _read(spark, table_dir, draft, "rows", ROWS).agg(F.max("place")).first()[0]
        if size is None and _read(spark, table_dir, draft, "rejects", REJECTS).isEmpty():
            return
        while True:
            landed = blocks(spark, table_dir)
            if [b for b in landed if b.producer == producer] != seen:
                break
            first = max([after, *[b.end - 1 for b in landed]]) + 1
            line = "\t".join(map(str, (first, first + (-1 if size is None else size) + 1, producer, folder)))
            if create_once(spark, f"{table_dir}/log/{len(landed):012d}", line):
                return
