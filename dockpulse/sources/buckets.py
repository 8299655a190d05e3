"""Keyed tables in buckets, so that an update rewrites only what it touches.

A key's hash tells its bucket. Each version of a table is a list of the folder
that holds each bucket's current rows; an update writes new folders for the
buckets it touches, and its version points to the old ones for the rest. The
list is written last, in one step, so readers see whole versions only.

Files are sorted by key and carry bloom filters, so a search for a few keys
opens their buckets alone, and reads few row groups there.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockpulse.sources.storage import committed_text, subfolders, version_path, write_marker

#: Buckets of a new table. For tables of many million keys, choose some 100 MB a bucket.
BUCKETS = 16
#: Bytes in a row group, the least that a search reads.
ROW_GROUP_BYTES = 4 << 20
#: Keys that a search looks for one by one; for more it reads the whole table.
SEARCHED_KEYS = 200

_BUCKET = "bucket"


@dataclass(frozen=True)
class BucketedTable:
    """One version of a table: the current folder of every bucket under root (None: no rows)."""

    root: str
    key: str
    schema: StructType
    folders: tuple[str | None, ...] = (None,) * BUCKETS

    def bucket_of(self, key):
        return F.pmod(F.xxhash64(key), F.lit(len(self.folders))).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of rows."""
        return sorted(r[0] for r in rows.select(self.bucket_of(self.key)).distinct().collect())

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The rows of the given buckets, or of all."""
        chosen = self.folders if buckets is None else [self.folders[b] for b in buckets]
        paths = [f"{self.root}/{f}" for f in chosen if f]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replaced(self, rows: DataFrame, buckets: list[int] | None, folder: str) -> BucketedTable:
        """The table with rows instead of the given buckets (or of all), written to a new folder under root."""
        path = f"{self.root}/{folder}"
        (rows.select(*self.schema.names, self.bucket_of(self.key).alias(_BUCKET)).hint("rebalance", _BUCKET)
         .sortWithinPartitions(_BUCKET, self.key).write.mode("overwrite").partitionBy(_BUCKET)
         .option("parquet.block.size", ROW_GROUP_BYTES).option(f"parquet.bloom.filter.enabled#{self.key}", "true").parquet(path))
        written = {int(name.rpartition("=")[2]): f"{folder}/{name}" for name in subfolders(rows.sparkSession, path) if name.startswith(_BUCKET)}
        now = range(len(self.folders)) if buckets is None else buckets
        return replace(self, folders=tuple(written.get(b) if b in now else f for b, f in enumerate(self.folders)))

    def upserted(self, rows: DataFrame, merge, folder: str) -> BucketedTable:
        """The table with rows merged in; merge gets the old and new rows of the touched buckets together."""
        if not any(self.folders):
            return self.replaced(rows, None, folder)
        rows = rows.persist()
        try:
            touched = self.touched(rows)
            return self.replaced(merge(self.read(rows.sparkSession, touched).unionByName(rows)), touched, folder)
        finally:
            rows.unpersist()

    def search(self, keys: DataFrame) -> DataFrame:
        """All rows whose key is in the only column of keys, and maybe others; few keys are searched for in the files."""
        spark = keys.sparkSession
        asked = keys.toDF("k").where("k is not null").distinct().select("k", self.bucket_of("k")).limit(SEARCHED_KEYS + 1).collect()
        if len(asked) > SEARCHED_KEYS:
            return self.read(spark)
        # One comparison each: a long IN list would be searched for as a range.
        terms = [F.col(self.key) == F.lit(k) for k, _ in asked] or [F.lit(False)]
        while len(terms) > 1:
            terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) // 2 * 2:]
        return self.read(spark, sorted({b for _, b in asked})).where(terms[0])


def commit_tables(spark: SparkSession, table_dir: str, version: int, tables: dict[str, BucketedTable]) -> None:
    """Publish the tables, all of them under table_dir, as one version."""
    write_marker(spark, version_path(table_dir, version), json.dumps(
        {name: {"key": t.key, "schema": t.schema.jsonValue(), "folders": t.folders} for name, t in tables.items()}))


def open_tables(spark: SparkSession, table_dir: str, version: int) -> dict[str, BucketedTable]:
    """The tables of a committed version."""
    found = json.loads(committed_text(spark, version_path(table_dir, version)))
    return {name: BucketedTable(table_dir, t["key"], StructType.fromJson(t["schema"]), tuple(t["folders"])) for name, t in found.items()}
