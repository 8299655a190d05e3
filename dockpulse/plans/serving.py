"""Serving a data folder: edits are appended to its history, its views follow
the history, and lookups are answered from the views.

Everything lives in one store per data folder, under fixed names, so that later
runs go on from earlier ones. Any number of jobs may append edits to a store at
the same time; one at a time may bring its views up to date.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dockpulse.operators import quality as qu
from dockpulse.operators import views as vw
from dockpulse.schemas import SNAPSHOTS
from dockpulse.sources.appends import append, appended
from dockpulse.sources.buckets import BucketedTable, commit_tables, open_tables
from dockpulse.sources.storage import checkpoint_root, committed_versions, list_files, version_path
from dockpulse.sources.tables import read_edits, read_lookups, read_snapshots, table_path

_APPENDED = StructType(SNAPSHOTS.fields + [StructField("edit_id", LongType())])
_REJECTED = StructType([StructField("edit_id", LongType()), StructField("reason", StringType())])


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of a data folder's views and appended edits."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/dockpulse/serving/{name}"


def _rows(spark: SparkSession, folders: list[str], name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{f}/{name}" for f in folders]) if folders else spark.createDataFrame([], schema)


def append_edits(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Append the valid edits that the store does not hold yet, each after
    everything in the history, and file the others as rejects. Returns all
    appended rows, once they are written."""
    def new_edits(landed: list[str]):
        rows = _rows(spark, landed, "edits", _APPENDED)
        handled = rows.select("edit_id").unionByName(_rows(spark, landed, "rejects", _REJECTED).select("edit_id"))
        edits = read_edits(spark, data_dir).join(handled, "edit_id", "left_anti")
        if edits.isEmpty():
            return None
        valid, invalid = qu.edit_append(edits, read_snapshots(spark, data_dir).select("seq").unionByName(rows.select("seq")))
        return {"edits": valid.select(*_APPENDED.names), "rejects": invalid.select(*_REJECTED.names)}

    return _rows(spark, append(spark, f"{store}/edits", new_edits), "edits", _APPENDED)


def rejected_edits(spark: SparkSession, store: str) -> DataFrame:
    """The edits that were not appended, and why."""
    return _rows(spark, appended(spark, f"{store}/edits"), "rejects", _REJECTED)


def current_views(spark: SparkSession, folders: list[str], table_dir: str) -> dict[str, BucketedTable]:
    """The current-station, availability and by-name views over all readings in
    the folders. Only files that the published version does not cover are read,
    and only the buckets that they touch are rewritten; if a covered file has
    changed or gone, the views are rebuilt."""
    versions = committed_versions(spark, table_dir)
    files = list_files(spark, folders)
    old: dict[str, BucketedTable] = {}
    if versions:
        covered = spark.read.schema(files.schema).parquet(f"{version_path(table_dir, versions[-1])}/files")
        both = files.withColumn("there", F.lit(True)).join(covered.withColumn("covered", F.lit(True)), files.columns, "full")
        changed = both.where("there is null or covered is null").select("path", "covered").collect()
        if not any(f.covered for f in changed):
            old = open_tables(spark, table_dir, versions[-1])
        if old and not changed:
            return old
    paths = [f.path for f in (changed if old else files.select("path").collect())]
    fresh = spark.read.schema(SNAPSHOTS).parquet(*paths) if paths else spark.createDataFrame([], SNAPSHOTS)
    version = versions[-1] + 1 if versions else 1
    files.write.mode("overwrite").parquet(f"{version_path(table_dir, version)}/files")
    tables = {}
    for kind, key in vw.VIEW_KEYS.items():
        new = vw.view_rows(fresh, kind)
        table = old.get(kind) or BucketedTable(table_dir, key, new.schema)
        tables[kind] = table.upserted(new, lambda both, key=key: vw.latest_by(both, key), f"{version_path('', version)}/{kind}".lstrip("/"))
    commit_tables(spark, table_dir, version, tables)
    return tables


def landed_views(spark: SparkSession, data_dir: str) -> dict[str, BucketedTable]:
    """The published views over the landed snapshot history."""
    return current_views(spark, [table_path(data_dir, "station_snapshots")], f"{store_dir(spark, data_dir)}/landed_views")


def serve_requests(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Append the submitted edits, bring the published views up to date and
    answer every lookup from them."""
    store = store or store_dir(spark, data_dir)
    append_edits(spark, data_dir, store)
    edits = [f"{f}/edits" for f in appended(spark, f"{store}/edits")]
    views = current_views(spark, [table_path(data_dir, "station_snapshots"), *edits], f"{store}/views")
    lookups = read_lookups(spark, data_dir)
    by_name = lookups.where("station_id is null").select("station_name")
    return vw.answer_lookups(lookups, views["current"].search(lookups.select("station_id")), views["by_name"].search(by_name))
