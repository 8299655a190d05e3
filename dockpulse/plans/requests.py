"""Jobs over operator edits (station_edits) and lookups (station_lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import quality as qu
from dockpulse.operators import views as vw
from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK
from dockpulse.operators.suggestions import name_suggestions as similar_names
from dockpulse.plans.serving import append_edits, landed_views, store_dir
from dockpulse.sources.tables import read_arrivals, read_edits, read_lookups, read_snapshots


def edit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator edits that would be rejected or look suspicious, with every reason, before they
    are appended."""
    return qu.edit_validation(read_edits(spark, data_dir), read_snapshots(spark, data_dir))


def edit_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append valid edits after everything in the history, once each. The rows
    are acknowledged (returned) only once the append has been written; invalid
    edits go to a rejects table."""
    return append_edits(spark, data_dir, out_dir or store_dir(spark, data_dir)).drop("edit_id")


def edits_current_view(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current-station view after appending the valid operator edits to the history."""
    snap = read_snapshots(spark, data_dir)
    appended = edit_append(spark, data_dir, out_dir)
    union = snap.unionByName(appended.select(*snap.columns))
    return vw.current_stations(union)


def lookup_freshness(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """How old the reading behind each lookup's answer was when it was asked."""
    return vw.lookup_freshness(read_lookups(spark, data_dir), read_snapshots(spark, data_dir), read_arrivals(spark, data_dir), rows_per_chunk)


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to station lookups by id from the current-station view (found or not)."""
    lookups = read_lookups(spark, data_dir)
    return vw.lookup_by_id(lookups, landed_views(spark, data_dir)["current"].search(lookups.select("station_id")))


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to name-only station lookups from the by-name view, by exact name (found or
    not)."""
    lookups = read_lookups(spark, data_dir)
    asked = lookups.where("station_id is null").select("station_name")
    return vw.lookup_by_name(lookups, landed_views(spark, data_dir)["by_name"].search(asked))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that find nothing, with the reason, including names that miss only through case,
    spacing or Unicode form."""
    views = landed_views(spark, data_dir)
    return vw.lookup_misses(read_lookups(spark, data_dir), views["current"].read(spark), views["by_name"].read(spark))


def name_suggestions(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Stations that were probably meant by lookups whose name finds nothing, such as after a
    typing error, from the by-name view."""
    return similar_names(read_lookups(spark, data_dir), landed_views(spark, data_dir)["by_name"].read(spark), max_distance)
