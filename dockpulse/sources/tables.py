"""Batch readers for the landed tables.

Every reader declares its schema instead of inferring it, so a job fails
fast on a changed layout and Spark skips the schema-inference pass. Each
table is one Parquet dataset named ``<name>.parquet`` under a data folder.
"""

from pyspark.sql import DataFrame, SparkSession

from dockpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """station_snapshots: seq, key, event_time and the 13 station fields."""
    return _read(spark, data_dir, "station_snapshots", schemas.SNAPSHOTS)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """station_log with the columns of a message-log source."""
    return _read(spark, data_dir, "station_log", schemas.LOG)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed_polls: one landed feed response per poll."""
    return _read(spark, data_dir, "feed_polls", schemas.FEED)


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "station_edits", schemas.EDITS)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """reading_arrivals: when each reading of station_snapshots was written to the history."""
    return _read(spark, data_dir, "reading_arrivals", schemas.ARRIVALS)


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "station_lookups", schemas.LOOKUPS)
