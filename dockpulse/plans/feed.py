"""Jobs over landed feed responses (feed_polls)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import feed as fd
from dockpulse.operators import turnover as tu
from dockpulse.operators import views as vw
from dockpulse.plans.common import publish, scan_width, write_side
from dockpulse.sources.storage import work_dir, write_log_records
from dockpulse.sources.tables import read_feed


def _polls(spark, data_dir):
    return fd.parse_polls(read_feed(spark, data_dir))


def feed_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fields and number of listed stations of every landed feed response."""
    return fd.feed_unwrap(_polls(spark, data_dir))


def feed_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per station entry of every parseable feed response, in array order."""
    return fd.feed_explode(_polls(spark, data_dir))


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write the snapshot-log records and the rejected polls; return their paths.

    The records are written twice: typed (seq, key, event_time, value) for
    the jobs downstream, and in message-log form (4-byte big-endian key,
    UTF-8 value, timestamp) as a log topic carries them.
    """
    base = out_dir or work_dir(spark, "feed_ingest")
    records, rejected = fd.feed_ingest(_polls(spark, data_dir))
    write_side(spark, "snapshot_log", records, base + "/snapshot_log")
    write_side(spark, "rejected_polls", rejected, base + "/rejected_polls")
    typed = spark.read.parquet(base + "/snapshot_log")
    write_log_records(typed.withColumn("value", F.encode("value", "UTF-8")), base + "/log_records",
                      extra=[F.col("event_time").alias("timestamp")], mode="overwrite")
    return base + "/snapshot_log", base + "/rejected_polls"


def feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed feed responses -> keyed snapshot-log records (seq, key,
    event_time, value JSON); rejected polls go to a side table."""
    log_path, _ = ingest(spark, data_dir, out_dir)
    return spark.read.parquet(log_path)


def feed_to_turnover(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     rows_per_chunk: int | None = None) -> DataFrame:
    """Landed feed responses -> snapshot log (written) -> hourly turnover."""
    log_path, _ = ingest(spark, data_dir, out_dir)
    rows = fd.decode_records(spark.read.parquet(log_path))
    width = (scan_width(rows) if rows_per_chunk is None
             else scan_width(rows, "seq", rows_per_chunk))
    return tu.hourly_turnover(rows, width)


def feed_current_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed responses -> snapshot log (written) -> current-station view, with the by-name view
    written alongside."""
    base = out_dir or work_dir(spark, "feed_views")
    log_path, _ = ingest(spark, data_dir, base + "/ingest")
    rows = fd.decode_records(spark.read.parquet(log_path))
    publish(spark, "stations_by_name", vw.stations_by_name(rows), base + "/by_name")
    return publish(spark, "current_stations", vw.current_stations(rows), base + "/current")


def feed_error_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed responses that report an error or cannot be used, with the first reason."""
    return fd.feed_error_polls(_polls(spark, data_dir))


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than two minutes between consecutive usable feed responses."""
    return fd.feed_poll_gaps(_polls(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-entry fields in the feed that are unknown or missing compared with the station
    record, with how often."""
    return fd.feed_schema_drift(_polls(spark, data_dir))


def feed_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that drop out of the feed from one usable poll to the next."""
    return fd.feed_missing_stations(_polls(spark, data_dir))
