"""Jobs over the raw keyed snapshot log (station_log)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import logdecode as ld
from dockpulse.operators import turnover as tu
from dockpulse.plans.common import publish, scan_width
from dockpulse.sources.storage import work_dir
from dockpulse.sources.tables import read_log


def _decoded(spark, data_dir):
    return ld.decode_log(read_log(spark, data_dir))


def log_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4-byte big-endian record keys of the snapshot log as station keys (NULL unless
    exactly 4 bytes)."""
    return ld.log_key_decode(read_log(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: 'ok' or the first reason it fails validation."""
    return ld.json_decode(_decoded(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log records that fail validation, with raw bytes and reason, published as the quarantine
    table."""
    return publish(spark, "log_quarantine", ld.rejects(_decoded(spark, data_dir)), out_dir)


def _decode_and_split(spark, data_dir, out_dir):
    """Decode once and write the accepted readings and the quarantine in one
    pass; returns their folder."""
    base = out_dir or work_dir(spark, "log_decode")
    return ld.write_split(_decoded(spark, data_dir), base + "/decoded")


def log_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings of the accepted records; rejects go to a quarantine table."""
    decoded = _decode_and_split(spark, data_dir, out_dir)
    return ld.read_accepted(spark, decoded)


def log_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: record counts, offset and time ranges, NULL keys and rejects, for
    monitoring consumption."""
    return ld.log_partition_summary(_decoded(spark, data_dir))


def log_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written more than once by producer retries: equal key, value and timestamp at
    several offsets."""
    return ld.log_redeliveries(read_log(spark, data_dir))


def log_current_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest accepted record per key straight from the raw log, published as a view (rejects
    quarantined)."""
    decoded = _decode_and_split(spark, data_dir, out_dir)
    view = ld.log_current_stations(ld.read_accepted(spark, decoded))
    return publish(spark, "log_current_stations", view,
                   (out_dir + "/view") if out_dir else None)


def log_hourly_turnover(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rows_per_chunk: int | None = None) -> DataFrame:
    """Hourly turnover straight from the raw log; records are ordered within a
    key by (partition, offset) and retried copies count as readings. The
    per-(key, hour) scans are cut into offset ranges within each partition."""
    decoded = _decode_and_split(spark, data_dir, out_dir)
    rows = ld.read_accepted(spark, decoded)
    width = (scan_width(rows, "offset") if rows_per_chunk is None
             else scan_width(rows, "offset", rows_per_chunk))
    return tu.hourly_turnover(rows, width=width, order=["partition", "offset"], dedup=False)


def rebuild_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the published results (station, availability and by-name views, alerts, turnover)
    from the raw log, one table each, with rejected records in quarantine. Returns every entry
    with the log record behind it."""
    base = out_dir or work_dir(spark, "rebuild_results")
    rows = ld.read_accepted(spark, _decode_and_split(spark, data_dir, base))
    tables = []
    for name, result in ld.rebuilt_results(rows, scan_width(rows, "offset")).items():
        result.write.mode("overwrite").parquet(f"{base}/{name}")
        tables.append(spark.read.parquet(f"{base}/{name}").select(F.lit(name).alias("result"), "*"))
    return reduce(DataFrame.unionByName, tables)
