"""Shared plumbing for the jobs: publishing results and sizing scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width
from dockpulse.sources.storage import work_dir, write_version


def publish(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write df as the first committed version of table `name` and return the
    table as readers see it."""
    table_dir = out_dir or work_dir(spark, name)
    path = write_version(df, table_dir, 1)
    return spark.read.parquet(path)


def write_side(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None = None) -> str:
    """Write a side table (rejects, quarantine, log records); returns its path."""
    path = out_dir or work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return path


def scan_width(df: DataFrame, order: str = "seq",
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> int | None:
    """Seq range per chunk for the skew-safe scans (None: the table is one chunk)."""
    return chunk_width(df, order, rows_per_chunk)
