"""Streaming sources with fixed schemas.

A landed table is read with the file source (Parquet, schema declared, no
inference). The file source reads whole files per micro-batch in order of
modification time, so producers land files in arrival (seq) order;
``max_files_per_trigger`` caps a micro-batch. The message-log reader uses
Spark's Kafka source, whose columns match the landed station_log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.sources.storage import _hadoop_fs


def read_table_stream(spark: SparkSession, path: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder (or one Parquet file)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The snapshot log from Kafka: key, value, topic, partition, offset,
    timestamp (the Kafka connector must be on the classpath)."""
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic)
         .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return r.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def write_kafka_records(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) log records (binary key and value, as the alert,
    turnover and snapshot-log sinks produce them) to a Kafka topic
    (the Kafka connector must be on the classpath)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
