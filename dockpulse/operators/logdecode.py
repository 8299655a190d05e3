"""Decoding and validation of the keyed snapshot log.

A record is accepted when its key is NULL or exactly 4 bytes (big-endian
signed int) and its value is UTF-8 JSON of one object whose fields are all
station fields, with every text field present as a JSON string and every
integer field absent (read as 0) or a JSON integer in INT range. White space,
field order and \\u escapes don't matter. Rejected records keep their raw
bytes and the first failing reason, in this order: bad_key, null_value,
empty, malformed, unknown_field, missing_field, bad_type.

Values in the form that the log's producers write (see functions.codecs.station_json)
are read straight into the record. All others are parsed as Spark's VARIANT type: their
fields' JSON types are taken in one go and checked as a map. Both happen on the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from dockpulse.functions.codecs import be4_to_int
from dockpulse.functions.metrics import availability_pct
from dockpulse.operators.alerts import LOW_THRESHOLD
from dockpulse.operators.rowwise import json_object, materialize, spread
from dockpulse.operators.turnover import movement_so_far
from dockpulse.operators.views import latest_by
from dockpulse.schemas import INT_FIELDS, SNAPSHOTS, STATION, STATION_COLUMNS, TEXT_FIELDS

REASONS = ["bad_key", "null_value", "empty", "malformed", "unknown_field", "missing_field",
           "bad_type"]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
#: The station record with room for integers out of range, which are rejected.
_WIDE_STATION = "struct<" + ",".join(f"{c}:{'string' if c in TEXT_FIELDS else 'bigint'}" for c in STATION_COLUMNS) + ">"


def json_status(kinds: Column, station: Column) -> dict[str, Column]:
    """Validation checks of one value, given the JSON type of each of its fields
    (NULL unless the value is one JSON object) and its station fields."""
    names = lambda fields: F.array(*[F.lit(c) for c in fields])
    ints = [station[c] for c in INT_FIELDS]
    wrong_type = (F.exists(names(TEXT_FIELDS), lambda c: kinds[c] != "STRING")
                  | F.exists(names(INT_FIELDS), lambda c: F.coalesce(kinds[c] != "BIGINT", F.lit(False))))
    return {"malformed": kinds.isNull(),
            "unknown_field": F.size(F.array_except(F.map_keys(kinds), names(STATION_COLUMNS))) > 0,
            "missing_field": F.exists(names(TEXT_FIELDS), lambda c: F.coalesce(kinds[c], F.lit("VOID")) == "VOID"),
            "bad_type": wrong_type | (F.greatest(*ints) > _INT_MAX) | (F.least(*ints) < _INT_MIN)}


def compact_station(text: Column, station: Column) -> Column:
    """The station read from a text if writing it gives the same text again, else NULL.
    Such a text is valid: no other field, no other type, nothing around the object."""
    same = F.to_json(station, {"ignoreNullFields": "true"}) == text
    return F.when(reduce(and_, [station[c].isNotNull() for c in TEXT_FIELDS], same), station)


def station_fields(compact: Column, station: Column) -> list[Column]:
    """The 13 typed station fields of a validated value, read either way (absent ints read as 0)."""
    return [F.coalesce(compact[c], station[c]).alias(c) if c in TEXT_FIELDS
            else F.coalesce(compact[c], station[c].try_cast("int"), F.lit(0)).alias(c) for c in STATION_COLUMNS]


def decode_log(log: DataFrame) -> DataFrame:
    """Add key_int, status ('ok' or the first reason) and the typed fields.

    Every column is computed per record, so decoding is a narrow stage with
    no shuffle; the raw columns are kept for quarantine. The status is computed
    once, however it is used afterwards.
    """
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    d = materialize(spread(log), {"_read": F.from_json(text, STATION)})
    d = materialize(d, {"_compact": compact_station(F.col("value").cast("string"), F.col("_read"))})
    d = materialize(d, {"_object": F.when(F.col("_compact").isNull(), json_object(text))})
    as_type = lambda kind: F.call_function("try_variant_get", F.col("_object"), F.lit("$"), F.lit(kind))
    d = materialize(d, {
        "_kinds": F.transform_values(as_type("map<string,variant>"), lambda _, v: F.call_function("schema_of_variant", v)),
        "_station": as_type(_WIDE_STATION)})
    checks = json_status(F.col("_kinds"), F.col("_station"))
    kl = F.octet_length("key")
    status = (F.when(F.col("key").isNotNull() & (kl != 4), "bad_key")
              .when(F.col("value").isNull(), "null_value")
              .when(F.octet_length("value") == 0, "empty")
              .when(F.col("_compact").isNotNull(), "ok")
              .when(checks["malformed"], "malformed")
              .when(checks["unknown_field"], "unknown_field")
              .when(checks["missing_field"], "missing_field")
              .when(checks["bad_type"], "bad_type")
              .otherwise("ok"))
    d = materialize(d, {"status": status, "key_int": be4_to_int("key")})
    return d.select(*[c for c in d.columns if c not in ("_read", "_compact", "_object", "_kinds", "_station")],
                    *station_fields(F.col("_compact"), F.col("_station")))


def split_columns(decoded: DataFrame) -> DataFrame:
    """Accepted readings and quarantined records as one frame with a `kind`
    column ('readings' or 'quarantine'), for writing both tables in one pass
    (partitioned by kind) instead of decoding, or caching, the log twice.
    Columns a kind does not use are NULL there."""
    ok = F.col("status") == "ok"
    return decoded.select(
        F.when(ok, "readings").otherwise("quarantine").alias("kind"),
        "partition", "offset",
        F.when(ok, F.col("key_int")).alias("key"),
        F.when(ok, F.col("timestamp")).alias("event_time"),
        *[F.when(ok, F.col(c)).alias(c) for c in STATION_COLUMNS],
        F.when(~ok, F.col("timestamp")).alias("timestamp"),
        F.when(~ok, F.col("key")).alias("raw_key"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, F.col("status")).alias("reason"),
    )


def write_split(decoded: DataFrame, path: str) -> str:
    """Write accepted readings and quarantine in one pass, partitioned by kind."""
    split_columns(decoded).write.mode("overwrite").partitionBy("kind").parquet(path)
    return path


_SPLIT_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("key", IntegerType()),
    StructField("event_time", TimestampType()), *SNAPSHOTS.fields[3:],
    StructField("timestamp", TimestampType()), StructField("raw_key", BinaryType()), StructField("value", BinaryType()),
    StructField("reason", StringType()), StructField("kind", StringType())])


def _read_split(spark, folder: str, kind: str) -> DataFrame:
    """One kind of a split folder (or of a folder of them, one per batch). The
    schema is fixed, so a log without rows of that kind reads as empty."""
    return spark.read.schema(_SPLIT_SCHEMA).parquet(folder).where(F.col("kind") == kind)


def read_accepted(spark, folder: str) -> DataFrame:
    return _read_split(spark, folder, "readings").select("partition", "offset", "key", "event_time", *STATION_COLUMNS)


def read_quarantine(spark, folder: str) -> DataFrame:
    return _read_split(spark, folder, "quarantine").select(
        "partition", "offset", "timestamp", F.col("raw_key").alias("key"), "value", "reason")


def log_key_decode(log: DataFrame) -> DataFrame:
    kl = F.octet_length("key")
    return log.select("partition", "offset", be4_to_int("key").alias("key_int"),
                      (F.col("key").isNull() | (kl == 4)).alias("key_ok"))


def json_decode(decoded: DataFrame) -> DataFrame:
    return decoded.select("partition", "offset", "status")


def rejects(decoded: DataFrame) -> DataFrame:
    """Quarantined records with their raw bytes and reason."""
    return decoded.where(F.col("status") != "ok").select(
        "partition", "offset", "timestamp", "key", "value", F.col("status").alias("reason"))


def log_partition_summary(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("rejects"),
    )


def log_redeliveries(log: DataFrame) -> DataFrame:
    """Records written more than once: equal key, value and timestamp in a topic.

    Values are told apart by their SHA-256, so the shuffle carries no payloads.
    """
    g = log.groupBy("topic", "key", "timestamp", F.sha2("value", 256)).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    return g.where(F.col("copies") >= 2).select(
        "topic", F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("first_offset"), "timestamp", "copies")


def log_current_stations(acc: DataFrame) -> DataFrame:
    """Latest accepted record per key: the greatest offset when all of the
    key's records sit in one partition (offsets are arrival order there),
    otherwise the greatest (timestamp, partition, offset).

    Both candidates come out of one partially-aggregated group-by.
    """
    rows = acc.where(F.col("key").isNotNull())
    cols = ["partition", "offset", "event_time"] + STATION_COLUMNS
    packed = F.struct(*[F.col(c) for c in cols])
    g = rows.groupBy("key").agg(
        F.max_by(packed, "offset").alias("_by_offset"),
        F.max_by(packed, F.struct("event_time", "partition", "offset")).alias("_by_time"),
        (F.min("partition") == F.max("partition")).alias("_one"),
    )
    best = F.when(F.col("_one"), F.col("_by_offset")).otherwise(F.col("_by_time"))
    return g.select("key", *[best[c].alias(c) for c in cols])


def rebuilt_results(acc: DataFrame, width: int | None = None, threshold: float = LOW_THRESHOLD) -> dict[str, DataFrame]:
    """The published results over the whole log, by name: the current
    stations, their availability, the latest record per name, every low-capacity
    alert and the turnover after every record. Each row has the log record behind
    it (partition, offset, key, name) and a value where the result has one."""
    current, keyed = log_current_stations(acc), acc.where(F.col("key").isNotNull())
    latest = latest_by(acc, "name", F.struct("event_time", "partition", "offset"), ["partition", "offset", "key"])
    record = lambda rows, value: rows.select("partition", "offset", "key", "name", value.cast("double").alias("value"))
    return {
        "stations": record(current, F.lit(None)),
        "availability": record(current, availability_pct()),
        "by_name": record(latest, F.lit(None)),
        "alerts": record(keyed.where(availability_pct() < threshold), availability_pct()),
        "turnover": record(movement_so_far(keyed.select("partition", "offset", "key", "name", "event_time", "dock_bikes", "total_bases"),
                                           ["partition", "offset"], width), F.col("turnover_pct")),
    }
