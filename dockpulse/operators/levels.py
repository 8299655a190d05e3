"""Bike levels over time: a reading's level holds until the station's next one.

Both jobs first keep one row per key and moment, then work on those rows, so a
station that reports far more often than the others costs no more per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.metrics import DAY_MICROS, HOUR_MICROS
from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width, with_previous


def _usable(snap: DataFrame) -> DataFrame:
    """Keyed readings without sensor faults, event time in microseconds."""
    return snap.where("key is not null and dock_bikes >= 0").select(
        "key", "seq", F.unix_micros("event_time").alias("t"), "dock_bikes", "total_bases")


def network_bike_stock(snap: DataFrame) -> DataFrame:
    """Bikes docked and docks across the network at every full UTC hour, each
    station counting with its last known level, however old.

    A station's levels become changes (one row per key and hour with
    readings), which are summed per hour; the running total then goes over one
    row per hour of the history.
    """
    rows = _usable(snap).withColumn("hour", F.ceil(F.col("t") / HOUR_MICROS))
    levels = rows.groupBy("key", "hour").agg(
        F.max_by(F.struct("dock_bikes", "total_bases"), F.struct("t", "seq")).alias("level"))
    by_key = Window.partitionBy("key").orderBy("hour")
    change = lambda c: F.col(f"level.{c}").cast("bigint") - F.coalesce(F.lag(f"level.{c}").over(by_key), F.lit(0))
    changes = levels.select("hour", F.lag("hour").over(by_key).isNull().cast("bigint").alias("stations"),
                            change("dock_bikes").alias("docked"), change("total_bases").alias("capacity"))
    span = rows.agg(F.min("hour").alias("lo"), F.floor(F.max("t") / HOUR_MICROS).alias("hi")).where("lo <= hi")
    moments = span.select(F.explode(F.sequence("lo", "hi")).alias("hour"))
    sums = ["stations", "docked", "capacity"]
    per_hour = changes.groupBy("hour").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.orderBy("hour")
    return moments.join(per_hour, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("at"), *[F.sum(c).over(so_far).alias(c) for c in sums])


def service_level_report(snap: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per key and UTC day, the seconds a station was observed, and those it
    stood closed (no docks), empty or full.

    A state holds from its reading until the key's next one in event time; the
    newest reading holds for no time. Periods are split at midnight.
    """
    state = (F.when(F.col("total_bases") <= 0, "closed").when(F.col("dock_bikes") == 0, "empty")
             .when(F.col("dock_bikes") >= F.col("total_bases"), "full").otherwise("open"))
    rows = _usable(snap).groupBy("key", "t").agg(F.max_by(state, "seq").alias("state"))
    width = chunk_width(_usable(snap), "t", rows_per_chunk)
    held = with_previous(rows, ["key"], "t", ["t", "state"], width=width, dedup=False).where("not is_first")
    day = lambda c: F.floor(F.col(c) / DAY_MICROS)
    days = held.withColumn("day", F.explode(F.sequence(day("prev_t"), F.floor((F.col("t") - 1) / DAY_MICROS))))
    micros = F.least("t", (F.col("day") + 1) * DAY_MICROS) - F.greatest("prev_t", F.col("day") * DAY_MICROS)
    seconds = lambda name: (F.sum(F.when(F.col("prev_state") == name, micros).otherwise(0)) / 1e6).alias(f"{name}_seconds")
    return days.groupBy("key", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        (F.sum(micros) / 1e6).alias("observed_seconds"), *[seconds(s) for s in ("closed", "empty", "full")])
