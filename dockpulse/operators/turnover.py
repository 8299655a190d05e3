"""Hourly turnover: how much each station's bike level moved within each hour.

Per station key and epoch-aligned UTC hour, readings are taken in arrival
(seq) order; each reading's delta is the absolute change in docked bikes
from the previous reading in the same key and hour (0 for the first, and 0
after a previous level of -1, which marks "no previous value"). Turnover is
the summed movement as a percentage of the capacity in the hour's latest
reading (divide first, then multiply by 100). Changes across an hour
boundary never count.

The per-(key, hour) scans go through :mod:`dockpulse.operators.sequence`, so
a busy key's hour can be cut into seq ranges; everything else is a
partially-aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.metrics import (
    is_finite,
    turnover_pct,
    utc_day,
    window_end,
    window_start,
)
from dockpulse.operators.readings import readings
from dockpulse.operators.sequence import with_previous, with_running

_GROUP = ["key", "window_start"]


def tumbling_windows(snap: DataFrame) -> DataFrame:
    """Each reading with its [window_start, window_end) hour, NULL keys included."""
    return readings(snap, ["seq", "key", "event_time"]).select(
        "seq", "key", "event_time",
        window_start().alias("window_start"), window_end().alias("window_end"))


def deltas(rows: DataFrame, order="seq", width: int | None = None, dedup: bool = True) -> DataFrame:
    """Add window_start and delta to keyed readings (key, order cols, event_time,
    dock_bikes, total_bases, ...)."""
    df = rows.where(F.col("key").isNotNull()).withColumn("window_start", window_start())
    df = with_previous(df, _GROUP, order, ["dock_bikes"], width=width, dedup=dedup,
                       keep_chunks=True)
    prev = F.col("prev_dock_bikes")
    delta = F.when(prev.isNull() | (prev == -1), F.lit(0)).otherwise(
        F.abs(F.col("dock_bikes").cast("bigint") - prev.cast("bigint")))
    return df.withColumn("delta", delta.cast("bigint")).drop("prev_dock_bikes", "is_first")


def bike_deltas(snap: DataFrame, width: int | None = None) -> DataFrame:
    d = deltas(snap.select("seq", "key", "event_time", "dock_bikes"), width=width)
    return d.select("key", "seq", "window_start", "dock_bikes", "delta")


def running_turnover(snap: DataFrame, width: int | None = None, order="seq",
                     dedup: bool = True) -> DataFrame:
    """Turnover after every reading: the hour's movement so far."""
    cols = ["key", "event_time", "dock_bikes", "total_bases"]
    order_cols = [order] if isinstance(order, str) else list(order)
    d = deltas(snap.select(*order_cols, *cols), order=order, width=width, dedup=dedup)
    r = with_running(d, _GROUP, order, {"net_change": ("sum", F.col("delta"))}, width=width)
    return r.select(
        "key", *order_cols, "window_start", F.col("net_change").cast("bigint").alias("net_change"),
        F.col("total_bases").alias("total_capacity"),
    ).withColumn("turnover_pct", turnover_pct())


def turnover_by_key(snap: DataFrame, width: int | None = None) -> DataFrame:
    """The turnover stream's records without their window."""
    return running_turnover(snap, width).select("seq", "key", "turnover_pct")


def hourly_movement(snap: DataFrame, width: int | None = None, order="seq",
                    dedup: bool = True) -> DataFrame:
    """Per key and hour: last level, summed movement, last capacity, readings."""
    order_cols = [order] if isinstance(order, str) else list(order)
    last = F.struct(*order_cols)
    d = deltas(snap.select(*order_cols, "key", "event_time", "dock_bikes", "total_bases"),
               order=order, width=width, dedup=dedup)
    return d.groupBy(*_GROUP).agg(
        F.max_by("dock_bikes", last).alias("previous_value"),
        F.sum("delta").cast("bigint").alias("net_change"),
        F.max_by("total_bases", last).alias("total_capacity"),
        F.count(F.lit(1)).alias("readings"),
    )


def hourly_turnover(snap: DataFrame, width: int | None = None, order="seq",
                    dedup: bool = True) -> DataFrame:
    """Per key and hour: gross movement and turnover percentage."""
    m = hourly_movement(snap, width, order=order, dedup=dedup)
    return m.select("key", "window_start", "net_change", "total_capacity",
                    turnover_pct().alias("turnover_pct"))


def network_hourly_turnover(hourly: DataFrame) -> DataFrame:
    """All stations' movement over all stations' capacity, per hour."""
    agg = hourly.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.sum("net_change").cast("bigint").alias("net_change"),
        F.sum(F.col("total_capacity").cast("bigint")).alias("total_capacity"),
    )
    return agg.withColumn("turnover_pct", turnover_pct())


def top_turnover_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k station-hours with the highest finite turnover.

    row_number() <= k over a per-day window is planned with a group limit
    that keeps only k rows per day before and after the shuffle.
    """
    h = hourly.where(is_finite("turnover_pct")).withColumn("day", utc_day("window_start"))
    w = Window.partitionBy("day").orderBy(F.col("turnover_pct").desc(), F.col("key").asc(),
                                          F.col("window_start").asc())
    ranked = h.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "key", "window_start",
                         "net_change", "total_capacity", "turnover_pct")


def turnover_outliers(hourly: DataFrame, min_hours: int = 24, z_min: float = 3.0) -> DataFrame:
    """Station-hours whose turnover is more than z_min standard deviations above
    that station's mean hourly turnover (stations with >= min_hours finite hours).

    A key has at most one row per hour, so the per-key window is bounded by
    the length of the history, not by the key's reading rate.
    """
    h = hourly.where(is_finite("turnover_pct"))
    w = Window.partitionBy("key")
    s = h.select(
        "key", "window_start", "turnover_pct",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("turnover_pct").over(w).alias("mean"),
        F.stddev_pop("turnover_pct").over(w).alias("stddev"),
    )
    s = s.where((F.col("_n") >= min_hours) & (F.col("stddev") > 0))
    s = s.withColumn("z", (F.col("turnover_pct") - F.col("mean")) / F.col("stddev"))
    return s.where(F.col("z") > z_min).select("key", "window_start", "turnover_pct", "mean",
                                               "stddev", "z")


def turnover_reconciliation(snap: DataFrame, late: DataFrame, width: int | None = None) -> DataFrame:
    """Station-hours with late readings: turnover over all readings against
    turnover without the late ones (NULL when all were late).

    late has the late readings (key, seq, event_time). They are few, and only
    their station-hours are computed again.
    """
    late = late.select("key", "seq", window_start().alias("window_start"))
    counts = late.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("late"))
    rows = snap.select("seq", "key", "event_time", "dock_bikes", "total_bases").withColumn("window_start", window_start())
    rows = rows.join(counts.select(*_GROUP), _GROUP, "left_semi").drop("window_start")
    full = hourly_movement(rows, width).withColumn("full_turnover_pct", turnover_pct())
    streamed = hourly_turnover(rows.join(late.select("key", "seq"), ["key", "seq"], "left_anti"), width)
    streamed = streamed.select(*_GROUP, F.col("net_change").alias("stream_net_change"), F.col("turnover_pct").alias("stream_turnover_pct"))
    return full.join(counts, _GROUP).join(streamed, _GROUP, "left").select(
        *_GROUP, "readings", "late", F.col("net_change").alias("full_net_change"), "full_turnover_pct",
        "stream_net_change", "stream_turnover_pct",
        (~F.col("full_turnover_pct").eqNullSafe(F.col("stream_turnover_pct"))).alias("differs"))


def movement_so_far(rows: DataFrame, order, width: int | None = None) -> DataFrame:
    """Keyed readings with all their columns and the turnover after each."""
    d = with_running(deltas(rows, order, width, dedup=False), _GROUP, order, {"net_change": ("sum", F.col("delta"))}, width=width)
    return d.withColumn("turnover_pct", turnover_pct("net_change", "total_bases"))
