"""Availability and low-capacity alerts.

Availability is bikes as a percentage of docks, multiplying first:
(dock_bikes * 100.0) / total_bases. Capacity 0 yields IEEE infinities or
NaN rather than an error. An alert is raised for every reading whose
availability is strictly below the threshold (10 % by default): NaN never
alerts, -Infinity always does, and each low reading alerts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.codecs import int_to_be4
from dockpulse.functions.metrics import availability_pct, utc_day, window_start
from dockpulse.operators.readings import readings
from dockpulse.operators.sequence import with_running
from dockpulse.schemas import ALERT_VALUE_COLUMNS

LOW_THRESHOLD = 10.0


def availability(snap: DataFrame) -> DataFrame:
    """Availability of every reading, NULL keys included."""
    r = readings(snap, ["seq", "key", "dock_bikes", "total_bases"])
    return r.select("seq", "key", availability_pct().alias("availability_pct"))


def low_capacity_filter(snap: DataFrame, threshold: float = LOW_THRESHOLD) -> DataFrame:
    """Readings with availability strictly below threshold, NULL keys included."""
    r = readings(snap, ["seq", "key", "id", "dock_bikes", "total_bases"])
    r = r.withColumn("availability_pct", availability_pct())
    return r.where(F.col("availability_pct") < F.lit(float(threshold))).select(
        "seq", "key", "id", "dock_bikes", "total_bases", "availability_pct")


def low_capacity_alerts(snap: DataFrame, threshold: float = LOW_THRESHOLD,
                        with_time: bool = False) -> DataFrame:
    """One alert per low reading of a non-NULL key.

    Filtering before de-duplication keeps the shuffle to the low readings.
    """
    cols = ["seq", "key", "id", "latitude", "longitude", "name", "dock_bikes", "free_bases",
            "total_bases"] + (["event_time"] if with_time else [])
    low = snap.where(F.col("key").isNotNull()).select(*cols).withColumn(
        "availabilityPercentage", availability_pct())
    low = low.where(F.col("availabilityPercentage") < F.lit(float(threshold))).drop("total_bases")
    out = ["key", "seq", "id", "latitude", "longitude", "name", "dock_bikes", "free_bases",
           "availabilityPercentage"] + (["event_time"] if with_time else [])
    return low.select(*out).distinct()


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as log records: 4-byte big-endian key, UTF-8 compact JSON value."""
    value = F.to_json(F.struct(*[F.col(c) for c in ALERT_VALUE_COLUMNS]))
    return alerts.select("seq", int_to_be4("key").alias("key"),
                         F.encode(value, "UTF-8").alias("value"))


def alert_metrics(alerts: DataFrame) -> DataFrame:
    """Per event-time hour: alerts, distinct stations alerted, lowest availability."""
    return alerts.groupBy(window_start().alias("window_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("key").alias("stations"),
        F.min("availabilityPercentage").alias("min_availability"),
    )


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("key", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("availabilityPercentage").alias("min_availability"),
    )


def current_low_stations(view: DataFrame, threshold: float = LOW_THRESHOLD) -> DataFrame:
    v = view.withColumn("availability_pct", availability_pct())
    return v.where(F.col("availability_pct") < F.lit(float(threshold))).select(
        "key", "seq", "name", "dock_bikes", "total_bases", "availability_pct")


def low_stock_episodes(snap: DataFrame, threshold: float = LOW_THRESHOLD,
                       width: int | None = None) -> DataFrame:
    """Maximal runs of consecutive low readings per key, in seq order.

    A low reading's run is identified by the seq of the last non-low reading
    before it (a running max per key), so the runs come out of one
    skew-safe scan and one partially-aggregated group-by.
    """
    keyed = snap.where(F.col("key").isNotNull())
    r = keyed.select("seq", "key", "event_time", availability_pct().alias("pct"))
    low = F.col("pct") < F.lit(float(threshold))
    r = with_running(r, ["key"], "seq",
                     {"_anchor": ("max", F.when(~low, F.col("seq")))},
                     width=width, dedup=True)
    last = keyed.groupBy("key").agg(F.max("seq").alias("_last_seq"))
    ep = r.where(low).groupBy("key", "_anchor").agg(
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.min_by("event_time", "seq").alias("start_time"),
        F.max_by("event_time", "seq").alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        F.min("pct").alias("min_availability"),
    )
    ep = ep.join(last, "key")
    return ep.select("key", "start_seq", "end_seq", "start_time", "end_time", "readings",
                     "min_availability", (F.col("end_seq") == F.col("_last_seq")).alias("open"))


def alert_heavy_hitters(alerts: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Keys raising the most alerts: every key with at least report_share of all
    alerts, with its count.

    One pass over the alerts: a partially-aggregated count per key (the
    map-side combine ships one row per key and task). That per-key table is
    small (one row per station key) and stored, and the total is summed from
    it, so the alerts are not recomputed. The default share sits between the
    0.5 % floor and the 1 % must-report line, and the counts are exact.
    """
    per_key = alerts.groupBy("key").agg(F.count(F.lit(1)).alias("alerts_est")).checkpoint()
    total = per_key.agg(F.sum("alerts_est")).first()[0] or 0
    return per_key.where(F.col("alerts_est") >= F.lit(total * report_share)).select(
        "key", "alerts_est")
