"""Per-station statistics over the reading history: daily counts and spreads,
hour-of-day profiles, and sketches for long histories.

All are partially-aggregated group-bys; the approximate ones use mergeable
sketches (HyperLogLog for distinct keys, a quantile summary for
percentiles), so the per-task state stays constant whatever a key's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.metrics import (
    availability_pct,
    hour_of_day,
    is_finite,
    utc_day,
    window_start,
)
from dockpulse.operators.readings import readings
from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width, with_chunks, with_running

LOW_THRESHOLD = 10.0


def _keyed_readings(snap: DataFrame, cols) -> DataFrame:
    return readings(snap, ["seq", "key", "event_time", *cols], keyed=True)


def empty_full_readings(snap: DataFrame) -> DataFrame:
    r = _keyed_readings(snap, ["dock_bikes", "total_bases"])
    cap, bikes = F.col("total_bases"), F.col("dock_bikes")
    return r.groupBy("key", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when((bikes == 0) & (cap > 0), 1)).alias("empty"),
        F.count(F.when((cap > 0) & (bikes >= cap), 1)).alias("full"),
        F.count(F.when(cap == 0, 1)).alias("no_capacity"),
    )


def daily_availability_stats(snap: DataFrame) -> DataFrame:
    r = _keyed_readings(snap, ["dock_bikes", "total_bases"]).withColumn(
        "pct", availability_pct())
    fin = F.when(is_finite("pct"), F.col("pct"))
    return r.groupBy("key", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(fin).alias("finite"),
        F.min(fin).alias("min_pct"),
        F.max(fin).alias("max_pct"),
        F.avg(fin).alias("avg_pct"),
        F.avg("dock_bikes").alias("avg_bikes"),
    )


def hourly_availability_profile(snap: DataFrame, threshold: float = LOW_THRESHOLD) -> DataFrame:
    r = _keyed_readings(snap, ["dock_bikes", "total_bases"]).withColumn(
        "pct", availability_pct())
    r = r.where(is_finite("pct"))
    return r.groupBy("key", hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("pct").alias("avg_pct"),
        F.avg(F.when(F.col("pct") < F.lit(float(threshold)), 1.0).otherwise(0.0)).alias(
            "low_share"),
    )


def hourly_active_sketches(snap: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per hour, a HyperLogLog sketch of the keys reporting.

    Sketches are mergeable (hll_union_agg), so they can be stored and rolled
    up to days or weeks without rereading readings. In its exact (list)
    mode a sketch counts small sets exactly.
    """
    r = snap.where(F.col("key").isNotNull()).select(window_start().alias("window_start"), "key")
    return r.groupBy("window_start").agg(F.hll_sketch_agg("key", lg_config_k).alias("sketch"))


def approx_hourly_active_stations(snap: DataFrame, lg_config_k: int = 14) -> DataFrame:
    s = hourly_active_sketches(snap, lg_config_k)
    return s.select("window_start", F.hll_sketch_estimate("sketch").cast("bigint").alias("stations"))


def availability_quantiles(snap: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each key's finite availability.

    percentile_approx keeps a bounded quantile summary per key and task
    (rank error about n / accuracy) and merges the summaries after the
    shuffle; n is exact.
    """
    r = _keyed_readings(snap, ["dock_bikes", "total_bases"]).withColumn(
        "pct", availability_pct()).where(is_finite("pct"))
    q = F.percentile_approx("pct", [0.5, 0.9], accuracy)
    g = r.groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_daily_active_stations(snap: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct station keys per UTC day, rolled up from the hourly sketches.

    The hourly sketches are merged with hll_union_agg, the way stored
    hourly sketches roll up to days or weeks without rereading readings.
    """
    hourly = hourly_active_sketches(snap, lg_config_k)
    return hourly.groupBy(utc_day("window_start").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("stations"))


def station_daily_report(snap: DataFrame, hourly: DataFrame,
                         threshold: float = LOW_THRESHOLD) -> DataFrame:
    """Per station key and UTC day: readings, low readings, availability
    spread (finite values), hours with a reading, the day's gross movement
    and its busiest hour's turnover.

    Both inputs are aggregated to (key, day) and joined on it; the two
    aggregates are hash-partitioned the same way, so the join needs no
    further exchange of its own.
    """
    r = _keyed_readings(snap, ["dock_bikes", "total_bases"]).withColumn("pct", availability_pct())
    fin = F.when(is_finite("pct"), F.col("pct"))
    daily = r.groupBy("key", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("pct") < F.lit(float(threshold)), 1)).alias("low_readings"),
        F.min(fin).alias("min_pct"),
        F.avg(fin).alias("avg_pct"),
    )
    h = hourly.withColumn("day", utc_day("window_start"))
    moves = h.groupBy("key", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("net_change").cast("bigint").alias("movement"),
        F.max(F.when(is_finite("turnover_pct"), F.col("turnover_pct"))).alias("peak_turnover_pct"),
    )
    return daily.join(moves, ["key", "day"]).select(
        "key", "day", "readings", "low_readings", "min_pct", "avg_pct", "hours", "movement",
        "peak_turnover_pct")


def rebalancing_plan(view: DataFrame, snap: DataFrame, next_hour: int,
                     low: float = 10.0, high: float = 90.0, share: float = 0.15,
                     target: float = 0.5) -> DataFrame:
    """Stations to rebalance for the coming hour of day.

    From each station's history at next_hour (UTC hour of day), the share of
    its readings below `low` % and above `high` % availability. A station
    that runs low at least `share` of the time there and now holds fewer
    bikes than `target` of capacity gets bikes delivered; one that runs full
    as often and now holds more gets bikes collected (the larger share wins
    when both apply). The move brings it to `target` of capacity, in whole
    bikes. Stations without capacity now are left out.
    """
    r = _keyed_readings(snap, ["dock_bikes", "total_bases"]).where(
        (hour_of_day() == F.lit(int(next_hour))) & (F.col("total_bases") > 0)).withColumn(
        "pct", availability_pct())
    prof = r.groupBy("key").agg(
        F.avg(F.when(F.col("pct") < F.lit(low), 1.0).otherwise(0.0)).alias("low_share"),
        F.avg(F.when(F.col("pct") > F.lit(high), 1.0).otherwise(0.0)).alias("high_share"))
    v = view.where(F.col("total_bases") > 0).select("key", "name", "dock_bikes", "total_bases")
    goal = F.round(F.col("total_bases") * F.lit(float(target))).cast("int")
    j = v.join(prof, "key").withColumn("_goal", goal)
    want_in = (F.col("low_share") >= F.lit(share)) & (F.col("dock_bikes") < F.col("_goal"))
    want_out = (F.col("high_share") >= F.lit(share)) & (F.col("dock_bikes") > F.col("_goal"))
    action = (F.when(want_in & (~want_out | (F.col("low_share") >= F.col("high_share"))), "deliver")
              .when(want_out, "collect"))
    j = j.withColumn("action", action)
    move = F.when(F.col("action") == "deliver", F.col("_goal") - F.greatest(F.col("dock_bikes"), F.lit(0))) \
        .otherwise(F.col("dock_bikes") - F.col("_goal"))
    return j.where(F.col("action").isNotNull()).select(
        "key", "name", "dock_bikes", "total_bases", "low_share", "high_share", "action",
        move.cast("int").alias("bikes_to_move"))


def ranked_values(rows: DataFrame, group: list[str], value: str, percents: list[int],
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per group: n, min, max and exact percentiles (p50: the smallest value that at
    least half of the group's values don't exceed) of a whole-number column.

    Equal values are counted first; a running count over ranges of values then
    tells each value's rank. So no task holds all values of a group. The rows are
    shuffled once for both, but read several times: persist them if they are
    costly to make.
    """
    width = chunk_width(rows, value, rows_per_chunk)
    known, by = with_chunks(rows.dropna(subset=[*group, value]).withColumn("n", F.lit(1)), group, value, width)
    counts = known.repartition(*by).groupBy(*by, value).agg(F.sum("n").alias("n"))
    ranked = with_running(counts, group, value, {"upto": ("sum", F.col("n"))}, width=width, totals=True, uncounted=known)
    reached = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("total_upto") * p, F.col(value))).alias(f"p{p}")
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("n"), F.min(value).alias("min"), F.max(value).alias("max"), *[reached(p) for p in percents])
