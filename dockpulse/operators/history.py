"""Change history of each station key, followed in arrival (seq) order.

Capacity changes, renames, attribute periods and out-of-order arrivals all
compare a reading with the readings before it in the same key. They use the
skew-safe scans of :mod:`dockpulse.operators.sequence`; ``width`` is the seq
range per chunk (None: one chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.readings import readings
from dockpulse.operators.sequence import with_previous, with_running

ATTRIBUTES = ["id", "name", "latitude", "longitude", "number", "address", "total_bases"]


def _keyed(snap: DataFrame, cols) -> DataFrame:
    return snap.where(F.col("key").isNotNull()).select("seq", "key", *cols)


def capacity_changes(snap: DataFrame, width: int | None = None) -> DataFrame:
    d = with_previous(_keyed(snap, ["event_time", "total_bases"]), ["key"], "seq",
                      ["total_bases"], width=width)
    d = d.where(F.col("prev_total_bases").isNotNull()
                & (F.col("prev_total_bases") != F.col("total_bases")))
    return d.select("key", "seq", "event_time", F.col("prev_total_bases").alias("old_capacity"),
                    F.col("total_bases").alias("new_capacity"))


def station_renames(snap: DataFrame, width: int | None = None) -> DataFrame:
    """Every change of the exact name a key reports (changing back counts again)."""
    d = with_previous(_keyed(snap, ["event_time", "name"]), ["key"], "seq", ["name"], width=width)
    d = d.where(~F.col("is_first") & ~F.col("prev_name").eqNullSafe(F.col("name")))
    return d.select("key", "seq", "event_time", F.col("prev_name").alias("old_name"),
                    F.col("name").alias("new_name"))


def station_attribute_history(snap: DataFrame, width: int | None = None) -> DataFrame:
    """Periods in which a key's descriptive attributes stayed the same.

    A period starts at a reading whose attributes differ from the previous
    reading's; the period id is the running max of start seqs.
    """
    rows = _keyed(snap, ["event_time", *ATTRIBUTES]).select(
        "*", F.lit(None).cast("bigint").alias("_carry_from"),
        F.lit(None).cast("timestamp").alias("_carry_time"))
    return station_attribute_history_from(rows, width)


def merge_attribute_history(history: DataFrame, batch: DataFrame,
                            width: int | None = None) -> DataFrame:
    """Merge a batch of newer readings into an attribute history table.

    The open period of each key is closed (or extended when the first new
    reading has the same attributes) and new periods are added; periods that
    were already closed are kept as they are.
    """
    open_rows = history.where(F.col("is_current")).select(
        F.col("to_seq").alias("seq"), "key", F.col("from_time").alias("event_time"),
        *ATTRIBUTES, F.col("from_seq").alias("_carry_from"),
        F.col("from_time").alias("_carry_time"))
    closed = history.where(~F.col("is_current"))
    new = batch.where(F.col("key").isNotNull()).select(
        "seq", "key", "event_time", *ATTRIBUTES).withColumn(
        "_carry_from", F.lit(None).cast("bigint")).withColumn(
        "_carry_time", F.lit(None).cast("timestamp"))
    rebuilt = station_attribute_history_from(open_rows.unionByName(new), width)
    return closed.unionByName(rebuilt)


def station_attribute_history_from(rows: DataFrame, width: int | None = None) -> DataFrame:
    """Attribute periods of rows where a carried open period may supply the
    first reading's period start (columns _carry_from, _carry_time).

    Only the readings that start a period are kept with their attributes; a
    period ends at the reading before the next start.
    """
    d = rows.select("key", "seq", "event_time", "_carry_from", "_carry_time", F.struct(*ATTRIBUTES).alias("_attrs"))
    d = with_previous(d, ["key"], "seq", ["_attrs", "seq"], width=width)
    starts = d.where(F.col("is_first") | ~F.col("prev__attrs").eqNullSafe(F.col("_attrs"))).select(
        "key", "_attrs", F.coalesce("_carry_from", "seq").alias("from_seq"),
        F.coalesce("_carry_time", "event_time").alias("from_time"),
        F.col("prev_seq").alias("_end"), (-F.col("seq")).alias("_back"))
    # Backwards, the previous start is the next one.
    periods = with_previous(starts, ["key"], "_back", ["_end"], width=width, dedup=False)
    last = rows.groupBy("key").agg(F.max("seq").alias("_last_seq"))
    return periods.join(last, "key").select(
        "key", *[F.col("_attrs")[a].alias(a) for a in ATTRIBUTES], "from_seq",
        F.coalesce("prev__end", "_last_seq").alias("to_seq"), "from_time", F.col("is_first").alias("is_current"))


def out_of_order_readings(snap: DataFrame, width: int | None = None) -> DataFrame:
    """Readings stamped earlier than an earlier-arrived reading of the same key."""
    d = with_running(_keyed(snap, ["event_time"]), ["key"], "seq",
                     {"_max_before": ("max", F.col("event_time"))},
                     width=width, inclusive=False, dedup=True)
    d = d.where(F.col("event_time") < F.col("_max_before"))
    behind = (F.unix_micros("_max_before") - F.unix_micros("event_time")).cast("double") / 1e6
    return d.select("key", "seq", "event_time", behind.alias("behind_seconds"))


def late_readings(snap: DataFrame, lateness_hours: int = 24,
                  width: int | None = None) -> DataFrame:
    """Readings more than lateness_hours behind the newest event time of all
    earlier-arrived readings (any key).

    The newest-so-far event time is a running max over the whole table in
    seq order; the chunked scan computes it per seq range and carries the
    maxima of earlier ranges, so no single task sees the whole table.
    """
    d = with_running(_keyed(snap, ["event_time"]), [], "seq",
                     {"_max_before": ("max", F.col("event_time"))},
                     width=width, inclusive=False, dedup=False)
    wm = F.col("_max_before") - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    d = d.withColumn("watermark", wm).where(F.col("event_time") < F.col("watermark"))
    return d.select("key", "seq", "event_time", "watermark").distinct()


def stale_stations(snap: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Keys whose newest reading is more than gap_seconds older than the newest
    reading of all. The per-key maxima (one row per key) are stored and the
    overall newest time is taken from them."""
    per_key = snap.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max("event_time").alias("last_event_time")).checkpoint()
    newest = per_key.agg(F.max("last_event_time")).first()[0]
    if newest is None:
        return per_key.select("key", "last_event_time",
                              F.lit(None).cast("bigint").alias("lag_seconds")).where(F.lit(False))
    lag_us = F.unix_micros(F.lit(newest)) - F.unix_micros("last_event_time")
    d = per_key.where(lag_us > F.lit(int(gap_seconds) * 1_000_000))
    return d.select("key", "last_event_time",
                    F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def key_id_mismatches(snap: DataFrame) -> DataFrame:
    """Readings filed under a key other than their station id, or under no key."""
    r = snap.where(F.col("key").isNull() | (F.col("key") != F.col("id")))
    r = readings(r, ["seq", "key", "id"])
    return r.groupBy("key", "id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def shared_names(snap: DataFrame) -> DataFrame:
    """Names carried by two or more keys, with the keys and the latest one."""
    r = snap.where(F.col("key").isNotNull()).select("name", "key", "seq")
    pairs = r.groupBy("name", "key").agg(F.max("seq").alias("_seq"))
    g = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sort_array(F.collect_list("key")).alias("key_list"),
        F.max_by("key", "_seq").alias("last_key"),
    )
    return g.where(F.col("keys") >= 2)
