"""Keyed views: the latest reading per station key or per name, lookups
against them, and merging a batch of readings into an existing view.

"Latest" always means greatest seq (last to arrive), never greatest event
time. The views are aggregates with partial (map-side) aggregation, so a hot
key never concentrates raw rows in one task. Readings that later ones replace
are passed over first, because Spark sorts whole rows to aggregate them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockpulse.functions.metrics import availability_pct
from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width, with_running
from dockpulse.schemas import STATION_COLUMNS, VIEW_COLUMNS


#: Groups that keys are put in by their hash, and keys of a group whose latest reading
#: is told apart; both bound what without_replaced sends to every task.
KEY_GROUPS = 65_536
KEYS_PER_GROUP = 32


def without_replaced(df: DataFrame, key: str, order: str | tuple[str, ...] = "seq") -> DataFrame:
    """df without most of the rows that a later row of the same key replaces; no key's latest row is lost.

    Reads df twice. A row stays if its order value is the latest one of a key in
    its group of keys. So what stays grows with the keys, not with the rows, even
    if many keys have had no rows for long. In groups of very many keys, rows stay
    that are as new as the latest row of any of them. Of several order columns
    only the first counts here: its greatest value is found without sorting.
    """
    order = F.col(order if isinstance(order, str) else order[0])
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("_dp_group")
    last = df.groupBy(key).agg(F.max(order).alias("_dp_last"))
    since = last.groupBy(group).agg(F.min("_dp_last").alias("_dp_since"), F.collect_list("_dp_last").alias("_dp_lasts"))
    since = since.withColumn("_dp_lasts", F.when(F.size("_dp_lasts") <= KEYS_PER_GROUP, F.col("_dp_lasts")))
    rows = df.select("*", group, order.alias("_dp_order")).join(F.broadcast(since), "_dp_group")
    latest = F.coalesce(F.array_contains("_dp_lasts", F.col("_dp_order")), F.col("_dp_order") >= F.col("_dp_since"))
    return rows.where(F.col("_dp_order").isNull() | latest).select(*df.columns)


def _column(order: str | tuple[str, ...] | Column) -> Column:
    """What rows are ordered by: a column, or several of which the first counts most."""
    return order if isinstance(order, Column) else F.col(order) if isinstance(order, str) else F.struct(*order)


def latest_by(df: DataFrame, keys, order: str | tuple[str, ...] | Column = "seq", cols=None) -> DataFrame:
    """The row with the greatest order value per key, projected to cols."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, _column(order)).alias("_dp_row"))
              .select(*keys, *[F.col("_dp_row")[c].alias(c) for c in cols]))


def current_stations(snap: DataFrame) -> DataFrame:
    """Latest reading per non-NULL key, with key, seq, event_time and 13 fields."""
    return latest_by(without_replaced(snap.where(F.col("key").isNotNull()), "key"), "key", cols=VIEW_COLUMNS)


def current_availability(snap: DataFrame) -> DataFrame:
    """Availability of each key's latest reading (NaN and infinities kept)."""
    return view_rows(snap, "availability").select("key", "availability_pct")


def stations_by_name(snap: DataFrame, order: str | tuple[str, ...] = "seq") -> DataFrame:
    """Latest reading per exact name over the whole history, NULL keys included.

    Built from the readings, not from the per-key view, so a renamed station
    stays under its old name too.
    """
    cols = ["key", "seq", "event_time"] + [c for c in STATION_COLUMNS if c != "name"]
    return latest_by(without_replaced(snap, "name", order), "name", order, cols).select("name", *cols)


def stations_as_of(snap: DataFrame, as_of) -> DataFrame:
    """The per-key view over readings with event_time <= as_of."""
    return current_stations(snap.where(F.col("event_time") <= F.lit(as_of).cast("timestamp")))


def merge_view(old_view: DataFrame, batch: DataFrame, key: str = "key",
               cols=VIEW_COLUMNS) -> DataFrame:
    """Upsert a batch of readings into a view: per key, the greatest seq wins.

    Idempotent (merging a batch twice changes nothing) and order-free, so the
    result equals the view over all readings however they are cut.
    """
    rows = old_view.select(*cols).unionByName(batch.where(F.col(key).isNotNull()).select(*cols))
    return latest_by(without_replaced(rows, key), key, cols=cols).select(*cols)


def merge_name_view(old_view: DataFrame, batch: DataFrame, order: str | tuple[str, ...] = "seq") -> DataFrame:
    """Upsert a batch into the by-name view (names are never retracted)."""
    cols = ["name", "key", "seq", "event_time"] + [c for c in STATION_COLUMNS if c != "name"]
    rows = old_view.select(*cols).unionByName(batch.select(*cols))
    return latest_by(without_replaced(rows, "name", order), "name", order, cols).select(*cols)


#: Column that each kind of view has one row for.
VIEW_KEYS = {"current": "key", "availability": "key", "by_name": "name"}


def view_rows(batch: DataFrame, kind: str, name_order: str | tuple[str, ...] = "seq") -> DataFrame:
    """The rows that a batch of readings gives a view of this kind, with their seq."""
    if kind == "current":
        return current_stations(batch)
    if kind == "by_name":
        return stations_by_name(batch, name_order)
    levels = without_replaced(batch.where("key is not null"), "key").select("key", "seq", availability_pct().alias("availability_pct"))
    return latest_by(levels, "key")


def changed_rows(old: DataFrame, new: DataFrame, key: str, order: str | tuple[str, ...] = "seq") -> DataFrame:
    """The new rows that replace a view's row or add one, with the row they replace as `old` (NULL: none).
    As everywhere in views, the greater order value wins; equal rows change nothing."""
    order = _column(order)
    side = lambda rows, name: rows.select(F.col(key).alias(f"_{name}_key"), order.alias(f"_{name}_order"), F.struct(*rows.columns).alias(name))
    both = side(new, "new").join(side(old, "old"), F.col("_new_key").eqNullSafe(F.col("_old_key")), "left")
    return both.where("old is null or _new_order > _old_order").select("new.*", "old")


def replay_changes(view: DataFrame, changes: DataFrame, key: str = "key") -> DataFrame:
    """The view after the changes: a changelog's rows of any number of batches, in any order."""
    return latest_by(view.unionByName(changes.select(*view.columns)), key).select(*view.columns)


def _distinct_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.distinct()


def lookup_by_id(lookups: DataFrame, view: DataFrame) -> DataFrame:
    """Answer id lookups from the per-key view; not-found rows carry NULLs."""
    req = _distinct_lookups(lookups).where(F.col("station_id").isNotNull()).select(
        "lookup_id", "station_id")
    v = view.select(F.col("key").alias("_v_key"), "seq", *STATION_COLUMNS)
    j = req.join(v, req["station_id"] == v["_v_key"], "left")
    return j.select("lookup_id", "station_id", F.col("_v_key").isNotNull().alias("found"),
                    "seq", *STATION_COLUMNS)


def lookup_by_name(lookups: DataFrame, name_view: DataFrame) -> DataFrame:
    """Answer name-only lookups from the by-name view by exact match."""
    req = (_distinct_lookups(lookups)
           .where(F.col("station_id").isNull() & F.col("station_name").isNotNull())
           .select("lookup_id", "station_name"))
    v = name_view.select(F.col("name").alias("_v_name"), "key", "seq",
                         *[F.col(c) for c in STATION_COLUMNS if c != "name"])
    j = req.join(v, req["station_name"] == v["_v_name"], "left")
    return j.select("lookup_id", "station_name", F.col("_v_name").isNotNull().alias("found"),
                    "key", "seq", *[F.col("_v_name").alias("name") if c == "name" else F.col(c)
                                    for c in STATION_COLUMNS])


def answer_lookups(lookups: DataFrame, view: DataFrame, name_view: DataFrame) -> DataFrame:
    """Answer every lookup: by id if it gives one, else by name; a lookup with
    neither finds nothing."""
    by_id = lookup_by_id(lookups, view).withColumns({"asked_by": F.lit("id"), "key": F.when(F.col("found"), F.col("station_id"))})
    by_name = lookup_by_name(lookups, name_view).withColumn("asked_by", F.lit("name"))
    neither = _distinct_lookups(lookups).where("station_id is null and station_name is null").select(
        "lookup_id", F.lit("none").alias("asked_by"), F.lit(False).alias("found"))
    cols = ["lookup_id", "asked_by", "found", "key", "seq", *STATION_COLUMNS]
    return by_id.select(cols).unionByName(by_name.select(cols)).unionByName(neither, allowMissingColumns=True)


@F.pandas_udf(StringType())
def loose_name(s: pd.Series) -> pd.Series:
    """Name folded for near-miss matching: Unicode NFC, trimmed, case-folded."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).strip().casefold())


def lookup_misses(lookups: DataFrame, view: DataFrame, name_view: DataFrame) -> DataFrame:
    """Lookups that find nothing, with the reason.

    Only the requests that miss are folded, and the folded names of the view
    are one row per distinct name, so the Python helper sees small inputs.
    """
    req = _distinct_lookups(lookups).select("lookup_id", "station_id", "station_name")
    keys = view.select(F.col("key").alias("_k"))
    by_id = req.where(F.col("station_id").isNotNull())
    id_miss = by_id.join(keys, by_id["station_id"] == keys["_k"], "left_anti").withColumn(
        "reason", F.lit("unknown_id"))
    empty = req.where(F.col("station_id").isNull() & F.col("station_name").isNull()).withColumn(
        "reason", F.lit("empty_request"))
    by_name = req.where(F.col("station_id").isNull() & F.col("station_name").isNotNull())
    names = name_view.select(F.col("name").alias("_n"))
    name_miss = by_name.join(names, by_name["station_name"] == names["_n"], "left_anti")
    loose = names.select(loose_name("_n").alias("_ln")).distinct()
    name_miss = name_miss.withColumn("_lq", loose_name("station_name"))
    near = name_miss.join(loose, name_miss["_lq"] == loose["_ln"], "left_semi").select(
        "lookup_id", "station_id", "station_name", F.lit("near_name").alias("reason"))
    unknown = name_miss.join(loose, name_miss["_lq"] == loose["_ln"], "left_anti").select(
        "lookup_id", "station_id", "station_name", F.lit("unknown_name").alias("reason"))
    return id_miss.unionByName(empty).unionByName(near).unionByName(unknown)


def lookup_freshness(lookups: DataFrame, snap: DataFrame, arrivals: DataFrame,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """How old the reading behind each lookup's answer was when it was asked.

    The answer is the greatest seq that had arrived by then. Arrivals and
    lookups are laid on one time line per station or name, cut into ranges of
    time, and the newest reading so far is carried along it.
    """
    arrived = arrivals.groupBy("seq").agg(F.min("arrived_at").alias("arrived_at"))
    # Only stations and names that somebody asked for are followed.
    ids, names = (lookups.select(F.col(c).alias("_asked")).distinct() for c in ("station_id", "station_name"))
    taken = snap.select("seq", "key", "name", "event_time")
    taken = taken.join(ids, F.col("key") == F.col("_asked"), "left_semi").unionByName(
        taken.join(names, F.col("name") == F.col("_asked"), "left_semi")).distinct().join(arrived, "seq")
    by_id, by_name = F.struct("key", F.lit(None).cast("string").alias("name")), F.struct(F.lit(None).cast("int").alias("key"), "name")
    reading = taken.select(
        F.explode(F.array(by_id, by_name)).alias("asked"), F.unix_micros("arrived_at").alias("t"), F.lit(0).alias("is_lookup"),
        F.lit(None).cast("bigint").alias("lookup_id"), F.lit(None).cast("timestamp").alias("asked_at"),
        F.struct("seq", "event_time").alias("reading"))
    by_name_only = F.when(F.col("station_id").isNull(), F.col("station_name")).alias("name")
    asked = _distinct_lookups(lookups).where("station_id is not null or station_name is not null").select(
        F.struct(F.col("station_id").alias("key"), by_name_only).alias("asked"), F.unix_micros("asked_at").alias("t"),
        F.lit(1).alias("is_lookup"), "lookup_id", "asked_at", F.lit(None).cast("struct<seq:bigint,event_time:timestamp>").alias("reading"))
    line = reading.where("asked.key is not null or asked.name is not null").unionByName(asked)
    line = line.select(F.to_json("asked").alias("asked"), "t", "is_lookup", "lookup_id", "asked_at", "reading")
    width = chunk_width(arrivals.select(F.unix_micros("arrived_at").alias("t")), "t", rows_per_chunk)
    line = with_running(line, ["asked"], ["t", "is_lookup"], {"answer": ("max", F.col("reading"))}, width=width, chunk_col="t")
    age = (F.unix_micros("asked_at") - F.unix_micros("answer.event_time")) / 1e6
    return line.where("is_lookup = 1").select("lookup_id", "asked_at", "answer.seq", "answer.event_time", age.alias("age_seconds"))
