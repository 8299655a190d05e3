"""Per-micro-batch steps used inside ``foreachBatch``.

Every step is idempotent by batch id: outputs go to a ``batch_id=N``
partition (overwritten on replay) or to state version N, and a step whose
version N is already committed does nothing. A batch replayed after a crash
therefore changes nothing, and a restart resumes from the checkpointed
source offsets without loss or repeats.

State that must survive between batches (the views, the turnover
accumulators, the newest seq and event time seen) is kept as versioned
tables under the job's folder; each version is complete, so readers never
see a half-written view. Versions older than the last few that the running
process wrote itself are removed as it goes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from dockpulse.functions.codecs import double_to_be8, int_to_be4
from dockpulse.functions.metrics import HOUR_MICROS, availability_pct, turnover_pct, window_start
from dockpulse.operators import alerts as al
from dockpulse.operators import feed as fd
from dockpulse.operators import logdecode as ld
from dockpulse.operators import views as vw
from dockpulse.operators.sequence import chunk_width, with_previous, with_running
from dockpulse.schemas import STATION_COLUMNS, VIEW_COLUMNS
from dockpulse.sources.buckets import BucketedTable, commit_tables, open_tables
from dockpulse.sources.storage import (
    MARKER,
    committed_text,
    commit_version,
    committed_versions,
    is_committed,
    latest_before,
    remove_own,
    subfolders,
    version_path,
    write_marker,
    write_version,
)

KEEP_VERSIONS = 3
LATENESS_HOURS = 24
#: Readings that one window checks for lateness. All of a batch pass through, so they are cut small enough for every task to get an equal share.
LATENESS_ROWS = 100_000
#: Readings of one key and hour up to which one window follows them.
HOUR_ROWS = 500_000

NAME_COLUMNS = ["name", "key", "seq", "event_time"] + [c for c in STATION_COLUMNS if c != "name"]


def _partition(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


class VersionedState:
    """Versioned tables written by one running stream, with retention."""

    def __init__(self, table_dir: str, keep: int = KEEP_VERSIONS):
        self.table_dir = table_dir
        self.keep = keep
        self.written: list[int] = []

    def done(self, spark, batch_id: int) -> bool:
        return is_committed(spark, self.table_dir, batch_id)

    def previous(self, spark, batch_id: int) -> str | None:
        return latest_before(spark, self.table_dir, batch_id)

    def commit(self, spark, batch_id: int, parts: dict | DataFrame) -> str:
        if isinstance(parts, DataFrame):
            path = write_version(parts, self.table_dir, batch_id)
        else:
            path = commit_version(spark, self.table_dir, batch_id, parts)
        self.written.append(batch_id)
        self._expire(spark)
        return path

    def _expire(self, spark) -> None:
        versions = committed_versions(spark, self.table_dir)
        old = set(versions[:-self.keep]) if len(versions) > self.keep else set()
        for v in [w for w in self.written if w in old]:
            remove_own(spark, version_path(self.table_dir, v))
            self.written.remove(v)


# --- views --------------------------------------------------------------------

class FolderState(VersionedState):
    """State in parts, each in a folder of its own. A version lists the folder of
    every part, and points to older versions' folders for what did not change."""

    def __init__(self, table_dir: str, keep: int = KEEP_VERSIONS):
        super().__init__(table_dir, keep)
        self.folders: set[str] = set()

    def before(self, spark, batch_id: int) -> int | None:
        """The newest version older than a batch."""
        return max((v for v in committed_versions(spark, self.table_dir) if v < batch_id), default=None)

    def used(self, spark, version: int) -> set[str]:
        """The folders that a version lists."""
        raise NotImplementedError

    def committed(self, spark, batch_id: int) -> None:
        """Forget versions beyond the last few, and remove folders that this process wrote and no version uses."""
        self.written.append(batch_id)
        self.folders |= {f for f in self.used(spark, batch_id) if f.startswith(_folder(batch_id))}
        versions = committed_versions(spark, self.table_dir)
        for v in [w for w in self.written if w in versions[:-self.keep]]:
            remove_own(spark, f"{version_path(self.table_dir, v)}/{MARKER}")
            self.written.remove(v)
        used = set().union(*(self.used(spark, v) for v in committed_versions(spark, self.table_dir)))
        for folder in self.folders - used:
            remove_own(spark, f"{self.table_dir}/{folder}")
        self.folders &= used


def _folder(version: int) -> str:
    return version_path("", version).lstrip("/")


class ViewState(FolderState):
    """A view in buckets; each batch's version rewrites the buckets it touches."""

    def table(self, spark, version: int | None = None) -> BucketedTable | None:
        """The view at a version (default: the newest)."""
        versions = committed_versions(spark, self.table_dir)
        if version is None:
            version = versions[-1] if versions else None
        return open_tables(spark, self.table_dir, version)["view"] if version in versions else None

    def used(self, spark, version: int) -> set[str]:
        return {f for f in self.table(spark, version).folders if f}

    def commit_view(self, spark, batch_id: int, table: BucketedTable) -> None:
        commit_tables(spark, self.table_dir, batch_id, {"view": table})
        self.committed(spark, batch_id)


class HourlyState(FolderState):
    """Accumulators in a folder for each hour; each batch's version rewrites the
    hours it touches and leaves out those that have expired."""

    def hours(self, spark, version: int | None) -> dict[int, str]:
        """The folder of every hour (in hours since the epoch) that a version holds."""
        return {} if version is None else {int(h): f for h, f in json.loads(committed_text(spark, version_path(self.table_dir, version))).items()}

    def used(self, spark, version: int) -> set[str]:
        return {*self.hours(spark, version).values(), f"{_folder(version)}/meta"}

    def read(self, spark, folders, schema) -> DataFrame:
        paths = [f"{self.table_dir}/{f}" for f in folders]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def commit_hours(self, spark, batch_id: int, windows: DataFrame, older: dict[int, str], meta: DataFrame, oldest: int) -> None:
        """Publish windows (their hour as `hour`) with the older hours that they don't replace, from hour `oldest` on."""
        path, folder = version_path(self.table_dir, batch_id), _folder(batch_id)
        meta.write.mode("overwrite").parquet(f"{path}/meta")
        windows.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{path}/windows")
        new = {int(n.rpartition("=")[2]): f"{folder}/windows/{n}" for n in subfolders(spark, f"{path}/windows") if n.startswith("hour=")}
        write_marker(spark, path, json.dumps({h: f for h, f in {**older, **new}.items() if h >= oldest}))
        self.committed(spark, batch_id)


def upsert_view(batch: DataFrame, batch_id: int, state: ViewState, kind: str,
                changelog_dir: str | None = None, name_order="seq") -> None:
    """Merge a batch of readings into the current-station ("current"),
    current-availability ("availability") or by-name ("by_name") view. Only the
    buckets that hold the batch's keys are read and rewritten.

    With changelog_dir, the rows this batch changed are also written there, with
    the rows they replace (`old`), one partition per batch: the view's changelog
    (see views.replay_changes). name_order tells which of a name's readings is
    the latest, where seq does not say so.
    """
    spark = batch.sparkSession
    if state.done(spark, batch_id):
        return
    older = state.before(spark, batch_id)
    order, key = name_order if kind == "by_name" else "seq", vw.VIEW_KEYS[kind]
    new = vw.view_rows(batch, kind, name_order)
    table = state.table(spark, older) if older is not None else BucketedTable(state.table_dir, key, new.schema)
    if changelog_dir:
        new = new.persist()
        vw.changed_rows(table.read(spark, table.touched(new)), new, key, order).write.mode("overwrite").parquet(_partition(changelog_dir, batch_id))
    state.commit_view(spark, batch_id, table.upserted(new, lambda both: vw.latest_by(both, key, order), _folder(batch_id)))
    new.unpersist()


# --- alerts -------------------------------------------------------------------

_PROGRESS = StructType([StructField("max_seq", LongType())])


def _seen_max_seq(spark, state: VersionedState, batch_id: int):
    prev = state.previous(spark, batch_id)
    return spark.read.parquet(prev).first()["max_seq"] if prev else None


def emit_alerts(batch: DataFrame, batch_id: int, out_dir: str, state: VersionedState,
                drop_seen: bool = True) -> None:
    """Write one alert per low reading of the batch (typed, and as key + JSON
    log records). Readings arrive in seq order, so a row whose seq is not
    above every seq of earlier batches is a redelivered copy and is skipped."""
    spark = batch.sparkSession
    if state.done(spark, batch_id):
        return
    seen = _seen_max_seq(spark, state, batch_id) if drop_seen else None
    rows = batch if seen is None else batch.where(F.col("seq") > F.lit(seen))
    alerts = al.low_capacity_alerts(rows)
    alerts.write.mode("overwrite").parquet(_partition(f"{out_dir}/alerts", batch_id))
    typed = spark.read.parquet(_partition(f"{out_dir}/alerts", batch_id))
    al.alert_records(typed).write.mode("overwrite").parquet(
        _partition(f"{out_dir}/alert_log", batch_id))
    top = batch.agg(F.max("seq").alias("m")).first()["m"]
    best = max([x for x in (seen, top) if x is not None], default=None)
    state.commit(spark, batch_id, spark.createDataFrame([(best,)], _PROGRESS))


ALERT_METRICS = "batch_id INT, low_readings BIGINT, min_availability DOUBLE, alerts BIGINT, stations BIGINT"


def report_alerts(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one row on the batch's low readings and the alerts emitted for them."""
    low = batch.where(F.col("key").isNotNull()).select(availability_pct().alias("pct")).where(F.col("pct") < al.LOW_THRESHOLD)
    seen, lowest = low.agg(F.count(F.lit(1)), F.min("pct")).first()
    batch.sparkSession.read.parquet(_partition(f"{out_dir}/alerts", batch_id)).agg(
        F.lit(seen).cast("bigint").alias("low_readings"), F.lit(lowest).cast("double").alias("min_availability"),
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("key").alias("stations")).write.mode(
        "overwrite").parquet(_partition(f"{out_dir}/metrics", batch_id))


# --- turnover -----------------------------------------------------------------

_WINDOWS = StructType([
    StructField("key", IntegerType()),
    StructField("window_start", TimestampType()),
    StructField("last_seq", LongType()),
    StructField("last_bikes", IntegerType()),
    StructField("net_change", LongType()),
])
_META = StructType([StructField("stream", IntegerType()),
                    StructField("max_seq", LongType()),
                    StructField("max_event_time", TimestampType())])


def turnover_batch(batch: DataFrame, batch_id: int, out_dir: str, state: HourlyState,
                   lateness_hours: int = LATENESS_HOURS, drop_seen: bool = True) -> None:
    """Running hourly turnover for the batch's readings, continuing each
    (key, hour) from the accumulators of earlier batches.

    A reading is late when its event time is more than lateness_hours
    before the newest event time of all earlier readings of its stream
    (earlier batches, and earlier seqs in this batch); late readings are
    written to a side table and left out, and their number per batch to
    `lateness`. A message log has one stream per partition (column `stream`),
    as only records of one partition have an order; the snapshot history is
    one stream. The rule is per reading, so the result does not depend on how
    the stream is cut into micro-batches. Accumulators of hours that no
    non-late reading can reach any more are dropped, a folder each.
    """
    spark = batch.sparkSession
    if state.done(spark, batch_id):
        return
    prev = state.before(spark, batch_id)
    meta = state.read(spark, [] if prev is None else [f"{_folder(prev)}/meta"], _META)
    hours = state.hours(spark, prev)

    stream = F.col("stream") if "stream" in batch.columns else F.lit(0)
    rows = batch.where(F.col("key").isNotNull()).select(
        stream.cast("int").alias("stream"), "seq", "key", "event_time", "dock_bikes", "total_bases")
    # One row per log partition.
    seen = meta.select("stream", F.col("max_seq").alias("_seen_seq"), F.col("max_event_time").alias("_seen_time"))
    rows = rows.join(F.broadcast(seen), "stream", "left")
    if drop_seen:
        rows = rows.where(F.col("_seen_seq").isNull() | (F.col("seq") > F.col("_seen_seq")))
    r = d = None
    try:
        width = chunk_width(rows, rows_per_chunk=LATENESS_ROWS)
        # Ordered by all their columns, copies of a reading follow each other and are dropped on the way.
        r = with_running(rows.drop("_seen_seq"), ["stream"], ["seq", "key", "event_time", "dock_bikes", "total_bases"],
                         {"_mx": ("max", F.col("event_time"))}, width=width, inclusive=False, dedup=True, chunk_col="seq")
        wm = F.greatest("_mx", "_seen_time") - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
        r = r.withColumn("watermark", wm).withColumn(
            "_late", F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))).drop("_mx", "_seen_time").persist()
        r.where("_late").select("key", "seq", "event_time", "watermark").write.mode(
            "overwrite").parquet(_partition(f"{out_dir}/late", batch_id))
        r.agg(F.count(F.lit(1)).alias("readings"), F.count_if("_late").alias("late")).write.mode(
            "overwrite").parquet(_partition(f"{out_dir}/lateness", batch_id))

        ok = r.where(~F.col("_late")).select(
            "seq", "key", "dock_bikes", "total_bases",
            window_start().alias("window_start"),
            F.lit(None).cast("bigint").alias("_carried"))
        touched = ok.select("key", "window_start").distinct()
        hour = (F.unix_micros("window_start") / HOUR_MICROS).cast("bigint")
        largest = dict(ok.groupBy("key", "window_start").count().groupBy(hour).agg(F.max("count")).collect())
        again = [hours[h] for h in largest if h in hours]
        windows = state.read(spark, again, _WINDOWS)
        carry = windows.join(touched, ["key", "window_start"], "left_semi").select(
            F.col("last_seq").alias("seq"), "key",
            F.col("last_bikes").alias("dock_bikes"),
            F.lit(None).cast("int").alias("total_bases"), "window_start",
            F.col("net_change").alias("_carried"))
        both = ok.unionByName(carry)
        # Cutting the hours of a key takes more shuffles and sorts of all rows, so it is left to very busy keys.
        width = chunk_width(ok) if max(largest.values(), default=0) > HOUR_ROWS else None
        d = with_previous(both, ["key", "window_start"], "seq", ["dock_bikes"], width=width,
                          dedup=False, keep_chunks=True)
        prev_b = F.col("prev_dock_bikes")
        delta = (F.when(F.col("_carried").isNotNull(), F.col("_carried"))
                 .when(prev_b.isNull() | (prev_b == -1), F.lit(0))
                 .otherwise(F.abs(F.col("dock_bikes").cast("bigint") - prev_b.cast("bigint"))))
        d = d.withColumn("delta", delta.cast("bigint")).drop("prev_dock_bikes", "is_first")
        d = with_running(d, ["key", "window_start"], "seq",
                         {"net_change": ("sum", F.col("delta"))}, width=width).persist()

        emitted = d.where(F.col("_carried").isNull()).select(
            "key", "seq", "window_start", F.col("net_change").cast("bigint").alias("net_change"),
            F.col("total_bases").alias("total_capacity")).withColumn("turnover_pct", turnover_pct())
        emitted.write.mode("overwrite").parquet(_partition(f"{out_dir}/turnover", batch_id))
        out = spark.read.parquet(_partition(f"{out_dir}/turnover", batch_id))
        out.select("seq", int_to_be4("key").alias("key"),
                   double_to_be8("turnover_pct").alias("value")).write.mode("overwrite").parquet(
            _partition(f"{out_dir}/turnover_log", batch_id))

        last = d.groupBy("key", "window_start").agg(
            F.max("seq").alias("last_seq"),
            F.max_by("dock_bikes", "seq").alias("last_bikes"),
            F.max_by("net_change", "seq").cast("bigint").alias("net_change"))
        kept = windows.join(touched, ["key", "window_start"], "left_anti").unionByName(last)
        meta = meta.unionByName(r.select("stream", F.col("seq").alias("max_seq"), F.col("event_time").alias("max_event_time")))
        meta = meta.groupBy("stream").agg(F.max("max_seq").alias("max_seq"), F.max("max_event_time").alias("max_event_time"))
        slowest = meta.agg(F.unix_micros(F.min("max_event_time"))).first()[0]
        oldest = min(hours, default=0) if slowest is None else slowest // HOUR_MICROS - int(lateness_hours)
        state.commit_hours(spark, batch_id, kept.withColumn("hour", hour), hours, meta, oldest)
    finally:
        for cached in (d, r):
            if cached is not None:
                cached.unpersist()


# --- silences -----------------------------------------------------------------

_LAST_REPORTS = StructType([StructField("key", IntegerType()), StructField("last_time", TimestampType())])


def silence_batch(batch: DataFrame, batch_id: int, out_dir: str, state: VersionedState, gap_seconds: int) -> None:
    """Write the silences that the batch's readings end: each reading more than
    gap_seconds after the newest event time that its key had before. The state
    keeps that time per key (`last`) and the silences that go on (`open`). Late
    readings and copies are never newer, so they end nothing."""
    spark = batch.sparkSession
    if state.done(spark, batch_id):
        return
    prev = state.previous(spark, batch_id)
    last = spark.read.parquet(prev + "/last") if prev else spark.createDataFrame([], _LAST_REPORTS)
    rows = batch.where(F.col("key").isNotNull()).select("key", "seq", "event_time")
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    seen = with_running(rows, ["key"], "seq", {"_before": ("max", F.col("event_time"))}, width=chunk_width(rows), inclusive=False)
    ended = seen.join(last, "key", "left").withColumn("silent_from", F.greatest("_before", "last_time"))
    ended.where(F.col("event_time") > F.col("silent_from") + gap).select(
        "key", "silent_from", F.col("event_time").alias("silent_until")).write.mode("overwrite").parquet(
        _partition(f"{out_dir}/silences", batch_id))

    now = last.unionByName(rows.select("key", F.col("event_time").alias("last_time"))).groupBy("key").agg(F.max("last_time").alias("last_time"))
    newest = now.agg(F.max("last_time").alias("newest"))
    still = now.join(F.broadcast(newest), F.col("last_time") + gap < F.col("newest")).select("key", F.col("last_time").alias("silent_from"))
    state.commit(spark, batch_id, {"last": now, "open": still})


# --- feed and log -----------------------------------------------------------

def ingest_feed_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Feed responses -> snapshot-log records and rejected polls."""
    records, rejected = fd.feed_ingest(fd.parse_polls(batch))
    records.write.mode("overwrite").parquet(_partition(f"{out_dir}/snapshot_log", batch_id))
    rejected.write.mode("overwrite").parquet(_partition(f"{out_dir}/rejected_polls", batch_id))


def decode_log_batch(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Decode a batch of log records into accepted readings and quarantine,
    written in one pass under batch_id=N. Returns the accepted readings."""
    folder = ld.write_split(ld.decode_log(batch), _partition(f"{out_dir}/decoded", batch_id))
    return ld.read_accepted(batch.sparkSession, folder)


#: Offsets that one log partition can hold.
_OFFSETS = 1 << 40


def log_readings(accepted: DataFrame) -> DataFrame:
    """Accepted log records as snapshot readings. All records of a key share a
    partition, so seq = (partition, offset) puts each key's records in the order
    they arrived; `stream` is the partition. Across partitions seq means nothing:
    order those by (event_time, seq)."""
    seq = F.col("partition").cast("bigint") * F.lit(_OFFSETS) + F.col("offset")
    return accepted.select(seq.alias("seq"), F.col("partition").alias("stream"), *[c for c in VIEW_COLUMNS if c != "seq"])
