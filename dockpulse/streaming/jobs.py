"""Streaming jobs over the landed tables (or a message log).

Each job reads its source with a fixed schema, processes micro-batches in
``foreachBatch`` (see :mod:`dockpulse.streaming.batches`) and keeps a
checkpoint, so a stopped job resumes where it left off. ``trigger`` defaults
to ``{"availableNow": True}``: process everything landed so far and stop,
which is how the jobs run on a schedule and in tests; pass
``{"processingTime": "1 minute"}`` to keep one running at the feed's pace.

Each function returns the job's result table as readers see it after the
run (with a repeating trigger: once the data landed so far is processed,
while the query keeps running; stop it through ``spark.streams``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators.logdecode import read_accepted
from dockpulse.streaming.batches import (
    ALERT_METRICS,
    NAME_COLUMNS,
    HourlyState,
    VersionedState,
    ViewState,
    decode_log_batch,
    emit_alerts,
    ingest_feed_batch,
    log_readings,
    report_alerts,
    silence_batch,
    turnover_batch,
    upsert_view,
)
from dockpulse.sources.storage import latest_version, work_dir
from dockpulse.sources.streams import read_table_stream
from dockpulse.sources.tables import table_path

AVAILABLE_NOW = {"availableNow": True}


def _run(stream: DataFrame, fn, checkpoint: str, trigger=None):
    """Start the query. With availableNow (or once) wait until it stops;
    with a repeating trigger wait until the data landed so far is processed
    and leave the query running."""
    trigger = trigger or AVAILABLE_NOW
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(**trigger).start())
    if trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    else:
        q.processAllAvailable()
    return q


def _dirs(spark, name, out_dir):
    base = out_dir or work_dir(spark, name)
    return base, f"{base}/_checkpoint"


def _snapshot_stream(spark, data_dir, max_files_per_trigger):
    return read_table_stream(spark, table_path(data_dir, "station_snapshots"), schemas.SNAPSHOTS,
                             max_files_per_trigger)


def _read_partitions(spark, path, schema_cols):
    return spark.read.parquet(path).select(*schema_cols)


def _view_job(spark, data_dir, out_dir, trigger, max_files, kind, name):
    base, ck = _dirs(spark, name, out_dir)
    state = ViewState(f"{base}/view")
    changelog = f"{base}/changelog" if kind == "current" else None

    def step(batch, batch_id):
        upsert_view(batch, batch_id, state, kind, changelog)

    _run(_snapshot_stream(spark, data_dir, max_files), step, ck, trigger)
    return state.table(spark).read(spark)


def stream_current_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-station view up to date from the snapshot stream; the
    rows each micro-batch changed are kept as the view's changelog."""
    v = _view_job(spark, data_dir, out_dir, trigger, max_files_per_trigger, "current",
                  "stream_current_stations")
    return v.select(*schemas.VIEW_COLUMNS)


def stream_current_availability(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    v = _view_job(spark, data_dir, out_dir, trigger, max_files_per_trigger, "availability",
                  "stream_current_availability")
    return v.select("key", "availability_pct")


def stream_stations_by_name(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    v = _view_job(spark, data_dir, out_dir, trigger, max_files_per_trigger, "by_name",
                  "stream_stations_by_name")
    return v.select(*NAME_COLUMNS)


ALERT_COLUMNS = ["key", "seq", "id", "latitude", "longitude", "name", "dock_bikes", "free_bases",
                 "availabilityPercentage"]


def stream_low_capacity_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per low reading, written per micro-batch as typed rows and as
    key + JSON log records; no readings are merged within a batch."""
    base, ck = _dirs(spark, "stream_low_capacity_alerts", out_dir)
    state = VersionedState(f"{base}/progress")

    def step(batch, batch_id):
        emit_alerts(batch, batch_id, base, state)

    _run(_snapshot_stream(spark, data_dir, max_files_per_trigger), step, ck, trigger)
    return _read_partitions(spark, f"{base}/alerts", ALERT_COLUMNS)


def stream_alert_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch: low readings seen, their lowest availability, and the
    alerts emitted (redelivered copies removed) with distinct stations. Each
    batch's metrics are stored beside its alerts, so a restart keeps them."""
    base, ck = _dirs(spark, "stream_alert_metrics", out_dir)
    state = VersionedState(f"{base}/progress")

    def step(batch, batch_id):
        emit_alerts(batch, batch_id, base, state)
        report_alerts(batch, batch_id, base)

    _run(_snapshot_stream(spark, data_dir, max_files_per_trigger), step, ck, trigger)
    return spark.read.schema(ALERT_METRICS).parquet(f"{base}/metrics")


TURNOVER_COLUMNS = ["key", "seq", "window_start", "net_change", "total_capacity", "turnover_pct"]


def stream_turnover(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hourly turnover after every reading, with one day of allowed
    lateness; late readings go to a side table and their number per batch to
    the `lateness` table."""
    base, ck = _dirs(spark, "stream_turnover", out_dir)
    state = HourlyState(f"{base}/state")

    def step(batch, batch_id):
        turnover_batch(batch, batch_id, base, state)

    _run(_snapshot_stream(spark, data_dir, max_files_per_trigger), step, ck, trigger)
    return _read_partitions(spark, f"{base}/turnover", TURNOVER_COLUMNS)


def stream_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       trigger=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed responses -> snapshot-log records, continuously.

    Polls landed twice are dropped by a streaming de-duplication on poll_seq
    (its state is one entry per poll, checkpointed with the query).
    """
    base, ck = _dirs(spark, "stream_feed_ingest", out_dir)
    src = read_table_stream(spark, table_path(data_dir, "feed_polls"), schemas.FEED,
                            max_files_per_trigger).dropDuplicates(["poll_seq"])

    def step(batch, batch_id):
        ingest_feed_batch(batch, batch_id, base)

    _run(src, step, ck, trigger)
    return _read_partitions(spark, f"{base}/snapshot_log", ["seq", "key", "event_time", "value"])


LOG_READING_COLUMNS = ["partition", "offset", "key", "event_time"] + schemas.STATION_COLUMNS


def stream_log_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      trigger=None, max_files_per_trigger: int | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Decode the snapshot log continuously; rejects go to quarantine.

    Each micro-batch writes decoded/batch_id=N/kind=readings and
    .../kind=quarantine in one pass."""
    base, ck = _dirs(spark, "stream_log_decode", out_dir)
    src = source if source is not None else read_table_stream(
        spark, table_path(data_dir, "station_log"), schemas.LOG, max_files_per_trigger)

    def step(batch, batch_id):
        decode_log_batch(batch, batch_id, base)

    _run(src, step, ck, trigger)
    return read_accepted(spark, f"{base}/decoded").select(*LOG_READING_COLUMNS)


def stream_fanout_app(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      trigger=None, max_files_per_trigger: int | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """One job reading the snapshot log once and keeping all five results
    current: the current-station, availability and by-name views, the alert
    log and the turnover log. Each micro-batch is decoded once, persisted,
    and fed to every step. A key's records are ordered by offset, a name's by
    time, and lateness is judged within each log partition. Returns the
    current-station view."""
    base, ck = _dirs(spark, "stream_fanout_app", out_dir)
    src = source if source is not None else read_table_stream(
        spark, table_path(data_dir, "station_log"), schemas.LOG, max_files_per_trigger)
    views = {k: ViewState(f"{base}/{k}") for k in ("current", "availability", "by_name")}
    alert_state = VersionedState(f"{base}/alert_progress")
    turnover_state = HourlyState(f"{base}/turnover_state")

    def step(batch, batch_id):
        acc = decode_log_batch(batch, batch_id, base)
        readings = log_readings(acc).persist()
        try:
            for kind, st in views.items():
                upsert_view(readings, batch_id, st, kind, name_order=("event_time", "seq"))
            emit_alerts(readings, batch_id, base, alert_state, drop_seen=False)
            turnover_batch(readings, batch_id, base, turnover_state, drop_seen=False)
        finally:
            readings.unpersist()

    _run(src, step, ck, trigger)
    return views["current"].table(spark).read(spark).select(*schemas.VIEW_COLUMNS)


def stream_station_silences(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger=None,
                            max_files_per_trigger: int | None = None, gap_seconds: int = 120) -> DataFrame:
    """Silences of more than gap_seconds per station key: when each began and
    ended (NULL while it lasts). Those still going on are published with every
    micro-batch."""
    base, ck = _dirs(spark, "stream_station_silences", out_dir)
    state = VersionedState(f"{base}/reports")

    def step(batch, batch_id):
        silence_batch(batch, batch_id, base, state, gap_seconds)

    _run(_snapshot_stream(spark, data_dir, max_files_per_trigger), step, ck, trigger)
    ended = _read_partitions(spark, f"{base}/silences", ["key", "silent_from", "silent_until"])
    still = spark.read.parquet(latest_version(spark, f"{base}/reports") + "/open")
    return ended.unionByName(still.withColumn("silent_until", F.lit(None).cast("timestamp")))
