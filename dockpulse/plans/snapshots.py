"""Jobs over the landed snapshot history (station_snapshots)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dockpulse import schemas
from dockpulse.functions.codecs import double_to_be8, int_to_be4, station_json
from dockpulse.functions.metrics import utc_day
from dockpulse.operators import alerts as al
from dockpulse.operators import history as hi
from dockpulse.operators import levels as lv
from dockpulse.operators import quality as qu
from dockpulse.operators import stats as st
from dockpulse.operators import turnover as tu
from dockpulse.operators import views as vw
from dockpulse.operators.areas import areas_without_bikes as no_bikes_around
from dockpulse.operators.graph import identity_groups
from dockpulse.operators.nearby import low_station_alternatives as low_alternatives
from dockpulse.operators.readings import readings
from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK
from dockpulse.operators.usage import station_usage_groups as usage_groups
from dockpulse.plans.common import publish, scan_width
from dockpulse.plans.serving import landed_views
from dockpulse.schemas import VIEW_COLUMNS
from dockpulse.sources.storage import append_once, latest_version, work_dir, write_version
from dockpulse.sources.tables import read_arrivals, read_snapshots


def _snap(spark, data_dir):
    return read_snapshots(spark, data_dir)


def _width(snap, rows_per_chunk=None):
    return scan_width(snap) if rows_per_chunk is None else scan_width(snap, "seq", rows_per_chunk)


# --- current views -----------------------------------------------------------

def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per station key: the published view that lookups read."""
    return landed_views(spark, data_dir)["current"].read(spark)


def current_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability of each station key's latest reading, from the published view."""
    return landed_views(spark, data_dir)["availability"].read(spark).select("key", "availability_pct")


def stations_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per exact station name over the whole history (names never retracted):
    the published view that lookups by name read."""
    return landed_views(spark, data_dir)["by_name"].read(spark)


def default_as_of(snap: DataFrame):
    """Midpoint of the history's event times (one small aggregate job)."""
    r = snap.agg(F.timestamp_micros(
        F.expr("(unix_micros(min(event_time)) + unix_micros(max(event_time))) div 2"))
        .alias("t")).first()
    return r["t"]


def stations_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The current-station view as it stood at event time `as_of` (default: the midpoint of the
    history), for replaying past states."""
    snap = _snap(spark, data_dir)
    t = as_of if as_of is not None else default_as_of(snap)
    return vw.stations_as_of(snap, t)


def current_low_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose current reading is below 10 % availability: where bikes are needed now."""
    return al.current_low_stations(vw.current_stations(_snap(spark, data_dir)))


def default_cut(snap: DataFrame) -> int:
    """A seq cut near the end of the history (approximate 90th percentile; 0 without readings)."""
    return int((snap.approxQuantile("seq", [0.9], 0.001) or [0])[0])


def view_upsert(spark: SparkSession, data_dir: str, cut: int | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Build the view over seq < cut, then merge the readings with seq >= cut
    into a new version; the old version stays readable until the new one is
    committed."""
    snap = _snap(spark, data_dir)
    s = default_cut(snap) if cut is None else cut
    table_dir = out_dir or work_dir(spark, "view_upsert")
    old = vw.current_stations(snap.where(F.col("seq") < s))
    write_version(old, table_dir, 1)
    old_view = spark.read.parquet(latest_version(spark, table_dir))
    merged = vw.merge_view(old_view, snap.where(F.col("seq") >= s))
    write_version(merged, table_dir, 2)
    return spark.read.parquet(latest_version(spark, table_dir))


def snapshot_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per reading, written as a history table partitioned by UTC day
    of event time, so later jobs over a date range read only those days."""
    snap = _snap(spark, data_dir)
    cols = ["seq"] + [c for c in VIEW_COLUMNS if c != "seq"]
    path = out_dir or work_dir(spark, "snapshot_history")
    table = readings(snap, cols).select(*cols).withColumn("day", utc_day())
    # One task writes a day; adaptive execution splits the days that are too large for one.
    table.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    by_day = StructType(schemas.SNAPSHOTS.fields + [StructField("day", DateType())])
    return spark.read.schema(by_day).parquet(path).select(*cols)


# --- availability and alerts ------------------------------------------------------

def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability percentage of every reading (NULL keys included)."""
    return al.availability(_snap(spark, data_dir))


def low_capacity_filter(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings with availability strictly below `threshold` (default 10 %), NULL keys
    included."""
    return al.low_capacity_filter(_snap(spark, data_dir), threshold)


def low_capacity_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts, also written keyed by station key as JSON to the alert folder."""
    alerts = al.low_capacity_alerts(_snap(spark, data_dir))
    path = out_dir or work_dir(spark, "alerts")
    alerts.write.mode("overwrite").parquet(path + "/alerts")
    append_once(al.alert_records(spark.read.parquet(path + "/alerts")), path + "/alert_log")
    return spark.read.parquet(path + "/alerts")


def alert_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Low-capacity alerts encoded as log records (4-byte key, compact JSON
    value with mixed-case wire names), appended to the alert folder once each."""
    recs = al.alert_records(al.low_capacity_alerts(_snap(spark, data_dir)))
    return append_once(recs, out_dir or work_dir(spark, "alert_log"))


def alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: alerts raised, distinct stations alerted and the lowest
    availability."""
    return al.alert_metrics(al.low_capacity_alerts(_snap(spark, data_dir), with_time=True))


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station key and UTC day: alerts raised and the lowest availability."""
    return al.daily_alert_counts(al.low_capacity_alerts(_snap(spark, data_dir), with_time=True))


def approx_alert_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station keys raising the most alerts (every key with at least 1 % of them), with their
    counts."""
    return al.alert_heavy_hitters(al.low_capacity_alerts(_snap(spark, data_dir)))


def low_stock_episodes(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Runs of consecutive low readings per station key: when each shortage began and ended,
    how long and how deep."""
    snap = _snap(spark, data_dir)
    return al.low_stock_episodes(snap, width=_width(snap, rows_per_chunk))


# --- turnover -------------------------------------------------------------------

def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its epoch-aligned UTC hour [window_start, window_end)."""
    return tu.tumbling_windows(_snap(spark, data_dir))


def bike_deltas(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Per reading, the absolute change in docked bikes from the previous reading of the key in
    the same hour."""
    snap = _snap(spark, data_dir)
    return tu.bike_deltas(snap, _width(snap, rows_per_chunk))


def hourly_movement(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Per station key and hour, the turnover accumulator: last level, summed movement, last
    capacity, readings."""
    snap = _snap(spark, data_dir)
    return tu.hourly_movement(snap, _width(snap, rows_per_chunk))


def hourly_turnover(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Per station key and hour: gross movement and turnover percentage."""
    snap = _snap(spark, data_dir)
    return tu.hourly_turnover(snap, _width(snap, rows_per_chunk))


def running_turnover(spark: SparkSession, data_dir: str, rows_per_chunk=None,
                     out_dir: str | None = None) -> DataFrame:
    """Turnover after every reading; (key, turnover_pct) records are also
    written to the turnover folder."""
    snap = _snap(spark, data_dir)
    path = out_dir or work_dir(spark, "running_turnover")
    tu.running_turnover(snap, _width(snap, rows_per_chunk)).write.mode("overwrite").parquet(
        path + "/running")
    run = spark.read.parquet(path + "/running")
    append_once(run.select("seq", int_to_be4("key").alias("key"), double_to_be8("turnover_pct").alias("value")),
                path + "/turnover_log")
    return run


def turnover_by_key(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """The turnover stream's records without their window: key and running turnover per
    reading."""
    snap = _snap(spark, data_dir)
    return tu.turnover_by_key(snap, _width(snap, rows_per_chunk))


def turnover_sink(spark: SparkSession, data_dir: str, rows_per_chunk=None,
                  out_dir: str | None = None) -> DataFrame:
    """Running turnover encoded as log records (4-byte key, 8-byte big-endian double), appended
    to the turnover folder once each."""
    snap = _snap(spark, data_dir)
    run = tu.running_turnover(snap, _width(snap, rows_per_chunk))
    recs = run.select("seq", int_to_be4("key").alias("key"),
                      double_to_be8("turnover_pct").alias("value"))
    return append_once(recs, out_dir or work_dir(spark, "turnover_log"))


def network_hourly_turnover(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Network-wide turnover per hour: all stations' movement over all stations' capacity."""
    return tu.network_hourly_turnover(hourly_turnover(spark, data_dir, rows_per_chunk))


def top_turnover_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k (default 10) station-hours with the highest finite turnover."""
    return tu.top_turnover_hours(hourly_turnover(spark, data_dir), k)


def turnover_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours whose turnover is more than three standard deviations above the station's
    mean."""
    return tu.turnover_outliers(hourly_turnover(spark, data_dir))


def turnover_reconciliation(spark: SparkSession, data_dir: str, rows_per_chunk=None, out_dir: str | None = None) -> DataFrame:
    """Station-hours that hold late readings: streamed turnover, which leaves them out, against
    the full result. The late readings and their total number are written as tables too."""
    snap, path = _snap(spark, data_dir), out_dir or work_dir(spark, "turnover_reconciliation")
    width = _width(snap, rows_per_chunk)
    hi.late_readings(snap, width=width).write.mode("overwrite").parquet(path + "/late_readings")
    late = spark.read.parquet(path + "/late_readings")
    late.agg(F.count(F.lit(1)).alias("late")).write.mode("overwrite").parquet(path + "/late_total")
    return tu.turnover_reconciliation(snap, late, width)


# --- levels over time ---------------------------------------------------------------

def network_bike_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes docked across the network at every full UTC hour, each station counting with its
    last known level."""
    return lv.network_bike_stock(_snap(spark, data_dir))


def service_level_report(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per station key and UTC day, how long the station stood empty, full or closed."""
    return lv.service_level_report(_snap(spark, data_dir), rows_per_chunk)


def low_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every station now below 10 % availability, the three nearest that still have bikes."""
    return low_alternatives(vw.current_stations(_snap(spark, data_dir)))


# --- history and identity ------------------------------------------------------------

def capacity_changes(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Every change of a station key's dock capacity, with the values before and after."""
    snap = _snap(spark, data_dir)
    return hi.capacity_changes(snap, _width(snap, rows_per_chunk))


def station_renames(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Every change of the exact name a station key reports, with old and new name."""
    snap = _snap(spark, data_dir)
    return hi.station_renames(snap, _width(snap, rows_per_chunk))


def station_attribute_history(spark: SparkSession, data_dir: str, rows_per_chunk=None,
                              cut: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Attribute periods, maintained as a history table: the history up to a
    cut is written first, then the later readings are merged into it (the
    open period closed or extended, new periods added)."""
    snap = _snap(spark, data_dir)
    width = _width(snap, rows_per_chunk)
    s = default_cut(snap) if cut is None else cut
    table_dir = out_dir or work_dir(spark, "station_attribute_history")
    write_version(hi.station_attribute_history(snap.where(F.col("seq") < s), width), table_dir, 1)
    old = spark.read.parquet(latest_version(spark, table_dir))
    merged = hi.merge_attribute_history(old, snap.where(F.col("seq") >= s), width)
    write_version(merged, table_dir, 2)
    return spark.read.parquet(latest_version(spark, table_dir))


def out_of_order_readings(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Readings that arrived after a later-stamped reading of the same key, and how far behind
    they were."""
    snap = _snap(spark, data_dir)
    return hi.out_of_order_readings(snap, _width(snap, rows_per_chunk))


def late_readings(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Readings more than a day behind the newest event time of all earlier arrivals: what
    streaming turnover leaves out."""
    snap = _snap(spark, data_dir)
    return hi.late_readings(snap, width=_width(snap, rows_per_chunk))


def arrival_delay_profile(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per station key and UTC day: how long readings took to arrive, in seconds (least, median,
    99th percentile, most), to size the lateness allowance. A reading that landed again counts
    with its first arrival."""
    taken = readings(_snap(spark, data_dir), ["seq", "key", "event_time"], keyed=True)
    arrived = read_arrivals(spark, data_dir).groupBy("seq").agg(F.min("arrived_at").alias("arrived_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    # Kept on disk, as the ranks take several looks at the rows and the join shuffles both tables.
    rows = taken.join(arrived, "seq").select("key", utc_day().alias("day"), delay.alias("delay")).persist(StorageLevel.DISK_ONLY)
    try:
        return publish(spark, "arrival_delay_profile", st.ranked_values(rows, ["key", "day"], "delay", [50, 99], rows_per_chunk).select(
            "key", "day", F.col("n").alias("readings"),
            *[(F.col(c) / 1e6).alias(f"{c}_delay") for c in ("min", "p50", "p99", "max")]))
    finally:
        rows.unpersist()


def areas_without_bikes(spark: SparkSession, data_dir: str, metres: float = 500.0,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """When riders could get no bike at a station nor at any other within walking distance."""
    return no_bikes_around(_snap(spark, data_dir), metres, rows_per_chunk)


def stale_stations(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Station keys that stopped reporting: newest reading more than `gap_seconds` older than
    the newest of all."""
    return hi.stale_stations(_snap(spark, data_dir), gap_seconds)


def key_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings filed under a record key other than their station id, or under no key, grouped
    by key and id."""
    return hi.key_id_mismatches(_snap(spark, data_dir))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more station keys, which make the by-name view ambiguous."""
    return hi.shared_names(_snap(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station keys linked through shared names (directly or through chains), as connected
    components."""
    return identity_groups(_snap(spark, data_dir))


def rekey_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading re-keyed by its exact station name."""
    r = readings(_snap(spark, data_dir), ["seq", "key", "id", "name"])
    return r.select(F.col("name").alias("name_key"), "seq", "key", "id")


# --- statistics ---------------------------------------------------------------------

def empty_full_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station key and UTC day: readings, and how many found it empty, full or without
    capacity."""
    return st.empty_full_readings(_snap(spark, data_dir))


def daily_availability_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station key and UTC day: spread of finite availability and mean bikes docked."""
    return st.daily_availability_stats(_snap(spark, data_dir))


def hourly_availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station key and UTC hour of day: mean finite availability and share of low readings."""
    return st.hourly_availability_profile(_snap(spark, data_dir))


def station_usage_groups(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by how their availability rises and falls over the day, to tell
    commuter, residential and leisure stations apart."""
    return usage_groups(_snap(spark, data_dir), k)


def approx_hourly_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct station keys reporting per hour, from HLL sketches."""
    return st.approx_hourly_active_stations(_snap(spark, data_dir))


def approx_daily_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct station keys per UTC day, rolled up from the hourly sketches."""
    return st.approx_daily_active_stations(_snap(spark, data_dir))


def station_daily_report(spark: SparkSession, data_dir: str, rows_per_chunk=None) -> DataFrame:
    """Per station and day: readings, shortages, availability and movement."""
    snap = _snap(spark, data_dir)
    return st.station_daily_report(snap, tu.hourly_turnover(snap, _width(snap, rows_per_chunk)))


def rebalancing_plan(spark: SparkSession, data_dir: str, next_hour: int | None = None) -> DataFrame:
    """Bikes to deliver or collect per station for the coming hour, from how
    often each station ran low or full at that hour of day. next_hour
    defaults to the UTC hour after the newest reading (one small aggregate
    job)."""
    snap = _snap(spark, data_dir)
    if next_hour is None:
        newest = snap.agg(F.max("event_time")).first()[0]
        next_hour = (int(newest.timestamp()) // 3600 + 1) % 24 if newest is not None else 0
    return st.rebalancing_plan(vw.current_stations(snap), snap, next_hour)


def availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each station key's finite availability."""
    return st.availability_quantiles(_snap(spark, data_dir))


# --- quality and export ------------------------------------------------------------

def level_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings whose dock counts are impossible or inconsistent, with every broken rule;
    written as a quality table."""
    return publish(spark, "level_anomalies", qu.level_anomalies(_snap(spark, data_dir)), out_dir)


def json_encode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current-station view as compact JSON, one object per station,
    written as JSON-lines text files."""
    view = vw.current_stations(_snap(spark, data_dir))
    out = view.select("key", station_json().alias("json"))
    path = out_dir or work_dir(spark, "stations_json")
    out.write.mode("overwrite").parquet(path + "/table")
    table = spark.read.parquet(path + "/table")
    table.select("json").write.mode("overwrite").text(path + "/jsonl")
    return table

