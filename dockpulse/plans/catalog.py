"""Every batch job by name, and the reference SQL that states what it returns.

The SQL files under ``sql/`` are written for DuckDB over the landed tables
(registered as views under their table names). They are the independent
statement of each result that the tests compare the Spark jobs against;
queries without a single correct answer (approximate sketches, learned
models, streams) have none.
"""

from __future__ import annotations

from importlib import resources

from dockpulse.plans import feed, intake, log, requests, snapshots
from dockpulse.plans.serving import serve_requests

JOBS = {
    # snapshot history
    "current_stations": snapshots.current_stations,
    "current_availability": snapshots.current_availability,
    "stations_by_name": snapshots.stations_by_name,
    "stations_as_of": snapshots.stations_as_of,
    "current_low_stations": snapshots.current_low_stations,
    "view_upsert": snapshots.view_upsert,
    "snapshot_dedup": snapshots.snapshot_dedup,
    "availability": snapshots.availability,
    "low_capacity_filter": snapshots.low_capacity_filter,
    "low_capacity_alerts": snapshots.low_capacity_alerts,
    "alert_sink": snapshots.alert_sink,
    "alert_metrics": snapshots.alert_metrics,
    "daily_alert_counts": snapshots.daily_alert_counts,
    "approx_alert_heavy_hitters": snapshots.approx_alert_heavy_hitters,
    "low_stock_episodes": snapshots.low_stock_episodes,
    "tumbling_windows": snapshots.tumbling_windows,
    "bike_deltas": snapshots.bike_deltas,
    "hourly_movement": snapshots.hourly_movement,
    "hourly_turnover": snapshots.hourly_turnover,
    "running_turnover": snapshots.running_turnover,
    "turnover_by_key": snapshots.turnover_by_key,
    "turnover_sink": snapshots.turnover_sink,
    "network_hourly_turnover": snapshots.network_hourly_turnover,
    "top_turnover_hours": snapshots.top_turnover_hours,
    "turnover_outliers": snapshots.turnover_outliers,
    "capacity_changes": snapshots.capacity_changes,
    "station_renames": snapshots.station_renames,
    "station_attribute_history": snapshots.station_attribute_history,
    "out_of_order_readings": snapshots.out_of_order_readings,
    "late_readings": snapshots.late_readings,
    "arrival_delay_profile": snapshots.arrival_delay_profile,
    "turnover_reconciliation": snapshots.turnover_reconciliation,
    "network_bike_stock": snapshots.network_bike_stock,
    "service_level_report": snapshots.service_level_report,
    "low_station_alternatives": snapshots.low_station_alternatives,
    "areas_without_bikes": snapshots.areas_without_bikes,
    "stale_stations": snapshots.stale_stations,
    "key_id_mismatches": snapshots.key_id_mismatches,
    "shared_names": snapshots.shared_names,
    "station_identity_groups": snapshots.station_identity_groups,
    "rekey_by_name": snapshots.rekey_by_name,
    "empty_full_readings": snapshots.empty_full_readings,
    "daily_availability_stats": snapshots.daily_availability_stats,
    "hourly_availability_profile": snapshots.hourly_availability_profile,
    "station_usage_groups": snapshots.station_usage_groups,
    "approx_hourly_active_stations": snapshots.approx_hourly_active_stations,
    "approx_daily_active_stations": snapshots.approx_daily_active_stations,
    "availability_quantiles": snapshots.availability_quantiles,
    "station_daily_report": snapshots.station_daily_report,
    "rebalancing_plan": snapshots.rebalancing_plan,
    "level_anomalies": snapshots.level_anomalies,
    "json_encode": snapshots.json_encode,
    # raw log
    "log_key_decode": log.log_key_decode,
    "json_decode": log.json_decode,
    "log_rejects": log.log_rejects,
    "log_decode": log.log_decode,
    "log_partition_summary": log.log_partition_summary,
    "log_redeliveries": log.log_redeliveries,
    "log_current_stations": log.log_current_stations,
    "log_hourly_turnover": log.log_hourly_turnover,
    "rebuild_results": log.rebuild_results,
    # feed
    "feed_unwrap": feed.feed_unwrap,
    "feed_explode": feed.feed_explode,
    "feed_ingest": feed.feed_ingest,
    "feed_to_turnover": feed.feed_to_turnover,
    "feed_current_stations": feed.feed_current_stations,
    "feed_error_polls": feed.feed_error_polls,
    "feed_poll_gaps": feed.feed_poll_gaps,
    "feed_schema_drift": feed.feed_schema_drift,
    "feed_missing_stations": feed.feed_missing_stations,
    "history_backfill": intake.history_backfill,
    "concurrent_intake": intake.concurrent_intake,
    # edits and lookups
    "edit_validation": requests.edit_validation,
    "edit_append": requests.edit_append,
    "edits_current_view": requests.edits_current_view,
    "lookup_by_id": requests.lookup_by_id,
    "lookup_by_name": requests.lookup_by_name,
    "lookup_misses": requests.lookup_misses,
    "lookup_freshness": requests.lookup_freshness,
    "name_suggestions": requests.name_suggestions,
    "serve_requests": serve_requests,
}

TABLES = ["station_snapshots", "station_log", "feed_polls", "station_edits", "station_lookups", "reading_arrivals"]


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating job `name`'s result, or None."""
    f = resources.files("dockpulse.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


STREAM_JOBS = [
    "stream_current_stations",
    "stream_current_availability",
    "stream_stations_by_name",
    "stream_low_capacity_alerts",
    "stream_alert_metrics",
    "stream_turnover",
    "stream_feed_ingest",
    "stream_log_decode",
    "stream_fanout_app",
    "stream_station_silences",
]


def reference_sqls() -> dict[str, str]:
    names = list(JOBS) + STREAM_JOBS
    return {n: s for n in names if (s := reference_sql(n)) is not None}
