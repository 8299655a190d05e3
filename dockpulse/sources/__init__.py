"""Readers with fixed schemas for the landed tables, and writers for views,
quarantine tables and log-record folders."""

from dockpulse.sources.tables import (
    read_edits,
    read_feed,
    read_log,
    read_lookups,
    read_snapshots,
    table_path,
)
from dockpulse.sources.storage import (
    latest_version,
    work_dir,
    write_log_records,
    write_version,
)

__all__ = [
    "latest_version",
    "read_edits",
    "read_feed",
    "read_log",
    "read_lookups",
    "read_snapshots",
    "table_path",
    "work_dir",
    "write_log_records",
    "write_version",
]
