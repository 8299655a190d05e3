"""Column expressions: availability and turnover arithmetic, event-time
buckets, and the binary and JSON codecs of the message log."""

from dockpulse.functions.codecs import (
    be4_to_int,
    double_to_be8,
    int_to_be4,
    station_json,
)
from dockpulse.functions.metrics import (
    HOUR_MICROS,
    availability_pct,
    ieee_divide,
    hour_of_day,
    is_finite,
    turnover_pct,
    utc_day,
    window_end,
    window_start,
)

__all__ = [
    "HOUR_MICROS",
    "availability_pct",
    "be4_to_int",
    "double_to_be8",
    "hour_of_day",
    "ieee_divide",
    "int_to_be4",
    "is_finite",
    "station_json",
    "turnover_pct",
    "utc_day",
    "window_end",
    "window_start",
]
