"""Availability and turnover arithmetic and UTC event-time buckets.

All expressions are built-in Column expressions, so they stay inside
whole-stage code generation. Time buckets are computed from epoch
microseconds, which makes them independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_divide(num, den) -> Column:
    """num / den in double precision with IEEE results for a zero divisor.

    Spark in ANSI mode raises on division by zero; a station under
    maintenance reports capacity 0, which must give +Infinity, NaN (0 / 0)
    or -Infinity instead of failing the job.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d == 0, n * F.lit(_INF)).otherwise(n / d)


def availability_pct(bikes="dock_bikes", capacity="total_bases") -> Column:
    """Bikes as a percentage of docks: multiply by 100 first, then divide."""
    return ieee_divide(_col(bikes).cast("double") * F.lit(100.0), capacity)


def turnover_pct(movement="net_change", capacity="total_capacity") -> Column:
    """Movement as a percentage of capacity: divide first, then multiply by 100."""
    return ieee_divide(movement, capacity) * F.lit(100.0)


def is_finite(c) -> Column:
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def _micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def window_start(ts="event_time") -> Column:
    """Start of the epoch-aligned UTC hour holding ts; windows are [h, h+1)."""
    return F.timestamp_micros(F.floor(_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def window_end(ts="event_time") -> Column:
    return F.timestamp_micros(
        (F.floor(_micros(ts) / F.lit(HOUR_MICROS)) + F.lit(1)) * F.lit(HOUR_MICROS)
    )


def utc_day(ts="event_time") -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def hour_of_day(ts="event_time") -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(_micros(ts) / F.lit(HOUR_MICROS)), F.lit(24)).cast("int")
