"""Small snapshot tables built in the tests.

The base station is the sample record of the station feed; every test
row starts from it and overrides a few fields.
"""

from __future__ import annotations

import datetime as dt

from dockpulse import schemas

BASE = {
    "id": 1, "latitude": "40.416896", "longitude": "-3.7024255", "name": "Puerta del Sol A",
    "light": 1, "number": "1a", "address": "Puerta del Sol nº 1", "activate": 1, "no_available": 0,
    "total_bases": 24, "dock_bikes": 16, "free_bases": 5, "reservations_count": 1,
}

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def snapshot_rows(specs):
    """specs: dicts with optional key, seq, event_time and station overrides.
    seq defaults to the position (1-based), key to id, event_time to T0 + i s."""
    rows = []
    for i, s in enumerate(specs, start=1):
        st = dict(BASE)
        st.update({k: v for k, v in s.items() if k in BASE})
        key = s.get("key", st["id"]) if "key" in s else st["id"]
        seq = s.get("seq", i)
        t = s.get("event_time", T0 + dt.timedelta(seconds=i))
        rows.append((seq, key, t, *[st[c] for c in schemas.STATION_COLUMNS]))
    return rows


def snapshots(spark, specs):
    return spark.createDataFrame(snapshot_rows(specs), schemas.SNAPSHOTS)
