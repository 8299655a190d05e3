"""Levels over time, alternatives and answer ages on hand-built rows."""

from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators.levels import network_bike_stock, service_level_report
from dockpulse.operators.nearby import low_station_alternatives
from dockpulse.operators.views import current_stations, lookup_freshness
from snapshots_builder import at, snapshots


def test_silent_stations_keep_counting(spark):
    snap = snapshots(spark, [
        {"id": 1, "dock_bikes": 5, "event_time": at(0)},
        {"id": 1, "dock_bikes": 9, "event_time": at(90)},
        {"id": 2, "dock_bikes": 3, "event_time": at(60)},
        {"id": 2, "dock_bikes": -1, "event_time": at(100)},
        {"id": 1, "dock_bikes": 7, "event_time": at(250)}])
    got = [tuple(r)[1:] for r in network_bike_stock(snap).orderBy("at").collect()]
    assert got == [(1, 5, 24), (2, 8, 48), (2, 12, 48), (2, 12, 48), (2, 12, 48)]


def test_states_are_weighted_by_time_and_split_at_midnight(spark):
    snap = snapshots(spark, [
        {"dock_bikes": 0, "event_time": at(1430)}, {"dock_bikes": 24, "event_time": at(1450)},
        {"dock_bikes": 3, "total_bases": 0, "event_time": at(1451)}, {"dock_bikes": 3, "event_time": at(1440 * 3)}])
    for rows_per_chunk in (1, 1000):
        got = [tuple(r)[2:] for r in service_level_report(snap, rows_per_chunk).orderBy("day").collect()]
        assert got == [(600.0, 0.0, 600.0, 0.0), (86400.0, 85740.0, 600.0, 60.0), (86400.0, 86400.0, 0.0, 0.0)]


def test_alternatives_across_the_date_line_and_at_one_place(spark):
    snap = snapshots(spark, [
        {"id": 1, "dock_bikes": 0, "latitude": "0", "longitude": "179.999"},
        *[{"id": i, "latitude": "0.0", "longitude": "-179.999"} for i in (9, 8, 7, 6)],
        {"id": 5, "latitude": "0", "longitude": "170"}, {"id": 4, "latitude": "north", "longitude": "180"}])
    got = low_station_alternatives(current_stations(snap)).orderBy("rank").collect()
    assert [r.alternative_key for r in got] == [6, 7, 8]
    assert abs(got[0].distance_m - 222.39) < 0.01


def test_alternatives_equal_a_search_over_all_stations(spark):
    place = lambda n, span: str(round((n * 7919 % 1000) / 1000 * span - span / 2, 4))
    snap = snapshots(spark, [{"id": i, "dock_bikes": 0 if i % 3 == 0 else 12, "latitude": place(i * i, 0.2 if i % 2 else 170),
                              "longitude": place(i * 31, 0.3 if i % 2 else 350)} for i in range(1, 200)])
    view = current_stations(snap).cache()
    p = view.select("key", "dock_bikes", F.radians(F.col("latitude").cast("double")).alias("a"), F.radians(F.col("longitude").cast("double")).alias("o")).toPandas()
    low, rest = p[p.dock_bikes == 0], p[p.dock_bikes > 0]
    import numpy as np
    want = {}
    for k, a, o in zip(low.key, low.a, low.o):
        h = np.sin((a - rest.a) / 2) ** 2 + np.cos(a) * np.cos(rest.a) * np.sin((o - rest.o) / 2) ** 2
        want[k] = list(rest.assign(h=h).sort_values(["h", "key"]).key[:3])
    got = {}
    for r in low_station_alternatives(view).orderBy("key", "rank").collect():
        got.setdefault(r.key, []).append(r.alternative_key)
    assert got == want


def test_answers_are_the_readings_that_had_arrived(spark):
    snap = snapshots(spark, [{"id": 1, "event_time": at(0)}, {"id": 1, "event_time": at(1)}, {"id": 1, "name": "Renamed", "event_time": at(2)}])
    arrivals = spark.createDataFrame([(1, at(1)), (2, at(5)), (2, at(9)), (3, at(3))], schemas.ARRIVALS)
    lookups = spark.createDataFrame([(1, at(1), 1, None), (2, at(4), 1, None), (3, at(6), None, "Puerta del Sol A"), (4, at(0), 1, "x"), (5, at(9), None, None)], schemas.LOOKUPS)
    for rows_per_chunk in (1, 1000):
        got = {r.lookup_id: (r.seq, r.age_seconds) for r in lookup_freshness(lookups, snap, arrivals, rows_per_chunk).collect()}
        assert got == {1: (1, 60.0), 2: (3, 120.0), 3: (2, 300.0), 4: (None, None)}
