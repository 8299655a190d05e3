"""Reports on a few hand-built rows each, with the expected rows written out."""

import datetime as dt
import json

import pytest

from dockpulse import schemas
from dockpulse.operators import history as hi
from dockpulse.operators import logdecode as ld
from dockpulse.operators import quality as qu
from dockpulse.operators import stats as st
from dockpulse.operators import turnover as tu
from dockpulse.operators.alerts import low_stock_episodes
from snapshots_builder import BASE, at, snapshots

DAY = dt.date(2026, 3, 2)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_edits_are_reported_with_all_reasons_in_order(spark):
    station = lambda **other: tuple({**BASE, **other}[c] for c in schemas.STATION_COLUMNS)
    edits = spark.createDataFrame([
        (1, at(0), "ann", None), (2, at(0), "ann", None), (3, at(1), "ann", station()), (3, at(1), "ann", station()),
        (4, at(1.1), "ann", station()), (5, at(1.1), "bob", station()), (6, at(2), "ann", station()),
        (7, at(3), "ann", station(id=99, total_bases=0)), (8, at(3), "ann", station(name=None)),
        (9, at(3), "ann", station(id=50))], schemas.EDITS)
    snap = snapshots(spark, [{"id": 1}, {"id": 2, "key": 50}])
    assert rows(qu.edit_validation(edits, snap), "edit_id") == [
        (1, "ann", ["null_station"]), (2, "ann", ["null_station"]), (4, "ann", ["resubmitted"]),
        (7, "ann", ["unknown_id", "zero_capacity"]), (8, "ann", ["null_field"])]


def test_impossible_levels_name_every_broken_rule(spark):
    snap = snapshots(spark, [
        {}, {"dock_bikes": -1, "free_bases": -2}, {"dock_bikes": 25, "free_bases": 0, "reservations_count": 0},
        {"total_bases": 0, "dock_bikes": 0, "free_bases": 0, "reservations_count": 0, "key": None}])
    assert [(r.seq, r.key, r.reasons) for r in qu.level_anomalies(snap).orderBy("seq").collect()] == [
        (2, 1, ["negative_bikes", "negative_free"]), (3, 1, ["over_capacity", "count_mismatch"]), (4, None, ["no_capacity"])]


@pytest.mark.parametrize("width", [None, 2])
def test_attribute_periods_end_with_each_change_and_may_return(spark, width):
    snap = snapshots(spark, [{"name": "A"}, {"name": "A", "dock_bikes": 2}, {"name": "B"}, {"name": "B", "seq": 3}, {"name": "A", "seq": 5},
                             {"id": 2, "seq": 9}])
    found = hi.station_attribute_history(snap, width).select("key", "name", "from_seq", "to_seq", "is_current")
    assert rows(found, "key", "from_seq") == [
        (1, "A", 1, 2, False), (1, "B", 3, 3, False), (1, "A", 5, 5, True), (2, BASE["name"], 9, 9, True)]


@pytest.mark.parametrize("width", [None, 2])
def test_shortages_are_open_while_the_latest_reading_is_low(spark, width):
    snap = snapshots(spark, [{"dock_bikes": n} for n in (1, 2, 9, 0, 2)] + [{"id": 2, "dock_bikes": 0}, {"id": 2, "dock_bikes": 9}])
    found = low_stock_episodes(snap, width=width).select("key", "start_seq", "end_seq", "readings", "open")
    assert rows(found, "start_seq") == [(1, 1, 2, 2, False), (1, 4, 5, 2, True), (2, 6, 6, 1, False)]


def test_changes_and_order_of_readings(spark):
    snap = snapshots(spark, [
        {"total_bases": 10, "event_time": at(5)}, {"total_bases": 12, "event_time": at(3)}, {"id": 2, "total_bases": 30, "event_time": at(1)},
        {"total_bases": 12, "event_time": at(6)}, {"total_bases": 10, "event_time": at(7), "key": 2, "id": 1}])
    assert rows(hi.capacity_changes(snap), "seq") == [(1, 2, at(3), 10, 12), (2, 5, at(7), 30, 10)]
    assert rows(hi.out_of_order_readings(snap), "seq") == [(1, 2, at(3), 120.0)]
    assert rows(hi.key_id_mismatches(snap)) == [(2, 1, 1, 5, 5)]
    assert rows(hi.shared_names(snap)) == [(BASE["name"], 2, [1, 2], 2)]


def test_outliers_need_a_day_of_hours(spark):
    hourly = lambda key, n: [(key, at(60 * h), 100 if h == 5 else 10, 100, 100.0 if h == 5 else 10.0) for h in range(n)]
    table = spark.createDataFrame(hourly(1, 24) + hourly(2, 23) + [(2, at(6000), 1, 0, float("inf"))],
                                  "key int, window_start timestamp, net_change long, total_capacity int, turnover_pct double")
    (found,) = tu.turnover_outliers(table).collect()
    assert (found.key, found.window_start, found.mean) == (1, at(300), 13.75) and found.z == pytest.approx(23 ** 0.5)
    top = rows(tu.top_turnover_hours(table, 2), "rank")
    assert [(r[0], r[1], r[2], r[3]) for r in top] == [(DAY, 1, 1, at(300)), (DAY, 2, 2, at(300))]
    network = rows(tu.network_hourly_turnover(table), "window_start")
    assert network[0] == (at(0), 2, 20, 200, 10.0) and network[-1] == (at(6000), 1, 1, 0, float("inf"))


def test_daily_and_hourly_levels(spark):
    snap = snapshots(spark, [{"dock_bikes": 0}, {"dock_bikes": 24}, {"dock_bikes": 30}, {"dock_bikes": 12}, {"dock_bikes": 0, "total_bases": 0}])
    assert rows(st.empty_full_readings(snap)) == [(1, DAY, 5, 1, 2, 1)]
    assert rows(st.daily_availability_stats(snap)) == [(1, DAY, 5, 4, 0.0, 125.0, 68.75, 13.2)]
    assert rows(st.hourly_availability_profile(snap)) == [(1, 0, 4, 68.75, 0.25)]


def test_log_monitoring(spark):
    value, key = json.dumps(BASE).encode(), bytes([0, 0, 0, 1])
    log = spark.createDataFrame([
        (key, value, "t", 0, 5, at(0)), (key, value, "t", 0, 7, at(0)), (key, value, "t", 0, 8, at(1)), (None, None, "t", 1, 1, at(2)),
        (None, None, "t", 1, 2, at(2)), (key, value, "u", 0, 1, at(0))], schemas.LOG)
    assert rows(ld.log_redeliveries(log), "partition") == [("t", 0, 5, at(0), 2), ("t", 1, 1, at(2), 2)]
    assert rows(ld.log_partition_summary(ld.decode_log(log)), "topic", "partition") == [
        ("t", 0, 3, 5, 8, at(0), at(1), 0, 0), ("t", 1, 2, 1, 2, at(2), at(2), 2, 2), ("u", 0, 1, 1, 1, at(0), at(0), 0, 0)]
