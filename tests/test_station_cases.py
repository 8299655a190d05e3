"""Hand-built cases: the behaviours of the station dataflow on tiny inputs,
including the edge cases (exact threshold, zero capacity, hour boundaries,
-1 levels, late and renamed readings, NULL keys, bad payloads)."""

import json
import math

import pytest
from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators import alerts as al
from dockpulse.operators import logdecode as ld
from dockpulse.operators import turnover as tu
from dockpulse.operators import views as vw
from dockpulse.functions.codecs import int_to_be4, station_json
from snapshots_builder import BASE, at, snapshots

GOLDEN = ('{"id":1,"latitude":"40.416896","longitude":"-3.7024255","name":"Puerta del Sol A",'
          '"light":1,"number":"1a","address":"Puerta del Sol nº 1","activate":1,"no_available":0,'
          '"total_bases":24,"dock_bikes":16,"free_bases":5,"reservations_count":1}')


def levels(pairs, **extra):
    return [dict(dock_bikes=b, free_bases=f, reservations_count=0, **extra) for b, f in pairs]


def running(spark, specs, width=None):
    df = tu.running_turnover(snapshots(spark, specs), width)
    return [r["turnover_pct"] for r in df.orderBy("seq").collect()]


def test_station_found_by_key_and_by_name(spark):
    s = snapshots(spark, [{}])
    cur = vw.current_stations(s).collect()
    assert len(cur) == 1 and cur[0]["key"] == 1 and cur[0]["name"] == "Puerta del Sol A"
    byname = vw.stations_by_name(s).where(F.col("name") == "Puerta del Sol A").collect()
    assert len(byname) == 1 and byname[0]["id"] == 1


def test_one_alert_for_low_reading_even_under_shared_key(spark):
    s = snapshots(spark, [dict(dock_bikes=1, free_bases=23),
                          dict(id=2, name="Puerta del Sol B", dock_bikes=22, free_bases=2, key=1)])
    a = al.low_capacity_alerts(s).collect()
    assert [(r["key"], r["id"]) for r in a] == [(1, 1)]


def test_availability_after_each_reading(spark):
    specs = levels([(12, 12), (24, 0), (0, 24)])
    got = [r["availability_pct"] for r in al.availability(snapshots(spark, specs)).orderBy("seq").collect()]
    assert got == [50.0, 100.0, 0.0]
    last = vw.current_availability(snapshots(spark, specs)).collect()
    assert last[0]["availability_pct"] == 0.0


@pytest.mark.parametrize("width", [None, 1, 2])
def test_turnover_after_each_reading(spark, width):
    specs = levels([(24, 0), (12, 12), (24, 0), (0, 24)])
    assert running(spark, specs, width) == [0.0, 50.0, 100.0, 200.0]


def test_json_encode_matches_wire_format(spark):
    s = snapshots(spark, [{}])
    assert s.select(station_json().alias("j")).first()["j"] == GOLDEN


def test_json_decode_multiline_and_garbage(spark):
    # The garbage payload is made up for the test.
    pretty = json.dumps(json.loads(GOLDEN), indent=2, ensure_ascii=False)
    log = spark.createDataFrame(
        [(bytes([0, 0, 0, 1]), pretty.encode(), "t", 0, 0, at(0)),
         (bytes([0, 0, 0, 1]), b"{half a station", "t", 0, 1, at(0))], schemas.LOG)
    dec = ld.decode_log(log).orderBy("offset").collect()
    assert dec[0]["status"] == "ok"
    assert {c: dec[0][c] for c in schemas.STATION_COLUMNS} == BASE
    assert dec[1]["status"] == "malformed"


def test_sample_alert_values(spark):
    s = snapshots(spark, [dict(dock_bikes=0), dict(dock_bikes=1, total_bases=21),
                          dict(dock_bikes=2, total_bases=24)])
    got = [r["availabilityPercentage"] for r in al.low_capacity_alerts(s).orderBy("seq").collect()]
    assert got == [0.0, 4.761904761904762, 8.333333333333334]


def test_exactly_ten_percent_does_not_alert(spark):
    s = snapshots(spark, [dict(dock_bikes=2, total_bases=20), dict(dock_bikes=1, total_bases=20),
                          dict(dock_bikes=1, total_bases=20)])
    assert [r["seq"] for r in al.low_capacity_alerts(s).orderBy("seq").collect()] == [2, 3]


def test_zero_capacity_gives_ieee_values_and_no_alert(spark):
    s = snapshots(spark, [dict(dock_bikes=0, total_bases=0), dict(dock_bikes=5, total_bases=0),
                          dict(dock_bikes=-1, total_bases=0)])
    got = [r["availability_pct"] for r in al.availability(s).orderBy("seq").collect()]
    assert math.isnan(got[0]) and got[1] == math.inf and got[2] == -math.inf
    assert [r["seq"] for r in al.low_capacity_alerts(s).collect()] == [3]


@pytest.mark.parametrize("width", [None, 1])
def test_hour_boundary_starts_afresh(spark, width):
    specs = [dict(dock_bikes=24, event_time=at(58)),
             dict(dock_bikes=12, event_time=at(59.99998)),
             dict(dock_bikes=0, event_time=at(60)),
             dict(dock_bikes=6, event_time=at(61))]
    assert running(spark, specs, width) == [0.0, 50.0, 0.0, 25.0]


def test_capacity_of_latest_reading_is_the_divisor(spark):
    specs = [dict(dock_bikes=10, total_bases=20), dict(dock_bikes=20, total_bases=40)]
    assert running(spark, specs) == [0.0, 25.0]


def test_minus_one_means_no_previous_value(spark):
    specs = [dict(dock_bikes=5), dict(dock_bikes=-1), dict(dock_bikes=11)]
    assert running(spark, specs) == [0.0, 25.0, 25.0]
    d = tu.bike_deltas(snapshots(spark, specs)).orderBy("seq").collect()
    assert [r["delta"] for r in d] == [0, 6, 0]


def test_turnover_divides_first(spark):
    assert running(spark, [dict(dock_bikes=0), dict(dock_bikes=2)]) == [0.0, 8.333333333333332]


def test_latest_means_last_to_arrive(spark):
    s = snapshots(spark, [dict(dock_bikes=5, event_time=at(30)), dict(dock_bikes=9, event_time=at(10))])
    assert vw.current_stations(s).first()["dock_bikes"] == 9


def test_name_view_is_never_retracted(spark):
    s = snapshots(spark, [dict(name="A"), dict(name="B"), dict(name="B", id=2)])
    got = {r["name"]: r["seq"] for r in vw.stations_by_name(s).collect()}
    assert got == {"A": 1, "B": 3}


def test_null_key_reaches_only_the_name_view(spark):
    s = snapshots(spark, [dict(key=None, dock_bikes=0, name="Solo")])
    assert vw.current_stations(s).count() == 0
    assert al.low_capacity_alerts(s).count() == 0
    assert vw.stations_by_name(s).first()["name"] == "Solo"
    assert al.low_capacity_filter(s).count() == 1


def test_lookups_by_unknown_id_and_other_case_find_nothing(spark):
    s = snapshots(spark, [{}])
    look = spark.createDataFrame([(1, at(0), 99, None), (2, at(0), None, "PUERTA DEL SOL A"),
                                  (3, at(0), 1, None)], schemas.LOOKUPS)
    by_id = {r["lookup_id"]: r["found"] for r in vw.lookup_by_id(look, vw.current_stations(s)).collect()}
    assert by_id == {1: False, 3: True}
    by_name = vw.lookup_by_name(look, vw.stations_by_name(s)).collect()
    assert [(r["lookup_id"], r["found"]) for r in by_name] == [(2, False)]
    misses = {r["lookup_id"]: r["reason"] for r in
              vw.lookup_misses(look, vw.current_stations(s), vw.stations_by_name(s)).collect()}
    assert misses == {1: "unknown_id", 2: "near_name"}


def test_log_payload_validation(spark):
    # Corrupted and incomplete payloads below are made up for the test.
    base = json.loads(GOLDEN)
    extra = dict(base, dock_type="e")
    no_name = {k: v for k, v in base.items() if k != "name"}
    no_light = {k: v for k, v in base.items() if k != "light"}
    quoted = dict(base, dock_bikes="3")
    frac = dict(base, dock_bikes=1.5)
    big = dict(base, dock_bikes=2**31)
    values = [json.dumps(extra).encode(), json.dumps(no_name).encode(), b"", None,
              json.dumps(no_light).encode(), json.dumps(quoted).encode(), json.dumps(frac).encode(),
              json.dumps(big).encode(), (json.dumps(base) + " trailing").encode()]
    log = spark.createDataFrame([(bytes([0, 0, 0, 1]), v, "t", 0, i, at(0))
                                 for i, v in enumerate(values)], schemas.LOG)
    wide = spark.createDataFrame([(bytes(8), json.dumps(base).encode(), "t", 0, 99, at(0))], schemas.LOG)
    dec = {r["offset"]: r for r in ld.decode_log(log.unionByName(wide)).collect()}
    assert [dec[i]["status"] for i in range(9)] == [
        "unknown_field", "missing_field", "empty", "null_value", "ok", "bad_type", "bad_type",
        "bad_type", "malformed"]
    assert dec[4]["light"] == 0
    assert dec[99]["status"] == "bad_key"


def test_alert_record_encoding(spark):
    s = snapshots(spark, [dict(dock_bikes=2, total_bases=24), dict(dock_bikes=-1, total_bases=0)])
    recs = {r["seq"]: r for r in al.alert_records(al.low_capacity_alerts(s)).collect()}
    assert bytes(recs[1]["key"]) == b"\x00\x00\x00\x01"
    assert json.loads(bytes(recs[1]["value"]).decode())["availabilityPercentage"] == 8.333333333333334
    assert bytes(recs[1]["value"]).decode().startswith('{"id":1,"latitude":"40.416896"')
    assert '"availabilityPercentage":"-Infinity"' in bytes(recs[2]["value"]).decode()
    neg = spark.createDataFrame([(-1,), (1,)], "k int").select(int_to_be4("k").alias("b")).collect()
    assert [bytes(r["b"]) for r in neg] == [b"\xff\xff\xff\xff", b"\x00\x00\x00\x01"]


def test_stale_station_is_reported_with_whole_seconds(spark):
    from dockpulse.operators import history as hi
    s = snapshots(spark, [dict(key=1, id=1, event_time=at(0)), dict(key=2, id=2, event_time=at(30)),
                          dict(key=3, id=3, event_time=at(120.5)), dict(key=1, id=1, event_time=at(61))])
    got = {r["key"]: r["lag_seconds"] for r in hi.stale_stations(s).collect()}
    assert got == {2: 5430}


def test_identity_groups_follow_chains_of_names(spark):
    from dockpulse.operators.graph import identity_groups
    s = snapshots(spark, [dict(key=5, id=5, name="A"), dict(key=7, id=7, name="A"),
                          dict(key=7, id=7, name="B"), dict(key=9, id=9, name="B"),
                          dict(key=3, id=3, name="C"), dict(key=None, id=4, name="A")])
    got = {r["key"]: (r["group_key"], r["group_size"], r["names"])
           for r in identity_groups(s).collect()}
    assert got == {5: (5, 3, 2), 7: (5, 3, 2), 9: (5, 3, 2), 3: (3, 1, 1)}


def test_rebalancing_plan_delivers_to_low_and_collects_from_full(spark):
    from dockpulse.operators import stats as st
    specs = []
    for day in range(4):
        base = day * 24 * 60 + 8 * 60
        specs.append(dict(key=1, id=1, dock_bikes=1, total_bases=20, event_time=at(base)))
        specs.append(dict(key=2, id=2, dock_bikes=19, total_bases=20, event_time=at(base + 1)))
        specs.append(dict(key=3, id=3, dock_bikes=10, total_bases=20, event_time=at(base + 2)))
    specs.append(dict(key=1, id=1, dock_bikes=4, total_bases=20, event_time=at(5 * 24 * 60)))
    specs.append(dict(key=2, id=2, dock_bikes=15, total_bases=20, event_time=at(5 * 24 * 60)))
    s = snapshots(spark, [dict(sp, seq=i) for i, sp in enumerate(specs, start=1)])
    got = {r["key"]: (r["action"], r["bikes_to_move"])
           for r in st.rebalancing_plan(vw.current_stations(s), s, next_hour=8).collect()}
    assert got == {1: ("deliver", 6), 2: ("collect", 5)}


def test_replaced_readings_are_passed_over_before_the_latest_is_taken(spark):
    """Whole rows are sorted to aggregate them, so only a few of a long history may get there."""
    s = snapshots(spark, [dict(id=i % 5, key=i % 5, name=f"Station {i % 5}", dock_bikes=i % 20) for i in range(2000)] + [dict(id=9, key=None, name=None)])
    assert {r["seq"] for r in vw.without_replaced(s.where("key is not null"), "key").collect()} == set(range(1996, 2001))
    assert {r["key"]: r["seq"] for r in vw.current_stations(s).collect()} == {i: 1996 + i for i in range(5)}
    assert {r["name"]: r["seq"] for r in vw.stations_by_name(s).collect()} == {None: 2001, **{f"Station {i}": 1996 + i for i in range(5)}}


def test_latest_readings_are_right_with_many_keys_in_a_group(spark, monkeypatch):
    monkeypatch.setattr(vw, "KEY_GROUPS", 2)
    s = snapshots(spark, [dict(id=i % 7, key=i % 7) for i in range(50)] + [dict(id=3, key=3)] * 20)
    assert {r["key"]: r["seq"] for r in vw.current_stations(s).collect()} == {
        k: 70 if k == 3 else max(i + 1 for i in range(50) if i % 7 == k) for k in range(7)}


def test_stations_without_new_readings_keep_no_replaced_ones(spark, monkeypatch):
    """Each station reports for a while and then no more; several share a group."""
    monkeypatch.setattr(vw, "KEY_GROUPS", 2)
    s = snapshots(spark, [dict(id=i // 50, key=i // 50, name=f"Station {i // 50}") for i in range(400)])
    last = {50 * (k + 1) for k in range(8)}
    assert {r["seq"] for r in vw.without_replaced(s, "key").collect()} == last
    by_time = vw.without_replaced(s, "name", ("event_time", "seq"))
    assert {r["seq"] for r in by_time.collect()} == last
    monkeypatch.setattr(vw, "KEYS_PER_GROUP", 1)
    assert {r["seq"] for r in vw.without_replaced(s, "key").collect()} > last
    assert {r["seq"] for r in vw.current_stations(s).collect()} == last
