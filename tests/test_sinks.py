"""Log-record sinks decode back exactly to the rows they encode."""

import json
import math
import struct

from dockpulse.plans import snapshots as jobs
from dockpulse.streaming import jobs as streams


def _key(b):
    return struct.unpack(">i", bytes(b))[0]


def test_alert_sink_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.001"
    recs = jobs.alert_sink(spark, folder).collect()
    alerts = {r["seq"]: r for r in jobs.low_capacity_alerts(spark, folder).collect()}
    assert len(recs) == len(alerts) > 0
    for r in recs:
        a = alerts[r["seq"]]
        assert _key(r["key"]) == a["key"]
        v = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(v) == ["id", "latitude", "longitude", "name", "dock_bikes", "free_bases",
                           "availabilityPercentage"]
        pct = v["availabilityPercentage"]
        pct = -math.inf if pct == "-Infinity" else pct
        assert (v["id"], v["name"], v["dock_bikes"], pct) == (
            a["id"], a["name"], a["dock_bikes"], a["availabilityPercentage"])


def test_turnover_sink_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.001"
    recs = {r["seq"]: r for r in jobs.turnover_sink(spark, folder).collect()}
    run = jobs.running_turnover(spark, folder).collect()
    assert len(recs) == len(run) > 0
    for r in run:
        rec = recs[r["seq"]]
        assert _key(rec["key"]) == r["key"]
        value = struct.unpack(">d", bytes(rec["value"]))[0]
        assert (math.isnan(value) and math.isnan(r["turnover_pct"])) or value == r["turnover_pct"]
    fifty = spark.createDataFrame([(50.0,)], "d double")
    from dockpulse.functions.codecs import double_to_be8
    assert bytes(fifty.select(double_to_be8("d")).first()[0]) == bytes.fromhex("4049000000000000")


def test_stream_alert_metrics_count_what_is_emitted(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    m = streams.stream_alert_metrics(spark, folder, str(tmp_path / "m")).collect()
    emitted = jobs.low_capacity_alerts(spark, folder).count()
    assert sum(r["alerts"] for r in m) == emitted
    assert all(r["low_readings"] >= r["alerts"] for r in m)


def test_sinks_hold_each_record_once_after_a_rerun(spark, data_root, tmp_path):
    for job in (jobs.alert_sink, jobs.turnover_sink):
        out = str(tmp_path / job.__name__)
        first = job(spark, f"{data_root}/sf0.001", out_dir=out).count()
        again = job(spark, f"{data_root}/sf0.001", out_dir=out)
        assert again.count() == again.select("seq").distinct().count() == first > 0


def test_history_has_few_files_a_day(spark, data_root, tmp_path):
    jobs.snapshot_dedup(spark, f"{data_root}/sf0.001", str(tmp_path / "history"))
    for day in (tmp_path / "history").glob("day=*"):
        assert len(list(day.glob("part-*"))) == 1


def test_newest_hour_has_no_known_outcome(spark, data_root):
    from pyspark.sql import functions as F

    from dockpulse.plans.forecast import low_stock_forecast
    hours = low_stock_forecast(spark, f"{data_root}/sf0.001").groupBy("window_start").agg(F.count("actual").alias("known")).orderBy("window_start").collect()
    assert [h["known"] > 0 for h in hours] == [True] * (len(hours) - 1) + [False]
