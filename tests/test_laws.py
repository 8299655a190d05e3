"""Laws the jobs promise: idempotent merges and exact JSON round trips."""

import math

from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.functions.codecs import station_json
from dockpulse.operators import views as vw
from dockpulse.sources.tables import read_snapshots
from snapshots_builder import snapshots


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect()), key=repr)


def test_merging_a_batch_twice_changes_nothing(spark, data_root):
    snap = read_snapshots(spark, f"{data_root}/odd")
    cut = snap.approxQuantile("seq", [0.5], 0.0)[0]
    old = vw.current_stations(snap.where(F.col("seq") < cut))
    batch = snap.where(F.col("seq") >= cut)
    once = vw.merge_view(old, batch)
    twice = vw.merge_view(once, batch)
    assert _rows(once) == _rows(twice) == _rows(vw.current_stations(snap))


def test_only_a_greater_seq_replaces_a_row(spark):
    old = vw.current_stations(snapshots(spark, [dict(seq=10, dock_bikes=3)]))
    stale = snapshots(spark, [dict(seq=5, dock_bikes=9)])
    assert vw.merge_view(old, stale).first()["dock_bikes"] == 3
    newer = snapshots(spark, [dict(seq=11, dock_bikes=9)])
    assert vw.merge_view(old, newer).first()["dock_bikes"] == 9


def test_station_json_decodes_back_to_the_row(spark, data_root):
    view = vw.current_stations(read_snapshots(spark, f"{data_root}/odd"))
    enc = view.select("key", *schemas.STATION_COLUMNS, station_json().alias("json"))
    back = enc.select("key", *schemas.STATION_COLUMNS,
                      F.from_json("json", schemas.STATION).alias("d"))
    bad = back.where(~F.col("d").eqNullSafe(F.struct(*schemas.STATION_COLUMNS)))
    assert bad.count() == 0
