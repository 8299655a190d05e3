"""Edits are appended once, views read only new files, lookups see both."""

import datetime as dt

from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators.sequence import chunk_width, with_running
from dockpulse.plans import serving
from dockpulse.plans.requests import edit_append
from snapshots_builder import BASE, T0, snapshots


def land(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def edit(number, minutes, **fields):
    return (number, T0 + dt.timedelta(minutes=minutes), "operator", tuple({**BASE, **fields}[c] for c in schemas.STATION_COLUMNS))


def served(spark, folder, store):
    return {r.lookup_id: r for r in serving.serve_requests(spark, folder, store).collect()}


def test_a_second_batch_of_edits_follows_the_first(spark, workdir):
    folder, store = workdir + "/data", workdir + "/store"
    land(snapshots(spark, [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]), folder, "station_snapshots")
    land(spark.createDataFrame([edit(1, 5, id=1, name="A2"), edit(2, 6, id=3, name=None)], schemas.EDITS), folder, "station_edits")
    land(spark.createDataFrame([(1, T0, 1, "B"), (2, T0, None, "A"), (3, T0, None, "a"), (4, T0, None, None), (5, T0, 3, None)],
                               schemas.LOOKUPS), folder, "station_lookups")
    first = served(spark, folder, store)
    assert (first[1].asked_by, first[1].name, first[1].seq, first[1].key) == ("id", "A2", 3, 1)
    assert (first[2].asked_by, first[2].found, first[2].seq) == ("name", True, 1)
    assert [first[i].found for i in (3, 4, 5)] == [False, False, False] and first[4].asked_by == "none"
    assert served(spark, folder, store) == first

    land(spark.createDataFrame([edit(3, 1, id=3, name="C")], schemas.EDITS), folder, "station_edits")
    second = served(spark, folder, store)
    assert (second[5].name, second[5].seq) == ("C", 4)
    assert second[1] == first[1]
    assert [r.seq for r in edit_append(spark, folder, store).orderBy("seq").collect()] == [3, 4]
    rejects = serving.rejected_edits(spark, store).collect()
    assert [(r.edit_id, r.reason) for r in rejects] == [(2, "null_field")]


def test_views_read_only_files_they_do_not_cover(spark, workdir, monkeypatch):
    folder = workdir + "/data"
    land(snapshots(spark, [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]), folder, "station_snapshots")
    source = [f"{folder}/station_snapshots.parquet"]
    serving.current_views(spark, source, workdir + "/views")
    land(snapshots(spark, [{"id": 1, "name": "C", "seq": 9}]), folder, "station_snapshots")
    read = []
    rows = serving.vw.view_rows
    monkeypatch.setattr(serving.vw, "view_rows", lambda new, kind: read.append(new.count()) or rows(new, kind))
    views = serving.current_views(spark, source, workdir + "/views")
    assert read == [1, 1, 1]
    assert sorted((r.key, r.name) for r in views["current"].read(spark).collect()) == [(1, "C"), (2, "B")]
    assert sorted(r.name for r in views["by_name"].read(spark).collect()) == ["A", "B", "C"]
    serving.current_views(spark, source, workdir + "/views")
    assert read == [1, 1, 1]


def test_views_are_rebuilt_when_the_history_is_rewritten(spark, workdir):
    path = workdir + "/history"
    snapshots(spark, [{"id": 1}, {"id": 2}]).write.parquet(path)
    serving.current_views(spark, [path], workdir + "/views")
    snapshots(spark, [{"id": 3}]).write.mode("overwrite").parquet(path)
    assert [r.key for r in serving.current_views(spark, [path], workdir + "/views")["current"].read(spark).collect()] == [3]


def test_an_outlying_seq_and_a_burst_leave_chunks_bounded(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") == 9_999, 10**12).when(F.col("id") < 5_000, F.col("id")).otherwise(F.col("id") * 1_000).alias("seq"))
    width = chunk_width(rows, "seq", 100)
    assert rows.groupBy(F.expr(f"seq div {width}")).count().agg(F.max("count")).first()[0] <= 200
    total = with_running(rows, [], "seq", {"n": ("sum", F.lit(1))}, width=width)
    assert total.orderBy(F.desc("seq")).first().n == 10_000
