"""Views in buckets: what an update rewrites, what a search reads, and appends that overlap."""

import datetime as dt

from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators import views as vw
from dockpulse.plans import serving, snapshots as jobs
from dockpulse.plans.requests import lookup_by_id
from dockpulse.sources import buckets
from dockpulse.sources.buckets import BucketedTable
from dockpulse.streaming import batches
from dockpulse.streaming.batches import HourlyState, ViewState, turnover_batch, upsert_view
from snapshots_builder import BASE, T0, snapshots


def scanned_rows(df) -> int:
    """Rows that the last run of df read from files."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "Adaptive" in plan.getClass().getSimpleName() else plan
    leaves, total = plan.collectLeaves(), 0
    for i in range(leaves.size()):
        metric = leaves.apply(i).metrics().get("numOutputRows")
        total += metric.get().value() if metric.isDefined() else 0
    return total


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, workdir):
    state = ViewState(workdir + "/view")
    upsert_view(snapshots(spark, [{"id": i} for i in range(200)]), 0, state, "current")
    before = state.table(spark)
    assert all(before.folders)
    upsert_view(snapshots(spark, [{"id": 7, "name": "new", "seq": 1000}]), 1, state, "current")
    after = state.table(spark)
    assert sum(a != b for a, b in zip(before.folders, after.folders)) == 1
    assert after.read(spark).where("name = 'new'").count() == 1 and after.read(spark).count() == 200
    assert before.read(spark).where("name = 'new'").count() == 0  # readers of the old version go on


def test_folders_that_no_kept_version_uses_are_removed(spark, workdir):
    state = ViewState(workdir + "/view", keep=2)
    for batch in range(5):
        upsert_view(snapshots(spark, [{"id": 1, "seq": 10 + batch}, {"id": 50 + batch}]), batch, state, "current")
    used = {f for v in (3, 4) for f in state.table(spark, v).folders if f}
    assert state.folders == used and state.table(spark, 0) is None
    assert state.table(spark).read(spark).count() == 6


def test_an_old_version_and_the_changelog_give_any_later_one(spark, workdir):
    state, log = ViewState(workdir + "/view", keep=9), workdir + "/changes"
    batches = [[{"id": 1, "name": "a"}, {"id": 2}], [{"id": 1, "name": "b", "seq": 5}, {"id": 3, "seq": 6}], [{"id": 2, "seq": 1}, {"id": 3, "name": "c", "seq": 8}]]
    for i, rows in enumerate(batches):
        upsert_view(snapshots(spark, rows), i, state, "current", log)
    views = [state.table(spark, i).read(spark) for i in range(3)]
    changes = spark.read.parquet(log)
    for first in range(3):
        for last in range(first, 3):
            got = vw.replay_changes(views[first], changes.where(F.col("batch_id").between(first + 1, last)))
            assert sorted(got.collect()) == sorted(views[last].collect())
    assert sorted((r.batch_id, r.key, r.old and r.old.name) for r in changes.collect() if r.batch_id) == [(1, 1, "a"), (1, 3, None), (2, 3, BASE["name"])]


def test_ten_lookups_read_few_row_groups(spark, workdir, monkeypatch):
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 16 << 10)
    n = 60_000
    rows = spark.range(n).select(F.col("id").cast("int").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    for key, asked in (("key", [i * 5_999 for i in range(10)]), ("name", None)):
        table = BucketedTable(workdir, key, rows.schema).replaced(rows, None, f"by_{key}")
        wanted = rows.where(F.col("key") % 5_999 == 0).limit(10).select(key)
        found = table.search(wanted)
        assert found.count() == 10
        assert scanned_rows(found) < n / 10
    assert table.search(rows.select("name")).count() == n
    assert table.search(rows.where("false").select("name")).count() == 0


def test_lookups_read_the_published_view(spark, workdir):
    folder = workdir + "/data"
    snapshots(spark, [{"id": 1}, {"id": 2}]).write.parquet(f"{folder}/station_snapshots.parquet")
    spark.createDataFrame([(1, T0, 2, None)], schemas.LOOKUPS).write.parquet(f"{folder}/station_lookups.parquet")
    published = set(jobs.current_stations(spark, folder).inputFiles())
    answer = lookup_by_id(spark, folder)
    assert [r.found for r in answer.collect()] == [True]
    assert {f for f in answer.inputFiles() if "station_lookups" not in f} <= published


def test_overlapping_appends_both_land_once(spark, workdir, monkeypatch):
    edit = lambda i: (i, T0 + dt.timedelta(minutes=i), "operator", tuple({**BASE, "id": i}[c] for c in schemas.STATION_COLUMNS))
    for name, ids in (("one", [1, 2, 3]), ("two", [3, 4])):
        snapshots(spark, [{"id": 9}, {"id": 8}]).write.parquet(f"{workdir}/{name}/station_snapshots.parquet")
        spark.createDataFrame([edit(i) for i in ids], schemas.EDITS).write.parquet(f"{workdir}/{name}/station_edits.parquet")
    split, others = serving.qu.edit_append, [f"{workdir}/two"]

    def overtaken(edits, history):
        if others:  # another job appends after this one has looked at the store
            serving.append_edits(spark, others.pop(), workdir + "/store")
        return split(edits, history)

    monkeypatch.setattr(serving.qu, "edit_append", overtaken)
    rows = serving.append_edits(spark, f"{workdir}/one", workdir + "/store").collect()
    assert sorted((r.seq, r.edit_id) for r in rows) == [(3, 3), (4, 4), (5, 1), (6, 2)]


def test_turnover_rewrites_only_the_hours_it_touches(spark, workdir):
    state = HourlyState(workdir + "/state", keep=2)
    at = lambda hours, **r: {"event_time": T0 + dt.timedelta(hours=hours), **r}
    step = lambda i, rows: turnover_batch(snapshots(spark, rows), i, workdir + "/out", state)
    step(0, [at(0, id=1, seq=1, dock_bikes=4), at(1, id=1, seq=2), at(1.5, id=2, seq=3), at(3, id=1, seq=4)])
    first = state.hours(spark, 0)
    step(1, [at(0.5, id=1, seq=5, dock_bikes=9), at(4, id=2, seq=6)])
    second = state.hours(spark, 1)
    h0 = min(first)
    assert {h - h0 for h in first} == {0, 1, 3} and {h - h0 for h in second} == {0, 1, 3, 4}
    assert {h - h0 for h in first if first[h] != second[h]} == {0}
    assert spark.read.parquet(workdir + "/out/turnover").where("seq = 5").first().net_change == 5

    step(2, [at(26, id=1, seq=7)])  # a day and more later, the first two hours can't be reached
    assert {h - h0 for h in state.hours(spark, 2)} == {3, 4, 26}
    step(3, [at(27, id=1, seq=8)])
    assert not any(first[h] in state.folders for h in (h0, h0 + 1))


def test_turnover_is_the_same_however_a_batch_is_cut(spark, workdir, monkeypatch):
    at = lambda hours, **r: {"event_time": T0 + dt.timedelta(hours=hours), **r}
    rows = [at(i / 9, id=i % 3, seq=i, dock_bikes=i * 7 % 11) for i in range(40)]
    rows += [at(30, id=1, seq=50), at(5, id=1, seq=51), at(6, id=2, seq=52), at(7, id=2, seq=53)]
    rows += [at(31, id=1, seq=54, dock_bikes=None, total_bases=None)] * 2 + rows[5:9] + [at(31, id=None, key=None, seq=55)]
    cuts = []
    with_previous = batches.with_previous
    monkeypatch.setattr(batches, "with_previous", lambda *a, width, **b: cuts.append(width) or with_previous(*a, width=width, **b))

    def run(name):
        out = f"{workdir}/{name}"
        turnover_batch(snapshots(spark, rows), 0, out + "/out", HourlyState(out + "/state"))
        turnover_batch(snapshots(spark, [at(31.5, id=1, seq=60, dock_bikes=3)]), 1, out + "/out", HourlyState(out + "/state"))
        return [sorted(map(str, spark.read.parquet(f"{out}/out/{t}").collect())) for t in ("turnover", "late", "lateness")]

    whole = run("whole")
    assert [len(x) for x in whole] == [45, 1, 2]
    monkeypatch.setattr(batches, "chunk_width", lambda *a, **b: 4)
    assert run("cut") == whole
    assert cuts == [None] * 4  # no station reports often enough for its hours to be cut, however large the batch
    monkeypatch.setattr(batches, "HOUR_ROWS", 2)
    assert run("busy") == whole
    assert cuts[4:] == [4, None]
