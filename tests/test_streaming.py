"""Streams equal batch, whatever the micro-batch cut and across restarts.

The source tables are landed as several Parquet files in arrival order (one
micro-batch each); a first run sees only some files, the rest land, and a
second run resumes from the checkpoint."""

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dockpulse import schemas
from dockpulse.operators import history as hi
from dockpulse.operators import logdecode as ld
from dockpulse.operators import turnover as tu
from dockpulse.operators import views as vw
from dockpulse.plans import feed as feed_jobs
from dockpulse.plans import log as log_jobs
from dockpulse.plans import snapshots as snap_jobs
from dockpulse.sources.tables import read_snapshots
from dockpulse.streaming import jobs
from dockpulse.streaming.batches import ViewState
from snapshots_builder import snapshot_rows


def land(table: pa.Table, folder: str, name: str, cuts) -> list[str]:
    """Write table rows [cuts[i], cuts[i+1]) as separate files with rising mtimes."""
    d = f"{folder}/{name}.parquet"
    os.makedirs(d, exist_ok=True)
    paths = []
    bounds = [0, *cuts, table.num_rows]
    for i in range(len(bounds) - 1):
        p = f"{d}/part-{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return paths


def sorted_snapshots(data_root):
    t = pq.read_table(f"{data_root}/sf0.001/station_snapshots.parquet")
    return t.take(pc.sort_indices(t, [("seq", "ascending")]))


def copy_split_cuts(t: pa.Table, parts: int):
    """Cut points, one of them between the two rows of a redelivered reading."""
    seqs = t.column("seq").to_pylist()
    dup = next(i for i in range(1, len(seqs)) if seqs[i] == seqs[i - 1])
    step = len(seqs) // parts
    cuts = sorted({dup} | {step * i for i in range(1, parts)})
    return cuts


def staged(tmp, t, cuts, first):
    """Land the first `first` files now; return a function landing the rest."""
    folder = f"{tmp}/src"
    all_dir = f"{tmp}/all"
    paths = land(t, all_dir, "station_snapshots", cuts)
    os.makedirs(f"{folder}/station_snapshots.parquet", exist_ok=True)

    def move(ps):
        for p in ps:
            dst = f"{folder}/station_snapshots.parquet/{os.path.basename(p)}"
            with open(p, "rb") as fi, open(dst, "wb") as fo:
                fo.write(fi.read())
            st = os.stat(p)
            os.utime(dst, (st.st_mtime, st.st_mtime))

    move(paths[:first])
    return folder, lambda: move(paths[first:])


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def table(data_root):
    return sorted_snapshots(data_root)


def test_views_equal_batch_across_restart(spark, data_root, table, tmp_path):
    cuts = copy_split_cuts(table, 5)
    folder, rest = staged(tmp_path, table, cuts, first=2)
    out = {k: str(tmp_path / k) for k in ("cur", "avail", "name")}
    jobs.stream_current_stations(spark, folder, out["cur"], max_files_per_trigger=1)
    partial = read_snapshots(spark, folder)
    assert rows(jobs.stream_current_stations(spark, folder, out["cur"])) == rows(
        vw.current_stations(partial))
    rest()
    full = read_snapshots(spark, f"{data_root}/sf0.001")
    got = jobs.stream_current_stations(spark, folder, out["cur"], max_files_per_trigger=1)
    assert rows(got) == rows(vw.current_stations(full))
    changes = spark.read.parquet(out["cur"] + "/changelog")
    assert changes.select("batch_id").distinct().count() == len(cuts) + 1
    assert rows(vw.current_stations(changes.drop("batch_id"))) == rows(vw.current_stations(full))
    got = jobs.stream_current_availability(spark, folder, out["avail"], max_files_per_trigger=2)
    assert rows(got) == rows(vw.current_availability(full))
    got = jobs.stream_stations_by_name(spark, folder, out["name"], max_files_per_trigger=1)
    assert rows(got) == rows(vw.stations_by_name(full))


def test_alerts_once_per_low_reading(spark, data_root, table, tmp_path):
    cuts = copy_split_cuts(table, 4)
    folder, rest = staged(tmp_path, table, cuts, first=1)
    out = str(tmp_path / "alerts")
    jobs.stream_low_capacity_alerts(spark, folder, out, max_files_per_trigger=1)
    rest()
    got = jobs.stream_low_capacity_alerts(spark, folder, out, max_files_per_trigger=1)
    want = snap_jobs.low_capacity_alerts(spark, f"{data_root}/sf0.001")
    assert rows(got) == rows(want)
    assert got.count() == got.select("seq").distinct().count()


def test_turnover_stream_equals_batch_without_late_readings(spark, data_root, table, tmp_path):
    cuts = copy_split_cuts(table, 4)
    folder, rest = staged(tmp_path, table, cuts, first=2)
    out = str(tmp_path / "turnover")
    jobs.stream_turnover(spark, folder, out, max_files_per_trigger=1)
    rest()
    got = jobs.stream_turnover(spark, folder, out, max_files_per_trigger=1)
    full = read_snapshots(spark, f"{data_root}/sf0.001")
    late = hi.late_readings(full).select("seq")
    want = tu.running_turnover(full.join(late, "seq", "left_anti")).select(*jobs.TURNOVER_COLUMNS)
    assert rows(got) == rows(want)
    dropped = spark.read.parquet(out + "/late").count()
    assert dropped == late.count()


def test_late_reading_accepted_within_a_day_and_dropped_after(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)

    def spec(i, bikes, minutes, key=1, free=None):
        return dict(seq=i, key=key, id=key, dock_bikes=bikes, free_bases=free or 0,
                    event_time=t0 + dt.timedelta(minutes=minutes))

    base = [spec(1, 24, 1), spec(2, 12, 2), spec(3, 24, 3), spec(4, 0, 4)]
    later = [[spec(5, 6, 100)], [spec(6, 12, 5)], [spec(7, 5, 60 * 48, key=2)],
             [spec(8, 5, 60 * 48 + 1, key=2)], [spec(9, 24, 10)]]
    folder = tmp_path / "src" / "station_snapshots.parquet"
    folder.mkdir(parents=True)
    for i, batch in enumerate([base] + later):
        df = spark.createDataFrame(snapshot_rows(batch), schemas.SNAPSHOTS).toPandas()
        tbl = pa.Table.from_pandas(df, preserve_index=False).cast(pa.schema([
            pa.field(f.name, pa.timestamp("us", tz="UTC") if f.name == "event_time" else
                     {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[f.dataType.simpleString()])
            for f in schemas.SNAPSHOTS.fields]))
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(tbl, p)
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
    got = jobs.stream_turnover(spark, str(tmp_path / "src"), str(tmp_path / "out"),
                               max_files_per_trigger=1)
    pct = {r["seq"]: r["turnover_pct"] for r in got.collect()}
    assert [pct[s] for s in (1, 2, 3, 4)] == [0.0, 50.0, 100.0, 200.0]
    assert pct[5] == 0.0 and pct[6] == 250.0 and pct[7] == 0.0 and pct[8] == 0.0
    assert 9 not in pct


def _land_copy(src_file, folder, name, parts, dup_col):
    t = pq.read_table(src_file)
    t = t.take(pc.sort_indices(t, [(dup_col, "ascending")]))
    n = t.num_rows
    cuts = [n * i // parts for i in range(1, parts)]
    land(t, folder, name, cuts)
    # A poll or record landed again in a later file.
    p = f"{folder}/{name}.parquet/part-{parts:03d}.parquet"
    pq.write_table(t.slice(0, 1), p)
    os.utime(p, (1_000_000 + parts, 1_000_000 + parts))


def test_feed_ingest_stream_handles_each_poll_once(spark, data_root, tmp_path):
    folder = str(tmp_path / "src")
    _land_copy(f"{data_root}/sf0.01/feed_polls.parquet", folder, "feed_polls", 3, "poll_seq")
    got = jobs.stream_feed_ingest(spark, folder, str(tmp_path / "out"), max_files_per_trigger=1)
    want = feed_jobs.feed_ingest(spark, f"{data_root}/sf0.01", str(tmp_path / "batch"))
    assert rows(got) == rows(want)


def test_log_decode_stream_equals_batch(spark, data_root, tmp_path):
    folder = str(tmp_path / "src")
    t = pq.read_table(f"{data_root}/sf0.001/station_log.parquet")
    land(t, folder, "station_log", [t.num_rows // 3, 2 * t.num_rows // 3])
    out = str(tmp_path / "out")
    got = jobs.stream_log_decode(spark, folder, out, max_files_per_trigger=1)
    want = log_jobs.log_decode(spark, f"{data_root}/sf0.001", str(tmp_path / "batch"))
    assert rows(got) == rows(want.select(*got.columns))
    q_stream = ld.read_quarantine(spark, out + "/decoded")
    q_batch = ld.read_quarantine(spark, str(tmp_path / "batch") + "/decoded")
    assert q_batch.count() > 0
    assert rows(q_stream) == rows(q_batch)


def _fanout_expected(accepted):
    """All five results by a plain walk over the accepted records, in Python."""
    by_offset = sorted((r for r in accepted if r["key"] is not None), key=lambda r: (r["partition"], r["offset"]))
    current, newest, turnover, late = {}, {}, {}, 0
    state = {}
    for r in by_offset:
        current[r["key"]] = (r["name"], r["dock_bikes"])
        top = newest.get(r["partition"])
        newest[r["partition"]] = r["event_time"] if top is None else max(top, r["event_time"])
        if top is not None and r["event_time"] < top - dt.timedelta(hours=24):
            late += 1
            continue
        hour = (r["key"], r["event_time"].replace(minute=0, second=0, microsecond=0))
        last, net = state.get(hour, (-1, 0))
        net += abs(r["dock_bikes"] - last) if last != -1 else 0
        state[hour] = (r["dock_bikes"], net)
        turnover[r["partition"] << 40 | r["offset"]] = net
    names = {}
    for r in sorted(accepted, key=lambda r: (r["event_time"], r["partition"], r["offset"])):
        names[r["name"]] = r["key"]
    low = sum(r["total_bases"] > 0 and r["dock_bikes"] * 100.0 / r["total_bases"] < 10
              or r["total_bases"] == 0 and r["dock_bikes"] < 0 for r in by_offset)
    return current, names, turnover, late, low


@pytest.mark.parametrize("cuts", [1, 3])
def test_fanout_equals_a_walk_over_the_log(spark, data_root, tmp_path, cuts):
    folder, out = str(tmp_path / "src"), str(tmp_path / "out")
    t = pq.read_table(f"{data_root}/sf0.001/station_log.parquet")
    t = t.take(pc.sort_indices(t, [("partition", "ascending"), ("offset", "ascending")]))
    # Records of a partition arrive in order; the partitions arrive unevenly.
    land(t, folder, "station_log", [t.num_rows * i // cuts for i in range(1, cuts)])
    view = jobs.stream_fanout_app(spark, folder, out, max_files_per_trigger=1)
    view = jobs.stream_fanout_app(spark, folder, out, max_files_per_trigger=1)  # restarted without new files
    accepted = log_jobs.log_decode(spark, f"{data_root}/sf0.001", str(tmp_path / "batch")).collect()
    current, names, turnover, late, low = _fanout_expected(accepted)
    assert {r["key"]: (r["name"], r["dock_bikes"]) for r in view.collect()} == current
    by_name = ViewState(f"{out}/by_name").table(spark).read(spark)
    assert {r["name"]: r["key"] for r in by_name.collect()} == names
    assert ViewState(f"{out}/availability").table(spark).read(spark).count() == len(current)
    assert {r["seq"]: r["net_change"] for r in spark.read.parquet(f"{out}/turnover").collect()} == turnover
    assert spark.read.parquet(f"{out}/late").count() == late
    assert spark.read.parquet(f"{out}/alerts").count() == spark.read.parquet(f"{out}/alert_log").count() == low


def test_log_batches_without_accepted_or_rejected_records(spark, data_root, tmp_path):
    t = pq.read_table(f"{data_root}/sf0.001/station_log.parquet")
    blank = t.set_column(1, t.schema.field("value"), pa.nulls(t.num_rows, pa.binary()))
    folder = str(tmp_path / "src")
    land(pa.concat_tables([blank.slice(0, 20), t.slice(20, 30)]), folder, "station_log", [20])
    got = jobs.stream_log_decode(spark, folder, str(tmp_path / "out"), max_files_per_trigger=1)
    want = log_jobs.log_decode(spark, folder, str(tmp_path / "batch"))
    assert 0 < got.count() == want.count() <= 30
    for name, part in (("rejected", blank.slice(0, 5)), ("empty", t.slice(0, 0))):
        land(part, str(tmp_path / name), "station_log", [])
        assert log_jobs.log_decode(spark, str(tmp_path / name), str(tmp_path / name / "out")).count() == 0


def test_silences_do_not_depend_on_batches_or_restarts(spark, data_root, table, tmp_path):
    folder, rest = staged(tmp_path, table, copy_split_cuts(table, 4), first=2)
    out = str(tmp_path / "silences")
    jobs.stream_station_silences(spark, folder, out, max_files_per_trigger=1)
    rest()
    got = jobs.stream_station_silences(spark, folder, out, max_files_per_trigger=1)
    assert rows(got) == rows(jobs.stream_station_silences(spark, f"{data_root}/sf0.001"))


def test_alert_metrics_keep_batches_from_before_a_restart(spark, table, tmp_path):
    cuts = copy_split_cuts(table, 3)
    folder, rest = staged(tmp_path, table, cuts, first=1)
    out = str(tmp_path / "metrics")
    jobs.stream_alert_metrics(spark, folder, out, max_files_per_trigger=1)
    rest()
    got = jobs.stream_alert_metrics(spark, folder, out, max_files_per_trigger=1)
    assert sorted(r.batch_id for r in got.collect()) == list(range(len(cuts) + 1))
    assert got.agg({"alerts": "sum"}).first()[0] == spark.read.parquet(out + "/alerts").count()
