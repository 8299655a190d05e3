"""Several producers append to one history: nothing is lost, repeated or given the same place."""

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators import history as hi
from dockpulse.sources import history
from snapshots_builder import BASE, at, snapshots


def poll(number, *stations):
    data = json.dumps({"stations": [{**BASE, **s} for s in stations]})
    return (number, at(number), json.dumps({"code": "00", "description": "", "whoAmI": "", "version": "1", "data": data}))


def edit(number, minutes, who, **fields):
    return (number, at(minutes), who, tuple({**BASE, **fields}[c] for c in schemas.STATION_COLUMNS))


def land(spark, folder, polls, edits):
    for rows, schema, name in ((polls, schemas.FEED, "feed_polls"), (edits, schemas.EDITS, "station_edits")):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_overlapping_runs_of_one_producer_repeat_nothing(spark, workdir):
    rows = spark.range(20).select(F.lit("feed").alias("source"), F.col("id").alias("source_id"), F.col("id").alias("place"),
                                  *[F.lit(None).cast(history.ROWS[c].dataType).alias(c) for c in history.ROWS.names[3:]])
    none = spark.createDataFrame([], history.REJECTS)

    def make(appended, rejected):
        return rows.join(appended, ["source", "source_id"], "left_anti"), none

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: history.append_rows(spark, workdir, f"p{n % 2}", 5, make), range(6)))
    found = history.read_history(spark, workdir).collect()
    assert sorted(r.source_id for r in found) == sorted([*range(20)] * 2)
    assert sorted(r.seq for r in found) == list(range(6, 46))


def test_a_producer_that_died_before_its_claim_appends_its_rows_later(spark, workdir, monkeypatch):
    row = spark.createDataFrame([("edit", 1, 0, *[None] * (len(history.ROWS) - 3))], history.ROWS)
    make = lambda appended, rejected: (row.join(appended, ["source", "source_id"], "left_anti"), spark.createDataFrame([], history.REJECTS))

    def fail(*_):
        raise OSError("lost")
    with monkeypatch.context() as m:
        m.setattr(history, "create_once", fail)
        try:
            history.append_rows(spark, workdir, "p", 0, make)
        except OSError:
            pass
    assert history.read_history(spark, workdir).count() == 0
    history.append_rows(spark, workdir, "p", 0, make)
    assert [r.seq for r in history.read_history(spark, workdir).collect()] == [1]


def _below(df, node):
    """The optimized plan's parts below each node of this kind."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(lines):
        if node in line:
            rest = lines[i + 1:]
            yield "\n".join(rest[:next((n for n, r in enumerate(rest) if depth(r) <= depth(line)), len(rest))])


def test_whole_attributes_are_aggregated_only_where_they_are_sorted_already(spark):
    s = snapshots(spark, [dict(name="A" if i < 4 else "B", key=i % 2, id=i % 2) for i in range(9)])
    periods = hi.station_attribute_history(s, 3)
    assert sorted((r["key"], r["name"], r["from_seq"], r["to_seq"], r["is_current"]) for r in periods.collect()) == [
        (0, "A", 1, 3, False), (0, "B", 5, 9, True), (1, "A", 2, 4, False), (1, "B", 6, 8, True)]
    sources = list(_below(periods, "max_by("))
    assert sources and all("Window" in part for part in sources)
