"""Approximate jobs stay within their stated error on the given tables."""

import math

import duckdb
import pytest

from dockpulse.plans import snapshots as jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_quantiles_within_one_percent_of_rank(spark, folder):
    got = {r["key"]: r for r in jobs.availability_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT key, list(pct ORDER BY pct) FROM (
          SELECT DISTINCT seq, key, CASE WHEN total_bases = 0 THEN NULL
                 ELSE dock_bikes * 100.0::DOUBLE / total_bases END AS pct
          FROM read_parquet('{folder}/station_snapshots.parquet') WHERE key IS NOT NULL)
        WHERE pct IS NOT NULL GROUP BY key""").fetchall()
    assert len(rows) == len(got)
    for key, values in rows:
        n = len(values)
        g = got[key]
        assert g["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks, (key, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_hourly_active_stations_exact_for_small_hours(spark, folder):
    got = {r["window_start"]: r["stations"] for r in
           jobs.approx_hourly_active_stations(spark, folder).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    want = dict(con.execute(f"""
        SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000), count(DISTINCT key)
        FROM read_parquet('{folder}/station_snapshots.parquet') WHERE key IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == want.keys()
    for h, n in want.items():
        assert got[h] == n if n <= 100 else abs(got[h] - n) <= 0.05 * n


def test_heavy_hitters_report_every_key_over_one_percent(spark, folder):
    got = {r["key"]: r["alerts_est"] for r in jobs.approx_alert_heavy_hitters(spark, folder).collect()}
    exact = {r["key"]: r["n"] for r in jobs.low_capacity_alerts(spark, folder)
             .groupBy("key").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total
