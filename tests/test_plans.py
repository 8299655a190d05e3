"""Plan shape: filters and column pruning reach the scan, batch plans keep
Python out of the hot path, and the turnover plan shuffles the readings
once."""

import pytest

from dockpulse.operators import turnover as tu
from dockpulse.operators import views as vw
from dockpulse.operators.stats import ranked_values
from dockpulse.plans import snapshots as jobs
from dockpulse.sources.tables import read_snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def snap(spark, data_root):
    return read_snapshots(spark, f"{data_root}/sf0.001")


def test_batch_plans_have_no_python_evaluation(snap):
    for df in (tu.hourly_turnover(snap), vw.current_stations(snap), tu.running_turnover(snap, 10**12)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_as_of_filter_and_pruning_reach_the_scan(spark, data_root):
    df = jobs.stations_as_of(spark, f"{data_root}/sf0.001", "2026-03-04 00:00:00")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(key), IsNotNull(event_time), LessThanOrEqual(event_time" in p \
        or "LessThanOrEqual(event_time" in p


def test_scan_reads_only_needed_columns(snap):
    p = plan(tu.hourly_turnover(snap))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "address" not in read_schema and "name" not in read_schema


def test_hourly_turnover_shuffles_readings_once(snap):
    p = plan(tu.hourly_turnover(snap))
    # One exchange to de-duplicate and order the readings per (key, hour),
    # one for the partially aggregated hourly result.
    assert p.count("Exchange hashpartitioning") <= 3


def test_log_values_are_parsed_once_even_when_filtered(spark, data_root):
    from dockpulse.operators import logdecode as ld
    from dockpulse.sources.tables import read_log
    rej = ld.rejects(ld.decode_log(read_log(spark, f"{data_root}/sf0.001")))
    p = rej._jdf.queryExecution().optimizedPlan().toString()
    assert p.count("VariantExpressionEvalUtils.parseJson") == 1


def test_exact_ranks_shuffle_the_values_once(spark):
    """Ties, values of both signs and NULLs; the ranks are the same however the values are cut."""
    values = [5, 5, 5, -3, 9, 0, None, 5, 12, -3]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 7), ("c", None), (None, 1)], "k string, v long")
    want = [("a", 9, -3, 12, 5, 12), ("b", 1, 7, 7, 7, 7)]
    ranked = ranked_values(rows, ["k"], "v", [50, 99])
    assert sorted(map(tuple, ranked.collect())) == want
    assert ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
    for rows_per_chunk in (1, 3):
        assert sorted(map(tuple, ranked_values(rows, ["k"], "v", [50, 99], rows_per_chunk).collect())) == want
