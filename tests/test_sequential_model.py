"""Random reading logs against a short sequential model in plain Python.

The model walks each key's readings in seq order, as the stream does; the
Spark jobs must agree with it for every chunk width, including widths that
cut every group into many seq ranges."""

import datetime as dt
import math
import random

import pytest

from dockpulse.operators import alerts as al
from dockpulse.operators import history as hi
from dockpulse.operators import turnover as tu
from snapshots_builder import T0, snapshots


def random_log(rng: random.Random, n: int):
    specs, seq = [], 0
    for _ in range(n):
        seq += rng.choice([1, 1, 2, 5])
        key = rng.choice([1, 1, 1, 2, 3, None])
        spec = dict(seq=seq, key=key, id=key or 9,
                    event_time=T0 + dt.timedelta(minutes=rng.randint(0, 300)),
                    dock_bikes=rng.choice([-1, 0, 1, 2, 5, 10, 20]),
                    total_bases=rng.choice([0, 20, 20, 24]),
                    name=rng.choice(["A", "B", "a"]))
        specs.append(spec)
        if rng.random() < 0.1:
            specs.append(dict(spec))
    rng.shuffle(specs)
    return specs


def model_running(specs):
    rows = {s["seq"]: s for s in specs if s["key"] is not None}
    out, state = {}, {}
    for seq in sorted(rows):
        s = rows[seq]
        hour = int((s["event_time"] - dt.datetime(1970, 1, 1)).total_seconds() // 3600)
        k = (s["key"], hour)
        prev, net = state.get(k, (None, 0))
        delta = 0 if prev is None or prev == -1 else abs(s["dock_bikes"] - prev)
        net += delta
        state[k] = (s["dock_bikes"], net)
        cap = s["total_bases"]
        pct = (net / cap * 100.0) if cap else (math.nan if net == 0 else math.inf)
        out[seq] = (net, pct)
    return out


def model_renames(specs):
    rows = {s["seq"]: s for s in specs if s["key"] is not None}
    last, out = {}, {}
    for seq in sorted(rows):
        s = rows[seq]
        if s["key"] in last and last[s["key"]] != s["name"]:
            out[seq] = (last[s["key"]], s["name"])
        last[s["key"]] = s["name"]
    return out


def model_episodes(specs):
    rows = {s["seq"]: s for s in specs if s["key"] is not None}
    runs, cur = [], {}
    for seq in sorted(rows):
        s = rows[seq]
        cap, b = s["total_bases"], s["dock_bikes"]
        pct = b * 100.0 / cap if cap else (math.nan if b == 0 else math.copysign(math.inf, b))
        low = pct < 10.0
        k = s["key"]
        if low:
            if k in cur:
                cur[k][1], cur[k][2] = seq, cur[k][2] + 1
            else:
                cur[k] = [seq, seq, 1]
                runs.append((k, cur[k]))
        else:
            cur.pop(k, None)
    return {(k, r[0]): (r[1], r[2]) for k, r in runs}


def same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [None, 3, 17])
def test_running_turnover_matches_model(spark, seed, width):
    specs = random_log(random.Random(seed), 60)
    got = {r["seq"]: (r["net_change"], r["turnover_pct"])
           for r in tu.running_turnover(snapshots(spark, specs), width).collect()}
    want = model_running(specs)
    assert got.keys() == want.keys()
    for s in want:
        assert got[s][0] == want[s][0] and same(got[s][1], want[s][1]), s


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("width", [None, 2, 9])
def test_renames_and_episodes_match_model(spark, seed, width):
    specs = random_log(random.Random(seed), 60)
    snap = snapshots(spark, specs)
    got = {r["seq"]: (r["old_name"], r["new_name"]) for r in hi.station_renames(snap, width).collect()}
    assert got == model_renames(specs)
    ep = {(r["key"], r["start_seq"]): (r["end_seq"], r["readings"])
          for r in al.low_stock_episodes(snap, width=width).collect()}
    assert ep == model_episodes(specs)


@pytest.mark.parametrize("width", [None, 4])
def test_results_do_not_depend_on_row_order(spark, width):
    specs = random_log(random.Random(7), 50)
    a = sorted(tu.hourly_turnover(snapshots(spark, specs), width).collect())
    b = sorted(tu.hourly_turnover(snapshots(spark, list(reversed(specs))), width).collect())
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


try:
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
except ImportError:  # hypothesis is optional
    given = None

if given is not None:
    _reading = st.fixed_dictionaries({
        "key": st.sampled_from([1, 1, 2, None]),
        "minute": st.integers(0, 180),
        "dock_bikes": st.sampled_from([-1, 0, 3, 7, 12, 24]),
        "total_bases": st.sampled_from([0, 12, 24]),
        "gap": st.integers(1, 4),
        "copy": st.booleans(),
    })

    @settings(max_examples=8, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(_reading, min_size=1, max_size=40), st.sampled_from([None, 1, 3, 50]))
    def test_running_turnover_property(spark, readings, width):
        specs, seq = [], 0
        for r in readings:
            seq += r["gap"]
            spec = dict(seq=seq, key=r["key"], id=r["key"] or 9,
                        event_time=T0 + dt.timedelta(minutes=r["minute"]),
                        dock_bikes=r["dock_bikes"], total_bases=r["total_bases"])
            specs.append(spec)
            if r["copy"]:
                specs.append(dict(spec))
        got = {row["seq"]: (row["net_change"], row["turnover_pct"])
               for row in tu.running_turnover(snapshots(spark, specs), width).collect()}
        want = model_running(specs)
        assert got.keys() == want.keys()
        for s in want:
            assert got[s][0] == want[s][0] and same(got[s][1], want[s][1])
