"""Name suggestions, areas without bikes and usage groups against plain Python or the rule itself."""

import math
import random
import unicodedata

import pytest

from dockpulse import schemas
from dockpulse.operators.areas import areas_without_bikes
from dockpulse.operators.suggestions import name_suggestions
from dockpulse.operators.usage import station_usage_groups
from dockpulse.operators.views import stations_by_name
from dockpulse.plans import requests, snapshots as jobs
from dockpulse.sources.tables import read_lookups, read_snapshots
from snapshots_builder import T0, at, snapshots


def plain(s):
    return unicodedata.normalize("NFC", s).strip(" ").lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_suggestions(lookups, view, limit):
    newest = {}
    for r in view:
        if plain(r.name) not in newest or r.seq > newest[plain(r.name)].seq:
            newest[plain(r.name)] = r
    names = {r.name for r in view}
    asked = {(r.lookup_id, r.station_name) for r in lookups if r.station_id is None and r.station_name is not None and r.station_name not in names}
    return sorted((i, s, r.name, r.key, d) for i, s in asked for p, r in newest.items() if (d := edits(plain(s), p)) <= limit)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_suggestions_equal_a_search_over_all_names(spark, limit):
    rng = random.Random(limit)
    word = lambda n: "".join(rng.choice("aábc ") for _ in range(n))
    long = word(60)
    names = sorted({word(rng.randrange(7)) for _ in range(60)} | {"Sol", "sol ", "é", long, long[:50] + "x" + long[50:]})
    view = stations_by_name(snapshots(spark, [{"name": n, "id": i} for i, n in enumerate(names)]))
    asked = [(i, T0, None, word(rng.randrange(7))) for i in range(60)]
    asked += [(90, T0, None, " SOL"), (91, T0, None, "É"), (92, T0, None, None), (93, T0, 1, "Sul"), (94, T0, None, "xy" + long), (94, T0, None, "xy" + long)]
    lookups = spark.createDataFrame(asked, schemas.LOOKUPS)
    found = sorted(tuple(r) for r in name_suggestions(lookups, view, limit).collect())
    assert found == expected_suggestions(lookups.collect(), view.collect(), limit)


def test_forms_of_few_names_are_made_in_many_tasks(spark):
    view = stations_by_name(snapshots(spark, [{"name": "Sol"}, {"name": "Luna"}]))
    found = name_suggestions(spark.createDataFrame([(1, T0, None, "Sul")], schemas.LOOKUPS), view)
    assert [r.suggestion for r in found.collect()] == ["Sol"]
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2


def test_suggestions_for_landed_lookups(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = sorted(tuple(r) for r in requests.name_suggestions(spark, folder).collect())
    assert found == expected_suggestions(read_lookups(spark, folder).collect(), stations_by_name(read_snapshots(spark, folder)).collect(), 2)


def test_an_area_is_without_bikes_while_all_its_stations_are(spark):
    near, far = {"latitude": "40.4170"}, {"latitude": "40.5"}
    readings = [(1, 0, 5, {}), (1, 10, 0, {}), (1, 40, 0, {}), (1, 60, 3, {}),            # none from 10 to 60
                (2, 5, 0, near), (2, 20, 4, near), (2, 30, 0, near), (2, 50, 0, near),      # some from 20 to 30
                (3, 0, 0, far), (3, 7, 0, far), (4, 0, 0, {"latitude": "north"}), (4, 9, 0, {"latitude": "north"}), (5, 3, -1, far)]
    snap = snapshots(spark, [{"id": k, "event_time": at(t), "dock_bikes": n, **place} for k, t, n, place in readings])
    found = sorted(tuple(r) for r in areas_without_bikes(snap).collect())
    assert found == [(1, at(10), at(20), 2), (1, at(30), at(60), 2), (2, at(10), at(20), 2), (2, at(30), at(50), 2), (3, at(0), at(7), 1)]


def assert_settled(rows, k):
    """As many groups as asked for, and no shape nearer to another group's mean."""
    shapes = [(r.group_no, [p - r.mean_pct for p in r.profile]) for r in rows]
    groups = sorted({g for g, _ in shapes})
    assert groups == list(range(min(k, len({tuple(s) for _, s in shapes}))))
    mean = {g: [sum(c) / len(c) for c in zip(*[s for h, s in shapes if h == g])] for g in groups}
    for g, s in shapes:
        assert math.dist(s, mean[g]) <= min(math.dist(s, m) for m in mean.values()) * (1 + 1e-6) + 1e-9


@pytest.mark.parametrize("k", [1, 4, 9])
def test_no_station_is_nearer_to_another_group(spark, data_root, k):
    assert_settled(jobs.station_usage_groups(spark, f"{data_root}/sf0.001", k).collect(), k)


def test_groups_follow_the_rhythm_not_the_level(spark):
    level = {1: (2, 12), 2: (10, 20), 3: (12, 2), 4: (20, 10), 5: (7, 7)}
    snap = snapshots(spark, [{"id": k, "event_time": at(60 * h), "dock_bikes": n[h >= 12]} for k, n in level.items() for h in range(24)]
                     + [{"id": 6, "total_bases": 0}])
    rows = {r.key: r for r in station_usage_groups(snap, 3).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].group_no == rows[2].group_no != rows[3].group_no == rows[4].group_no != rows[5].group_no
    assert len({r.group_no for r in station_usage_groups(snap, 9).collect()}) == 3
    assert rows[5].profile == pytest.approx([700 / 24] * 24)
