"""Every job that has reference SQL returns exactly what the SQL states,
on the smallest data folder and on the copy with nulls, repeated rows and
repeated keys."""

import os

import pytest

from compare import diff, duck_rows
from dockpulse.plans.catalog import JOBS, TABLES, reference_sqls
from dockpulse.streaming import jobs as stream

STREAMS = {n: getattr(stream, n) for n in dir(stream) if n.startswith("stream_")}
CASES = sorted(reference_sqls().items())


def _run(spark, name, folder):
    fn = JOBS.get(name) or STREAMS[name]
    df = fn(spark, folder)
    return df.columns, df.collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    cols, rows = _run(spark, name, path)
    dcols, drows = duck_rows(path, sql, TABLES)
    problem = diff(rows, cols, dcols, drows)
    assert problem is None, problem


SQL = dict(CASES)
CHUNKED = sorted(n for n, f in JOBS.items()
                 if "rows_per_chunk" in f.__code__.co_varnames and n in SQL)


@pytest.mark.parametrize("name", CHUNKED)
def test_chunked_scans_match_reference_sql(spark, data_root, name):
    """The same jobs with every key cut into many small seq ranges."""
    path = f"{data_root}/sf0.001"
    df = JOBS[name](spark, path, rows_per_chunk=100)
    dcols, drows = duck_rows(path, SQL[name], TABLES)
    problem = diff(df.collect(), df.columns, dcols, drows)
    assert problem is None, problem
