"""Every job returns its columns when nothing has landed yet."""

import pytest

from dockpulse import schemas
from dockpulse.plans.catalog import JOBS, STREAM_JOBS
from dockpulse.streaming import jobs as stream

TABLES = {"station_snapshots": schemas.SNAPSHOTS, "station_log": schemas.LOG, "feed_polls": schemas.FEED,
          "station_edits": schemas.EDITS, "station_lookups": schemas.LOOKUPS, "reading_arrivals": schemas.ARRIVALS}


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [*JOBS, *STREAM_JOBS])
def test_runs_on_empty_tables(spark, nothing, name):
    df = (JOBS.get(name) or getattr(stream, name))(spark, nothing)
    assert df.columns and all(not any(isinstance(v, int) and v for v in r) for r in df.collect())
