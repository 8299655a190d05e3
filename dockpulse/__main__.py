"""Run one dockpulse job from the command line.

    python -m dockpulse list
    python -m dockpulse run JOB DATA_DIR OUTPUT [--format parquet|json|csv]

The job's result is written to OUTPUT. The session comes from
spark-submit / the environment; spark.checkpoint.dir must name a shared
folder, where the jobs publish their views and keep streaming checkpoints.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dockpulse.plans.catalog import JOBS
from dockpulse.streaming import jobs as streams

STREAMS = {n: getattr(streams, n) for n in dir(streams) if n.startswith("stream_")}


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="dockpulse")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run one job and write its result")
    r.add_argument("job")
    r.add_argument("data_dir")
    r.add_argument("output")
    r.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = p.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted({**JOBS, **STREAMS}.items()):
            summary = " ".join((fn.__doc__ or "").split()).split(". ")[0]
            print(f"{name:32s} {summary}")
        return 0
    fn = JOBS.get(args.job) or STREAMS.get(args.job)
    if fn is None:
        print(f"unknown job {args.job!r}; see `python -m dockpulse list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"dockpulse-{args.job}").getOrCreate()
    fn(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
