"""A table that several jobs may append to at the same time.

An append writes its rows to a folder of its own, then takes the next number in
the table's log. A number can be taken once only. If another append took it
first, the rows are made anew, now with that append's rows in view. So no rows
are lost or repeated, and what a job derives from the table (the next free seq,
what is there already) holds when its rows land. A job that dies leaves at most
a folder that no reader looks at.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from dockpulse.sources.storage import _hadoop_fs, remove_own


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text, unless it exists; of several jobs that try, one succeeds."""
    jvm = spark.sparkContext._jvm
    fs, target = _hadoop_fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    try:
        if fs.getScheme() != "file":
            return fs.rename(draft, target)  # fails if the target exists
        local = lambda p: jvm.java.io.File(p.toUri().getPath()).toPath()
        jvm.java.nio.file.Files.createLink(local(target), local(draft))  # a local rename would overwrite
        return True
    except Py4JJavaError as e:
        if e.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    finally:
        fs.delete(draft, False)


def appended(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders of all appends so far, in the order in which they landed."""
    fs, log = _hadoop_fs(spark, f"{table_dir}/log")
    if not fs.exists(log):
        return []
    entries = [r.value.split(" ", 1) for r in spark.read.text(f"{table_dir}/log").collect()]
    return [f"{table_dir}/{folder}" for _, folder in sorted(entries, key=lambda e: int(e[0]))]


def append(spark: SparkSession, table_dir: str, make) -> list[str]:
    """Append what make returns, and return the folders of all appends.

    make gets the folders that have landed and returns DataFrames by name, each
    written to a sub-folder, or None if nothing is to be added.
    """
    while True:
        landed = appended(spark, table_dir)
        tables: dict[str, DataFrame] | None = make(landed)
        if tables is None:
            return landed
        folder = f"rows/{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.parquet(f"{table_dir}/{folder}/{name}")
        if create_once(spark, f"{table_dir}/log/{len(landed):012d}", f"{len(landed)} {folder}"):
            return [*landed, f"{table_dir}/{folder}"]
        remove_own(spark, f"{table_dir}/{folder}")
