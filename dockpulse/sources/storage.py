"""Where jobs write, and how tables are published without breaking readers.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to machine-local temporary
folders. A view is never overwritten in place: each version goes to its own
sub-folder and a ``_COMMITTED`` marker is written last, so readers always see
the newest complete version while a new one is being written, and a replayed
batch only rewrites its own version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dockpulse.functions.codecs import int_to_be4

MARKER = "_COMMITTED"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: dockpulse writes its tables and "
            "streaming checkpoints under that shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/dockpulse/{name}/{uuid.uuid4().hex}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.create(p, True).close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """(path, modified, bytes) of every data file below the folders (or single files) that exist."""
    folders = [f for f in folders if _exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], "path string, modified timestamp, bytes long")
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders).selectExpr(
        "path", "modificationTime as modified", "length as bytes")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Mark a version committed, with a text of its own; readers never see half of it."""
    fs, p = _hadoop_fs(spark, f"{path}/{MARKER}")
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    fs.delete(p, False)
    if not fs.rename(draft, p):
        raise OSError(f"could not commit {path}")


def committed_text(spark: SparkSession, path: str) -> str:
    """The text that write_marker committed a version with."""
    fs, p = _hadoop_fs(spark, f"{path}/{MARKER}")
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def append_once(records: DataFrame, path: str, key: str = "seq") -> DataFrame:
    """Append the records whose key the folder does not hold yet, so that running
    a job again adds nothing; returns all records of the folder."""
    spark = records.sparkSession
    if _exists(spark, f"{path}/_SUCCESS"):
        records = records.join(spark.read.schema(records.schema).parquet(path).select(key), key, "left_anti").select(*records.columns)
    records.write.mode("append").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write one complete version of a view, then mark it committed."""
    spark = df.sparkSession
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    _touch(spark, f"{path}/{MARKER}")
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a view, or None."""
    fs, p = _hadoop_fs(spark, table_dir)
    if not fs.exists(p):
        return None
    versions = sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("v=")
    )
    for name in reversed(versions):
        if _exists(spark, f"{table_dir}/{name}/{MARKER}"):
            return f"{table_dir}/{name}"
    return None


def write_log_records(df: DataFrame, path: str, key_col: str = "key", value_col: str = "value",
                      extra=(), mode: str = "append") -> str:
    """Append (key, value) records to a log folder; keys encoded as 4-byte ints
    when given as INT, values kept as given (binary or text)."""
    key = df[key_col]
    if dict(df.dtypes)[key_col] == "int":
        key = int_to_be4(key)
    out = df.select(key.alias("key"), df[value_col].alias("value"), *extra)
    out.write.mode(mode).parquet(path)
    return path


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:012d}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _hadoop_fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if name.startswith("v=") and _exists(spark, f"{table_dir}/{name}/{MARKER}"):
            out.append(int(name[2:]))
    return sorted(out)


def is_committed(spark: SparkSession, table_dir: str, version: int) -> bool:
    return _exists(spark, f"{version_path(table_dir, version)}/{MARKER}")


def latest_before(spark: SparkSession, table_dir: str, version: int) -> str | None:
    """Path of the newest committed version older than `version`, or None."""
    older = [v for v in committed_versions(spark, table_dir) if v < version]
    return version_path(table_dir, older[-1]) if older else None


def commit_version(spark: SparkSession, table_dir: str, version: int, parts: dict) -> str:
    """Write several tables as one version (sub-folders), then mark it committed."""
    path = version_path(table_dir, version)
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    _touch(spark, f"{path}/{MARKER}")
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
