"""Readings: the landed snapshot rows with redelivered copies collapsed.

Rows that share a seq are identical copies of one reading, so a DISTINCT over
the projected columns (which include seq) removes them; projecting first keeps
the shuffle to the columns a job needs. Jobs that only take the latest value
per key (max_by over seq) need no de-duplication at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def readings(snap: DataFrame, cols=None, keyed: bool = False) -> DataFrame:
    """One row per distinct seq, projected to cols (seq always included).

    keyed=True drops rows with a NULL record key.
    """
    df = snap.where(F.col("key").isNotNull()) if keyed else snap
    if cols is not None:
        cols = list(cols)
        if "seq" not in cols:
            cols = ["seq"] + cols
        df = df.select(*cols)
    return df.distinct()
