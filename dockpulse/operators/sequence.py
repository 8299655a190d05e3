"""Skew-safe sequential scans: previous values and running aggregates per group.

Several jobs follow each station key through its readings in arrival order
(renames, capacity changes, shortage episodes, attribute periods, movement
within an hour). ``Window.partitionBy("key")`` would put every reading of a
key into one task, and one busy key may hold a third of all rows.

Instead each group is cut into contiguous ranges of the order column
(chunks). The window runs per (group, chunk), which bounds the rows per task.
The values that cross a chunk boundary come from a small per-(group, chunk)
summary: the last row of every chunk, and the chunk totals of running
aggregates, combined with a window over the summary ordered by chunk and
joined back on (group, chunk). The result is exact; it costs one full shuffle
of the data plus shuffles of the summary.

With ``width=None`` the whole group is one chunk (a plain window), which is
the right plan when the table is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk over all groups; one group's share of a chunk is what one
# window task holds.
DEFAULT_ROWS_PER_CHUNK = 4_000_000

# Parts of equal row counts in which the density of order values is measured.
_SLICES = 100

_LAG_ORDER = "_dp_lag_order"


def chunk_width(df: DataFrame, order: str = "seq",
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> int | None:
    """Width of order-value ranges that hold about rows_per_chunk rows where the
    values lie closest together, so neither a burst nor an outlying value makes
    a chunk too large. Ranges without rows cost nothing.

    Reads one column. Returns None when the whole table fits in one chunk.
    """
    n = df.agg(F.count(order)).first()[0]
    if n <= rows_per_chunk:
        return None
    parts = min(_SLICES, -(-n // rows_per_chunk))
    edges = df.agg(F.percentile_approx(order, [i / parts for i in range(parts + 1)], 100 * _SLICES)).first()[0]
    narrowest = min(b - a for a, b in zip(edges, edges[1:]))
    return max(1, int(narrowest * rows_per_chunk * parts // n))


def _as_list(x) -> list:
    if x is None:
        return []
    if isinstance(x, (str, Column)):
        return [x]
    return list(x)


def _chunk_exprs(order: list[str], width: int, chunk_col: str | None = None) -> dict[str, Column]:
    """Chunk columns: the order columns before chunk_col as they are, chunk_col
    (default: the last order column) cut into ranges of width. Chunks are then
    contiguous in order and sort like it."""
    col = chunk_col or order[-1]
    idx = order.index(col)
    out = {f"_dp_c{i}": F.col(c) for i, c in enumerate(order[:idx])}
    out["_dp_chunk"] = F.expr(f"`{col}` div {int(width)}")
    return out


def with_chunks(df: DataFrame, group: Sequence[str], order: str, width: int | None) -> tuple[DataFrame, list[str]]:
    """Add the chunk columns of a scan; also returns the columns that the scan deals rows
    to tasks by. Steps before it that group by these need no shuffle of their own."""
    chunks = {} if width is None else _chunk_exprs([order], width)
    return df.withColumns(chunks), [*group, *chunks]


def _dedup(df: DataFrame, w, order: list[str]) -> DataFrame:
    """Drop copies: rows whose order value equals the previous row's in the group."""
    lag = F.lag(F.struct(*order)).over(w)
    return (df.withColumn("_dp_dup", lag.isNotNull() & (lag == F.struct(*order)))
              .where(~F.col("_dp_dup")).drop("_dp_dup"))


def _join_summary(d: DataFrame, summ: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the per-(group, chunk) summary to the rows.

    A plain equi-join on the same columns the rows are already
    hash-partitioned by, so only the small summary moves; group columns
    must therefore be non-NULL (callers drop NULL keys first).
    """
    return d.join(summ, on=keys, how="left")


def with_previous(df: DataFrame, group: Sequence[str], order, cols: Sequence[str],
                  width: int | None = None, dedup: bool = True,
                  prefix: str = "prev_", chunk_col: str | None = None,
                  keep_chunks: bool = False) -> DataFrame:
    """Add ``prev_<c>``: c's value in the previous row of the same group by order.

    The first row of a group gets NULLs and ``is_first`` = true. With
    dedup=True, rows repeating the previous row's order value (copies of one
    reading) are dropped first. Group and order columns must be non-NULL.
    keep_chunks=True keeps the chunk columns, so a following with_running
    over the same groups and width reuses them and the rows' partitioning.
    """
    group, order, cols = list(group), _as_list(order), list(cols)
    if width is None:
        w = Window.partitionBy(*group).orderBy(*order)
        d = _dedup(df, w, order) if dedup else df
        return d.select(
            "*",
            *[F.lag(c).over(w).alias(prefix + c) for c in cols],
            F.lag(F.struct(*order)).over(w).isNull().alias("is_first"),
        )

    chunks = _chunk_exprs(order, width, chunk_col)
    ckeys = group + list(chunks)
    d1 = df.withColumns(chunks)
    w = Window.partitionBy(*ckeys).orderBy(*order)
    d = _dedup(d1, w, order) if dedup else d1
    d = d.select(
        "*",
        F.lag(F.struct(*order)).over(w).alias(_LAG_ORDER),
        *[F.lag(c).over(w).alias("_dp_lag_" + c) for c in cols],
    )
    # Last row of every (group, chunk), from the window's output: it is sorted by chunk
    # already, while whole rows of the input would be sorted once more to aggregate them.
    summ = d.groupBy(*ckeys).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.struct(*order)).alias("_dp_last"))
    sw = Window.partitionBy(*group).orderBy(*list(chunks))
    summ = summ.select(*ckeys, F.lag("_dp_last").over(sw).alias("_dp_carry"))
    j = _join_summary(d, summ, ckeys)
    first_in_chunk = F.col(_LAG_ORDER).isNull()
    kept = [c for c in df.columns] + (list(chunks) if keep_chunks else [])
    return j.select(
        *kept,
        *[F.when(first_in_chunk, F.col("_dp_carry")[c]).otherwise(F.col("_dp_lag_" + c))
          .alias(prefix + c) for c in cols],
        (first_in_chunk & F.col("_dp_carry").isNull()).alias("is_first"),
    )


_FNS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(fn: str, prefix: Column, within: Column) -> Column:
    if fn == "sum":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(within, F.lit(0))
    if fn == "max":
        return F.greatest(prefix, within)
    return F.least(prefix, within)


def with_running(df: DataFrame, group: Sequence[str], order, aggs: dict,
                 width: int | None = None, inclusive: bool = True,
                 dedup: bool = False, chunk_col: str | None = None, totals: bool = False,
                 uncounted: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per group in order.

    aggs maps an output name to (fn, Column) with fn in sum, max, min. The
    frame is every earlier row of the group, plus the row itself when
    inclusive. Sums of an empty frame are 0; max and min are NULL. With
    totals=True, total_<name> is the aggregate over the whole group. If df counts
    or sums up rows that have the chunk columns, uncounted are these rows: chunk
    totals come from them without shuffling them.
    """
    group, order = list(group), _as_list(order)
    upper = 0 if inclusive else -1
    if width is None:
        w = Window.partitionBy(*group).orderBy(*order)
        d = _dedup(df, w, order) if dedup else df
        wf = w.rowsBetween(Window.unboundedPreceding, upper)
        outs = []
        for name, (fn, e) in aggs.items():
            x = _FNS[fn](e).over(wf)
            outs.append((F.coalesce(x, F.lit(0)) if fn == "sum" else x).alias(name))
            if totals:
                outs.append(_FNS[fn](e).over(Window.partitionBy(*group)).alias(f"total_{name}"))
        return d.select("*", *outs)

    chunks = _chunk_exprs(order, width, chunk_col)
    ckeys = group + list(chunks)
    # Chunk columns left by with_previous (same width) are reused as they are,
    # so the rows keep the partitioning they already have.
    reuse = all(c in df.columns for c in chunks)
    d1 = df if reuse else df.withColumns(chunks)
    w = Window.partitionBy(*ckeys).orderBy(*order)
    d = _dedup(d1, w, order) if dedup else d1
    wf = w.rowsBetween(Window.unboundedPreceding, upper)
    d = d.select("*", *[_FNS[fn](e).over(wf).alias("_dp_in_" + n) for n, (fn, e) in aggs.items()])
    # Totals per (group, chunk) from the partitioned window input: no exchange,
    # and the rows' shuffle is shared with the main branch. Copies don't change
    # a max or min, so those need no ordered rows.
    counted = d if any(fn == "sum" for fn, _ in aggs.values()) else d1
    summ = (counted if uncounted is None else uncounted).groupBy(*ckeys).agg(*[_FNS[fn](e).alias("_dp_tot_" + n) for n, (fn, e) in aggs.items()])
    sw = Window.partitionBy(*group).orderBy(*list(chunks)).rowsBetween(Window.unboundedPreceding, -1)
    whole = [_FNS[fn]("_dp_tot_" + n).over(Window.partitionBy(*group)).alias(f"total_{n}") for n, (fn, _) in aggs.items() if totals]
    summ = summ.select(
        *ckeys, *[_FNS[fn]("_dp_tot_" + n).over(sw).alias("_dp_pre_" + n) for n, (fn, _) in aggs.items()], *whole)
    j = _join_summary(d, summ, ckeys)
    return j.select(
        *[c for c in df.columns if c not in chunks],
        *[_combine(fn, F.col("_dp_pre_" + n), F.col("_dp_in_" + n)).alias(n)
          for n, (fn, _) in aggs.items()],
        *[f"total_{n}" for n in aggs if totals],
    )
