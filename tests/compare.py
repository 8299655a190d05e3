"""Compare a Spark DataFrame with the rows of a DuckDB query, as multisets.

Doubles compare with a relative tolerance of 1e-9 and NaN equals NaN;
timestamps compare as naive UTC; binary as bytes.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_rows(data_dir: str, sql: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("o", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((0, "nan") if math.isnan(v) else (1, round(v, 6)))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a[0] == "f" and b[0] in ("f", "i"):
        x, y = a[1], float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if b[0] == "f" and a[0] == "i":
        return _same(b, a)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_same(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def diff(spark_rows, spark_cols, duck_cols, duck_rows_) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if not all(_same(p, q) for p, q in zip(x, y)):
            return f"first differing row:\n spark  {x}\n duckdb {y}"
    return None
