"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ["observations", "point_lines", "centroid_lines", "start_centroids", "adjacency",
          "start_vertices", "link_changes", "graph_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")).value // 1000
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return ts.tz_localize("UTC").value // 1000
    if isinstance(v, bool):
        return v
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                                      for x in t))


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement (empty when equal)."""
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    ref_df = con.execute(sql).df()
    missing = [c for c in cols if c not in ref_df.columns]
    if missing:
        return [f"columns missing from the SQL result: {missing}"]
    want = rows_of(ref_df.to_dict("records"), cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"first differing row: {g} != {w}")
            break
    return problems
