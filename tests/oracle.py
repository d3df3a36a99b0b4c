"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["zones", "exits", "scenarios", "pings", "trajectories", "scenario_docs", "zone_dwell",
          "rate_terms", "feature_exports"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows_of(frame: pd.DataFrame, cols: list[str], places: int) -> list[tuple]:
    out = []
    for rec in frame[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return out


def compare(spark_df, con, sql: str, places: int = 9, show: int = 5) -> tuple[bool, str]:
    """Multiset comparison with values rounded to ``places`` decimals."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    g = rows_of(got, cols, places)
    w = rows_of(want, cols, places)
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    gs, ws = sorted(g, key=key), sorted(w, key=key)
    if gs == ws:
        return True, f"{len(gs)} rows equal"
    from collections import Counter
    cg, cw = Counter(gs), Counter(ws)
    only_g = list((cg - cw).elements())[:show]
    only_w = list((cw - cg).elements())[:show]
    return False, (f"spark {len(gs)} rows, sql {len(ws)} rows; "
                   f"{sum((cg - cw).values())} only in spark, e.g. {only_g}; "
                   f"{sum((cw - cg).values())} only in sql, e.g. {only_w}; cols={cols}")
