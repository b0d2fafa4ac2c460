"""Compare a job's DataFrame with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel=1e-6, abso=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abso)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abso) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abso) for k in a)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def rows_of_spark(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def rows_of_sql(base: str, sql: str) -> list[dict]:
    con = duck(base)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [{c: _norm(v) for c, v in zip(cols, row)} for row in res.fetchall()]


def assert_same(spark_df, base: str, sql: str, keys: list[str], columns: list[str] | None = None,
                rel: float = 1e-6, abso: float = 1e-6) -> int:
    got = rows_of_spark(spark_df)
    want = rows_of_sql(base, sql)
    columns = columns or list(want[0].keys() if want else spark_df.columns)

    def key(r):
        return tuple((x is None, str(x)) for x in (r[k] for k in keys))

    g = {key(r): r for r in got}
    w = {key(r): r for r in want}
    assert len(g) == len(got), "job returned repeated keys"
    assert len(w) == len(want), "reference returned repeated keys"
    missing = [k for k in w if k not in g]
    extra = [k for k in g if k not in w]
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]}"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c in columns:
            if not _close(gr.get(c), wr.get(c), rel, abso):
                bad.append((k, c, gr.get(c), wr.get(c)))
    assert not bad, f"{len(bad)} differing cells, e.g. {bad[:5]}"
    return len(want)
