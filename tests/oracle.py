"""Compare a Spark job's result with its DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel_tol: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Multiset comparison, columns by position; floats within tolerance."""
    got = _rows(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want = _rows(rel.fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    assert len(spark_df.columns) == len(rel.columns), (spark_df.columns, rel.columns)
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(a, float(b), rel_tol=rel_tol, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
    return len(got)
