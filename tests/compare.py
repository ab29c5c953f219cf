"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches_sql(result: DataFrame, sql: str, base_dir: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark result equals the SQL over the same tables, up to row order.

    Returns the number of rows compared.
    """
    cols = result.columns
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    con = duck(base_dir)
    rel_ = con.sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"\nspark: {g}\nsql:   {w}"
    return len(got)
