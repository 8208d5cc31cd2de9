"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["price_lake", "price_feed", "feed_archives", "station_info", "station_pages",
          "commune_csv", "quote_wide"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _sort_key(row):
    def one(x):
        if isinstance(x, float):
            return (x is None, "n", f"{x:.6g}")
        if isinstance(x, tuple):
            return (False, "t", str(_sort_key(x)))
        return (x is None, type(x).__name__, str(x))
    return tuple(one(x) for x in row)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same(df, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    expected = duck(tables_dir).execute(sql).fetchdf()
    got = spark_rows(df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(expected, list(got.columns))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mism = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mism, f"{len(mism)} rows differ, e.g. {mism[:3]}"


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, int) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
        return x == y
    return x == y
