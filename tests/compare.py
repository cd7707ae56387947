"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
import posixpath

import duckdb
import pandas as pd

SOURCE_TABLES = ("txn_lines", "products", "shoppers", "rate_payloads", "txn_restatements", "restatement_landings", "flat_export")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = posixpath.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck_connection(tables_dir).sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 2) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Multiset equality of rows, floats compared with a relative tolerance."""
    columns = columns or list(spark_pdf.columns)
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a = sorted(_rows(spark_pdf, columns), key=_key)
    b = sorted(_rows(duck_pdf, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"rows differ:\n spark {ra}\n sql   {rb}"
