"""Helpers for the tests: table folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("bar_feed", "listings", "feed_wide", "bronze_lines", "ticker_searches")


def tables_dir(scale: str) -> str:
    """Folder of a scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _sorted_cells(rows) -> list[tuple]:
    cells = [tuple(_cell(x) for x in row) for row in rows]
    return sorted(cells, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    return duckdb_table(sql, folder).to_pandas()


def duckdb_table(sql: str, folder: str):
    """The statement's result as an Arrow table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).to_arrow_table()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v + 1e-9, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ts.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(None if (x is pd.NaT or (isinstance(x, float) and pd.isna(x) and not math.isnan(x))) else _cell(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same_rows(df, sql: str, folder: str, rel_tol: float = 1e-9, abs_tol: float = 2e-6) -> None:
    """The Spark DataFrame and the DuckDB statement give the same multiset of rows."""
    want = duckdb_table(sql, folder)
    assert df.columns == want.column_names, (df.columns, want.column_names)
    # Plain Python values: pandas would turn a missing number into NaN.
    a = _sorted_cells(tuple(r) for r in df.collect())
    b = _sorted_cells(tuple(r.values()) for r in want.to_pylist())
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
