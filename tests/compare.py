"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["ecom_sales", "ecom_sales_delta", "ecom_sales_log", "ecom_customer", "ecom_product", "ecom_region"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame holds exactly the rows the SQL returns; returns the row count."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(folder, sql)
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} != duckdb {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key([_norm(v) for v in r]))
        want = sorted(want, key=lambda r: _key([_norm(v) for v in r]))
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b), f"row {i} column {c}: spark {a!r} != duckdb {b!r}\n{g}\n{w}"
    return len(got)
